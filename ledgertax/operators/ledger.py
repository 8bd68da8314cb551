"""Cleaning of the raw ledger extract.

The extract re-delivers postings (identical copies under one ``posting_id``)
and re-extracts balances (several rows per balance key, the latest
``extracted_at`` being the one that stands).  Both are resolved with
aggregations, never windows: hash aggregation combines map-side, so a key
holding a large share of the rows never lands whole in one task.

Apply scope filters *before* ``distinct_postings``: Catalyst cannot push a
filter on a non-key column below a de-duplication, and since copies are
identical, filtering first gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BALANCE_KEY


def distinct_postings(movements: DataFrame) -> DataFrame:
    """One row per ``posting_id``.

    Re-delivered copies are identical, so a ``distinct`` over the columns a
    plan needs (``posting_id`` among them) keeps one row per posting.  Unlike
    ``dropDuplicates(["posting_id"])``, whose ``first()`` buffers force a
    sort-based aggregate for text columns, this is a hash aggregate on keys
    only, and filters on any column still reach the scan.
    """
    return movements.distinct()


def current_balances(balances: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Balances as they stand: per key, the row with the latest ``extracted_at``.

    Rows equal in key and ``extracted_at`` are copies, so any of them serves.
    Filters on key columns placed after this still reach the scan.
    """
    key = key or BALANCE_KEY
    values = [c for c in balances.columns if c not in key and c != "extracted_at"]
    # One max_by per column keeps every buffer fixed-width, so Spark plans a
    # hash aggregate with map-side combining; a NULL value of the latest row wins.
    latest = [F.max_by(c, "extracted_at").alias(c) for c in values]
    return balances.groupBy(*key).agg(*latest, F.max("extracted_at").alias("extracted_at"))


def postings_by_balance_key(postings: DataFrame) -> DataFrame:
    """Postings summed per balance key: ``movement`` (NULL when all amounts are NULL) and ``postings``.

    Joining this instead of single postings shrinks every later join and
    removes skew from it: each side then has one row per key.
    """
    return postings.groupBy(*BALANCE_KEY).agg(
        F.sum("amount").alias("movement"), F.count(F.lit(1)).alias("postings")
    )
