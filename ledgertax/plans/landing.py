"""Landing the raw ledger extract as clean tables.

Both jobs are idempotent: they overwrite exactly the period partitions they
compute (dynamic partition overwrite, which Spark stages and moves into
place at job commit), so a rerun, or a restart after a stop mid-write,
leaves the same tables as one clean run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ledger import current_balances, distinct_postings
from ..schemas import BALANCE_KEY, BALANCES, MOVEMENTS
from ..sinks.reports import replace_partitions, write_partitions
from ..sizing import bounded_broadcast
from ..storage import read_if_exists

REQUIRED_POSTING_COLUMNS = ("company_id", "account", "amount")


def _missing_reason(columns: tuple[str, ...]):
    return F.concat(F.lit("missing "), F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def ledger_extract_load(spark: SparkSession, movements_path: str, target: str) -> DataFrame:
    """Lands postings partitioned by period; unusable rows go to a quarantine table with the reason.

    A row is unusable when company_id, account or amount is NULL.  Usable
    rows are written once per posting_id, values unchanged.  Writes
    ``<target>/postings`` and ``<target>/quarantine``; returns the postings
    as written.
    """
    raw = spark.read.schema(MOVEMENTS).parquet(movements_path)
    unusable = F.lit(False)
    for c in REQUIRED_POSTING_COLUMNS:
        unusable = unusable | F.col(c).isNull()
    usable = distinct_postings(raw.where(~unusable))
    quarantine = (
        raw.where(unusable)
        .select("posting_id", "period", _missing_reason(REQUIRED_POSTING_COLUMNS).alias("reason"))
        .distinct()
    )
    postings_path = os.path.join(target, "postings")
    replace_partitions(usable, postings_path, MOVEMENTS, ("period",))
    replace_partitions(quarantine, os.path.join(target, "quarantine"), quarantine.schema, ("period",))
    return spark.read.schema(MOVEMENTS).parquet(postings_path).select(*MOVEMENTS.fieldNames())


def merge_balances(spark: SparkSession, extraction: DataFrame, table: str) -> None:
    """Merges one batch of balance extractions into the current balance table at ``table``.

    Per key the row with the greatest ``extracted_at`` wins, whichever
    arrives first, so batches may come in any order and be applied again.
    Only the periods present in the batch are rewritten; the merged rows are
    checkpointed first so the write never reads the partitions it replaces.
    """
    batch = extraction.select(*BALANCES.fieldNames())
    current = read_if_exists(spark, table, BALANCES)
    if current is not None:
        current = current.select(*BALANCES.fieldNames())
        touched = batch.select("period").distinct()
        current = current.join(bounded_broadcast(touched), "period", "left_semi")
        merged = current.unionByName(batch)
    else:
        merged = batch
    merged = current_balances(merged).select(*BALANCES.fieldNames()).checkpoint(eager=True)
    write_partitions(merged, table, ("period",))


def balances_current_upsert(spark: SparkSession, balances_path: str, table: str) -> DataFrame:
    """Applies all balance extractions to the current balance table in one merge.

    Returns the current table: one row per balance key with the opening,
    closing and extraction time of its latest extraction.
    """
    merge_balances(spark, spark.read.schema(BALANCES).parquet(balances_path), table)
    return spark.read.schema(BALANCES).parquet(table).select(*BALANCE_KEY, "opening", "closing", "extracted_at")
