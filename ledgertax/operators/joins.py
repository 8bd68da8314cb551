"""Equi-joins of the ledger with its master data and the rule table.

Dimension sides (companies, accounts, rules, parties) are broadcast only
behind a bounded row count (``sizing.bounded_broadcast``); beyond it the
planner shuffles them and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import digits_value, normalize_party_type
from ..schemas import BALANCE_KEY
from ..sizing import bounded_broadcast


def join_companies(fact: DataFrame, companies: DataFrame, filer_tax_id: str | None = None, small: bool | None = None) -> DataFrame:
    """Adds company name and filer; with ``filer_tax_id`` keeps only that filer's companies.

    A filter on the filer turns the left join into an inner one, so it is
    written as inner: facts of unknown companies or NULL filers drop out.
    """
    comp = companies.select("company_id", "company_name", "filer_tax_id")
    if filer_tax_id is not None:
        comp = comp.where(F.col("filer_tax_id") == F.lit(filer_tax_id))
    return fact.join(bounded_broadcast(comp, small=small), "company_id", "inner")


def join_parties(movements: DataFrame, parties: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds tax ID, name and type; unknown or NULL parties stay, with NULLs."""
    p = parties.select("party_id", "tax_id", "party_name", "party_type")
    return movements.join(bounded_broadcast(p, small=small), "party_id", "left")


def join_accounts(movements: DataFrame, accounts: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds the description on (account, chart_id); a code listed twice repeats the row."""
    a = accounts.select("account", "chart_id", "description")
    return movements.join(bounded_broadcast(a, small=small), ["account", "chart_id"], "left")


def join_balances(movements: DataFrame, balances: DataFrame) -> DataFrame:
    """Fact-to-fact join on the five balance key columns; adds opening and stored closing.

    NULL key columns never match.  Pass balances already reduced to one row
    per key (``current_balances``) so the join never multiplies postings.
    """
    b = balances.select(*BALANCE_KEY, "opening", F.col("closing").alias("stored_closing"))
    return movements.join(b, BALANCE_KEY, "left")


def lookup_party_types(parties: DataFrame, keys: DataFrame, key: str = "tax_id", small: bool | None = None) -> DataFrame:
    """For tax IDs given as text, every party with that tax ID as an integer and its normalised type.

    Leading zeros are ignored on both sides; text other than digits never
    matches.  No keys give no rows.  The distinct keys stream through; the
    parties are the broadcast side when proven small.
    """
    k = keys.select(F.col(key).alias("tax_id")).distinct().withColumn("_v", digits_value("tax_id"))
    p = parties.select("party_id", "party_type", digits_value("tax_id").alias("_v")).where(F.col("_v").isNotNull())
    return k.join(bounded_broadcast(p, small=small), "_v", "inner").select(
        "tax_id", "party_id", normalize_party_type("party_type").alias("party_type")
    )


def lookup_account_descriptions(
    accounts: DataFrame, keys: DataFrame, chart_id: int, key: str = "account", small: bool | None = None
) -> DataFrame:
    """Account and description of the given codes in one chart (exact text match); a code listed twice gives two rows."""
    a = accounts.where(F.col("chart_id") == chart_id).select("account", "description")
    k = keys.select(F.col(key).alias("account")).distinct()
    return k.join(bounded_broadcast(a, small=small), "account", "inner").select("account", "description")


def enrich_last_wins(df: DataFrame, lookup: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """Copies one attribute from a lookup without multiplying rows.

    Among duplicate lookup keys the row with the greatest ``order_by`` wins,
    even when its value is NULL.
    """
    best = lookup.groupBy(key).agg(F.max_by(value, order_by).alias(value))
    return df.join(best, key, "left")


def join_rules(df: DataFrame, rules: DataFrame, small: bool | None = None) -> DataFrame:
    """Attaches rate, sign and concept by exact description; rows without a rule drop."""
    r = rules.select("description", "rate", "sign", "concept")
    return df.join(bounded_broadcast(r, small=small), "description", "inner")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL keys form groups of their own)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
