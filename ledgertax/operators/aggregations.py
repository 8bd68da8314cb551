"""Grouped sums of the reports.

Every aggregate here is a plain hash aggregation, so Spark combines rows
map-side before the shuffle and a hot key costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import MONEY_SUM, account_group
from ..schemas import DETAIL_GROUP_KEY


def sum_balances(df: DataFrame, group_length: int = 4, keys: tuple[str, ...] = ()) -> DataFrame:
    """Closing balances summed per company, name, filer and account group (plus ``keys``)."""
    return df.groupBy(
        *keys, "company_id", "company_name", "filer_tax_id", account_group("account", group_length).alias("account_group")
    ).agg(F.sum("closing").cast(MONEY_SUM).alias("balance"))


def sum_movements(df: DataFrame, amount: str = "movement", count: str | None = "postings", keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums by the detail's eleven key columns (plus ``keys``); NULL keys form groups.

    Input rows may already be partial sums per balance key: a sum of sums is
    the same sum, and ``count`` adds up partial counts.
    """
    aggs = [F.sum(amount).cast(MONEY_SUM).alias("movement")]
    if count is not None:
        aggs.append(F.sum(count).cast("long").alias("postings"))
    return df.groupBy(*keys, *DETAIL_GROUP_KEY).agg(*aggs)


def sum_payables(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums per tax ID, vendor name and account (and ``keys``); rows without a vendor name drop; an all-NULL group sums to 0."""
    return (
        df.where(F.col("vendor_name").isNotNull())
        .groupBy(*keys, "tax_id", "vendor_name", "account")
        .agg(
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
            F.count(F.lit(1)).alias("sheet_rows"),
        )
    )


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, kept distributed (never collected)."""
    return df.select(column).distinct()
