"""Report ordering, applied only where rows are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame

PAYABLES_ORDER = ("tax_id", "party_name", "account")


def order_report(df: DataFrame, keys: tuple[str, ...] = PAYABLES_ORDER) -> DataFrame:
    """Rows in ascending order of ``keys`` (a global range-partitioned sort)."""
    return df.orderBy(*keys)
