"""Row filters.

Two NULL regimes meet in these reports and are kept apart on purpose:
SQL-style filters drop NULL (``having_nonzero``), while the post-processing
filters keep it (``drop_settled``, ``drop_listed``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import digits_value


def filter_scope(df: DataFrame, **equals) -> DataFrame:
    """Equality on the given columns (period, filer, chart...), combined with AND; NULL never matches."""
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def filter_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Inclusive range; NULL never qualifies."""
    return df.where(F.col(column).between(lo, hi))


def filter_account_prefix(df: DataFrame, prefix: str, column: str = "account") -> DataFrame:
    """One subtree of the chart of accounts (text prefix, pushed to the scan)."""
    return df.where(F.col(column).startswith(prefix))


def filter_leaf_accounts(df: DataFrame, length: int, column: str = "account") -> DataFrame:
    """Account codes of exactly ``length`` characters (spaces count)."""
    return df.where(F.length(column) == length)


def filter_account_range(df: DataFrame, lo: int, hi: int, column: str = "account") -> DataFrame:
    """Inclusive numeric range on an account code read as a number.

    Outer spaces are ignored and codes that are not digits drop out, so
    ``'251910'`` lies inside 2519..251905059999 while ``'2519050500051'`` does not.
    """
    return df.where(digits_value(column, trim=True).between(lo, hi))


def keep_listed(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Allow-list with exact match; NULL is dropped."""
    return df.where(F.col(column).isin(list(values)))


def drop_listed(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Deny-list; NULL is kept."""
    values = list(values)
    if not values:
        return df
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(values))


def having_nonzero(df: DataFrame, column: str) -> DataFrame:
    """Keeps non-zero aggregates; zero and NULL drop (SQL semantics)."""
    return df.where(F.col(column) != 0)


def drop_settled(df: DataFrame, column: str) -> DataFrame:
    """Drops zero balances but keeps NULL ones."""
    return df.where(~F.col(column).eqNullSafe(0))
