"""Top-k per group without funnelling a large group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_name: str = "rank",
    salt_column: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered from 1.

    Two phases: rows are first ranked inside (group, salt) sub-groups and
    only their top ``k`` survive, so the final ranking sees at most
    ``k * salt_buckets`` rows per group however large the group is.  The
    salt is a hash of ``salt_column`` (or of the whole row).
    """
    salt_src = F.col(salt_column) if salt_column else F.struct(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn(rank_name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col(rank_name) <= k)
