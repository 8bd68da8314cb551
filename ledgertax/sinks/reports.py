"""Report output as tables.

Datasets are written partitioned by filer and period with dynamic partition
overwrite: a run replaces exactly the partitions it computed and leaves the
others untouched.  Spark stages a dynamic overwrite and moves partitions into
place at job commit, so a run stopped mid-write leaves the previous
partitions as they were and a rerun produces the same table as one clean run.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ..config import DETAIL_HEADERS, SUMMARY_HEADERS
from ..storage import read_if_exists

REPORT_PARTITIONING = ("filer_tax_id", "period")


def write_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...] = REPORT_PARTITIONING, fmt: str = "parquet", **options) -> None:
    """Overwrites only the partitions present in ``df``.

    Rows are first rebalanced on the partition columns: each output
    partition then gets few files, while adaptive execution still splits a
    partition that holds a large share of the rows across several tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.partitionBy(*partition_by).save(path)


# Characters Spark escapes in partition directory names (as %XX).
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(c) for c in range(0x20)}


def partition_dir(column: str, value) -> str:
    """The directory name Spark gives a partition value."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
    return f"{column}={text}"


def _partition_keys(df: DataFrame, partition_by: tuple[str, ...]) -> set[tuple]:
    """Distinct partition values of ``df`` (bounded by the number of partitions, not rows)."""
    return {tuple(r) for r in df.select(*partition_by).distinct().collect()}


def replace_partitions(
    df: DataFrame,
    path: str,
    table_schema: StructType,
    partition_by: tuple[str, ...] = REPORT_PARTITIONING,
    scope: DataFrame | None = None,
    where: Column | None = None,
    fmt: str = "parquet",
    **options,
) -> None:
    """Replaces the partitions a run computed, including those that now have no rows.

    ``scope`` holds the partition values the run recomputed and ``where``
    restricts them by a condition on the partition columns (all existing
    partitions when neither is given).  Partitions in scope that get rows are replaced by
    a dynamic overwrite; those that existed but get none are overwritten with
    an empty dataset, so they no longer hold stale rows.  ``df`` is
    checkpointed first so it is computed once for the write and its keys.
    """
    spark = df.sparkSession
    df = df.checkpoint(eager=True)
    existing_df = read_if_exists(spark, path, table_schema, fmt, **options)
    if existing_df is not None:
        existing_df = existing_df.select(*partition_by)
    before = set()
    if existing_df is not None:
        if where is not None:
            existing_df = existing_df.where(where)
        if scope is not None:
            existing_df = existing_df.join(scope.select(*partition_by).distinct(), list(partition_by), "left_semi")
        before = _partition_keys(existing_df, partition_by)
    write_partitions(df, path, partition_by, fmt, **options)
    emptied = before - _partition_keys(df, partition_by)
    data_schema = StructType([f for f in table_schema.fields if f.name not in partition_by])
    for key in sorted(emptied, key=str):
        target = os.path.join(path, *[partition_dir(c, v) for c, v in zip(partition_by, key)])
        spark.createDataFrame([], data_schema).write.mode("overwrite").format(fmt).options(**options).save(target)


def write_report(
    datasets: Mapping[str, DataFrame],
    path: str,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = REPORT_PARTITIONING,
    filed_headers: bool = False,
    where: Column | None = None,
) -> dict[str, str]:
    """Writes each named dataset under ``path/<name>``; returns the folders written.

    ``where`` is a condition on the partition columns that tells which partitions the
    run computed: partitions among them that get no rows are emptied.

    With ``filed_headers`` the columns take the filed workbook headers (the
    partition columns keep their names).  CSV output carries a header line.
    """
    written = {}
    for name, df in datasets.items():
        if filed_headers:
            headers = {**DETAIL_HEADERS, **SUMMARY_HEADERS}
            df = df.select(*[df[c].alias(headers.get(c, c)) if c not in partition_by else df[c] for c in df.columns])
        target = os.path.join(path, name)
        extra = {"header": "true"} if fmt == "csv" else {}
        if where is not None:
            replace_partitions(df, target, df.schema, partition_by, where=where, fmt=fmt, **extra)
        else:
            write_partitions(df, target, partition_by, fmt, **extra)
        written[name] = target
    return written


def read_report(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Reads a written dataset back; pass ``schema`` so partition columns keep their types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(path)
