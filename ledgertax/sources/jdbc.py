"""Ledger tables read from a relational database over JDBC.

A table or a sub-query is read in parallel slices of a numeric column, so
no single connection carries the whole table.  Parallel slices do not share
a snapshot; land the result (``sinks.reports.write_partitions``) before
reporting from it so a report is repeatable.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import INPUTS
from .tables import LedgerTables


def as_relation(table_or_query: str) -> str:
    """A table name as it is; a query, also one with ``WITH`` or in brackets, as a derived table."""
    source = re.sub(r"\s*;\s*$", "", table_or_query.strip())
    is_query = re.match(r"(?:--[^\n]*\n|/\*.*?\*/|[\s(])*(?:select|with)\b", source, re.IGNORECASE | re.DOTALL)
    return f"({source}\n) ledger_source" if is_query else source


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partitioning: tuple[str, int, int, int] | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Loads a table, or a query given as text, optionally sliced by ``(column, lower, upper, slices)``.

    A query is wrapped as a derived table, since Spark does not combine its
    ``query`` option with partitioned reads.  Filters and projections placed
    on the result are pushed to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", as_relation(table_or_query)).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partitioning is not None:
        column, lower, upper, slices = partitioning
        reader = (
            reader.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", slices)
        )
    return reader.load()


def conform_input(df: DataFrame, name: str) -> DataFrame:
    """Casts a table read from any source to the declared schema of input table ``name``."""
    schema = INPUTS[name]
    lowered = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def ledger_from_jdbc(
    spark: SparkSession,
    url: str,
    relations: Mapping[str, str],
    partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
    properties: dict[str, str] | None = None,
) -> LedgerTables:
    """Input tables for every report, read from a database.

    ``relations`` gives the table or query that stands for each input table
    (``{"movements": "SELECT ... FROM ...", ...}``), under the declared column names in
    any case; ``partitioning`` slices the large ones.
    """
    frames = {name: conform_input(read_jdbc(spark, url, source, (partitioning or {}).get(name), properties), name) for name, source in relations.items()}
    return LedgerTables.from_frames(spark, **frames)
