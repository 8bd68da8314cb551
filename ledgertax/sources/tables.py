"""Parquet tables of the ledger, read with declared schemas.

``LedgerTables`` is a thin, lazy accessor: each property is a ``DataFrame``
over one Parquet table of a folder, so Catalyst prunes columns and pushes
filters into every scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..sizing import DEFAULT_MAX_BROADCAST_ROWS, fits, source_fits
from ..storage import read_if_exists


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` (a file or a folder of parts), or ``<folder>/<name>``.

    The bare-name form is recognised here on local and mounted folders only;
    ``read_table`` recognises it on any file system.
    """
    path = os.path.join(folder, f"{name}.parquet")
    if not os.path.exists(path) and os.path.exists(os.path.join(folder, name)):
        path = os.path.join(folder, name)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of ``folder`` with its declared schema: ``<name>.parquet``, else ``<name>``.

    Spark's file listing decides which one is there, on any file system.
    """
    schema = schemas.INPUTS[name]
    df = read_if_exists(spark, os.path.join(folder, f"{name}.parquet"), schema)
    return df if df is not None else spark.read.schema(schema).parquet(os.path.join(folder, name))


def _version(path: str) -> tuple | None:
    """Size and modification time of a local file or folder, None when not a local path."""
    try:
        st = os.stat(path)
    except OSError:
        return None
    return (os.path.abspath(path), st.st_size, st.st_mtime_ns)


class LedgerTables:
    """The input tables of one ledger extract; those a job doesn't use may be absent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "LedgerTables":
        """Tables given as DataFrames (any source: JDBC, files, in-memory)."""
        tables = cls(spark, "")
        for name, df in frames.items():
            tables.__dict__["rules" if name == "withholding_rules" else name] = df
        return tables

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def small(self, name: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
        """Whether table ``name`` has at most ``max_rows`` rows (proven once per table version)."""
        attr = {"withholding_rules": "rules"}.get(name, name)
        df = getattr(self, attr)
        version = _version(table_path(self.folder, name)) if self.folder else None
        if version is None:
            return fits(df, max_rows)
        return source_fits(version, df, max_rows)

    @cached_property
    def movements(self) -> DataFrame:
        return self._read("movements")

    @cached_property
    def balances(self) -> DataFrame:
        return self._read("balances")

    @cached_property
    def companies(self) -> DataFrame:
        return self._read("companies")

    @cached_property
    def parties(self) -> DataFrame:
        return self._read("parties")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def rules(self) -> DataFrame:
        return self._read("withholding_rules")

    @cached_property
    def payables(self) -> DataFrame:
        return self._read("payables")

    @cached_property
    def year_openings(self) -> DataFrame:
        return self._read("year_openings")

    @cached_property
    def payee_register(self) -> DataFrame:
        return self._read("payee_register")

    @cached_property
    def journal_lines(self) -> DataFrame:
        return self._read("journal_lines")

    @cached_property
    def workbook_files(self) -> DataFrame:
        return self._read("workbook_files")
