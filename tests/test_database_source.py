"""Ledger tables from a database: the relations asked for, and reports over tables under the database's names."""

import pytest
from pyspark.sql import functions as F

from ledgertax import jobs
from ledgertax.operators.filters import keep_listed
from ledgertax.plans.detail import withholding_detail
from ledgertax.schemas import INPUTS
from ledgertax.sources import jdbc
from ledgertax.sources.tables import LedgerTables

from .compare import rows_of, same_rows


@pytest.mark.parametrize("text", ["SELECT 1", " select\n*from t ;", "WITH a AS (SELECT 1) SELECT * FROM a", "-- why\n/* and\nhow */ With a as (select 1) select 2", "(SELECT 1) UNION (SELECT 2)"])
def test_queries_become_derived_tables(text):
    assert jdbc.as_relation(text) == f"({text.strip().rstrip(';').strip()}\n) ledger_source"


@pytest.mark.parametrize("text", ["movements", "LEDGER.SELECTED_ROWS", "with_holding"])
def test_table_names_stay(text):
    assert jdbc.as_relation(text) == text


def test_reports_run_over_tables_as_a_database_names_and_types_them(spark, sf001, monkeypatch):
    asked = []

    def read(session, url, source, partitioning=None, properties=None):
        asked.append((source, partitioning))
        df = LedgerTables(spark, sf001)._read(source.lower())
        # Databases hand over upper-case names, another column order and wide numbers.
        wide = {"int": "decimal(10,0)", "bigint": "decimal(38,0)"}
        return df.select(*[F.col(f.name).cast(wide.get(f.dataType.simpleString(), f.dataType)).alias(f.name.upper()) for f in reversed(df.schema.fields)])

    monkeypatch.setattr(jdbc, "read_jdbc", read)
    names = ["movements", "balances", "companies", "parties", "accounts", "withholding_rules"]
    slices = {"movements": ("POSTING_ID", 0, 1_000_000, 8)}
    tables = jdbc.ledger_from_jdbc(spark, "jdbc:any", {name: name.upper() for name in names}, slices)
    assert asked == [(name.upper(), slices.get(name)) for name in names]
    assert tables.movements.schema == INPUTS["movements"]
    want = rows_of(jobs.withholding_detail(spark, sf001))
    assert want and not same_rows(rows_of(withholding_detail(tables)), want)


def test_keep_listed_matches_exactly_and_drops_null(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,), ("b",)], "code string")
    assert rows_of(keep_listed(df, "code", ["a", "b", "c"])) == [("a",), ("b",)]
    assert rows_of(keep_listed(df, "code", [])) == []
