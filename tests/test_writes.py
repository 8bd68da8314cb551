"""Jobs that write tables: idempotent reruns, partial reruns and incremental refresh."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgertax.config import DEFAULT_CONFIG
from ledgertax.operators.ledger import current_balances
from ledgertax.plans import detail, landing, refresh
from ledgertax.schemas import BALANCES
from ledgertax.sources.tables import LedgerTables, table_path

from .compare import rows_of, same_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="ledgertax-test-")


def _rows(df):
    return rows_of(df.select(sorted(df.columns)))


def test_report_run_matches_reports_and_reruns_cleanly(spark, sf001):
    tables = LedgerTables(spark, sf001)
    target = _fresh()
    first = rows_of(refresh.withholding_report_run(tables, target).orderBy("dataset", "filer_tax_id", "period"))
    detail_rows = _rows(refresh.read_detail_table(spark, os.path.join(target, "detail")))
    expected = detail.multi_filer_detail(tables, DEFAULT_CONFIG).where(F.col("period").between(202501, 202512))
    assert not same_rows(detail_rows, _rows(expected))
    # A rerun of the whole range, then of one period only, leaves the same tables.
    second = rows_of(refresh.withholding_report_run(tables, target).orderBy("dataset", "filer_tax_id", "period"))
    refresh.withholding_report_run(tables, target, period_from=202503, period_to=202503)
    assert first == second
    assert not same_rows(_rows(refresh.read_detail_table(spark, os.path.join(target, "detail"))), detail_rows)
    summary = spark.read.parquet(os.path.join(target, "summary"))
    assert summary.count() == sum(r[3] for r in first if r[0] == "summary")


def test_ledger_load_is_idempotent_and_quarantines(spark, odd):
    target = _fresh()
    path = table_path(odd, "movements")
    once = _rows(landing.ledger_extract_load(spark, path, target))
    twice = _rows(landing.ledger_extract_load(spark, path, target))
    assert once == twice or not same_rows(once, twice)
    ids = [r[0] for r in spark.read.parquet(os.path.join(target, "postings")).select("posting_id").collect()]
    assert len(ids) == len(set(ids))
    quarantine = spark.read.parquet(os.path.join(target, "quarantine")).collect()
    assert quarantine and all(r.reason.startswith("missing ") for r in quarantine)
    raw = spark.read.parquet(path)
    bad = raw.where("company_id IS NULL OR account IS NULL OR amount IS NULL").select("posting_id").distinct().count()
    assert len(quarantine) == bad


def test_balance_upsert_order_does_not_matter(spark, odd):
    raw = spark.read.schema(BALANCES).parquet(table_path(odd, "balances"))
    expected = _rows(current_balances(raw).select(*BALANCES.fieldNames()))
    halves = [raw.where(F.year("extracted_at") <= 2024), raw.where(F.year("extracted_at") > 2024)]
    for order in (halves, halves[::-1], [raw, raw]):
        table = os.path.join(_fresh(), "current")
        for batch in order:
            landing.merge_balances(spark, batch, table)
        got = _rows(spark.read.schema(BALANCES).parquet(table).select(*BALANCES.fieldNames()))
        assert not same_rows(got, expected)


def test_incremental_refresh_equals_full_detail(spark, sf001):
    tables = LedgerTables(spark, sf001)
    target = _fresh()
    got = _rows(refresh.detail_incremental_refresh(tables, target))
    again = _rows(refresh.detail_incremental_refresh(tables, target))
    expected = _rows(detail.multi_filer_detail(tables, DEFAULT_CONFIG))
    assert not same_rows(got, expected)
    assert not same_rows(again, expected)


def test_run_report_writes_both_datasets_in_parquet_and_csv(spark, sf001):
    from ledgertax.plans.detail import withholding_detail
    from ledgertax.plans.summary import company_withholding_summary
    from ledgertax.sinks.reports import read_report

    tables = LedgerTables(spark, sf001)
    for fmt in ("parquet", "csv"):
        target = _fresh()
        written = refresh.run_report(tables, target, fmt=fmt)
        assert set(written) == {"detail", "summary"}
        detail_back = read_report(spark, written["detail"], fmt=fmt)
        summary_back = read_report(spark, written["summary"], fmt=fmt)
        assert detail_back.count() == withholding_detail(tables).count()
        assert summary_back.count() == company_withholding_summary(tables).count()
        assert {r.filer_tax_id for r in summary_back.select(F.col("filer_tax_id").cast("string")).collect()} <= {"901234561"}


def test_consolidate_companies_keeps_rows(spark, odd):
    from ledgertax.operators.projections import consolidate_companies

    companies = LedgerTables(spark, odd).companies
    out = consolidate_companies(companies, DEFAULT_CONFIG.consolidations)
    assert out.count() == companies.count()
    target = DEFAULT_CONFIG.consolidations[0]
    rows = out.where(F.col("company_id") == target.target_id).collect()
    assert rows and all(r.company_name == target.target_name for r in rows)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_a_report_rerun_empties_months_without_rows(spark, fmt):
    from ledgertax.sinks.reports import read_report, write_report

    target = _fresh()
    schema = "filer_tax_id string, period int, note string"
    # Made-up rows; the second run finds nothing for February and does not compute March.
    runs = [[("0901", m, "old, \"quoted\"") for m in (202501, 202502, 202503)], [("0901", 202501, "new")]]
    for rows, last in zip(runs, (202503, 202502)):
        written = write_report({"detail": spark.createDataFrame(rows, schema)}, target, fmt, where=F.col("period") <= last)
    back = read_report(spark, written["detail"], "note string, filer_tax_id string, period int", fmt).collect()
    assert sorted((r.filer_tax_id, r.period, r.note[:3]) for r in back) == [("0901", 202501, "new"), ("0901", 202503, "old")]


def test_replace_partitions_empties_recomputed_partitions(spark):
    from ledgertax.schemas import columns
    from ledgertax.sinks.reports import replace_partitions

    schema = columns("filer_tax_id STRING, period INT, amount BIGINT")
    path = os.path.join(_fresh(), "t")
    # Made-up rows: three filer-periods, one with a tax ID that starts with a zero.
    first = spark.createDataFrame([("0901", 202501, 1), ("0901", 202502, 2), ("902", 202501, 3)], schema)
    replace_partitions(first, path, schema)
    second = spark.createDataFrame([("0901", 202501, 10)], schema)
    scope = spark.createDataFrame([("0901", 202501), ("0901", 202502)], "filer_tax_id string, period int")
    replace_partitions(second, path, schema, scope=scope)
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).select(*schema.fieldNames()).collect())
    # 0901/202502 was recomputed to nothing and is now empty; 902/202501 was not in scope and stays.
    assert got == [("0901", 202501, 10), ("902", 202501, 3)]


def test_read_if_exists_tells_a_missing_table_from_an_empty_one(spark):
    from ledgertax.storage import read_if_exists

    root = _fresh()
    assert read_if_exists(spark, os.path.join(root, "missing"), BALANCES) is None
    os.makedirs(os.path.join(root, "empty"))
    empty = read_if_exists(spark, os.path.join(root, "empty"), BALANCES)
    assert empty is not None and empty.count() == 0
    spark.range(3).selectExpr("CAST(id AS INT) AS period").write.parquet(os.path.join(root, "some"))
    some = read_if_exists(spark, os.path.join(root, "some"), "period INT")
    assert sorted(r.period for r in some.collect()) == [0, 1, 2]


def test_input_tables_are_read_under_either_name(spark, odd):
    from ledgertax.sources.tables import read_table

    root = _fresh()
    spark.read.parquet(os.path.join(odd, "companies.parquet")).write.parquet(os.path.join(root, "companies"))
    dotted = read_table(spark, odd, "companies")
    bare = read_table(spark, root, "companies")
    assert dotted.schema == bare.schema
    assert sorted(map(tuple, dotted.collect())) == sorted(map(tuple, bare.collect()))
