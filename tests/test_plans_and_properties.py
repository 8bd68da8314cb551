"""Plan shape of the reports and properties that hold for any ledger."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from ledgertax.config import DEFAULT_CONFIG
from ledgertax.operators.joins import enrich_last_wins
from ledgertax.plans.detail import multi_filer_detail, withholding_detail
from ledgertax.plans.summary import company_withholding_summary, multi_filer_summary
from ledgertax.sources.tables import LedgerTables


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_plans_stay_on_the_jvm_and_push_filters(spark, sf001):
    tables = LedgerTables(spark, sf001)
    for df in (withholding_detail(tables), company_withholding_summary(tables)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SortAggregate" not in plan
    detail_plan = _plan(withholding_detail(tables))
    scans = [block for block in detail_plan.split("Scan parquet") if "movements.parquet" in block or "balances.parquet" in block]
    assert len(scans) >= 2
    for block in scans:
        pushed = block.split("PushedFilters:")[1].split("\n")[0]
        assert "GreaterThanOrEqual(period,202506)" in pushed and "StringStartsWith(account,2519)" in pushed


def test_detail_properties(spark, sf001):
    tables = LedgerTables(spark, sf001)
    detail = multi_filer_detail(tables, DEFAULT_CONFIG).join(
        tables.rules.select("description", "rate"), "description"
    )
    assert detail.where("amount < 0").count() == 0
    off = detail.where("rate > 0 AND amount IS NOT NULL AND abs(base * rate - CAST(amount AS DOUBLE)) > 1e-6 * greatest(1, abs(CAST(amount AS DOUBLE)))")
    assert off.count() == 0
    assert detail.where("closing = 0").count() == 0


def test_summary_balances_are_thousands(spark, sf001):
    summary = multi_filer_summary(LedgerTables(spark, sf001), DEFAULT_CONFIG)
    assert summary.count() > 0
    assert summary.where("balance % 1000 <> 0").count() == 0


def test_enrichment_keeps_row_count(spark, odd):
    tables = LedgerTables(spark, odd)
    base = tables.movements.select("posting_id", "party_id").distinct()
    lookup = tables.parties.select("party_id", "party_type", F.col("party_id").alias("rank"))
    doubled = lookup.unionByName(lookup.withColumn("party_type", F.lit("X")).withColumn("rank", F.col("rank") + 0.5))
    out = enrich_last_wins(base, doubled, "party_id", "party_type", "rank")
    assert out.count() == base.count()
    assert out.where("party_type = 'X'").count() == base.join(tables.parties, "party_id").count()


def test_repartitioning_changes_nothing(spark, odd):
    tables = LedgerTables(spark, odd)
    spread = LedgerTables.from_frames(
        spark,
        movements=tables.movements.repartition(13, "posting_id"),
        balances=tables.balances.repartition(5),
        companies=tables.companies.repartition(3),
        parties=tables.parties.repartition(7),
        accounts=tables.accounts,
        rules=tables.rules,
        payables=tables.payables,
    )
    cols = ["filer_tax_id", "company_id", "account", "tax_id", "party_name", "period", "amount", "withheld"]
    a = sorted(map(tuple, multi_filer_detail(tables, DEFAULT_CONFIG).select(cols).collect()), key=str)
    b = sorted(map(tuple, multi_filer_detail(spread, DEFAULT_CONFIG).select(cols).collect()), key=str)
    assert a == b
