"""Report runs that write the filed datasets, and their incremental refresh.

Detail and summary tables are partitioned by ``filer_tax_id`` and
``period``.  Every write is a dynamic partition overwrite: a run replaces
exactly the filer-periods it computed and leaves the others untouched, and a
rerun after a stop mid-write yields the tables of one clean run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators.filters import keep_listed
from ..plans.detail import detail_group_sums, filer_companies, withholding_from_groups
from ..plans.summary import multi_filer_summary
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import DETAIL, columns
from ..sinks.reports import replace_partitions, write_report
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables

DETAIL_TABLE = StructType([StructField("filer_tax_id", StringType(), True), *DETAIL.fields])
SUMMARY_TABLE = columns(
    "filer_tax_id STRING, period INT, company_id BIGINT, company_name STRING, account_group STRING, balance BIGINT"
)
DETAIL_TABLE_COLUMNS = DETAIL_TABLE.fieldNames()
SUMMARY_TABLE_COLUMNS = SUMMARY_TABLE.fieldNames()


def detail_for(tables: LedgerTables, cfg: ReportConfig, movements: DataFrame | None = None) -> DataFrame:
    """All-filer detail over the configured period range (optionally from other postings)."""
    groups = detail_group_sums(tables, cfg, with_filer=True, movements=movements)
    return withholding_from_groups(groups, tables.rules, cfg, tables.small("withholding_rules"), leading=("filer_tax_id",))


def summary_for(tables: LedgerTables, cfg: ReportConfig) -> DataFrame:
    """All-filer summary over the configured period range."""
    return multi_filer_summary(tables, cfg.with_(all_periods_from=cfg.period_from, all_periods_to=cfg.period_to))


def manifest(spark: SparkSession, detail_path: str, summary_path: str, period_from: int, period_to: int) -> DataFrame:
    """What a run wrote: one row per dataset, filer and period, with rows and total."""
    # Declared schemas keep partition values as written (a tax ID is text, leading zeros included).
    detail = spark.read.schema(DETAIL_TABLE).parquet(detail_path).where(F.col("period").between(period_from, period_to))
    summary = spark.read.schema(SUMMARY_TABLE).parquet(summary_path).where(F.col("period").between(period_from, period_to))
    d = detail.groupBy("filer_tax_id", "period").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("withheld").cast("decimal(38,2)").alias("total")
    )
    s = summary.groupBy("filer_tax_id", "period").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("balance").cast("decimal(38,2)").alias("total")
    )
    out = d.select(F.lit("detail").alias("dataset"), "*").unionByName(s.select(F.lit("summary").alias("dataset"), "*"))
    return out.select(
        "dataset", F.col("filer_tax_id").cast("string"), F.col("period").cast("int"), "row_count", "total"
    )


def withholding_report_run(
    tables: LedgerTables, target: str, cfg: ReportConfig = DEFAULT_CONFIG, period_from: int = 202501, period_to: int = 202512
) -> DataFrame:
    """Runs detail and summary for every filer and each period of the range, writes both, reports what it wrote.

    Every filer-period is computed in one distributed job rather than one
    job per filer and period; each slice equals the single-filer report.
    """
    spark = tables.spark
    run_cfg = cfg.for_all_filers(period_from, period_to)
    detail_path, summary_path = os.path.join(target, "detail"), os.path.join(target, "summary")
    in_run = F.col("period").between(period_from, period_to)
    replace_partitions(detail_for(tables, run_cfg).select(*DETAIL_TABLE_COLUMNS), detail_path, DETAIL_TABLE, where=in_run)
    replace_partitions(summary_for(tables, run_cfg).select(*SUMMARY_TABLE_COLUMNS), summary_path, SUMMARY_TABLE, where=in_run)
    return manifest(spark, detail_path, summary_path, period_from, period_to)


def read_detail_table(spark: SparkSession, path: str) -> DataFrame:
    """The written detail table with its declared column types."""
    return spark.read.schema(DETAIL_TABLE).parquet(path).select(*DETAIL_TABLE_COLUMNS)


def touched_filer_periods(tables: LedgerTables, new_postings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The (filer_tax_id, period) pairs of companies that new postings touch."""
    companies = bounded_broadcast(filer_companies(tables.companies, cfg).select("company_id", "filer_tax_id"), small=tables.small("companies"))
    return (
        new_postings.select("company_id", "period")
        .where(F.col("period").between(cfg.period_from, cfg.period_to))
        .distinct()
        .join(companies, "company_id", "inner")
        .select("filer_tax_id", "period")
        .distinct()
    )


def refresh_detail(tables: LedgerTables, new_postings: DataFrame, target: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recomputes, over all postings, only the filer-periods that ``new_postings`` touch, and overwrites them.

    ``tables.movements`` must already contain the new postings.  The
    touched pairs are few (bounded by filers times periods) and steer the
    recomputation through a semi-join; untouched partitions are not rewritten.
    Returns the touched pairs.
    """
    run_cfg = cfg.for_all_filers()
    touched = touched_filer_periods(tables, new_postings, run_cfg).checkpoint(eager=True)
    months = [r["period"] for r in touched.select("period").distinct().collect()]  # at most one per month of the ledger
    if not months:
        return touched
    companies = filer_companies(tables.companies, run_cfg).select("company_id", "filer_tax_id")
    scope = bounded_broadcast(touched.join(companies, "filer_tax_id").select("company_id", "period").distinct())
    movements = keep_listed(tables.movements, "period", months).join(scope, ["company_id", "period"], "left_semi")
    run_cfg = run_cfg.with_(period_from=min(months), period_to=max(months))
    detail = detail_for(tables, run_cfg, movements=movements).join(bounded_broadcast(touched), ["filer_tax_id", "period"], "left_semi")
    replace_partitions(detail.select(*DETAIL_TABLE_COLUMNS), target, DETAIL_TABLE, scope=touched)
    return touched


def detail_incremental_refresh(
    tables: LedgerTables, target: str, cutoff: str = "2025-10-01 00:00:00", cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """First run: the all-filer detail from postings loaded before ``cutoff`` (UTC).  Second run:
    the postings loaded at or after it refresh only the filer-periods they touch.  Returns the table.
    """
    spark = tables.spark
    run_cfg = cfg.for_all_filers()
    cut = F.make_timestamp(
        F.lit(int(cutoff[0:4])), F.lit(int(cutoff[5:7])), F.lit(int(cutoff[8:10])),
        F.lit(int(cutoff[11:13])), F.lit(int(cutoff[14:16])), F.lit(int(cutoff[17:19])), F.lit("UTC"),
    )
    early = tables.movements.where(F.col("loaded_at") < cut)
    replace_partitions(detail_for(tables, run_cfg, movements=early).select(*DETAIL_TABLE_COLUMNS), target, DETAIL_TABLE)
    late = tables.movements.where(F.col("loaded_at") >= cut)
    refresh_detail(tables, late, target, cfg)
    return read_detail_table(spark, target)


def run_report(tables: LedgerTables, target: str, cfg: ReportConfig = DEFAULT_CONFIG, fmt: str = "parquet") -> dict[str, str]:
    """The filed report of the configured filer and periods: detail and summary written as two datasets.

    Both carry ``filer_tax_id`` and ``period`` and are partitioned by them;
    ``fmt`` is ``parquet`` or ``csv`` (CSV with a header line).
    """
    from ..plans.detail import withholding_detail

    detail = withholding_detail(tables, cfg).withColumn("filer_tax_id", F.lit(cfg.filer_tax_id))
    summary_cfg = cfg.with_(all_periods_from=cfg.period_from, all_periods_to=cfg.period_to)
    summary = summary_for(tables, summary_cfg)
    if cfg.filer_tax_id is not None:
        summary = summary.where(F.col("filer_tax_id") == cfg.filer_tax_id)
    computed = F.col("period").between(cfg.period_from, cfg.period_to)
    if cfg.filer_tax_id is not None:
        computed = computed & (F.col("filer_tax_id") == cfg.filer_tax_id)
    return write_report({"detail": detail, "summary": summary.select(*SUMMARY_TABLE_COLUMNS)}, target, fmt=fmt, where=computed)
