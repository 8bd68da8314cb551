"""What is due when a month or a year is closed: the complete monthly return, certificates
that add up to the filed totals, and the check of the new year's openings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators.joins import join_null_safe
from ..operators.ledger import current_balances
from ..operators.running import with_running
from ..schemas import DETAIL
from ..sinks.reports import replace_partitions
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables
from .analytics import balance_rollforward, party_withholding_certificate
from .detail import multi_filer_detail
from .payables import payables_detail_by_month, select_sheet_rows, workbook_month

BALANCE_OWNER = ["company_id", "chart_id", "account", "party_id"]
STEP = 1000


def complete_monthly_return(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The lines of every filer's monthly return: the ledger detail, and the payables company's from each month's workbooks."""
    layout = ["source", "filer_tax_id", *DETAIL.fieldNames()]
    ledger = multi_filer_detail(tables, cfg).withColumn("source", F.lit("ledger"))
    filers = bounded_broadcast(tables.companies.select("company_id", "filer_tax_id"), small=tables.small("companies"))
    payables = payables_detail_by_month(tables, cfg).join(filers, "company_id", "left")
    payables = payables.withColumns({"source": F.lit("payables"), "concept_type": X.concept_type_label("concept", "party_type")})
    return ledger.select(*layout).unionByName(payables.select(*layout))


def workbooks_without_month(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Selected workbooks whose name gives no month, so that no return holds their lines."""
    files = select_sheet_rows(tables.payables, cfg).select("source_file").distinct()
    return files.where(workbook_month("source_file", cfg).isNull())


def write_monthly_return(tables: LedgerTables, target: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes the return's lines by filer and month, and the workbooks left out; returns the lines as written."""
    lines = complete_monthly_return(tables, cfg)
    replace_partitions(lines, f"{target}/lines", lines.schema)
    workbooks_without_month(tables, cfg).write.mode("overwrite").parquet(f"{target}/workbooks_without_month")
    return tables.spark.read.schema(lines.schema).parquet(f"{target}/lines").select(*lines.columns)


def year_opening_check(tables: LedgerTables, last_period: int = 202512, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored openings of the new year that differ from the old year's balances rolled forward."""
    expected = balance_rollforward(tables, last_period, cfg).where(F.col("period") == last_period)
    expected = expected.select(*BALANCE_OWNER, F.col("closing").alias("expected"), F.lit(True).alias("had"))
    first_period = X.period_of_month_index(X.month_index(F.lit(last_period)) + 1)
    stored = current_balances(tables.year_openings.where(F.col("period") == first_period).drop("period"), BALANCE_OWNER)
    stored = stored.select(*BALANCE_OWNER, F.col("opening").alias("stored"), F.lit(True).alias("has"))
    difference = (F.coalesce("stored", F.lit(0)) - F.coalesce("expected", F.lit(0))).cast(X.MONEY_SUM)
    state = F.when(F.col("has").isNull(), "lost").when(F.col("had").isNull(), "invented").otherwise("changed")
    both = expected.join(stored, BALANCE_OWNER, "full").withColumns({"difference": difference, "state": state})
    return both.where("difference != 0").select(*BALANCE_OWNER, "state", "expected", "stored", "difference")


def rounded_certificates(detail: DataFrame) -> DataFrame:
    """Yearly certificates in whole thousands that add up to the filed total, which is itself rounded.

    Every certificate is rounded down; the thousands then missing go to the largest
    remainders, one each.  Their places come from running counts, so a concept with any
    number of certificates is never gathered in one task.
    """
    total = ["filer_tax_id", "year", "concept"]
    certificates = party_withholding_certificate(detail).where("withheld IS NOT NULL").select(*total, "tax_id", "withheld")
    down = (F.floor(F.col("withheld") / STEP) * STEP).cast("long")
    certificates = certificates.withColumn("down", down)
    order = {"behind": F.col("down") - F.col("withheld"), "unnamed": F.col("tax_id").isNull(), "name": F.col("tax_id"), "one": F.lit(1)}
    placed = with_running(certificates.withColumns(order), total, ["behind", "unnamed", "name"], sums={"place": "one"})
    filed = certificates.groupBy(*total).agg(X.round_to_thousand(F.sum("withheld")).alias("filed_total"), F.sum("down").alias("all_down"))
    out = join_null_safe(placed, bounded_broadcast(filed), total)
    handed = F.when(F.col("place") < (F.col("filed_total") - F.col("all_down")) / STEP, STEP).otherwise(0)
    return out.select("filer_tax_id", "year", "concept", "tax_id", "withheld", (F.col("down") + handed).cast("long").alias("certified"), "filed_total")
