"""Company withholding summary: per company, the withholding-tax payable
balance of the account group, rounded to thousands.

Starts from balances as they stand (latest extraction per key), so balances
with no posting that month count.  The period, prefix and company filters sit
on key columns of the de-duplicating aggregate and reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, SUMMARY_HEADERS, ReportConfig
from ..functions import scalar as X
from ..operators import filters as flt
from ..operators.aggregations import sum_balances
from ..operators.joins import join_companies
from ..operators.ledger import current_balances
from ..operators.projections import project_as
from ..schemas import BALANCE_KEY
from ..sources.tables import LedgerTables


def _scoped_balances(tables: LedgerTables, cfg: ReportConfig, balances: DataFrame | None = None) -> DataFrame:
    bal = (tables.balances if balances is None else balances).select(*BALANCE_KEY, "closing", "extracted_at")
    bal = flt.filter_range(bal, "period", cfg.period_from, cfg.period_to)
    bal = flt.filter_account_prefix(bal, cfg.account_prefix)
    bal = current_balances(bal)
    bal = flt.filter_account_range(bal, cfg.account_low, cfg.account_high)
    comp = tables.companies.where(F.col("filer_tax_id").isNotNull())
    return join_companies(bal, comp, cfg.filer_tax_id, small=tables.small("companies"))


def summary_from_balances(bal: DataFrame, cfg: ReportConfig, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum per company and account group, drop zero sums, then the deny-list, then round."""
    df = sum_balances(bal, cfg.group_length, keys=keys)
    df = flt.having_nonzero(df, "balance")
    df = flt.drop_listed(df, "company_id", cfg.summary_excluded)
    return df.withColumn("balance", X.round_to_thousand("balance", cfg.rounding_digits))


def company_withholding_summary(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The summary dataset of one filer and period."""
    df = summary_from_balances(_scoped_balances(tables, cfg), cfg)
    return df.select("company_id", "company_name", "filer_tax_id", "account_group", "balance")


company_summary = company_withholding_summary


def multi_filer_summary(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG, balances: DataFrame | None = None) -> DataFrame:
    """The summary for every filer and period in one run, period as a group column; ``balances`` replaces the table's."""
    cfg = cfg.for_all_filers()
    df = summary_from_balances(_scoped_balances(tables, cfg, balances), cfg, keys=("period",))
    return df.select("filer_tax_id", "period", "company_id", "company_name", "account_group", "balance")


def summary_reference_layout(summary: DataFrame) -> DataFrame:
    """The summary under its filed headers, in filing order."""
    return project_as(summary, SUMMARY_HEADERS)


def closing_by_account_group(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closing balances per period, company and account group, every filer, unfiltered and unrounded."""
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "closing", "extracted_at"))
    bal = join_companies(bal, tables.companies, small=tables.small("companies"))
    return bal.groupBy(
        "period", "company_id", "company_name", "filer_tax_id", X.account_group("account", cfg.group_length).alias("account_group")
    ).agg(F.sum("closing").cast("decimal(38,2)").alias("closing"))


def summary_account_scope(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each account code in the balances, whether the summary's prefix and numeric range admit it."""
    accounts = tables.balances.select("account").distinct()
    as_number = X.digits_value("account", trim=True)
    in_range = F.when(as_number.isNotNull(), as_number.between(cfg.account_low, cfg.account_high))
    has_prefix = F.col("account").startswith(cfg.account_prefix)
    return accounts.select(
        "account",
        has_prefix.alias("has_prefix"),
        as_number.alias("as_number"),
        in_range.alias("in_range"),
        (has_prefix & F.coalesce(in_range, F.lit(False))).alias("admitted"),
    )
