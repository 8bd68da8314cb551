"""What to correct in filed returns: withholding entered twice, tax still unpaid,
liabilities restated after filing, and payables that cannot be certified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators.ledger import distinct_postings
from ..sources.tables import LedgerTables
from .payables import payables_withholding_detail
from .summary import multi_filer_summary

LEAF_LENGTH = 12
#: Vendor names may be cut short; from this length on, the beginning of a name identifies it.
CUT_NAME_LENGTH = 20


def withholding_postings(tables: LedgerTables, cfg: ReportConfig, *columns: str) -> DataFrame:
    """Postings to the leaf withholding accounts, once each, with a company and an amount."""
    mv = tables.movements.select("posting_id", *columns)
    mv = mv.where(F.col("account").startswith(cfg.account_prefix) & (F.length("account") == LEAF_LENGTH))
    return distinct_postings(mv.where(F.col("company_id").isNotNull() & F.col("amount").isNotNull()))


def double_posted_withholding(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Different postings with the same month, company, account, counterparty and amount."""
    keys = ["period", "company_id", "chart_id", "account", "party_id", "amount"]
    mv = withholding_postings(tables, cfg, *keys).where(F.col("party_id").isNotNull() & (F.col("amount") != 0))
    found = mv.groupBy(*keys).agg(F.count("*").alias("postings"), F.sort_array(F.collect_list("posting_id")).alias("posting_ids")).where("postings > 1")
    excess = (F.col("amount") * (F.col("postings") - 1)).cast("decimal(38,2)")
    return found.select(*keys, "postings", excess.alias("excess"), "posting_ids")


def liability_ageing(tables: LedgerTables, last_period: int = 202512, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tax owed per month that all payments together, settling the oldest months first, leave open.

    Postings are summed per month before the running totals, so a window holds
    one row per month, however many postings an account has.
    """
    mv = withholding_postings(tables, cfg, "period", "company_id", "chart_id", "account", "amount").where(F.col("period") <= last_period)
    total = lambda side: F.coalesce(F.sum(F.when(side, F.abs("amount"))), F.lit(0)).cast("decimal(38,2)")
    months = mv.groupBy("company_id", "chart_id", "account", "period").agg(total(F.col("amount") < 0).alias("credited"), total(F.col("amount") > 0).alias("debited"))
    account = Window.partitionBy("company_id", "chart_id", "account")
    so_far = F.sum("credited").over(account.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    months = months.withColumn("unpaid", so_far - F.sum("debited").over(account))
    open_amount = F.least("credited", "unpaid").cast("decimal(38,2)")
    age = (X.month_index(F.lit(last_period)) - X.month_index("period")).cast("int")
    return months.select("company_id", "chart_id", "account", "period", "credited", open_amount.alias("open_amount"), age.alias("age_months")).where("open_amount > 0")


def summary_restatements(tables: LedgerTables, grace_days: int = 10, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Company liabilities as known when the month was filed against now, where they differ."""
    keys = ["filer_tax_id", "period", "company_id", "account_group"]
    in_time = tables.balances.where(F.col("extracted_at") < X.period_close("period", grace_days))
    filed = multi_filer_summary(tables, cfg, in_time).select(*keys, F.col("balance").alias("filed_balance"))
    current = multi_filer_summary(tables, cfg).select(*keys, F.col("balance").alias("current_balance"))
    both = filed.join(current, keys, "full").where(~F.col("filed_balance").eqNullSafe(F.col("current_balance")))
    change = F.coalesce("current_balance", F.lit(0)) - F.coalesce("filed_balance", F.lit(0))
    return both.select(*keys, "filed_balance", "current_balance", change.cast("bigint").alias("change"))


def plain_name(name: Column) -> Column:
    return F.upper(F.trim(F.regexp_replace(name, r"[\s\x0B\p{Z}]+", " ")))


def payables_missing_tax_ids(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payables withholding under a tax ID that no counterparty has, with the one the vendor's name points to.

    Names meet on their first characters, an equi-join, and are compared in full there.
    """
    registered = F.regexp_replace("tax_id", "^0+", "")
    parties = tables.parties.where(F.col("tax_id").rlike(r"^[0-9]*[1-9][0-9]*$")).select(registered.alias("registered"), plain_name(F.col("party_name")).alias("full_name")).distinct()
    detail = payables_withholding_detail(tables, cfg).groupBy("tax_id", "party_name").agg(F.sum("withheld").cast("decimal(38,2)").alias("withheld"))
    missing = detail.join(parties.select("registered").distinct(), F.col("tax_id") == F.col("registered"), "left_anti").withColumn("name", plain_name(F.col("party_name")))

    names = missing.select("name").where("name != ''").distinct()
    same_start = F.substring("name", 1, CUT_NAME_LENGTH) == F.substring("full_name", 1, CUT_NAME_LENGTH)
    same = (F.col("name") == F.col("full_name")) | ((F.length("name") >= CUT_NAME_LENGTH) & F.col("full_name").startswith(F.col("name")))
    found = names.join(parties, same_start & same).select("name", "registered").distinct()
    found = found.groupBy(F.col("name").alias("of")).agg(F.count("*").alias("n"), F.min("registered").alias("only"))
    return missing.join(found, F.col("name") == F.col("of"), "left").select(
        "tax_id", "party_name", "withheld", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"), F.when(F.col("n") == 1, F.col("only")).alias("proposed_tax_id")
    )
