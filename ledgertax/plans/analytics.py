"""Figures built on the all-filer detail and summary: monthly-return totals,
certificates, rankings, rollups, reconciliations and balance roll-forwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators import filters as flt
from ..operators.ledger import current_balances, distinct_postings
from ..operators.ranking import top_k_per_group
from ..plans.payables import payables_withholding_detail
from ..schemas import BALANCE_KEY
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables

MONEY_SUM = "decimal(38,2)"


def exact_double_sum(c: str):
    """Sum of a double column accumulated as a decimal (to 1e-6), so the total does not depend on row order."""
    return F.sum(F.col(c).cast("decimal(38,6)")).cast("double")


def withholding_by_concept(detail: DataFrame) -> DataFrame:
    """Detail totals per filer, period, concept and raw party type, as filed on the monthly return."""
    return detail.groupBy("filer_tax_id", "period", "concept", "party_type").agg(
        F.count(F.lit(1)).alias("detail_rows"),
        F.sum("amount").cast(MONEY_SUM).alias("amount"),
        exact_double_sum("base").alias("base"),
        F.sum("withheld").cast(MONEY_SUM).alias("withheld"),
    )


def party_withholding_certificate(detail: DataFrame) -> DataFrame:
    """Yearly base and tax withheld per filer, counterparty tax ID and concept."""
    return (
        detail.withColumn("year", (F.col("period") / 100).cast("int"))
        .groupBy("filer_tax_id", "year", "tax_id", "concept")
        .agg(
            F.max("party_name").alias("party_name"),
            exact_double_sum("base").alias("base"),
            F.sum("withheld").cast(MONEY_SUM).alias("withheld"),
            F.count_distinct("period").cast("int").alias("periods"),
        )
    )


def monthly_liability_change(summary: DataFrame) -> DataFrame:
    """Change of each company's rounded liability per account group against the previous calendar month."""
    prev = summary.select(
        "company_id", "account_group", F.col("period").alias("_prev_period"), F.col("balance").alias("previous_balance")
    )
    df = summary.withColumn("_prev_period", X.previous_period("period")).join(
        prev, ["company_id", "account_group", "_prev_period"], "left"
    )
    return df.select(
        "filer_tax_id", "period", "company_id", "account_group", "balance", "previous_balance",
        (F.col("balance") - F.col("previous_balance")).alias("change"),
    )


def detail_summary_reconciliation(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Detail withheld beside the summary balance per filer, period and reported company."""
    key = ["filer_tax_id", "period", "company_id"]
    d = detail.groupBy(*key).agg(F.sum("withheld").cast(MONEY_SUM).alias("detail_withheld"))
    s = summary.groupBy(*key).agg(F.sum("balance").cast("long").alias("summary_balance"))
    df = d.join(s, key, "full_outer")
    gap = (F.coalesce("detail_withheld", F.lit(0)) + F.coalesce("summary_balance", F.lit(0))).cast(MONEY_SUM)
    return df.select(*key, "detail_withheld", "summary_balance", gap.alias("gap"))


def top_withholding_parties(detail: DataFrame, k: int = 10) -> DataFrame:
    """Per filer and period, the ``k`` counterparty tax IDs with the most tax withheld."""
    totals = (
        detail.where(F.col("tax_id").isNotNull())
        .groupBy("filer_tax_id", "period", "tax_id")
        .agg(F.sum("withheld").cast(MONEY_SUM).alias("total"))
        .where(F.col("total").isNotNull())
    )
    ranked = top_k_per_group(
        totals, ["filer_tax_id", "period"], [F.col("total").desc(), F.col("tax_id").asc()], k, salt_column="tax_id"
    )
    return ranked.select("filer_tax_id", "period", F.col("rank").cast("int").alias("rank"), "tax_id", "total")


def concept_grouping_sets(detail: DataFrame) -> DataFrame:
    """Withheld totals at filer-period-concept, filer-period, filer and grand-total level."""
    levels = {0: "concept", 1: "period", 3: "filer", 7: "all"}
    level = F.lit(None).cast("string")
    for gid, name in levels.items():
        level = F.when(F.grouping_id() == gid, F.lit(name)).otherwise(level)
    return detail.rollup("filer_tax_id", "period", "concept").agg(
        level.alias("level"),
        F.sum("withheld").cast(MONEY_SUM).alias("withheld"),
        F.count(F.lit(1)).alias("detail_rows"),
    ).select("level", "filer_tax_id", "period", "concept", "withheld", "detail_rows")


def company_party_concentration(detail: DataFrame) -> DataFrame:
    """How concentrated each reported company's withholding is on its largest counterparty."""
    key = ["filer_tax_id", "period", "company_id"]
    rows = detail.where(F.col("withheld").isNotNull())
    totals = rows.groupBy(*key).agg(
        F.sum("withheld").cast(MONEY_SUM).alias("total"), F.count_distinct("tax_id").alias("parties")
    )
    per_party = rows.where(F.col("tax_id").isNotNull()).groupBy(*key, "tax_id").agg(F.sum("withheld").alias("_s"))
    # Largest sum first, then the smallest tax ID.
    top = per_party.groupBy(*key).agg(
        F.min_by(F.struct("tax_id", "_s"), F.struct((-F.col("_s")).alias("neg"), F.col("tax_id"))).alias("_top")
    )
    df = totals.join(top, key, "left")
    top_withheld = F.col("_top._s").cast(MONEY_SUM)
    share = F.when((F.col("total") != 0) & F.col("_top").isNotNull(), top_withheld.cast("double") / F.col("total").cast("double"))
    return df.select(
        *key, "total", "parties", F.col("_top.tax_id").alias("top_tax_id"), top_withheld.alias("top_withheld"),
        share.alias("top_share"),
    )


def liability_outlier_months(summary: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Company months whose rounded liability lies more than ``threshold`` standard deviations from the mean."""
    key = ["company_id", "account_group"]
    # Mean and population deviation from exact integer sums, so they do not depend on row order.
    b = F.col("balance").cast("decimal(38,0)")
    sums = summary.groupBy(*key).agg(
        F.count(F.lit(1)).cast("decimal(38,0)").alias("_n"), F.sum(b).alias("_s"), F.sum(b * b).alias("_ss")
    )
    stats = sums.select(
        *key,
        (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("mean"),
        F.sqrt(
            (F.col("_n") * F.col("_ss") - F.col("_s") * F.col("_s")).cast("double") / (F.col("_n") * F.col("_n")).cast("double")
        ).alias("sd"),
    )
    df = summary.join(stats, key, "inner")
    df = df.where((F.col("sd") > 0) & (F.abs(F.col("balance") - F.col("mean")) > threshold * F.col("sd")))
    return df.select(
        "filer_tax_id", "period", "company_id", "account_group", "balance", "mean", "sd",
        ((F.col("balance") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def account_hierarchy_rollup(tables: LedgerTables) -> DataFrame:
    """Closing balances rolled up the account hierarchy: 4, 6 and 8 digit nodes and full codes."""
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "closing", "extracted_at"))
    bal = bal.where(F.col("account").rlike("^[0-9]+$"))
    acc = F.col("account")
    prefixes = F.filter(
        F.array(F.substring(acc, 1, 4), F.substring(acc, 1, 6), F.substring(acc, 1, 8)),
        lambda p: F.length(p) < F.length(acc),
    )
    nodes = F.array_distinct(F.concat(prefixes, F.array(acc)))
    exploded = bal.select("period", "company_id", "chart_id", "closing", F.explode(nodes).alias("node"))
    return exploded.groupBy("period", "company_id", "chart_id", "node").agg(
        F.length("node").alias("level"),
        F.sum("closing").cast(MONEY_SUM).alias("closing"),
        F.count(F.lit(1)).alias("balance_rows"),
    ).select("period", "company_id", "chart_id", "node", F.col("level").cast("int").alias("level"), "closing", "balance_rows")


def payables_ledger_match(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Workbook withholding of the payables company against its ledger postings, per tax ID and account."""
    key = ["tax_id", "account"]
    book = payables_withholding_detail(tables, cfg).groupBy(*key).agg(F.sum("amount").cast(MONEY_SUM).alias("payables_amount"))
    mv = tables.movements.select("posting_id", "period", "company_id", "account", "party_id", "amount")
    mv = flt.filter_scope(mv, company_id=cfg.payables_company_id, period=cfg.payables_period)
    mv = flt.filter_leaf_accounts(flt.filter_account_prefix(mv, cfg.account_prefix), cfg.leaf_length)
    mv = distinct_postings(mv)
    parties = tables.parties.select("party_id", X.digits_value("tax_id").cast("string").alias("_tax"))
    ledger = (
        mv.join(bounded_broadcast(parties, small=tables.small("parties")), "party_id", "left")
        .withColumn("tax_id", F.coalesce("_tax", F.lit("0")))
        .groupBy(*key)
        .agg(F.sum("amount").cast(MONEY_SUM).alias("ledger_amount"))
    )
    df = book.join(ledger, key, "full_outer")
    gap = (F.coalesce("payables_amount", F.lit(0)) + F.coalesce("ledger_amount", F.lit(0))).cast(MONEY_SUM)
    return df.select(*key, "payables_amount", "ledger_amount", gap.alias("gap"))


def balance_rollforward(tables: LedgerTables, last_period: int | None = None, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every balance rebuilt month by month from its first stored opening and the postings.

    Months run from the key's first balance period to ``last_period``, with
    or without activity.  Each key contributes one row per month, so the
    running-sum window never holds more than that per key.
    """
    last_period = last_period or cfg.all_periods_to
    key = ["company_id", "chart_id", "account", "party_id"]
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "opening", "extracted_at"))
    starts = bal.groupBy(*key).agg(
        F.min("period").alias("start"), F.coalesce(F.min_by("opening", "period"), F.lit(0)).cast(MONEY_SUM).alias("start_opening")
    ).where(F.col("start") <= last_period)
    months = starts.select(
        *key, "start", "start_opening",
        F.explode(F.sequence(X.month_index("start"), X.month_index(F.lit(last_period)))).alias("_m"),
    ).withColumn("period", X.period_of_month_index("_m"))
    mv = distinct_postings(tables.movements.select("posting_id", *BALANCE_KEY, "amount"))
    per_month = mv.groupBy(*key, "period").agg(F.sum("amount").alias("_movement"))
    df = months.join(per_month, [*key, "period"], "left")
    running = F.sum(F.coalesce("_movement", F.lit(0))).over(
        Window.partitionBy(*key).orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("closing", (F.col("start_opening") + running).cast(MONEY_SUM))
    opening = F.coalesce(F.lag("closing").over(Window.partitionBy(*key).orderBy("_m")), F.col("start_opening"))
    return df.withColumn("opening", opening.cast(MONEY_SUM)).select(*key, "period", "opening", "closing")


def late_posting_impact(tables: LedgerTables, grace_days: int = 10, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much late postings changed each filer-period's detail since the period closed.

    The detail as of close counts only postings loaded before their
    period's close plus the grace; the detail now counts all of them.  One
    row per filer and period present in either, with the late postings of
    its companies.
    """
    from ..plans.refresh import detail_for
    from ..plans.quality import late_postings

    run_cfg = cfg.for_all_filers()
    on_time = tables.movements.where(F.col("loaded_at") < X.period_close("period", grace_days))
    key = ["filer_tax_id", "period"]

    def totals(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(*key).agg(
            F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum("withheld").cast(MONEY_SUM).alias(f"withheld_{suffix}")
        )

    at_close = totals(detail_for(tables, run_cfg, movements=on_time), "at_close")
    now = totals(detail_for(tables, run_cfg), "now")
    companies = tables.companies.where(F.col("filer_tax_id").isNotNull()).select("company_id", "filer_tax_id")
    late = (
        late_postings(tables, grace_days)
        .join(bounded_broadcast(companies, small=tables.small("companies")), "company_id")
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("late_postings"))
    )
    df = at_close.join(now, key, "full_outer").join(late, key, "left")
    change = (F.coalesce("withheld_now", F.lit(0)) - F.coalesce("withheld_at_close", F.lit(0))).cast(MONEY_SUM)
    return df.select(
        *key,
        F.coalesce("rows_at_close", F.lit(0)).alias("rows_at_close"),
        "withheld_at_close",
        F.coalesce("rows_now", F.lit(0)).alias("rows_now"),
        "withheld_now",
        change.alias("change"),
        F.coalesce("late_postings", F.lit(0)).alias("late_postings"),
    )
