"""Data-quality checks on the ledger extract and the master data.

Each check returns the faulty rows with what is wrong, so a run can be
stopped or a figure explained before a report is filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..functions.text import fold_text
from ..operators import filters as flt
from ..operators.ledger import current_balances, distinct_postings, postings_by_balance_key
from ..plans.payables import select_sheet_rows
from ..schemas import BALANCE_KEY
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables


def _distinct_count_with_null(c: str):
    """Number of distinct values of ``c`` in a group, NULL counting as one value."""
    return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))


def duplicate_tax_id_parties(tables: LedgerTables) -> DataFrame:
    """Tax IDs (exact text) registered under two or more counterparty IDs."""
    return (
        tables.parties.groupBy("tax_id")
        .agg(
            F.count(F.lit(1)).alias("party_count"),
            F.sort_array(F.collect_list("party_id")).alias("party_ids"),
            (_distinct_count_with_null("party_name") == 1).alias("same_name"),
            (_distinct_count_with_null("party_type") == 1).alias("same_type"),
        )
        .where(F.col("party_count") >= 2)
    )


def orphan_postings(tables: LedgerTables) -> DataFrame:
    """Postings whose company, counterparty or account has no master-data row, with what is missing."""
    mv = distinct_postings(tables.movements.select("posting_id", "company_id", "party_id", "account", "chart_id"))
    comp = tables.companies.select("company_id", F.lit(True).alias("_company")).distinct()
    part = tables.parties.select("party_id", F.lit(True).alias("_party")).distinct()
    acct = tables.accounts.select("account", "chart_id", F.lit(True).alias("_account")).distinct()
    df = (
        mv.join(bounded_broadcast(comp, small=tables.small("companies")), "company_id", "left")
        .join(bounded_broadcast(part, small=tables.small("parties")), "party_id", "left")
        .join(bounded_broadcast(acct, small=tables.small("accounts")), ["account", "chart_id"], "left")
    )
    missing = F.array_compact(
        F.array(
            F.when(F.col("_company").isNull(), F.lit("company")),
            F.when(F.col("_party").isNull(), F.lit("party")),
            F.when(F.col("_account").isNull(), F.lit("account")),
        )
    )
    return (
        df.select("posting_id", "company_id", "party_id", "account", "chart_id", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def postings_without_balance(tables: LedgerTables) -> DataFrame:
    """Posting keys (no NULL key column) that have no balance row."""
    mv = tables.movements.select("posting_id", *BALANCE_KEY, "amount")
    for c in BALANCE_KEY:
        mv = mv.where(F.col(c).isNotNull())
    per_key = postings_by_balance_key(distinct_postings(mv))
    keys = tables.balances.select(*BALANCE_KEY).distinct()
    return per_key.join(keys, BALANCE_KEY, "left_anti").select(
        *BALANCE_KEY, "postings", F.col("movement").cast("decimal(38,2)").alias("movement")
    )


def balance_continuity_breaks(tables: LedgerTables) -> DataFrame:
    """Balance rows whose opening differs from the previous calendar month's closing of the same key."""
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "opening", "closing", "extracted_at"))
    prev = bal.select(
        "company_id", "chart_id", "account", "party_id",
        F.col("period").alias("_prev_period"), F.col("closing").alias("prev_closing"),
    )
    df = bal.withColumn("_prev_period", X.previous_period("period")).join(
        prev, ["company_id", "chart_id", "account", "party_id", "_prev_period"], "inner"
    )
    df = df.where(F.col("opening").isNull() | (F.col("opening") != F.col("prev_closing")))
    return df.select(
        *BALANCE_KEY, "prev_closing", "opening",
        (F.col("opening") - F.col("prev_closing")).cast("decimal(38,2)").alias("difference"),
    )


def stored_closing_mismatch(tables: LedgerTables) -> DataFrame:
    """Balance rows whose stored closing differs from opening plus the period's postings."""
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "opening", "closing", "extracted_at"))
    per_key = postings_by_balance_key(distinct_postings(tables.movements.select("posting_id", *BALANCE_KEY, "amount")))
    df = bal.join(per_key.select(*BALANCE_KEY, "movement"), BALANCE_KEY, "left")
    movement = F.coalesce(F.col("movement"), F.lit(0)).cast("decimal(38,2)")
    df = df.withColumn("movement", movement).withColumn(
        "computed_closing", (F.col("opening") + F.col("movement")).cast("decimal(38,2)")
    )
    df = df.where(F.col("opening").isNull() | (F.col("closing") != F.col("computed_closing")))
    return df.select(
        *BALANCE_KEY, "opening", "movement", F.col("closing").alias("stored_closing"), "computed_closing",
        (F.col("closing") - F.col("computed_closing")).cast("decimal(38,2)").alias("difference"),
    )


def late_postings(tables: LedgerTables, grace_days: int = 10, movements: DataFrame | None = None, dedupe: bool = True) -> DataFrame:
    """Postings loaded at or after their period's close plus a grace, with whole days late."""
    mv = (movements if movements is not None else tables.movements).select("posting_id", "period", "company_id", "loaded_at")
    close = X.period_close("period", grace_days)
    mv = mv.where(F.col("loaded_at") >= close)
    if dedupe:
        mv = distinct_postings(mv)
    days = F.floor((F.unix_micros("loaded_at") - F.unix_micros(close)) / F.lit(86_400_000_000)).cast("int")
    return mv.select("posting_id", "period", "company_id", "loaded_at", days.alias("days_late"))


def redelivered_postings(tables: LedgerTables) -> DataFrame:
    """Posting IDs delivered more than once, and whether all copies agree in every column.

    Only repeated IDs are compared column by column, so the full-row
    grouping runs over the re-delivered rows alone.
    """
    mv = tables.movements
    repeated = mv.groupBy("posting_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    rows = mv.join(repeated.select("posting_id"), "posting_id", "left_semi")
    variants = rows.groupBy(*mv.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("posting_id").agg(
        F.count(F.lit(1)).alias("_variants")
    )
    return repeated.join(variants, "posting_id", "inner").select(
        "posting_id", "copies", (F.col("_variants") == 1).alias("identical")
    )


def rules_table_validation(tables: LedgerTables) -> DataFrame:
    """Each faulty rule row with the list of its problems."""
    # The rule table is a small dimension, so a window over it is cheap.
    df = tables.rules.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("description")))
    blank = r"^[\s\p{Z}]*$"
    problems = F.array_compact(
        F.array(
            F.when(F.col("description").isNull() | F.col("description").rlike(blank), F.lit("description_missing")),
            F.when(F.col("description").isNotNull() & (F.col("_copies") > 1), F.lit("description_repeated")),
            F.when(F.col("description").rlike(r"^[\s\p{Z}]|[\s\p{Z}]$"), F.lit("description_padded")),
            F.when(
                F.col("rate").isNull() | F.isnan("rate") | (F.col("rate") < 0) | (F.col("rate") >= 1), F.lit("rate_invalid")
            ),
            F.when(F.col("sign").isNull() | ~F.col("sign").isin(1, -1), F.lit("sign_invalid")),
            F.when(F.col("concept").isNull() | F.col("concept").rlike(blank), F.lit("concept_missing")),
        )
    )
    return df.select("description", "rate", "sign", "concept", problems.alias("problems")).where(F.size("problems") > 0)


def unmatched_rule_descriptions(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Withholding leaf accounts whose description matches no rule, with the postings that hides."""
    acc = flt.filter_leaf_accounts(flt.filter_account_prefix(tables.accounts, cfg.account_prefix), cfg.leaf_length)
    unmatched = acc.join(
        bounded_broadcast(tables.rules.select("description"), small=tables.small("withholding_rules")), "description", "left_anti"
    )
    keys = unmatched.select("account", "chart_id").distinct()
    mv = tables.movements.select("posting_id", "account", "chart_id")
    mv = flt.filter_leaf_accounts(flt.filter_account_prefix(mv, cfg.account_prefix), cfg.leaf_length)
    counts = (
        distinct_postings(mv.join(bounded_broadcast(keys, small=tables.small("accounts")), ["account", "chart_id"], "left_semi"))
        .groupBy("account", "chart_id")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return unmatched.join(counts, ["account", "chart_id"], "left").select(
        "account", "chart_id", "description", F.coalesce("postings", F.lit(0)).cast("long").alias("postings")
    )


def description_near_misses(tables: LedgerTables) -> DataFrame:
    """Account descriptions that miss a rule only by case, white space or accents, with that rule.

    Text is folded with ``functions.text.fold_text`` (accents, case and
    white space removed) on the JVM side.
    """
    rules = tables.rules.select(F.col("description").alias("rule_description"))
    misses = tables.accounts.where(F.col("description").isNotNull()).join(
        bounded_broadcast(tables.rules.select("description"), small=tables.small("withholding_rules")), "description", "left_anti"
    )
    misses = misses.withColumn("_fold", fold_text("description"))
    folded_rules = rules.withColumn("_fold", fold_text("rule_description"))
    return misses.join(bounded_broadcast(folded_rules, small=tables.small("withholding_rules")), "_fold", "inner").select(
        "account", "chart_id", "description", "rule_description"
    )


def _sorted_with_null_last(c: str):
    values = F.array_sort(F.collect_set(c))
    return F.when(F.max(F.col(c).isNull().cast("int")) == 1, F.concat(values, F.array(F.lit(None).cast("string")))).otherwise(
        values
    )


def chart_description_conflicts(tables: LedgerTables) -> DataFrame:
    """Account codes whose descriptions differ between charts 14 and 15."""
    flagged = tables.accounts.join(
        bounded_broadcast(tables.rules.select("description", F.lit(True).alias("_rule")), small=tables.small("withholding_rules")),
        "description",
        "left",
    )

    def per_chart(chart: int) -> DataFrame:
        return (
            flagged.where(F.col("chart_id") == chart)
            .groupBy("account")
            .agg(
                _sorted_with_null_last("description").alias(f"description_{chart}"),
                F.coalesce(F.max("_rule"), F.lit(False)).alias(f"rule_{chart}"),
            )
        )

    df = per_chart(14).join(per_chart(15), "account", "inner")
    return df.where(~F.col("description_14").eqNullSafe(F.col("description_15"))).select(
        "account", "description_14", "description_15", "rule_14", "rule_15"
    )


def name_key(c: str):
    """Name compared loosely: outer white space removed, inner runs made one space, upper case."""
    return F.upper(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def vendor_name_mismatches(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sheet vendor names that disagree with every name registered for the same tax ID."""
    rows = select_sheet_rows(tables.payables, cfg).where(F.col("vendor_name").isNotNull())
    pairs = rows.select(X.integer_text("tax_id").alias("tax_id"), "vendor_name").groupBy("tax_id", "vendor_name").agg(
        F.count(F.lit(1)).alias("sheet_rows")
    )
    pairs = pairs.withColumn("_v", X.digits_value("tax_id"))
    parties = tables.parties.select(X.digits_value("tax_id").alias("_v"), "party_name").where(F.col("_v").isNotNull())
    joined = pairs.join(parties, "_v", "inner")
    agreed = F.max(F.coalesce(name_key("party_name") == name_key("vendor_name"), F.lit(False)))
    out = joined.groupBy("tax_id", "vendor_name", "sheet_rows").agg(
        agreed.alias("_agreed"), F.array_sort(F.collect_set("party_name")).alias("registered")
    )
    return out.where(~F.col("_agreed")).select("tax_id", "vendor_name", "registered", "sheet_rows")


def party_check_digits(tables: LedgerTables) -> DataFrame:
    """Each counterparty's tax ID with its verification digit, as printed on withholding certificates."""
    dv = X.tax_id_check_digit("tax_id")
    return tables.parties.select(
        "party_id",
        "tax_id",
        dv.alias("check_digit"),
        F.when(dv.isNotNull(), F.concat(X.digits_value("tax_id").cast("string"), F.lit("-"), dv.cast("string"))).alias(
            "tax_id_with_check_digit"
        ),
    )
