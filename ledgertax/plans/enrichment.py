"""Postings and balances joined with master data, one operator at a time.

These are the building blocks of the detail report exposed as datasets of
their own, useful for checking a report figure back to its postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators import filters as flt
from ..operators import joins as J
from ..operators.ledger import current_balances, distinct_postings
from ..schemas import BALANCE_KEY
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables


def movements_for_filer(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Postings of one period whose company is reported by the filer, with company name and filer."""
    mv = tables.movements.select("posting_id", "period", "company_id", "account", "party_id", "amount")
    mv = distinct_postings(flt.filter_range(mv, "period", cfg.period_from, cfg.period_to))
    return J.join_companies(mv, tables.companies, cfg.filer_tax_id, small=tables.small("companies")).select(
        "posting_id", "company_id", "company_name", "filer_tax_id", "account", "party_id", "amount"
    )


def party_join(tables: LedgerTables) -> DataFrame:
    """Every posting with its counterparty's tax ID, name and type (NULLs when unknown)."""
    mv = distinct_postings(tables.movements.select("posting_id", "party_id"))
    return J.join_parties(mv, tables.parties, small=tables.small("parties")).select("posting_id", "party_id", "tax_id", "party_name", "party_type")


def account_description_join(tables: LedgerTables) -> DataFrame:
    """Every posting with the description of its account in its chart; duplicate account rows repeat it."""
    mv = distinct_postings(tables.movements.select("posting_id", "account", "chart_id"))
    return J.join_accounts(mv, tables.accounts, small=tables.small("accounts")).select("posting_id", "account", "chart_id", "description")


def movement_balance_join(tables: LedgerTables) -> DataFrame:
    """Every posting beside the current balance row of its five key columns."""
    mv = distinct_postings(tables.movements.select("posting_id", *BALANCE_KEY, "amount"))
    bal = current_balances(tables.balances.select(*BALANCE_KEY, "opening", "closing", "extracted_at"))
    return J.join_balances(mv, bal).select(
        "posting_id", *BALANCE_KEY, "amount", "opening", F.col("stored_closing").alias("closing")
    )


def rule_attachment(tables: LedgerTables) -> DataFrame:
    """Account rows whose description is exactly a rule's, with rate, sign and concept."""
    return J.join_rules(tables.accounts, tables.rules, small=tables.small("withholding_rules")).select("account", "chart_id", "description", "rate", "sign", "concept")


def company_consolidation(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each company's reported code and name after folding related companies into the consolidating one."""
    df = tables.companies.select("company_id", "company_name", F.col("company_id").alias("reported_id"), F.col("company_name").alias("reported_name"))
    for rule in cfg.consolidations:
        df = df.withColumn("reported_id", X.consolidated_company_id("reported_id", "company_name", rule))
    for rule in cfg.consolidations:
        df = df.withColumn("reported_name", X.consolidated_company_name("reported_id", "reported_name", rule))
    return df


def party_type_normalize(tables: LedgerTables) -> DataFrame:
    """Each counterparty's raw type beside the report's legal-entity / individual / undetermined code."""
    return tables.parties.select("party_id", "party_type", X.normalize_party_type("party_type").alias("normalized_type"))


def balance_withholding(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Withholding from stored closing balances, so balances without a posting that month are covered."""
    bal = tables.balances.select(*BALANCE_KEY, "closing", "extracted_at")
    bal = flt.filter_range(bal, "period", cfg.period_from, cfg.period_to)
    bal = flt.filter_account_prefix(bal, cfg.account_prefix)
    bal = flt.filter_leaf_accounts(current_balances(bal), cfg.leaf_length)
    comp = tables.companies.where(F.col("filer_tax_id") == F.lit(cfg.filer_tax_id)).select("company_id")
    bal = bal.join(bounded_broadcast(comp, small=tables.small("companies")), "company_id", "left_semi")
    ruled = J.join_rules(
        tables.accounts.select("account", "chart_id", "description"), tables.rules, small=tables.small("withholding_rules")
    ).distinct()
    df = bal.join(bounded_broadcast(ruled, small=tables.small("accounts")), ["account", "chart_id"], "inner")
    df = flt.drop_settled(df, "closing").where(F.col("closing").isNotNull())
    amount = X.reportable_amount("closing", absolute=True)
    return df.select(
        *BALANCE_KEY,
        "description",
        amount.alias("amount"),
        X.taxable_base(amount, "rate").alias("base"),
        X.signed_withholding(amount, "sign").alias("withheld"),
        "concept",
    )
