"""Payables withholding detail: the detail figures of the payables company,
computed from accounts-payable workbook rows instead of the ledger.

Sheet rows -> text IDs -> subtree filter -> sums per (tax ID, vendor,
account) -> party type and description lookups (semi-joins on the distinct
keys, then one winner per key so groups never multiply) -> rule table ->
constant company, period and chart -> figures.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..operators import filters as flt
from ..operators import joins as J
from ..operators.aggregations import distinct_keys, sum_payables
from ..operators.ordering import order_report
from ..operators.projections import conform_schema, stamp_constants
from ..schemas import PAYABLES_DETAIL
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables


class NoWorkbookError(FileNotFoundError):
    """No accounts-payable workbook matched the file name marker."""


def select_sheet_rows(payables: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, check: bool = True) -> DataFrame:
    """Rows of every workbook whose name holds the marker, from the configured sheet; NaN read as NULL.

    With ``check`` an empty selection raises ``NoWorkbookError`` naming the
    marker (a bounded probe of one row, not a count).
    """
    rows = payables.where(F.col("source_file").contains(cfg.file_marker) & (F.col("sheet_name") == cfg.sheet))
    rows = rows.select(
        "source_file",
        "sheet_name",
        "row_number",
        X.nan_to_null("tax_id").alias("tax_id"),
        "vendor_name",
        X.nan_to_null("amount").alias("amount"),
        X.nan_to_null("account").alias("account"),
    )
    if check and rows.isEmpty():
        raise NoWorkbookError(f"no accounts-payable workbook matches the marker {cfg.file_marker!r} with sheet {cfg.sheet!r}")
    return rows


def payables_workbook_read(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four source columns of the selected sheet rows with file path and row number."""
    return select_sheet_rows(tables.payables, cfg).select(
        "source_file", "row_number", "tax_id", "vendor_name", "amount", "account"
    )


def normalize_sheet_ids(payables: DataFrame) -> DataFrame:
    """Text codes of the numeric tax ID and account cells, all files and sheets."""
    return payables.select(
        "source_file",
        "sheet_name",
        "row_number",
        X.integer_text("tax_id").alias("tax_id_text"),
        X.integer_text("account").alias("account_text"),
    )


def sheet_rows_with_codes(rows: DataFrame) -> DataFrame:
    """Selected rows with text tax ID and account, and the amount taken to the cent."""
    return rows.withColumns(
        {
            "tax_id": X.integer_text("tax_id"),
            "account": X.integer_text("account"),
            "amount": X.to_amount("amount"),
        }
    )


def payables_sums_from_rows(rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums per (tax ID, vendor name, account), and ``keys``, of rows in the withholding subtree."""
    coded = flt.filter_account_prefix(sheet_rows_with_codes(rows), cfg.account_prefix)
    return sum_payables(coded, keys)


def payables_sums(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return payables_sums_from_rows(select_sheet_rows(tables.payables, cfg), cfg)


def payable_distinct_keys(sums: DataFrame) -> DataFrame:
    """Distinct tax IDs and accounts of the sums, tagged by kind."""
    tax = distinct_keys(sums, "tax_id").select(F.lit("tax_id").alias("kind"), F.col("tax_id").alias("value"))
    acc = distinct_keys(sums, "account").select(F.lit("account").alias("kind"), F.col("account").alias("value"))
    return tax.unionByName(acc)


def party_type_lookup(sums: DataFrame, parties: DataFrame, small: bool | None = None) -> DataFrame:
    return J.lookup_party_types(parties, distinct_keys(sums, "tax_id"), small=small)


def account_description_lookup(
    sums: DataFrame, accounts: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, small: bool | None = None
) -> DataFrame:
    return J.lookup_account_descriptions(accounts, distinct_keys(sums, "account"), cfg.payables_chart_id, small=small)


def payables_enrichment(
    sums: DataFrame,
    parties: DataFrame,
    accounts: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    parties_small: bool | None = None,
    accounts_small: bool | None = None,
) -> DataFrame:
    """Party type (highest party_id wins, even with a NULL type) and the greatest description, one row per group."""
    types = party_type_lookup(sums, parties, small=parties_small)
    out = J.enrich_last_wins(sums, types, "tax_id", "party_type", "party_id")
    # The greatest description per code, taken on the dimension itself: it has no more rows than the accounts.
    best = (
        accounts.where(F.col("chart_id") == cfg.payables_chart_id)
        .groupBy("account")
        .agg(F.max("description").alias("description"))
    )
    out = out.join(bounded_broadcast(best, small=accounts_small), "account", "left")
    keys = [c for c in sums.columns if c not in ("tax_id", "vendor_name", "account", "amount", "sheet_rows")]
    return out.select(*keys, "tax_id", "vendor_name", "account", "amount", "party_type", "description")


def payables_detail_from_sums(
    sums: DataFrame,
    parties: DataFrame,
    accounts: DataFrame,
    rules: DataFrame,
    cfg: ReportConfig = DEFAULT_CONFIG,
    ordered: bool = True,
    parties_small: bool | None = None,
    accounts_small: bool | None = None,
    rules_small: bool | None = None,
) -> DataFrame:
    """Payables detail from sums per (tax ID, vendor name, account), in the detail layout without ``concept_type``.

    Sums that carry a ``period`` of their own keep it.
    """
    df = payables_enrichment(sums, parties, accounts, cfg, parties_small, accounts_small).withColumnRenamed(
        "vendor_name", "party_name"
    )
    df = J.join_rules(df, rules, small=rules_small)
    df = stamp_constants(
        df,
        {
            "company_id": (cfg.payables_company_id, "bigint"),
            "company_name": (cfg.payables_company_name, "string"),
            "opening": (0, "decimal(18,2)"),
            "chart_id": (cfg.payables_chart_id, "int"),
            **({} if "period" in df.columns else {"period": (cfg.payables_period, "int")}),
        },
    )
    df = df.withColumns(
        {
            "closing": X.closing_balance("amount", "opening"),
            "base": X.taxable_base("amount", "rate"),
            "withheld": X.signed_withholding("amount", "sign"),
        }
    )
    df = conform_schema(flt.drop_settled(df, "amount"), PAYABLES_DETAIL)
    return order_report(df) if ordered else df


def payables_detail_from_rows(
    rows: DataFrame, parties: DataFrame, accounts: DataFrame, rules: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG, ordered: bool = True, **proofs
) -> DataFrame:
    """Payables detail from selected sheet rows."""
    return payables_detail_from_sums(payables_sums_from_rows(rows, cfg), parties, accounts, rules, cfg, ordered, **proofs)


def _proofs(tables: LedgerTables) -> dict:
    return {
        "parties_small": tables.small("parties"),
        "accounts_small": tables.small("accounts"),
        "rules_small": tables.small("withholding_rules"),
    }


def payables_withholding_detail(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG, ordered: bool = True) -> DataFrame:
    rows = select_sheet_rows(tables.payables, cfg)
    return payables_detail_from_rows(rows, tables.parties, tables.accounts, tables.rules, cfg, ordered, **_proofs(tables))


payables_detail = payables_withholding_detail


def payables_detail_from_workbooks(tables: LedgerTables, path: str, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The payables withholding detail computed from the workbook files under ``path``.

    Every file whose name holds the marker is decoded on the executors (one
    workbook per task); its configured sheet's rows then take the same plan
    as the sheet rows already held in a table.  The parties, accounts and
    rules come from ``tables``.
    """
    from ..sources.workbooks import read_workbooks

    rows = select_sheet_rows(read_workbooks(tables.spark, path, cfg), cfg)
    return payables_detail_from_rows(rows, tables.parties, tables.accounts, tables.rules, cfg, **_proofs(tables))


def workbook_month(source_file: str, cfg: ReportConfig = DEFAULT_CONFIG) -> Column:
    """The month ``yyyymm`` that follows the marker and a space in a workbook's path, else NULL."""
    found = F.regexp_extract(source_file, re.escape(cfg.file_marker) + r" ([0-9]{4}-(?:0[1-9]|1[0-2]))", 1)
    return F.when(found != "", F.replace(found, F.lit("-"), F.lit("")).cast("int"))


def payables_detail_by_month(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The payables detail of every month, each from the workbooks whose names carry that month."""
    rows = select_sheet_rows(tables.payables, cfg).withColumn("period", workbook_month("source_file", cfg)).where("period IS NOT NULL")
    sums = payables_sums_from_rows(rows, cfg, keys=("period",))
    return payables_detail_from_sums(sums, tables.parties, tables.accounts, tables.rules, cfg, ordered=False, **_proofs(tables))


def payables_rejects(tables: LedgerTables, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Selected sheet rows that the payables detail leaves out, with the first reason.

    ``no_account`` (not in the subtree), ``no_vendor``, ``no_rule`` (no
    description or not a rule's), ``nets_to_zero`` (its group sums to 0).
    """
    selected = select_sheet_rows(tables.payables, cfg)
    rows = sheet_rows_with_codes(selected)
    sums = payables_sums_from_rows(selected, cfg)
    descriptions = (
        tables.accounts.where(F.col("chart_id") == cfg.payables_chart_id)
        .groupBy("account")
        .agg(F.max("description").alias("description"))
    )
    rules = tables.rules.select("description", F.lit(True).alias("_rule"))
    group_figures = (
        sums.join(bounded_broadcast(descriptions, small=tables.small("accounts")), "account", "left")
        .join(bounded_broadcast(rules, small=tables.small("withholding_rules")), "description", "left")
        .select("tax_id", "vendor_name", "account", F.col("amount").alias("_group_amount"), "_rule")
    )
    df = rows.join(group_figures, ["tax_id", "vendor_name", "account"], "left")
    reason = (
        F.when(~F.col("account").startswith(cfg.account_prefix), F.lit("no_account"))
        .when(F.col("vendor_name").isNull(), F.lit("no_vendor"))
        .when(F.col("_rule").isNull(), F.lit("no_rule"))
        .when(F.col("_group_amount") == 0, F.lit("nets_to_zero"))
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select("source_file", "row_number", "reason")
