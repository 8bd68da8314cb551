"""Runnable jobs: each takes a Spark session and the folder holding the ledger
tables, and returns the job's result as a DataFrame.

They run the library's plans with the standard parameters
(``config.DEFAULT_CONFIG``); call the plan functions directly to change them.
Jobs that write tables put them under the session's shared checkpoint folder
(see ``storage.job_folder``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .config import DEFAULT_CONFIG, DETAIL_HEADERS
from .plans import analytics, approximate, close, corrections, detail, enrichment, history, identity, inbox, landing, learned, levels, matching, payables, quality, refresh, settlements, summary, vouchers
from .schemas import PAYABLES_DETAIL, PAYABLES_SHEET
from .sinks.reports import replace_partitions
from .sinks.workbooks import export_one_workbook, export_workbooks
from .sources.tables import LedgerTables, table_path
from .sources.workbooks import read_report_sheets
from .storage import job_folder


def _t(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables(spark, folder)


def _written(spark: SparkSession, df: DataFrame, folder: str, job: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Writes a dataset and returns it read back; partitions that get no rows this time are emptied."""
    path = job_folder(spark, folder, job)
    replace_partitions(df, path, df.schema, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# --- the filed reports -------------------------------------------------------


def withholding_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detail of the configured filer and period, written as the detail dataset."""
    df = detail.withholding_detail(_t(spark, folder), DEFAULT_CONFIG)
    return _written(spark, df, folder, "withholding_detail", ("period",))


def company_withholding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the configured filer and period, written as the summary dataset."""
    df = summary.company_withholding_summary(_t(spark, folder), DEFAULT_CONFIG)
    return _written(spark, df, folder, "company_withholding_summary", ("filer_tax_id",))


def payables_withholding_detail(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payables_withholding_detail(_t(spark, folder), DEFAULT_CONFIG)


def multi_filer_detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail.multi_filer_detail(_t(spark, folder), DEFAULT_CONFIG)


def multi_filer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.multi_filer_summary(_t(spark, folder), DEFAULT_CONFIG)


def detail_reference_layout(spark: SparkSession, folder: str) -> DataFrame:
    return detail.detail_reference_layout(detail.withholding_detail(_t(spark, folder), DEFAULT_CONFIG))


def summary_reference_layout(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_reference_layout(summary.company_withholding_summary(_t(spark, folder), DEFAULT_CONFIG))


# --- detail building blocks -----------------------------------------------------


def scoped_movements(spark: SparkSession, folder: str) -> DataFrame:
    return detail.scoped_movements(_t(spark, folder), DEFAULT_CONFIG)


def movements_for_filer(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.movements_for_filer(_t(spark, folder), DEFAULT_CONFIG)


def party_join(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.party_join(_t(spark, folder))


def account_description_join(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.account_description_join(_t(spark, folder))


def movement_balance_join(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.movement_balance_join(_t(spark, folder))


def detail_group_sums(spark: SparkSession, folder: str) -> DataFrame:
    return detail.detail_group_sums(_t(spark, folder), DEFAULT_CONFIG)


def detail_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return detail.detail_rejects(_t(spark, folder), DEFAULT_CONFIG)


def rule_attachment(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.rule_attachment(_t(spark, folder))


def company_consolidation(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.company_consolidation(_t(spark, folder), DEFAULT_CONFIG)


def party_type_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.party_type_normalize(_t(spark, folder))


def balance_withholding(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.balance_withholding(_t(spark, folder), DEFAULT_CONFIG)


# --- summary building blocks ----------------------------------------------------


def closing_by_account_group(spark: SparkSession, folder: str) -> DataFrame:
    return summary.closing_by_account_group(_t(spark, folder), DEFAULT_CONFIG)


def summary_account_scope(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_account_scope(_t(spark, folder), DEFAULT_CONFIG)


# --- payables building blocks ---------------------------------------------------


def payables_workbook_read(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payables_workbook_read(_t(spark, folder), DEFAULT_CONFIG)


def normalize_sheet_ids(spark: SparkSession, folder: str) -> DataFrame:
    return payables.normalize_sheet_ids(_t(spark, folder).payables)


def payables_sums(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payables_sums(_t(spark, folder), DEFAULT_CONFIG)


def payable_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payable_distinct_keys(payables.payables_sums(_t(spark, folder), DEFAULT_CONFIG))


def party_type_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payables.party_type_lookup(payables.payables_sums(t, DEFAULT_CONFIG), t.parties, small=t.small("parties"))


def account_description_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payables.account_description_lookup(
        payables.payables_sums(t, DEFAULT_CONFIG), t.accounts, DEFAULT_CONFIG, small=t.small("accounts")
    )


def payables_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return payables.payables_enrichment(
        payables.payables_sums(t, DEFAULT_CONFIG), t.parties, t.accounts, DEFAULT_CONFIG, t.small("parties"), t.small("accounts")
    )


def payables_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return payables.payables_rejects(_t(spark, folder), DEFAULT_CONFIG)


# --- data quality ---------------------------------------------------------------


def duplicate_tax_id_parties(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_tax_id_parties(_t(spark, folder))


def orphan_postings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_postings(_t(spark, folder))


def postings_without_balance(spark: SparkSession, folder: str) -> DataFrame:
    return quality.postings_without_balance(_t(spark, folder))


def balance_continuity_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.balance_continuity_breaks(_t(spark, folder))


def stored_closing_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stored_closing_mismatch(_t(spark, folder))


def late_postings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_postings(_t(spark, folder))


def redelivered_postings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivered_postings(_t(spark, folder))


def rules_table_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rules_table_validation(_t(spark, folder))


def unmatched_rule_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_rule_descriptions(_t(spark, folder), DEFAULT_CONFIG)


def description_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    return quality.description_near_misses(_t(spark, folder))


def chart_description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.chart_description_conflicts(_t(spark, folder))


def vendor_name_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return quality.vendor_name_mismatches(_t(spark, folder), DEFAULT_CONFIG)


# --- corrections to filed returns ------------------------------------------------


def double_posted_withholding(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.double_posted_withholding(_t(spark, folder))


def liability_ageing(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.liability_ageing(_t(spark, folder))


def summary_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.summary_restatements(_t(spark, folder))


def payables_missing_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.payables_missing_tax_ids(_t(spark, folder))


# --- analytics over the all-filer reports ---------------------------------------


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return detail.multi_filer_detail(_t(spark, folder), DEFAULT_CONFIG)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.multi_filer_summary(_t(spark, folder), DEFAULT_CONFIG)


def withholding_by_concept(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.withholding_by_concept(_detail(spark, folder))


def party_withholding_certificate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.party_withholding_certificate(_detail(spark, folder))


def monthly_liability_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_liability_change(_summary(spark, folder))


def detail_summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.detail_summary_reconciliation(_detail(spark, folder), _summary(spark, folder))


def top_withholding_parties(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_withholding_parties(_detail(spark, folder))


def concept_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.concept_grouping_sets(_detail(spark, folder))


def company_party_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.company_party_concentration(_detail(spark, folder))


def liability_outlier_months(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.liability_outlier_months(_summary(spark, folder))


def account_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_hierarchy_rollup(_t(spark, folder))


def payables_ledger_match(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.payables_ledger_match(_t(spark, folder), DEFAULT_CONFIG)


def balance_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.balance_rollforward(_t(spark, folder))


# --- jobs that write tables -------------------------------------------------------


def withholding_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Detail and summary of every filer and period of 2025, written partitioned by filer and period."""
    return refresh.withholding_report_run(_t(spark, folder), job_folder(spark, folder, "withholding_report_run"))


def ledger_extract_load(spark: SparkSession, folder: str) -> DataFrame:
    """The postings landed by period, unusable rows quarantined."""
    return landing.ledger_extract_load(
        spark, table_path(folder, "movements"), job_folder(spark, folder, "ledger_extract_load")
    )


def balances_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The balance extractions merged into the current balance table."""
    return landing.balances_current_upsert(
        spark, table_path(folder, "balances"), job_folder(spark, folder, "balances_current_upsert")
    )


def detail_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The all-filer detail table built before a load cutoff, then refreshed by the later postings."""
    return refresh.detail_incremental_refresh(_t(spark, folder), job_folder(spark, folder, "detail_incremental_refresh"))


def detail_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of the all-filer detail with the closes at which it stood, written as a table."""
    path = job_folder(spark, folder, "detail_history")
    history.detail_history(_t(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- approximations, samples and identity ----------------------------------------


def approx_distinct_parties(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_parties(_t(spark, folder))


def approx_withheld_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_withheld_quantiles(_detail(spark, folder))


def posting_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.posting_heavy_hitters(_t(spark, folder))


def audit_sample_postings(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.audit_sample_postings(_t(spark, folder))


def party_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.party_identity_clusters(_t(spark, folder))


def cluster_withholding_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return identity.cluster_withholding_totals(detail.multi_filer_detail(t, DEFAULT_CONFIG), t)


def credit_settlements(spark: SparkSession, folder: str) -> DataFrame:
    return settlements.credit_settlements(_t(spark, folder))


def liability_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return levels.liability_level_changes(_summary(spark, folder))


def vendor_party_match(spark: SparkSession, folder: str) -> DataFrame:
    return matching.vendor_party_match(_t(spark, folder))


def payables_inbox_load(spark: SparkSession, folder: str) -> DataFrame:
    """The raw workbooks of the inbox landed as rows, faulty and repeated files listed beside them."""
    return inbox.payables_inbox_load(_t(spark, folder), job_folder(spark, folder, "payables_inbox_load"))


def missing_counter_postings(spark: SparkSession, folder: str) -> DataFrame:
    return vouchers.missing_counter_postings(_t(spark, folder))


# --- closing a month or a year -------------------------------------------------------


def complete_monthly_return(spark: SparkSession, folder: str) -> DataFrame:
    """Every filer's monthly return with the payables company's lines, written by filer and month."""
    return close.write_monthly_return(_t(spark, folder), job_folder(spark, folder, "complete_monthly_return"))


def year_opening_check(spark: SparkSession, folder: str) -> DataFrame:
    return close.year_opening_check(_t(spark, folder))


def rounded_certificates(spark: SparkSession, folder: str) -> DataFrame:
    return close.rounded_certificates(_detail(spark, folder))


# --- workbooks --------------------------------------------------------------------


def report_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """One two-sheet workbook per filer and period, built in parallel; returns what was written."""
    t = _t(spark, folder)
    cfg = DEFAULT_CONFIG.for_all_filers()
    target = job_folder(spark, folder, "report_workbook_export")
    return export_workbooks(refresh.detail_for(t, cfg), refresh.summary_for(t, cfg), target)


def payables_workbook_export(spark: SparkSession, folder: str) -> DataFrame:
    """The payables detail as a one-sheet workbook; returns the rows that the written file holds."""
    path = f"{job_folder(spark, folder, 'payables_workbook_export')}/payables-{DEFAULT_CONFIG.payables_period}.xlsx"
    rows = payables.payables_withholding_detail(_t(spark, folder), DEFAULT_CONFIG, ordered=False)
    headers = {name: DETAIL_HEADERS[name] for name in PAYABLES_DETAIL.fieldNames()}
    sheets = export_one_workbook(rows, headers, path, ["tax_id", "party_name", "account"])
    return read_report_sheets(sheets, PAYABLES_SHEET)


# --- models -------------------------------------------------------------------------


def party_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learned.party_type_classifier(_t(spark, folder))


def description_rule_matcher(spark: SparkSession, folder: str) -> DataFrame:
    return learned.description_rule_matcher(_t(spark, folder), DEFAULT_CONFIG)


def withholding_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learned.withholding_forecast(_summary(spark, folder))


def posting_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    return learned.posting_anomaly_scores(_t(spark, folder))


def party_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    return quality.party_check_digits(_t(spark, folder))


def late_posting_impact(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.late_posting_impact(_t(spark, folder))
