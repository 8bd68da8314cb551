"""Each query's Spark plan against its reference SQL run in DuckDB, on regular and odd data."""

import pytest

from ledgertax import jobs
from ledgertax.plans import analytics_sql, approximate_sql, close_sql, corrections_sql, identity_sql, detail_sql, enrichment_sql, payables_sql, quality_sql, summary_sql

from .compare import assert_same

CASES = {
    "withholding_detail": detail_sql.WITHHOLDING_DETAIL_SQL,
    "multi_filer_detail": detail_sql.MULTI_FILER_DETAIL_SQL,
    "detail_group_sums": detail_sql.DETAIL_GROUP_SUMS_SQL,
    "detail_rejects": detail_sql.DETAIL_REJECTS_SQL,
    "detail_reference_layout": detail_sql.DETAIL_REFERENCE_LAYOUT_SQL,
    "scoped_movements": detail_sql.SCOPED_MOVEMENTS_SQL,
    "company_withholding_summary": summary_sql.COMPANY_WITHHOLDING_SUMMARY_SQL,
    "multi_filer_summary": summary_sql.MULTI_FILER_SUMMARY_SQL,
    "summary_reference_layout": summary_sql.SUMMARY_REFERENCE_LAYOUT_SQL,
    "closing_by_account_group": summary_sql.CLOSING_BY_ACCOUNT_GROUP_SQL,
    "summary_account_scope": summary_sql.SUMMARY_ACCOUNT_SCOPE_SQL,
    "payables_withholding_detail": payables_sql.PAYABLES_WITHHOLDING_DETAIL_SQL,
    "payables_workbook_export": payables_sql.PAYABLES_WORKBOOK_EXPORT_SQL,
    "complete_monthly_return": close_sql.COMPLETE_MONTHLY_RETURN_SQL,
    "rounded_certificates": close_sql.ROUNDED_CERTIFICATES_SQL,
    "year_opening_check": close_sql.YEAR_OPENING_CHECK_SQL,
    "payables_workbook_read": payables_sql.PAYABLES_WORKBOOK_READ_SQL,
    "normalize_sheet_ids": payables_sql.NORMALIZE_SHEET_IDS_SQL,
    "payables_sums": payables_sql.PAYABLES_SUMS_SQL,
    "payable_distinct_keys": payables_sql.PAYABLE_DISTINCT_KEYS_SQL,
    "party_type_lookup": payables_sql.PARTY_TYPE_LOOKUP_SQL,
    "account_description_lookup": payables_sql.ACCOUNT_DESCRIPTION_LOOKUP_SQL,
    "payables_enrichment": payables_sql.PAYABLES_ENRICHMENT_SQL,
    "payables_rejects": payables_sql.PAYABLES_REJECTS_SQL,
    "movements_for_filer": enrichment_sql.MOVEMENTS_FOR_FILER_SQL,
    "party_join": enrichment_sql.PARTY_JOIN_SQL,
    "account_description_join": enrichment_sql.ACCOUNT_DESCRIPTION_JOIN_SQL,
    "movement_balance_join": enrichment_sql.MOVEMENT_BALANCE_JOIN_SQL,
    "rule_attachment": enrichment_sql.RULE_ATTACHMENT_SQL,
    "company_consolidation": enrichment_sql.COMPANY_CONSOLIDATION_SQL,
    "party_type_normalize": enrichment_sql.PARTY_TYPE_NORMALIZE_SQL,
    "balance_withholding": enrichment_sql.BALANCE_WITHHOLDING_SQL,
    "duplicate_tax_id_parties": quality_sql.DUPLICATE_TAX_ID_PARTIES_SQL,
    "orphan_postings": quality_sql.ORPHAN_POSTINGS_SQL,
    "postings_without_balance": quality_sql.POSTINGS_WITHOUT_BALANCE_SQL,
    "balance_continuity_breaks": quality_sql.BALANCE_CONTINUITY_BREAKS_SQL,
    "stored_closing_mismatch": quality_sql.STORED_CLOSING_MISMATCH_SQL,
    "late_postings": quality_sql.LATE_POSTINGS_SQL,
    "redelivered_postings": quality_sql.REDELIVERED_POSTINGS_SQL,
    "rules_table_validation": quality_sql.RULES_TABLE_VALIDATION_SQL,
    "unmatched_rule_descriptions": quality_sql.UNMATCHED_RULE_DESCRIPTIONS_SQL,
    "description_near_misses": quality_sql.DESCRIPTION_NEAR_MISSES_SQL,
    "chart_description_conflicts": quality_sql.CHART_DESCRIPTION_CONFLICTS_SQL,
    "vendor_name_mismatches": quality_sql.VENDOR_NAME_MISMATCHES_SQL,
    "withholding_by_concept": analytics_sql.WITHHOLDING_BY_CONCEPT_SQL,
    "party_withholding_certificate": analytics_sql.PARTY_WITHHOLDING_CERTIFICATE_SQL,
    "monthly_liability_change": analytics_sql.MONTHLY_LIABILITY_CHANGE_SQL,
    "detail_summary_reconciliation": analytics_sql.DETAIL_SUMMARY_RECONCILIATION_SQL,
    "top_withholding_parties": analytics_sql.TOP_WITHHOLDING_PARTIES_SQL,
    "concept_grouping_sets": analytics_sql.CONCEPT_GROUPING_SETS_SQL,
    "company_party_concentration": analytics_sql.COMPANY_PARTY_CONCENTRATION_SQL,
    "liability_outlier_months": analytics_sql.LIABILITY_OUTLIER_MONTHS_SQL,
    "account_hierarchy_rollup": analytics_sql.ACCOUNT_HIERARCHY_ROLLUP_SQL,
    "payables_ledger_match": analytics_sql.PAYABLES_LEDGER_MATCH_SQL,
    "balance_rollforward": analytics_sql.BALANCE_ROLLFORWARD_SQL,
    "posting_heavy_hitters": approximate_sql.POSTING_HEAVY_HITTERS_SQL,
    "party_identity_clusters": identity_sql.PARTY_IDENTITY_CLUSTERS_SQL,
    "double_posted_withholding": corrections_sql.DOUBLE_POSTED_WITHHOLDING_SQL,
    "liability_ageing": corrections_sql.LIABILITY_AGEING_SQL,
    "summary_restatements": corrections_sql.SUMMARY_RESTATEMENTS_SQL,
    "payables_missing_tax_ids": corrections_sql.PAYABLES_MISSING_TAX_IDS_SQL,
    "cluster_withholding_totals": identity_sql.CLUSTER_WITHHOLDING_TOTALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, data):
    folder = request.getfixturevalue(data)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, CASES[name])


EXTRA = {
    "party_check_digits": quality_sql.PARTY_CHECK_DIGITS_SQL,
    "late_posting_impact": analytics_sql.LATE_POSTING_IMPACT_SQL,
}


@pytest.mark.parametrize("name", sorted(EXTRA))
def test_added_queries_match_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, EXTRA[name])


def test_check_digit_known_values(spark):
    from ledgertax.functions.scalar import tax_id_check_digit

    # Made-up tax IDs with digits worked by hand under the modulo-11 weights.
    df = spark.createDataFrame([("800197268",), ("0800197268",), ("1",), ("12a",), (None,)], "t string")
    got = [r[0] for r in df.select(tax_id_check_digit("t")).collect()]
    # 800197268: 8*41+0*37+0*29+1*23+9*19+7*17+2*13+6*7+8*3 = 733; 733 % 11 = 7 -> 11 - 7 = 4
    # 1: 1*3 = 3 -> 8
    assert got == [4, 4, 8, None, None]
