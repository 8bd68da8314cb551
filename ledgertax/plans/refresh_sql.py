"""Reference SQL (DuckDB dialect) for the tables the writing jobs produce."""

from .detail_sql import _FIGURES, _GROUPS, _LEDGER, MULTI_FILER_DETAIL_SQL
from .summary_sql import _SUMS

_YEAR_2025 = dict(period_from=202501, period_to=202512, filer_condition="c.filer_tax_id IS NOT NULL")

# Rows and totals written per dataset, filer and period of 2025.
WITHHOLDING_REPORT_RUN_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_YEAR_2025) + "," + _FIGURES + "," + _SUMS.format(**_YEAR_2025)
    + """
SELECT 'detail' AS dataset, filer_tax_id, period, count(*) AS row_count, CAST(sum(withheld) AS DECIMAL(38,2)) AS total
FROM detail GROUP BY ALL
UNION ALL
SELECT 'summary', filer_tax_id, period, count(*), CAST(sum(balance) AS DECIMAL(38,2)) FROM summary GROUP BY ALL"""
)

# Usable postings, once each.
LEDGER_EXTRACT_LOAD_SQL = """
SELECT DISTINCT * FROM movements WHERE company_id IS NOT NULL AND account IS NOT NULL AND amount IS NOT NULL
"""

# The latest extraction of every balance key.
BALANCES_CURRENT_UPSERT_SQL = """
SELECT period, company_id, chart_id, account, party_id, opening, closing, extracted_at FROM balances
QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
"""

# After the refresh the table is the all-filer detail.
DETAIL_INCREMENTAL_REFRESH_SQL = MULTI_FILER_DETAIL_SQL
