"""Reference SQL (DuckDB dialect) stating what the summary datasets contain."""

_CURRENT = """
current_balances AS (
  SELECT * FROM balances
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
)"""

_SUMS = """
sums AS (
  SELECT c.filer_tax_id, b.period, c.company_id, c.company_name, substr(b.account, 1, 4) AS account_group,
         sum(b.closing) AS s
  FROM current_balances b JOIN companies c ON c.company_id = b.company_id
  WHERE b.period BETWEEN {period_from} AND {period_to} AND {filer_condition} AND b.account LIKE '2519%'
    AND regexp_full_match(trim(b.account), '[0-9]+')
    AND TRY_CAST(trim(b.account) AS DECIMAL(38,0)) BETWEEN 2519 AND 251905059999
  GROUP BY ALL
),
summary AS (
  SELECT filer_tax_id, period, company_id, company_name, account_group,
         CAST(round_even(s / 1000, 0) * 1000 AS BIGINT) AS balance
  FROM sums WHERE s <> 0 AND company_id NOT IN (611001, 611002, 611003)
)"""

# The summary of filer 901234561, period 202506.
COMPANY_WITHHOLDING_SUMMARY_SQL = (
    "WITH" + _CURRENT + "," + _SUMS.format(period_from=202506, period_to=202506, filer_condition="c.filer_tax_id = '901234561'")
    + "\nSELECT company_id, company_name, filer_tax_id, account_group, balance FROM summary"
)

# The summary of every filer and period.
MULTI_FILER_SUMMARY_SQL = (
    "WITH" + _CURRENT + "," + _SUMS.format(period_from=202401, period_to=202512, filer_condition="c.filer_tax_id IS NOT NULL")
    + "\nSELECT filer_tax_id, period, company_id, company_name, account_group, balance FROM summary"
)

# The summary under its filed headers.
SUMMARY_REFERENCE_LAYOUT_SQL = (
    "WITH" + _CURRENT + "," + _SUMS.format(period_from=202506, period_to=202506, filer_condition="c.filer_tax_id = '901234561'")
    + "\nSELECT company_id AS COD, company_name AS NOM, filer_tax_id AS NIT, account_group AS CTA, balance AS SALD FROM summary"
)

# Closing balances per period, company and account group, unfiltered.
CLOSING_BY_ACCOUNT_GROUP_SQL = (
    "WITH" + _CURRENT
    + """
SELECT b.period, c.company_id, c.company_name, c.filer_tax_id, substr(b.account, 1, 4) AS account_group,
       CAST(sum(b.closing) AS DECIMAL(38,2)) AS closing
FROM current_balances b JOIN companies c ON c.company_id = b.company_id
GROUP BY ALL"""
)

# Which balance accounts the summary's prefix and numeric range admit.
SUMMARY_ACCOUNT_SCOPE_SQL = """
WITH a AS (
  SELECT DISTINCT account FROM balances
), n AS (
  SELECT account, account LIKE '2519%' AS has_prefix,
         CASE WHEN regexp_full_match(trim(account), '[0-9]+') THEN TRY_CAST(trim(account) AS DECIMAL(38,0)) END AS as_number
  FROM a
)
SELECT account, has_prefix, as_number,
       CASE WHEN as_number IS NOT NULL THEN as_number BETWEEN 2519 AND 251905059999 END AS in_range,
       has_prefix AND coalesce(as_number BETWEEN 2519 AND 251905059999, false) AS admitted
FROM n
"""

# CTEs ending in ``summary`` (all filers and periods), to follow CTEs that define ``current_balances``.
ALL_FILER_SUMMARY_CTES = _SUMS.format(period_from=202401, period_to=202512, filer_condition="c.filer_tax_id IS NOT NULL")

# The same, standing alone.
ALL_FILER_SUMMARY_ONLY_CTES = "WITH" + _CURRENT + "," + ALL_FILER_SUMMARY_CTES
