"""Reference SQL (DuckDB dialect) stating what the payables datasets contain."""

_ROWS = """
rows AS (
  SELECT source_file, sheet_name, row_number,
         CASE WHEN tax_id IS NULL OR isnan(tax_id) THEN '0' ELSE CAST(CAST(trunc(tax_id) AS BIGINT) AS VARCHAR) END AS tax_id,
         vendor_name,
         CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(18,2)) AS amount,
         CASE WHEN account IS NULL OR isnan(account) THEN '0' ELSE CAST(CAST(trunc(account) AS BIGINT) AS VARCHAR) END AS account
  FROM payables WHERE contains(source_file, 'Movimiento AP') AND sheet_name = 'AP'
),
sums AS (
  SELECT tax_id, vendor_name, account, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount, count(*) AS sheet_rows
  FROM rows WHERE account LIKE '2519%' AND vendor_name IS NOT NULL
  GROUP BY ALL
),
type_lookup AS (
  SELECT k.tax_id, p.party_id,
         CASE WHEN p.party_type = 'P' THEN 'J' WHEN p.party_type IN ('N', 'J', 'F') THEN p.party_type END AS party_type
  FROM (SELECT DISTINCT tax_id FROM sums) k
  JOIN parties p ON regexp_full_match(p.tax_id, '[0-9]+') AND regexp_full_match(k.tax_id, '[0-9]+')
                AND TRY_CAST(p.tax_id AS DECIMAL(38,0)) = TRY_CAST(k.tax_id AS DECIMAL(38,0))
),
description_lookup AS (
  SELECT a.account, a.description FROM accounts a
  WHERE a.chart_id = 14 AND a.account IN (SELECT account FROM sums)
),
enriched AS (
  SELECT s.tax_id, s.vendor_name, s.account, s.amount, t.party_type, d.description
  FROM sums s
  LEFT JOIN (SELECT tax_id, arg_max_null(party_type, party_id) AS party_type FROM type_lookup GROUP BY tax_id) t
         ON t.tax_id = s.tax_id
  LEFT JOIN (SELECT account, max(description) AS description FROM description_lookup GROUP BY account) d
         ON d.account = s.account
)"""

# Payables withholding detail of company 520117, period 202506, chart 14.
PAYABLES_WITHHOLDING_DETAIL_SQL = (
    "WITH" + _ROWS
    + """
SELECT e.account, e.tax_id, e.vendor_name AS party_name, e.party_type, e.description,
       CAST(520117 AS BIGINT) AS company_id, 'PA ARRIENDOS NORTE' AS company_name, CAST(0 AS DECIMAL(18,2)) AS opening,
       e.amount, CAST(e.amount AS DECIMAL(38,2)) AS closing, CAST(202506 AS INTEGER) AS period, CAST(14 AS INTEGER) AS chart_id,
       CASE WHEN r.rate = 0 THEN 0.0 ELSE CAST(e.amount AS DOUBLE) / r.rate END AS base,
       CAST(e.amount * r.sign AS DECIMAL(38,2)) AS withheld, r.concept
FROM enriched e JOIN withholding_rules r ON r.description = e.description
WHERE e.amount <> 0
ORDER BY e.tax_id, e.vendor_name, e.account"""
)

# Selected workbook rows, NaN read as NULL.
PAYABLES_WORKBOOK_READ_SQL = """
SELECT source_file, row_number,
       CASE WHEN isnan(tax_id) THEN NULL ELSE tax_id END AS tax_id, vendor_name,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       CASE WHEN isnan(account) THEN NULL ELSE account END AS account
FROM payables WHERE contains(source_file, 'Movimiento AP') AND sheet_name = 'AP'
"""

# Text codes of the sheet's tax ID and account cells.
NORMALIZE_SHEET_IDS_SQL = """
SELECT source_file, sheet_name, row_number,
       CASE WHEN tax_id IS NULL OR isnan(tax_id) THEN '0' ELSE CAST(CAST(trunc(tax_id) AS BIGINT) AS VARCHAR) END AS tax_id_text,
       CASE WHEN account IS NULL OR isnan(account) THEN '0' ELSE CAST(CAST(trunc(account) AS BIGINT) AS VARCHAR) END AS account_text
FROM payables
"""

# Sums per tax ID, vendor name and account.
PAYABLES_SUMS_SQL = "WITH" + _ROWS + "\nSELECT tax_id, vendor_name, account, amount, sheet_rows FROM sums"

# The distinct lookup keys of the sums.
PAYABLE_DISTINCT_KEYS_SQL = (
    "WITH" + _ROWS
    + "\nSELECT DISTINCT 'tax_id' AS kind, tax_id AS value FROM sums UNION ALL SELECT DISTINCT 'account', account FROM sums"
)

# Parties registered under the payables' tax IDs.
PARTY_TYPE_LOOKUP_SQL = "WITH" + _ROWS + "\nSELECT tax_id, party_id, party_type FROM type_lookup"

# Chart-14 descriptions of the payables' accounts.
ACCOUNT_DESCRIPTION_LOOKUP_SQL = "WITH" + _ROWS + "\nSELECT account, description FROM description_lookup"

# Sums with party type and description, one row per group.
PAYABLES_ENRICHMENT_SQL = "WITH" + _ROWS + "\nSELECT tax_id, vendor_name, account, amount, party_type, description FROM enriched"

# Selected rows the payables detail leaves out, with the first reason.
PAYABLES_REJECTS_SQL = (
    "WITH" + _ROWS
    + """
SELECT r.source_file, r.row_number,
       CASE WHEN NOT r.account LIKE '2519%' THEN 'no_account'
            WHEN r.vendor_name IS NULL THEN 'no_vendor'
            WHEN e.description IS NULL OR e.description NOT IN (SELECT description FROM withholding_rules) THEN 'no_rule'
            WHEN e.amount = 0 THEN 'nets_to_zero' END AS reason
FROM rows r LEFT JOIN enriched e ON e.tax_id = r.tax_id AND e.vendor_name = r.vendor_name AND e.account = r.account
WHERE reason IS NOT NULL"""
)

# The rows of the payables workbook, with their place in it.
PAYABLES_WORKBOOK_EXPORT_SQL = f"""
WITH d AS ({PAYABLES_WITHHOLDING_DETAIL_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY tax_id, party_name, account) - 1 AS place FROM d)
SELECT 'Sheet' || (place // 1048575 + 1) AS sheet_name, CAST(place % 1048575 + 2 AS INTEGER) AS row_number,
       account AS CUENTA, tax_id AS NIT_TERCERO, party_name AS NOMBRE_TERCERO, party_type AS TIPO, description AS DESCRIPCION,
       company_id AS CODIGO_EMPRESA, company_name AS NOMBRE_EMPRESA, CAST(opening AS DOUBLE) AS INICIAL, CAST(amount AS DOUBLE) AS VALOR,
       CAST(closing AS DOUBLE) AS SALDO, period AS PERIODO, chart_id AS ETCT, base AS BASE, CAST(withheld AS DOUBLE) AS RETENCION, concept AS CONCEPTO
FROM n
"""
