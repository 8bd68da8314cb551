"""Reference SQL (DuckDB dialect) stating what the detail datasets contain.

Each constant is a self-contained query over views named after the input
tables, with the standard parameters written in.  The tests run them in
DuckDB and compare the rows with the Spark plans.
"""

# Postings once per posting_id, balances as they stand.
_LEDGER = """
postings AS (SELECT DISTINCT * FROM movements),
current_balances AS (
  SELECT * FROM balances
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
)"""

_GROUPS = """
groups AS (
  SELECT c.filer_tax_id, m.account, p.tax_id, p.party_name, p.party_type, a.description, m.company_id, c.company_name,
         b.opening, b.closing AS stored_closing, m.period, m.chart_id,
         CAST(sum(m.amount) AS DECIMAL(38,2)) AS movement, count(*) AS postings
  FROM postings m
  JOIN companies c ON c.company_id = m.company_id
  LEFT JOIN parties p ON p.party_id = m.party_id
  LEFT JOIN accounts a ON a.account = m.account AND a.chart_id = m.chart_id
  LEFT JOIN current_balances b ON b.period = m.period AND b.company_id = m.company_id AND b.chart_id = m.chart_id
                              AND b.account = m.account AND b.party_id = m.party_id
  WHERE m.period BETWEEN {period_from} AND {period_to} AND m.account LIKE '2519%' AND length(m.account) = 12
    AND m.company_id BETWEEN 1000 AND 899999 AND {filer_condition}
  GROUP BY ALL
)"""

_FIGURES = """
ruled AS (
  SELECT g.*, r.rate, r.sign, r.concept, CAST(g.movement + g.opening AS DECIMAL(38,2)) AS closing
  FROM groups g JOIN withholding_rules r ON r.description = g.description
  WHERE g.company_id <> 520117
),
figures AS (
  SELECT *, CAST(abs(closing) AS DECIMAL(38,2)) AS amt,
         CASE WHEN contains(company_name, 'GRUPO ALBORADA') THEN CAST(480210 AS BIGINT) ELSE company_id END AS reported_id
  FROM ruled WHERE closing IS NULL OR closing <> 0
),
detail AS (
  SELECT filer_tax_id, account, tax_id, party_name, party_type, description,
         reported_id AS company_id,
         CASE WHEN reported_id = 480210 THEN 'PA GRUPO ALBORADA - CONSOLIDADORA' ELSE company_name END AS company_name,
         opening, amt AS amount, closing, period, chart_id,
         CASE WHEN rate = 0 THEN 0.0 ELSE CAST(amt AS DOUBLE) / rate END AS base,
         CAST(amt * sign AS DECIMAL(38,2)) AS withheld, concept,
         concept || CASE party_type WHEN 'J' THEN ' JURIDICA' WHEN 'N' THEN ' NATURAL' WHEN 'F' THEN ' POR DETERMINAR' END
           AS concept_type
  FROM figures
)"""

_DETAIL_COLUMNS = (
    "account, tax_id, party_name, party_type, description, company_id, company_name, opening, amount, closing, "
    "period, chart_id, base, withheld, concept, concept_type"
)

_ONE_FILER = dict(period_from=202506, period_to=202506, filer_condition="c.filer_tax_id = '901234561'")
_ALL_FILERS = dict(period_from=202401, period_to=202512, filer_condition="c.filer_tax_id IS NOT NULL")

# The withholding detail of filer 901234561, period 202506.
WITHHOLDING_DETAIL_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ONE_FILER) + "," + _FIGURES + f"\nSELECT {_DETAIL_COLUMNS} FROM detail"
)

# The detail of every filer and period, the filer leading.
MULTI_FILER_DETAIL_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ALL_FILERS) + "," + _FIGURES
    + f"\nSELECT filer_tax_id, {_DETAIL_COLUMNS} FROM detail"
)

# The grouped postings of the detail before rules.
DETAIL_GROUP_SUMS_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ONE_FILER)
    + "\nSELECT account, tax_id, party_name, party_type, description, company_id, company_name, opening, stored_closing, "
    "period, chart_id, movement, postings FROM groups"
)

# Grouped postings the detail drops, with the first reason.
DETAIL_REJECTS_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ONE_FILER)
    + """,
reasons AS (
  SELECT g.*, CASE
      WHEN NOT EXISTS (SELECT 1 FROM withholding_rules r WHERE r.description = g.description) THEN 'no_rule'
      WHEN g.company_id = 520117 THEN 'excluded_company'
      WHEN g.movement + g.opening = 0 THEN 'settled' END AS reason
  FROM groups g
)
SELECT account, tax_id, party_name, party_type, description, company_id, company_name, opening, stored_closing,
       period, chart_id, movement, reason
FROM reasons WHERE reason IS NOT NULL"""
)

# The detail under its filed headers.
DETAIL_REFERENCE_LAYOUT_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ONE_FILER) + "," + _FIGURES
    + """
SELECT account AS CUENTA, tax_id AS NIT_TERCERO, party_name AS NOMBRE_TERCERO, party_type AS TIPO,
       description AS DESCRIPCION, company_id AS CODIGO_EMPRESA, company_name AS NOMBRE_EMPRESA, opening AS INICIAL,
       amount AS VALOR, closing AS SALDO, period AS PERIODO, chart_id AS ETCT, base AS BASE, withheld AS RETENCION,
       concept AS CONCEPTO, concept_type AS CONCEPTO_TIPO
FROM detail"""
)

# Postings in the detail's scope, all columns.
SCOPED_MOVEMENTS_SQL = """
SELECT DISTINCT * FROM movements
WHERE period BETWEEN 202506 AND 202506 AND account LIKE '2519%' AND length(account) = 12
  AND company_id BETWEEN 1000 AND 899999
"""

# CTEs ending in ``detail``: the detail of every filer and period, for queries built on it.
ALL_FILER_DETAIL_CTES = "WITH" + _LEDGER + "," + _GROUPS.format(**_ALL_FILERS) + "," + _FIGURES
