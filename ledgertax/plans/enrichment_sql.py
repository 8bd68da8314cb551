"""Reference SQL (DuckDB dialect) for postings and balances joined with master data."""

_CURRENT = """
current_balances AS (
  SELECT * FROM balances
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
)"""

# Postings of period 202506 of the companies of filer 901234561.
MOVEMENTS_FOR_FILER_SQL = """
SELECT DISTINCT m.posting_id, m.company_id, c.company_name, c.filer_tax_id, m.account, m.party_id, m.amount
FROM movements m JOIN companies c ON c.company_id = m.company_id
WHERE m.period = 202506 AND c.filer_tax_id = '901234561'
"""

# Every posting with its counterparty.
PARTY_JOIN_SQL = """
SELECT m.posting_id, m.party_id, p.tax_id, p.party_name, p.party_type
FROM (SELECT DISTINCT posting_id, party_id FROM movements) m LEFT JOIN parties p ON p.party_id = m.party_id
"""

# Every posting with each description of its account in its chart.
ACCOUNT_DESCRIPTION_JOIN_SQL = """
SELECT m.posting_id, m.account, m.chart_id, a.description
FROM (SELECT DISTINCT posting_id, account, chart_id FROM movements) m
LEFT JOIN accounts a ON a.account = m.account AND a.chart_id = m.chart_id
"""

# Every posting beside its current balance row.
MOVEMENT_BALANCE_JOIN_SQL = (
    "WITH" + _CURRENT
    + """
SELECT m.posting_id, m.period, m.company_id, m.chart_id, m.account, m.party_id, m.amount, b.opening, b.closing
FROM (SELECT DISTINCT posting_id, period, company_id, chart_id, account, party_id, amount FROM movements) m
LEFT JOIN current_balances b ON b.period = m.period AND b.company_id = m.company_id AND b.chart_id = m.chart_id
                            AND b.account = m.account AND b.party_id = m.party_id"""
)

# Account rows whose description is a rule's.
RULE_ATTACHMENT_SQL = """
SELECT a.account, a.chart_id, a.description, r.rate, r.sign, r.concept
FROM accounts a JOIN withholding_rules r ON r.description = a.description
"""

# Reported code and name of each company after consolidation.
COMPANY_CONSOLIDATION_SQL = """
WITH c AS (
  SELECT company_id, company_name,
         CASE WHEN contains(company_name, 'GRUPO ALBORADA') THEN CAST(480210 AS BIGINT) ELSE company_id END AS reported_id
  FROM companies
)
SELECT company_id, company_name, reported_id,
       CASE WHEN reported_id = 480210 THEN 'PA GRUPO ALBORADA - CONSOLIDADORA' ELSE company_name END AS reported_name
FROM c
"""

# Raw and normalised counterparty type.
PARTY_TYPE_NORMALIZE_SQL = """
SELECT party_id, party_type,
       CASE WHEN party_type = 'P' THEN 'J' WHEN party_type IN ('N', 'J', 'F') THEN party_type END AS normalized_type
FROM parties
"""

# Withholding from stored closing balances of filer 901234561, period 202506.
BALANCE_WITHHOLDING_SQL = (
    "WITH" + _CURRENT
    + """,
ruled AS (
  SELECT DISTINCT a.account, a.chart_id, a.description, r.rate, r.sign, r.concept
  FROM accounts a JOIN withholding_rules r ON r.description = a.description
),
scoped AS (
  SELECT b.*, u.description, u.rate, u.sign, u.concept, CAST(abs(b.closing) AS DECIMAL(38,2)) AS amt
  FROM current_balances b
  JOIN ruled u ON u.account = b.account AND u.chart_id = b.chart_id
  WHERE b.period = 202506 AND b.account LIKE '2519%' AND length(b.account) = 12 AND b.closing <> 0
    AND b.company_id IN (SELECT company_id FROM companies WHERE filer_tax_id = '901234561')
)
SELECT period, company_id, chart_id, account, party_id, description, amt AS amount,
       CASE WHEN rate = 0 THEN 0.0 ELSE CAST(amt AS DOUBLE) / rate END AS base,
       CAST(amt * sign AS DECIMAL(38,2)) AS withheld, concept
FROM scoped"""
)
