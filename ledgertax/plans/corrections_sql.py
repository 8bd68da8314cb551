"""Reference SQL (DuckDB dialect) stating what the correction queries return."""

from .payables_sql import PAYABLES_WITHHOLDING_DETAIL_SQL
from .summary_sql import MULTI_FILER_SUMMARY_SQL

_POSTINGS = """
WITH m AS (
  SELECT DISTINCT posting_id, period, company_id, chart_id, account, party_id, amount FROM movements
  WHERE account LIKE '2519%' AND length(account) = 12 AND company_id IS NOT NULL AND amount IS NOT NULL
)"""

# Withholding entered twice in a month.
DOUBLE_POSTED_WITHHOLDING_SQL = _POSTINGS + """
SELECT period, company_id, chart_id, account, party_id, amount, count(*) AS postings,
       CAST(amount * (count(*) - 1) AS DECIMAL(38,2)) AS excess, list(posting_id ORDER BY posting_id) AS posting_ids
FROM m WHERE party_id IS NOT NULL AND amount <> 0
GROUP BY period, company_id, chart_id, account, party_id, amount HAVING count(*) > 1
"""

# Credits still open after all debits, oldest settled first; the debits up to a month's turn are compared with the credits before it.
LIABILITY_AGEING_SQL = _POSTINGS + """,
c AS (SELECT company_id, chart_id, account, period, -sum(amount) AS credited FROM m WHERE amount < 0 AND period <= 202512 GROUP BY ALL),
d AS (SELECT company_id, chart_id, account, sum(amount) AS paid FROM m WHERE amount > 0 AND period <= 202512 GROUP BY ALL),
o AS (
  SELECT c.*, greatest(0, coalesce(d.paid, 0) - coalesce((
           SELECT sum(e.credited) FROM c e WHERE e.company_id = c.company_id AND e.account = c.account
             AND e.chart_id IS NOT DISTINCT FROM c.chart_id AND e.period < c.period), 0)) AS left_to_settle
  FROM c LEFT JOIN d ON d.company_id = c.company_id AND d.account = c.account AND d.chart_id IS NOT DISTINCT FROM c.chart_id
)
SELECT company_id, chart_id, account, period, CAST(credited AS DECIMAL(38,2)) AS credited,
       CAST(credited - left_to_settle AS DECIMAL(38,2)) AS open_amount,
       CAST((2025 - period // 100) * 12 + 12 - period % 100 AS INTEGER) AS age_months
FROM o WHERE credited > left_to_settle
"""

_FILED = MULTI_FILER_SUMMARY_SQL.replace(
    "SELECT * FROM balances",
    """SELECT * FROM balances
  WHERE epoch_us(extracted_at) < epoch_us(make_timestamp(CAST(period // 100 AS BIGINT), CAST(period % 100 AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH + INTERVAL 10 DAY)""",
)

# The summary as filed against the summary now.
SUMMARY_RESTATEMENTS_SQL = f"""
WITH filed AS ({_FILED}), now AS ({MULTI_FILER_SUMMARY_SQL})
SELECT filer_tax_id, period, company_id, account_group, f.balance AS filed_balance, n.balance AS current_balance,
       coalesce(n.balance, 0) - coalesce(f.balance, 0) AS change
FROM filed f FULL JOIN now n USING (filer_tax_id, period, company_id, account_group)
WHERE f.balance IS DISTINCT FROM n.balance
"""

# Payables under unregistered tax IDs, with the tax ID the vendor's name points to.
PAYABLES_MISSING_TAX_IDS_SQL = f"""
WITH detail AS ({PAYABLES_WITHHOLDING_DETAIL_SQL}),
p AS (
  SELECT ltrim(tax_id, '0') AS id, upper(trim(regexp_replace(party_name, '[\\s\\x0B\\p{{Z}}]+', ' ', 'g'))) AS name
  FROM parties WHERE regexp_full_match(tax_id, '[0-9]+') AND ltrim(tax_id, '0') <> ''
),
v AS (
  SELECT tax_id, party_name, upper(trim(regexp_replace(party_name, '[\\s\\x0B\\p{{Z}}]+', ' ', 'g'))) AS name,
         CAST(sum(withheld) AS DECIMAL(38,2)) AS withheld
  FROM detail d WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.id = d.tax_id) GROUP BY ALL
)
SELECT v.tax_id, v.party_name, any_value(v.withheld) AS withheld, count(DISTINCT p.id) AS candidates,
       CASE WHEN count(DISTINCT p.id) = 1 THEN min(p.id) END AS proposed_tax_id
FROM v LEFT JOIN p ON v.name <> '' AND (p.name = v.name OR (length(v.name) >= 20 AND starts_with(p.name, v.name)))
GROUP BY v.tax_id, v.party_name
"""
