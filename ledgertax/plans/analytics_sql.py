"""Reference SQL (DuckDB dialect) for the analytics over the all-filer reports."""

import re

from .detail_sql import _ALL_FILERS, _FIGURES, _GROUPS, _LEDGER, ALL_FILER_DETAIL_CTES
from .payables_sql import PAYABLES_WITHHOLDING_DETAIL_SQL
from .summary_sql import ALL_FILER_SUMMARY_CTES, ALL_FILER_SUMMARY_ONLY_CTES

_PREVIOUS = "CASE WHEN {p} % 100 = 1 THEN {p} - 89 ELSE {p} - 1 END"

# Detail totals per filer, period, concept and party type.
WITHHOLDING_BY_CONCEPT_SQL = ALL_FILER_DETAIL_CTES + """
SELECT filer_tax_id, period, concept, party_type, count(*) AS detail_rows, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(CAST(base AS DECIMAL(38,6))) AS DOUBLE) AS base, CAST(sum(withheld) AS DECIMAL(38,2)) AS withheld
FROM detail GROUP BY ALL"""

# Yearly certificate figures per filer, tax ID and concept.
PARTY_WITHHOLDING_CERTIFICATE_SQL = ALL_FILER_DETAIL_CTES + """
SELECT filer_tax_id, CAST(period // 100 AS INTEGER) AS year, tax_id, concept, max(party_name) AS party_name,
       CAST(sum(CAST(base AS DECIMAL(38,6))) AS DOUBLE) AS base, CAST(sum(withheld) AS DECIMAL(38,2)) AS withheld, CAST(count(DISTINCT period) AS INTEGER) AS periods
FROM detail GROUP BY ALL"""

# Month-over-month change of the rounded liability.
MONTHLY_LIABILITY_CHANGE_SQL = ALL_FILER_SUMMARY_ONLY_CTES + f"""
SELECT s.filer_tax_id, s.period, s.company_id, s.account_group, s.balance, p.balance AS previous_balance,
       s.balance - p.balance AS change
FROM summary s LEFT JOIN summary p ON p.company_id = s.company_id AND p.account_group = s.account_group
                                  AND p.period = {_PREVIOUS.format(p="s.period")}"""

# Detail withheld beside summary balance.
DETAIL_SUMMARY_RECONCILIATION_SQL = ALL_FILER_DETAIL_CTES + "," + ALL_FILER_SUMMARY_CTES + """,
d AS (SELECT filer_tax_id, period, company_id, CAST(sum(withheld) AS DECIMAL(38,2)) AS detail_withheld FROM detail GROUP BY ALL),
s AS (SELECT filer_tax_id, period, company_id, CAST(sum(balance) AS BIGINT) AS summary_balance FROM summary GROUP BY ALL)
SELECT coalesce(d.filer_tax_id, s.filer_tax_id) AS filer_tax_id, coalesce(d.period, s.period) AS period,
       coalesce(d.company_id, s.company_id) AS company_id, d.detail_withheld, s.summary_balance,
       CAST(coalesce(d.detail_withheld, 0) + coalesce(s.summary_balance, 0) AS DECIMAL(38,2)) AS gap
FROM d FULL OUTER JOIN s ON d.filer_tax_id = s.filer_tax_id AND d.period = s.period AND d.company_id = s.company_id"""

# The ten tax IDs with most tax withheld per filer and period.
TOP_WITHHOLDING_PARTIES_SQL = ALL_FILER_DETAIL_CTES + """,
t AS (
  SELECT filer_tax_id, period, tax_id, CAST(sum(withheld) AS DECIMAL(38,2)) AS total
  FROM detail WHERE tax_id IS NOT NULL GROUP BY ALL HAVING sum(withheld) IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY filer_tax_id, period ORDER BY total DESC, tax_id ASC) AS rk FROM t)
SELECT filer_tax_id, period, CAST(rk AS INTEGER) AS rank, tax_id, total FROM r WHERE rk <= 10"""

# Withheld totals at four rollup levels.
CONCEPT_GROUPING_SETS_SQL = ALL_FILER_DETAIL_CTES + """
SELECT CASE grouping(filer_tax_id, period, concept) WHEN 0 THEN 'concept' WHEN 1 THEN 'period' WHEN 3 THEN 'filer'
            WHEN 7 THEN 'all' END AS level,
       filer_tax_id, period, concept, CAST(sum(withheld) AS DECIMAL(38,2)) AS withheld, count(*) AS detail_rows
FROM detail GROUP BY ROLLUP (filer_tax_id, period, concept)"""

# Share of each reported company's withholding held by its largest counterparty.
COMPANY_PARTY_CONCENTRATION_SQL = ALL_FILER_DETAIL_CTES + """,
r AS (SELECT * FROM detail WHERE withheld IS NOT NULL),
t AS (SELECT filer_tax_id, period, company_id, CAST(sum(withheld) AS DECIMAL(38,2)) AS total,
             count(DISTINCT tax_id) AS parties FROM r GROUP BY ALL),
p AS (SELECT filer_tax_id, period, company_id, tax_id, sum(withheld) AS s FROM r WHERE tax_id IS NOT NULL GROUP BY ALL),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filer_tax_id, period, company_id ORDER BY s DESC, tax_id ASC) AS rn
                 FROM p) WHERE rn = 1
)
SELECT t.filer_tax_id, t.period, t.company_id, t.total, t.parties, top.tax_id AS top_tax_id,
       CAST(top.s AS DECIMAL(38,2)) AS top_withheld,
       CASE WHEN t.total <> 0 AND top.tax_id IS NOT NULL THEN CAST(top.s AS DOUBLE) / CAST(t.total AS DOUBLE) END AS top_share
FROM t LEFT JOIN top ON top.filer_tax_id = t.filer_tax_id AND top.period = t.period AND top.company_id = t.company_id"""

# Company months far from the company's usual liability.
LIABILITY_OUTLIER_MONTHS_SQL = ALL_FILER_SUMMARY_ONLY_CTES + """,
sm AS (
  SELECT company_id, account_group, CAST(count(*) AS DECIMAL(38,0)) AS n, sum(CAST(balance AS DECIMAL(38,0))) AS s,
         sum(CAST(balance AS DECIMAL(38,0)) * CAST(balance AS DECIMAL(38,0))) AS ss
  FROM summary GROUP BY ALL
),
st AS (
  SELECT company_id, account_group, CAST(s AS DOUBLE) / CAST(n AS DOUBLE) AS mean,
         sqrt(CAST(n * ss - s * s AS DOUBLE) / CAST(n * n AS DOUBLE)) AS sd
  FROM sm
)
SELECT s.filer_tax_id, s.period, s.company_id, s.account_group, s.balance, st.mean, st.sd, (s.balance - st.mean) / st.sd AS z
FROM summary s JOIN st ON st.company_id = s.company_id AND st.account_group = s.account_group
WHERE st.sd > 0 AND abs(s.balance - st.mean) > 3 * st.sd"""

_CURRENT = """
current_balances AS (
  SELECT * FROM balances
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
)"""

# Closing balances rolled up the account hierarchy.
ACCOUNT_HIERARCHY_ROLLUP_SQL = "WITH" + _CURRENT + """,
n AS (
  SELECT period, company_id, chart_id, closing,
         unnest(list_filter([substr(account, 1, 4), substr(account, 1, 6), substr(account, 1, 8)],
                            lambda x: length(x) < length(account)) || [account]) AS node
  FROM current_balances WHERE regexp_full_match(account, '[0-9]+')
)
SELECT period, company_id, chart_id, node, CAST(length(node) AS INTEGER) AS level,
       CAST(sum(closing) AS DECIMAL(38,2)) AS closing, count(*) AS balance_rows
FROM n GROUP BY ALL"""

# Workbook withholding against ledger postings of the payables company.
PAYABLES_LEDGER_MATCH_SQL = """
WITH book_rows AS (""" + PAYABLES_WITHHOLDING_DETAIL_SQL.replace("ORDER BY e.tax_id, e.vendor_name, e.account", "") + """),
book AS (SELECT tax_id, account, CAST(sum(amount) AS DECIMAL(38,2)) AS payables_amount FROM book_rows GROUP BY ALL),
led AS (
  SELECT coalesce(CAST(CASE WHEN regexp_full_match(p.tax_id, '[0-9]+') THEN TRY_CAST(p.tax_id AS DECIMAL(38,0)) END AS VARCHAR), '0')
           AS tax_id,
         m.account, CAST(sum(m.amount) AS DECIMAL(38,2)) AS ledger_amount
  FROM (SELECT DISTINCT * FROM movements
        WHERE company_id = 520117 AND period = 202506 AND account LIKE '2519%' AND length(account) = 12) m
  LEFT JOIN parties p ON p.party_id = m.party_id
  GROUP BY ALL
)
SELECT coalesce(b.tax_id, l.tax_id) AS tax_id, coalesce(b.account, l.account) AS account, b.payables_amount, l.ledger_amount,
       CAST(coalesce(b.payables_amount, 0) + coalesce(l.ledger_amount, 0) AS DECIMAL(38,2)) AS gap
FROM book b FULL OUTER JOIN led l ON b.tax_id = l.tax_id AND b.account = l.account"""

# Balances rebuilt month by month from the first stored opening.
BALANCE_ROLLFORWARD_SQL = "WITH" + _CURRENT + """,
st AS (
  SELECT company_id, chart_id, account, party_id, min(period) AS start,
         CAST(coalesce(arg_min_null(opening, period), 0) AS DECIMAL(38,2)) AS start_opening
  FROM current_balances GROUP BY ALL
),
months AS (
  SELECT company_id, chart_id, account, party_id, start_opening,
         unnest(generate_series((start // 100) * 12 + start % 100 - 1, 2025 * 12 + 11)) AS m
  FROM st
),
pm AS (
  SELECT company_id, chart_id, account, party_id, (period // 100) * 12 + period % 100 - 1 AS m, sum(amount) AS mv
  FROM (SELECT DISTINCT * FROM movements) GROUP BY ALL
),
j AS (
  SELECT months.*, coalesce(pm.mv, 0) AS mv FROM months
  LEFT JOIN pm ON pm.company_id = months.company_id AND pm.chart_id = months.chart_id AND pm.account = months.account
              AND pm.party_id = months.party_id AND pm.m = months.m
),
c AS (SELECT *, start_opening + sum(mv) OVER (PARTITION BY company_id, chart_id, account, party_id ORDER BY m) AS closing FROM j)
SELECT company_id, chart_id, account, party_id, CAST((m // 12) * 100 + m % 12 + 1 AS INTEGER) AS period,
       CAST(coalesce(lag(closing) OVER (PARTITION BY company_id, chart_id, account, party_id ORDER BY m), start_opening)
            AS DECIMAL(38,2)) AS opening,
       CAST(closing AS DECIMAL(38,2)) AS closing
FROM c"""


def _renamed(fragment: str, suffix: str) -> str:
    for name in ("postings", "groups", "ruled", "figures", "detail"):
        fragment = re.sub(rf"\b{name}\b", f"{name}{suffix}", fragment)
    return fragment


_CLOSE_US = (
    "epoch_us(make_timestamp(CAST(period // 100 + CASE WHEN period % 100 = 12 THEN 1 ELSE 0 END AS BIGINT), "
    "CAST(CASE WHEN period % 100 = 12 THEN 1 ELSE period % 100 + 1 END AS BIGINT), 1, 0, 0, 0)) + 10 * 86400000000"
)

# Detail totals per filer and period as of the period's close and now, with the late postings.
LATE_POSTING_IMPACT_SQL = (
    "WITH" + _LEDGER + "," + _GROUPS.format(**_ALL_FILERS) + "," + _FIGURES + ","
    + _renamed(_LEDGER.split(",\ncurrent_balances")[0], "_c").replace(
        "SELECT DISTINCT * FROM movements)", f"SELECT DISTINCT * FROM movements WHERE epoch_us(loaded_at) < {_CLOSE_US})"
    )
    + "," + _renamed(_GROUPS.format(**_ALL_FILERS), "_c") + "," + _renamed(_FIGURES, "_c")
    + f""",
late AS (
  SELECT c.filer_tax_id, m.period, count(*) AS late_postings
  FROM (SELECT DISTINCT posting_id, period, company_id, loaded_at FROM movements) m
  JOIN companies c ON c.company_id = m.company_id
  WHERE c.filer_tax_id IS NOT NULL AND epoch_us(m.loaded_at) >= {_CLOSE_US.replace("period", "m.period")}
  GROUP BY ALL
),
a AS (SELECT filer_tax_id, period, count(*) AS n, CAST(sum(withheld) AS DECIMAL(38,2)) AS w FROM detail_c GROUP BY ALL),
b AS (SELECT filer_tax_id, period, count(*) AS n, CAST(sum(withheld) AS DECIMAL(38,2)) AS w FROM detail GROUP BY ALL),
j AS (
  SELECT coalesce(a.filer_tax_id, b.filer_tax_id) AS filer_tax_id, coalesce(a.period, b.period) AS period,
         coalesce(a.n, 0) AS rows_at_close, a.w AS withheld_at_close, coalesce(b.n, 0) AS rows_now, b.w AS withheld_now
  FROM a FULL OUTER JOIN b ON a.filer_tax_id = b.filer_tax_id AND a.period = b.period
)
SELECT j.*, CAST(coalesce(withheld_now, 0) - coalesce(withheld_at_close, 0) AS DECIMAL(38,2)) AS change,
       coalesce(late.late_postings, 0) AS late_postings
FROM j LEFT JOIN late ON late.filer_tax_id = j.filer_tax_id AND late.period = j.period"""
)
