"""Reference SQL (DuckDB dialect) for the data-quality checks."""

_CURRENT = """
current_balances AS (
  SELECT * FROM balances
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
)"""

# Tax IDs held by two or more parties.
DUPLICATE_TAX_ID_PARTIES_SQL = """
SELECT tax_id, count(*) AS party_count, list_sort(list(party_id)) AS party_ids,
       count(DISTINCT party_name) + max(CASE WHEN party_name IS NULL THEN 1 ELSE 0 END) = 1 AS same_name,
       count(DISTINCT party_type) + max(CASE WHEN party_type IS NULL THEN 1 ELSE 0 END) = 1 AS same_type
FROM parties GROUP BY tax_id HAVING count(*) >= 2
"""

# Postings without company, party or account master data.
ORPHAN_POSTINGS_SQL = """
WITH m AS (SELECT DISTINCT posting_id, company_id, party_id, account, chart_id FROM movements),
f AS (
  SELECT m.*, list_filter([
      CASE WHEN m.company_id IS NULL OR NOT EXISTS (SELECT 1 FROM companies c WHERE c.company_id = m.company_id) THEN 'company' END,
      CASE WHEN m.party_id IS NULL OR NOT EXISTS (SELECT 1 FROM parties p WHERE p.party_id = m.party_id) THEN 'party' END,
      CASE WHEN m.account IS NULL OR NOT EXISTS (
          SELECT 1 FROM accounts a WHERE a.account = m.account AND a.chart_id = m.chart_id) THEN 'account' END
    ], lambda x: x IS NOT NULL) AS missing
  FROM m
)
SELECT posting_id, company_id, party_id, account, chart_id, missing FROM f WHERE len(missing) > 0
"""

# Posting keys with no balance row.
POSTINGS_WITHOUT_BALANCE_SQL = """
WITH m AS (
  SELECT DISTINCT posting_id, period, company_id, chart_id, account, party_id, amount FROM movements
  WHERE period IS NOT NULL AND company_id IS NOT NULL AND chart_id IS NOT NULL AND account IS NOT NULL AND party_id IS NOT NULL
)
SELECT period, company_id, chart_id, account, party_id, count(*) AS postings, CAST(sum(amount) AS DECIMAL(38,2)) AS movement
FROM m
WHERE NOT EXISTS (SELECT 1 FROM balances b WHERE b.period = m.period AND b.company_id = m.company_id
                  AND b.chart_id = m.chart_id AND b.account = m.account AND b.party_id = m.party_id)
GROUP BY ALL
"""

# Openings that break from the previous month's closing.
BALANCE_CONTINUITY_BREAKS_SQL = (
    "WITH" + _CURRENT
    + """,
p AS (SELECT *, CASE WHEN period % 100 = 1 THEN period - 89 ELSE period - 1 END AS prev_period FROM current_balances)
SELECT p.period, p.company_id, p.chart_id, p.account, p.party_id, q.closing AS prev_closing, p.opening,
       CAST(p.opening - q.closing AS DECIMAL(38,2)) AS difference
FROM p JOIN current_balances q ON q.company_id = p.company_id AND q.chart_id = p.chart_id AND q.account = p.account
                              AND q.party_id = p.party_id AND q.period = p.prev_period
WHERE p.opening IS NULL OR p.opening <> q.closing"""
)

# Stored closings that differ from opening plus postings.
STORED_CLOSING_MISMATCH_SQL = (
    "WITH" + _CURRENT
    + """,
m AS (SELECT DISTINCT posting_id, period, company_id, chart_id, account, party_id, amount FROM movements),
s AS (SELECT period, company_id, chart_id, account, party_id, sum(amount) AS mv FROM m GROUP BY ALL),
j AS (
  SELECT b.*, CAST(coalesce(s.mv, 0) AS DECIMAL(38,2)) AS movement
  FROM current_balances b LEFT JOIN s ON s.period = b.period AND s.company_id = b.company_id AND s.chart_id = b.chart_id
                                     AND s.account = b.account AND s.party_id = b.party_id
)
SELECT period, company_id, chart_id, account, party_id, opening, movement, closing AS stored_closing,
       CAST(opening + movement AS DECIMAL(38,2)) AS computed_closing,
       CAST(closing - (opening + movement) AS DECIMAL(38,2)) AS difference
FROM j WHERE opening IS NULL OR closing <> opening + movement"""
)

# Postings loaded ten days or more after their month ended.
LATE_POSTINGS_SQL = """
WITH m AS (SELECT DISTINCT posting_id, period, company_id, loaded_at FROM movements),
c AS (
  SELECT *, epoch_us(make_timestamp(CAST(period // 100 + CASE WHEN period % 100 = 12 THEN 1 ELSE 0 END AS BIGINT),
                                    CAST(CASE WHEN period % 100 = 12 THEN 1 ELSE period % 100 + 1 END AS BIGINT), 1, 0, 0, 0))
            + 10 * 86400000000 AS close_us
  FROM m
)
SELECT posting_id, period, company_id, loaded_at, CAST((epoch_us(loaded_at) - close_us) // 86400000000 AS INTEGER) AS days_late
FROM c WHERE epoch_us(loaded_at) >= close_us
"""

# Posting IDs delivered more than once.
REDELIVERED_POSTINGS_SQL = """
WITH c AS (SELECT posting_id, count(*) AS copies FROM movements GROUP BY posting_id HAVING count(*) >= 2),
v AS (SELECT posting_id, count(*) AS variants FROM (SELECT DISTINCT * FROM movements) GROUP BY posting_id)
SELECT c.posting_id, c.copies, v.variants = 1 AS identical FROM c JOIN v ON v.posting_id = c.posting_id
"""

# Faulty rule rows with their problems.
RULES_TABLE_VALIDATION_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY description) AS copies FROM withholding_rules),
p AS (
  SELECT description, rate, sign, concept, list_filter([
      CASE WHEN description IS NULL OR regexp_full_match(description, '\\s*') THEN 'description_missing' END,
      CASE WHEN description IS NOT NULL AND copies > 1 THEN 'description_repeated' END,
      CASE WHEN regexp_matches(description, '^\\s|\\s$') THEN 'description_padded' END,
      CASE WHEN rate IS NULL OR isnan(rate) OR rate < 0 OR rate >= 1 THEN 'rate_invalid' END,
      CASE WHEN sign IS NULL OR sign NOT IN (1, -1) THEN 'sign_invalid' END,
      CASE WHEN concept IS NULL OR regexp_full_match(concept, '\\s*') THEN 'concept_missing' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM r
)
SELECT * FROM p WHERE len(problems) > 0
"""

# Withholding leaf accounts whose description is no rule's.
UNMATCHED_RULE_DESCRIPTIONS_SQL = """
WITH a AS (
  SELECT * FROM accounts
  WHERE account LIKE '2519%' AND length(account) = 12
    AND (description IS NULL OR description NOT IN (SELECT description FROM withholding_rules))
),
p AS (SELECT account, chart_id, count(DISTINCT posting_id) AS n FROM movements GROUP BY ALL)
SELECT a.account, a.chart_id, a.description, coalesce(p.n, 0) AS postings
FROM a LEFT JOIN p ON p.account = a.account AND p.chart_id = a.chart_id
"""

# Descriptions equal to a rule's once accents, case and white space are ignored.
DESCRIPTION_NEAR_MISSES_SQL = """
SELECT a.account, a.chart_id, a.description, r.description AS rule_description
FROM accounts a JOIN withholding_rules r
  ON regexp_replace(upper(strip_accents(a.description)), '\\s', '', 'g')
   = regexp_replace(upper(strip_accents(r.description)), '\\s', '', 'g')
WHERE a.description IS NOT NULL AND a.description NOT IN (SELECT description FROM withholding_rules)
"""

# Account codes described differently in charts 14 and 15.
CHART_DESCRIPTION_CONFLICTS_SQL = """
WITH f AS (
  SELECT a.*, coalesce(a.description IN (SELECT description FROM withholding_rules), false) AS is_rule FROM accounts a
),
c AS (
  SELECT account, chart_id, list_sort(list(DISTINCT description), 'ASC', 'NULLS LAST') AS d, bool_or(is_rule) AS r
  FROM f GROUP BY ALL
)
SELECT c14.account, c14.d AS description_14, c15.d AS description_15, c14.r AS rule_14, c15.r AS rule_15
FROM c c14 JOIN c c15 ON c14.account = c15.account AND c14.chart_id = 14 AND c15.chart_id = 15
WHERE c14.d IS DISTINCT FROM c15.d
"""

# Sheet vendor names unlike every registered name of their tax ID.
VENDOR_NAME_MISMATCHES_SQL = """
WITH rows AS (
  SELECT CASE WHEN tax_id IS NULL OR isnan(tax_id) THEN '0' ELSE CAST(CAST(trunc(tax_id) AS BIGINT) AS VARCHAR) END AS tax_id,
         vendor_name
  FROM payables WHERE contains(source_file, 'Movimiento AP') AND sheet_name = 'AP' AND vendor_name IS NOT NULL
),
pairs AS (SELECT tax_id, vendor_name, count(*) AS sheet_rows FROM rows GROUP BY ALL),
j AS (
  SELECT p.*, q.party_name FROM pairs p
  JOIN parties q ON regexp_full_match(q.tax_id, '[0-9]+') AND regexp_full_match(p.tax_id, '[0-9]+')
                AND TRY_CAST(q.tax_id AS DECIMAL(38,0)) = TRY_CAST(p.tax_id AS DECIMAL(38,0))
)
SELECT tax_id, vendor_name,
       coalesce(list_sort(list(DISTINCT party_name) FILTER (WHERE party_name IS NOT NULL)), []) AS registered, sheet_rows
FROM j GROUP BY tax_id, vendor_name, sheet_rows
HAVING NOT bool_or(coalesce(upper(trim(regexp_replace(party_name, '\\s+', ' ', 'g')))
                            = upper(trim(regexp_replace(vendor_name, '\\s+', ' ', 'g'))), false))
"""

# Verification digit of each counterparty's tax ID.
PARTY_CHECK_DIGITS_SQL = """
WITH d AS (
  SELECT party_id, tax_id,
         CASE WHEN regexp_full_match(tax_id, '[0-9]{1,15}') THEN
           list_sum(list_transform(range(1, length(tax_id) + 1),
             lambda i: CAST(substr(tax_id, length(tax_id) - i + 1, 1) AS INTEGER)
                       * [3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71][i])) % 11 END AS r
  FROM parties
)
SELECT party_id, tax_id, CAST(CASE WHEN r <= 1 THEN r ELSE 11 - r END AS INTEGER) AS check_digit,
       CASE WHEN r IS NOT NULL THEN CAST(CAST(tax_id AS DECIMAL(38,0)) AS VARCHAR) || '-'
            || CAST(CASE WHEN r <= 1 THEN r ELSE 11 - r END AS VARCHAR) END AS tax_id_with_check_digit
FROM d
"""
