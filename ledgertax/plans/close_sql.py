"""Reference SQL (DuckDB dialect) stating what the closing queries return."""

from .analytics_sql import BALANCE_ROLLFORWARD_SQL, PARTY_WITHHOLDING_CERTIFICATE_SQL
from .detail_sql import MULTI_FILER_DETAIL_SQL
from .payables_sql import PAYABLES_WITHHOLDING_DETAIL_SQL

_BY_MONTH = PAYABLES_WITHHOLDING_DETAIL_SQL.replace("ORDER BY e.tax_id, e.vendor_name, e.account", "")
for _old, _new in (
    ("SELECT source_file, sheet_name,", "SELECT CAST(replace(regexp_extract(source_file, 'Movimiento AP ([0-9]{4}-(0[1-9]|1[0-2]))', 1), '-', '') AS INTEGER) AS period, source_file, sheet_name,"),
    ("AND sheet_name = 'AP'", "AND sheet_name = 'AP' AND regexp_matches(source_file, 'Movimiento AP [0-9]{4}-(0[1-9]|1[0-2])')"),
    ("SELECT tax_id, vendor_name, account, CAST(coalesce(sum(amount)", "SELECT period, tax_id, vendor_name, account, CAST(coalesce(sum(amount)"),
    ("SELECT s.tax_id, s.vendor_name,", "SELECT s.period, s.tax_id, s.vendor_name,"),
    ("CAST(202506 AS INTEGER) AS period", "e.period"),
):
    assert _old in _BY_MONTH
    _BY_MONTH = _BY_MONTH.replace(_old, _new)

# The ledger detail and the payables lines of every month.
COMPLETE_MONTHLY_RETURN_SQL = f"""
WITH ledger AS ({MULTI_FILER_DETAIL_SQL}), payables_lines AS ({_BY_MONTH})
SELECT 'ledger' AS source, * FROM ledger
UNION ALL
SELECT 'payables', (SELECT filer_tax_id FROM companies WHERE company_id = 520117), *,
       concept || CASE party_type WHEN 'J' THEN ' JURIDICA' WHEN 'N' THEN ' NATURAL' WHEN 'F' THEN ' POR DETERMINAR' END
FROM payables_lines
"""

# Stored openings against balances rolled forward.
YEAR_OPENING_CHECK_SQL = f"""
WITH e AS (SELECT * FROM ({BALANCE_ROLLFORWARD_SQL}) WHERE period = 202512),
s AS (SELECT * FROM year_openings WHERE period = 202601
      QUALIFY row_number() OVER (PARTITION BY company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1)
SELECT company_id, chart_id, account, party_id,
       CASE WHEN s.extracted_at IS NULL THEN 'lost' WHEN e.period IS NULL THEN 'invented' ELSE 'changed' END AS state,
       e.closing AS expected, s.opening AS stored, CAST(coalesce(s.opening, 0) - coalesce(e.closing, 0) AS DECIMAL(38,2)) AS difference
FROM e FULL JOIN s USING (company_id, chart_id, account, party_id)
WHERE coalesce(s.opening, 0) <> coalesce(e.closing, 0)
"""

# Certificates rounded to thousands by largest remainders.
ROUNDED_CERTIFICATES_SQL = f"""
WITH c AS (SELECT filer_tax_id, year, concept, tax_id, withheld, CAST(floor(withheld / 1000) * 1000 AS BIGINT) AS down
           FROM ({PARTY_WITHHOLDING_CERTIFICATE_SQL}) WHERE withheld IS NOT NULL),
t AS (
  SELECT *, CAST(round_even(sum(withheld) OVER total / 1000, 0) * 1000 AS BIGINT) AS filed_total, sum(down) OVER total AS all_down,
         row_number() OVER (PARTITION BY filer_tax_id, year, concept ORDER BY withheld - down DESC, tax_id NULLS LAST) AS place
  FROM c WINDOW total AS (PARTITION BY filer_tax_id, year, concept)
)
SELECT filer_tax_id, year, concept, tax_id, withheld, down + CASE WHEN place * 1000 <= filed_total - all_down THEN 1000 ELSE 0 END AS certified, filed_total
FROM t
"""
