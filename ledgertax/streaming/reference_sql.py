"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

Once the whole stream has arrived, each streaming result equals a batch
computation over the input tables.
"""

from ..plans.detail_sql import MULTI_FILER_DETAIL_SQL
from ..plans.payables_sql import PAYABLES_WITHHOLDING_DETAIL_SQL
from ..plans.quality_sql import LATE_POSTINGS_SQL

# Every posting once, all columns.
STREAMING_POSTING_DEDUP_SQL = "SELECT DISTINCT * FROM movements"

# Totals per period, company and account of the distinct postings.
STREAMING_PERIOD_TOTALS_SQL = """
SELECT period, company_id, account, count(*) AS postings, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       max(loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM movements) GROUP BY ALL
"""

# One alert per late posting.
STREAMING_LATE_ALERTS_SQL = LATE_POSTINGS_SQL

# The all-filer detail.
STREAMING_WITHHOLDING_DETAIL_SQL = MULTI_FILER_DETAIL_SQL

# The payables detail over all workbooks.
STREAMING_PAYABLES_INGEST_SQL = PAYABLES_WITHHOLDING_DETAIL_SQL

_BEFORE_CLOSE = (
    "epoch_us({at}) < epoch_us(make_timestamp(CAST(period // 100 AS BIGINT), CAST(period % 100 AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH + INTERVAL 10 DAY)"
)

# Balances that the postings known at the month's close don't explain.
STREAMING_CLOSE_ALERTS_SQL = f"""
WITH b AS (
  SELECT * FROM balances WHERE {_BEFORE_CLOSE.format(at="extracted_at")}
  QUALIFY row_number() OVER (PARTITION BY period, company_id, chart_id, account, party_id ORDER BY extracted_at DESC) = 1
),
m AS (
  SELECT period, company_id, chart_id, account, party_id, sum(amount) AS moved
  FROM (SELECT DISTINCT * FROM movements WHERE {_BEFORE_CLOSE.format(at="loaded_at")}) GROUP BY ALL
)
SELECT period, company_id, chart_id, account, party_id, opening, CAST(coalesce(moved, 0) AS DECIMAL(38,2)) AS movement, closing,
       CAST(closing - opening - coalesce(moved, 0) AS DECIMAL(38,2)) AS difference
FROM b LEFT JOIN m USING (period, company_id, chart_id, account, party_id)
WHERE opening IS NULL OR closing <> opening + coalesce(moved, 0)
"""
