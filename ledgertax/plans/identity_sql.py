"""Reference SQL (DuckDB dialect) for counterparty identity clusters.

The recursive closure over all linked pairs is only meant for checking
small extracts; the Spark plan propagates labels instead.
"""

from .detail_sql import ALL_FILER_DETAIL_CTES

_CLUSTERS = """
keys AS (
  SELECT DISTINCT party_id, key FROM (
    SELECT party_id, CASE WHEN regexp_full_match(tax_id, '[0-9]+') THEN 'T:' || CAST(CAST(tax_id AS DECIMAL(38,0)) AS VARCHAR)
                          ELSE 'X:' || tax_id END AS key FROM parties
    UNION ALL
    SELECT party_id, 'N:' || upper(trim(party_name)) FROM parties
    WHERE party_name IS NOT NULL AND upper(trim(party_name)) <> ''
  )
),
pairs AS (SELECT DISTINCT a.party_id AS src, b.party_id AS dst FROM keys a JOIN keys b ON a.key = b.key),
reach(src, dst) AS (
  SELECT src, dst FROM pairs
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
),
clusters AS (SELECT src AS party_id, min(dst) AS cluster_id FROM reach GROUP BY src),
sized AS (
  SELECT p.party_id, coalesce(c.cluster_id, p.party_id) AS cluster_id FROM parties p LEFT JOIN clusters c ON c.party_id = p.party_id
)"""

# Each party with the smallest party_id of its connected component and the component's size.
PARTY_IDENTITY_CLUSTERS_SQL = "WITH RECURSIVE" + _CLUSTERS + """
SELECT s.party_id, s.cluster_id, n.cluster_size
FROM sized s JOIN (SELECT cluster_id, count(*) AS cluster_size FROM sized GROUP BY cluster_id) n ON n.cluster_id = s.cluster_id"""

# Yearly withheld per filer and cluster of the all-filer detail.
CLUSTER_WITHHOLDING_TOTALS_SQL = (
    ALL_FILER_DETAIL_CTES.replace("WITH", "WITH RECURSIVE", 1) + "," + _CLUSTERS
    + """,
ident AS (
  SELECT p.tax_id, p.party_name, p.party_type, min(s.cluster_id) AS cluster_id
  FROM parties p JOIN sized s ON s.party_id = p.party_id GROUP BY ALL
)
SELECT d.filer_tax_id, CAST(d.period // 100 AS INTEGER) AS year, i.cluster_id,
       CAST(sum(d.withheld) AS DECIMAL(38,2)) AS withheld, count(*) AS detail_rows
FROM detail d LEFT JOIN ident i ON i.tax_id IS NOT DISTINCT FROM d.tax_id AND i.party_name IS NOT DISTINCT FROM d.party_name
                               AND i.party_type IS NOT DISTINCT FROM d.party_type
GROUP BY ALL"""
)
