"""Reference SQL (DuckDB dialect) for the exact parts of the approximate queries."""

# Counterparties with at least 1% of the distinct postings, exact counts.
POSTING_HEAVY_HITTERS_SQL = """
WITH p AS (SELECT DISTINCT posting_id, party_id FROM movements WHERE party_id IS NOT NULL),
c AS (SELECT party_id, count(*) AS postings FROM p GROUP BY party_id),
t AS (SELECT sum(postings) AS total FROM c)
SELECT c.party_id, c.postings, CAST(c.postings AS DOUBLE) / t.total AS share
FROM c, t WHERE c.postings >= 0.01 * t.total
"""
