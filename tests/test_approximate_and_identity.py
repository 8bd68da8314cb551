"""Approximate, sampled and graph queries against brute-force answers computed in DuckDB or Python."""

import math
from collections import defaultdict

from ledgertax import jobs
from ledgertax.plans import approximate
from ledgertax.sources.tables import LedgerTables

from .compare import duck


def test_approx_distinct_parties_within_bounds(spark, sf001):
    got = {(r.filer_tax_id, r.period): r.distinct_parties for r in jobs.approx_distinct_parties(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        """SELECT c.filer_tax_id, m.period, count(DISTINCT m.party_id) FROM movements m
           JOIN companies c ON c.company_id = m.company_id WHERE c.filer_tax_id IS NOT NULL GROUP BY ALL""",
    )
    assert len(got) == len(exact)
    for filer, period, n in exact:
        est = got[(filer, period)]
        assert abs(est - n) <= (1 if n <= 100 else 0.05 * n), (filer, period, n, est)


def test_withheld_quantiles_rank_bounds(spark, sf001):
    detail = jobs.multi_filer_detail(spark, sf001).where("withheld IS NOT NULL")
    values = defaultdict(list)
    for r in detail.select("filer_tax_id", "concept", "withheld").collect():
        values[(r.filer_tax_id, r.concept)].append(float(r.withheld))
    rows = jobs.approx_withheld_quantiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        vs = sorted(values[(r.filer_tax_id, r.concept)])
        n = len(vs)
        assert r.detail_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks), (r, q)


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.party_id: (r.postings, r.share) for r in jobs.posting_heavy_hitters(spark, sf001).collect()}
    _, exact = duck(
        sf001,
        "SELECT party_id, count(*) FROM (SELECT DISTINCT posting_id, party_id FROM movements WHERE party_id IS NOT NULL) GROUP BY 1",
    )
    total = sum(n for _, n in exact)
    for party, n in exact:
        if n >= 0.01 * total:
            assert party in got
        if n < 0.009 * total:
            assert party not in got
        if party in got:
            assert abs(got[party][0] - n) <= 0.0005 * total
            assert math.isclose(got[party][1], got[party][0] / total)


def test_audit_sample_strata_and_reproducibility(spark, sf001):
    tables = LedgerTables(spark, sf001)
    sample = approximate.audit_sample_postings(tables, seed=7).collect()
    again = approximate.audit_sample_postings(LedgerTables(spark, sf001), seed=7).collect()
    other = approximate.audit_sample_postings(LedgerTables(spark, sf001), seed=8).collect()
    assert sorted(r.posting_id for r in sample) == sorted(r.posting_id for r in again)
    assert sorted(r.posting_id for r in sample) != sorted(r.posting_id for r in other)
    ids = [r.posting_id for r in sample]
    assert len(ids) == len(set(ids))
    _, strata = duck(sf001, "SELECT company_id, period, count(DISTINCT posting_id) FROM movements GROUP BY ALL")
    n_by = {(c, p): n for c, p, n in strata}
    k_by = defaultdict(int)
    for r in sample:
        k_by[(r.company_id, r.period)] += 1
        assert r.stratum_postings == n_by[(r.company_id, r.period)]
    for key, n in n_by.items():
        k = k_by.get(key, 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * 0.99 * n) + 1, (key, n, k)


def test_audit_sample_buckets_do_not_change_sizes(spark, sf001):
    """Cutting strata into many small buckets gives the same per-stratum sizes."""
    tables = LedgerTables(spark, sf001)
    big = approximate.audit_sample_postings(tables, seed=3).groupBy("company_id", "period").count().collect()
    small = approximate.audit_sample_postings(tables, seed=3, bucket_rows=7).groupBy("company_id", "period").count().collect()
    assert {(r[0], r[1]): r[2] for r in big} == {(r[0], r[1]): r[2] for r in small}


def _union_find_clusters(parties):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for pid, tax, name in parties:
        find(pid)
        by_key[("T", int(tax)) if tax.isdigit() else ("X", tax)].append(pid)
        if name is not None and name.strip().upper() != "":
            by_key[("N", name.strip().upper())].append(pid)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for pid, _, _ in parties:
        comp[find(pid)].append(pid)
    out = {}
    for members in comp.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_party_identity_clusters_match_union_find(spark, odd):
    parties = [(r.party_id, r.tax_id, r.party_name) for r in LedgerTables(spark, odd).parties.collect()]
    expected = _union_find_clusters(parties)
    got = {r.party_id: (r.cluster_id, r.cluster_size) for r in jobs.party_identity_clusters(spark, odd).collect()}
    assert got == expected
