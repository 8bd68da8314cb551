"""Settlements, level changes and missing counter-postings against brute force."""

import itertools
import os
import random
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgertax import jobs
from ledgertax.plans.levels import segments
from ledgertax.plans.vouchers import missing_counter_postings
from ledgertax.sources.tables import LedgerTables

from .compare import rows_of, same_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def settled_one_by_one(folder):
    rows = duckdb.sql(f"""
        SELECT DISTINCT company_id, chart_id, account, period, posted_at, posting_id, amount FROM read_parquet('{folder}/movements.parquet')
        WHERE account LIKE '2519%' AND length(account) = 12 AND company_id IS NOT NULL AND amount <> 0 AND period <= 202512
        ORDER BY ALL""").fetchall()
    for account, postings in itertools.groupby(rows, key=lambda r: r[:3]):
        postings = list(postings)
        credits, debits = ([[abs(r[6]), r[5], r[3]] for r in postings if (r[6] > 0) == side] for side in (False, True))
        while credits and debits:
            part = min(credits[0][0], debits[0][0])
            yield (*account, credits[0][1], credits[0][2], debits[0][1], debits[0][2], part)
            for side in (credits, debits):
                side[0][0] -= part
                if not side[0][0]:
                    side.pop(0)


def test_settlements_equal_settling_one_by_one(spark, folder):
    df = jobs.credit_settlements(spark, folder)
    want = [tuple(r) for r in settled_one_by_one(folder)]
    got = rows_of(df)
    assert want and sorted(map(str, got)) == sorted(str(tuple(x.normalize() if hasattr(x, "normalize") else x for x in r)) for r in want)


def test_settlements_leave_open_what_ageing_reports(spark, folder):
    month = ["company_id", "chart_id", "account", "period"]
    paid = jobs.credit_settlements(spark, folder).groupBy("company_id", "chart_id", "account", F.col("credit_period").alias("period")).agg(F.sum("settled").alias("paid"))
    aged = jobs.liability_ageing(spark, folder)
    assert aged.join(paid, month, "left").where("credited - coalesce(paid, 0) != open_amount").isEmpty()


def cheapest(series, shortest=3):
    n = len(series)
    price = Fraction(7 * sum((b - a) ** 2 for a, b in zip(series, series[1:])), 2 * (n - 1))
    cuttings = []
    for count in range(n // shortest):
        for inner in itertools.combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *inner, n]
            parts = [series[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= shortest:
                cost = sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) for p in parts) + price * len(parts)
                cuttings.append((cost, len(parts), edges[:-1]))
    return min(cuttings)[2]


def test_segments_equal_the_cheapest_of_all_cuttings():
    draw = random.Random(4)
    for n in (3, 5, 7, 10, 12):
        for _ in range(60):
            series = [draw.choice([0, 0, 5, 100]) + draw.randint(0, 3) for _ in range(n)]
            assert segments(series) == cheapest(series)
            assert segments([-1000 * x for x in series]) == segments(series)
    assert segments([7] * 24) == [0] and segments([0] * 12 + [100] * 12) == [0, 12] and segments([1, 2]) == [0]


def test_level_changes_follow_the_summary(spark, folder):
    series = {}
    for r in jobs.multi_filer_summary(spark, folder).collect():
        months = series.setdefault((r.company_id, r.account_group), [0] * 24)
        months[(r.period // 100 - 2024) * 12 + r.period % 100 - 1] += r.balance
    want = []
    for key, months in series.items():
        starts = segments(months)
        edges = [*starts, 24]
        means = [sum(months[a:b]) / (b - a) for a, b in zip(edges, edges[1:])]
        want += [(*key, 202401 + starts[i] // 12 * 100 + starts[i] % 12, means[i - 1], means[i], edges[i + 1] - edges[i]) for i in range(1, len(starts))]
    assert want and not same_rows(rows_of(jobs.liability_level_changes(spark, folder)), want)


def missing_by_hand(lines, one_in, percent):
    sets = {}
    for voucher, account in lines:
        sets.setdefault(voucher, set()).update([account] if account is not None else [])
    holding = {}
    for accounts in sets.values():
        for n in range(1, len(accounts) + 1):
            for some in itertools.combinations(sorted(accounts), n):
                holding[some] = holding.get(some, 0) + 1
    rules = []
    for both, support in holding.items():
        for b in both if len(both) > 1 and support * one_in >= len(sets) else ():
            because = tuple(a for a in both if a != b)
            if support * 100 >= percent * holding[because]:
                rules.append((-support / holding[because], len(because), because, b))
    for voucher, accounts in sets.items():
        best = {}
        for down, size, because, b in rules:
            if b not in accounts and accounts.issuperset(because):
                best[b] = min(best.get(b, (1,)), (down, size, because))
        yield from ((voucher, b, -down, because) for b, (down, _, because) in best.items())


def test_missing_counter_postings_equal_counting_all_sets(spark, folder):
    lines = duckdb.sql(f"SELECT voucher_id, account FROM read_parquet('{folder}/journal_lines.parquet')").fetchall()
    want = list(missing_by_hand(lines, 1000, 95))
    assert want and sorted(rows_of(jobs.missing_counter_postings(spark, folder))) == sorted(want)


def test_rules_exactly_on_the_limits_count(spark):
    # Made-up vouchers: 19 of 20 with account a also have b, and 20 of 40 vouchers hold a.
    lines = [(v, a) for v in range(40) for a in ("ab" if v < 19 else "a" if v == 19 else "c")] + [(50, None)]
    table = LedgerTables.from_frames(spark, journal_lines=spark.createDataFrame(lines, "voucher_id long, account string"))
    assert rows_of(missing_counter_postings(table, support_one_in=3)) == [(19, "b", 0.95, ("a",))]
    assert rows_of(missing_counter_postings(table, support_one_in=3, confidence_percent=96)) == []
    assert rows_of(missing_counter_postings(table, support_one_in=2)) == []
    none = LedgerTables.from_frames(spark, journal_lines=table.journal_lines.limit(0))
    assert rows_of(missing_counter_postings(none)) == []
