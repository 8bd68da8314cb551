"""The detail's history against the report computed anew from what a close could see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgertax import jobs
from ledgertax.config import DEFAULT_CONFIG
from ledgertax.functions.scalar import period_close
from ledgertax.plans.detail import multi_filer_detail
from ledgertax.plans.history import detail_as_of
from ledgertax.sources.tables import LedgerTables

from .compare import rows_of, same_rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_close_shows_the_report_of_its_day(spark, folder):
    history = jobs.detail_history(spark, folder)
    tables = LedgerTables(spark, folder)
    for month in (202401, 202406, 202511, 202512, 202601, 202604):
        close = period_close(F.lit(month), 10)
        known = LedgerTables.from_frames(
            spark, movements=tables.movements.where(F.col("loaded_at") < close), balances=tables.balances.where(F.col("extracted_at") < close),
            companies=tables.companies, parties=tables.parties, accounts=tables.accounts, withholding_rules=tables.rules,
        )
        closed = DEFAULT_CONFIG.with_(all_periods_to=min(month, 202512))
        want = rows_of(multi_filer_detail(known, closed))
        assert want and not same_rows(rows_of(detail_as_of(history, close)), want), month


def test_runs_of_closes_are_as_long_as_they_can_be(spark, folder):
    states = {}
    for *row, copies, since, until in map(tuple, jobs.detail_history(spark, folder).collect()):
        assert copies > 0 and (until is None or since < until)
        states.setdefault(tuple(map(str, row)), []).append((since, until or dt.datetime.max, copies))
    for runs in states.values():
        runs.sort()
        for (_, end, copies), (start, _, later) in zip(runs, runs[1:]):
            assert end < start or (end == start and copies != later)
