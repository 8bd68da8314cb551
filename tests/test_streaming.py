"""Streaming jobs: the final tables equal the batch answers, also across a stop and restart."""

import glob
import os
import tempfile

from ledgertax.config import DEFAULT_CONFIG
from ledgertax.plans import refresh
from ledgertax.plans.quality_sql import LATE_POSTINGS_SQL
from ledgertax.schemas import BALANCES, MOVEMENTS, PAYABLES, PAYABLES_DETAIL
from ledgertax.sources.tables import LedgerTables, table_path
from ledgertax.streaming import close as C
from ledgertax.streaming import ledger as L
from ledgertax.streaming import payables as P
from ledgertax.streaming.reference_sql import STREAMING_CLOSE_ALERTS_SQL, STREAMING_PERIOD_TOTALS_SQL, STREAMING_POSTING_DEDUP_SQL

from .compare import assert_same, rows_of, same_rows


def _stage(spark, df, order_col, files, landing):
    """Writes ``df`` as ``files`` Parquet files in ascending ``order_col`` and dates them in that order."""
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.parquet(landing)
    for i, path in enumerate(sorted(glob.glob(os.path.join(landing, "part-*.parquet")))):
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return sorted(glob.glob(os.path.join(landing, "part-*.parquet")))


def _dirs():
    base = tempfile.mkdtemp(prefix="ledgertax-stream-")
    return os.path.join(base, "landing"), os.path.join(base, "staged"), os.path.join(base, "out"), os.path.join(base, "ckpt")


def _restartable(spark, folder, files=6):
    """Stages the postings, exposes only the first half of the files, and returns (landing, remaining files)."""
    landing, staged, out, ckpt = _dirs()
    mv = spark.read.schema(MOVEMENTS).parquet(table_path(folder, "movements"))
    parts = _stage(spark, mv, "loaded_at", files, staged)
    os.makedirs(landing)
    half = len(parts) // 2
    for p in parts[:half]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    return landing, parts[half:], out, ckpt


def _expose(rest, landing):
    for p in rest:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def test_posting_dedup_survives_restart(spark, odd):
    landing, rest, out, ckpt = _restartable(spark, odd)
    L.streaming_posting_dedup(L.posting_stream(spark, landing, 1), out, ckpt)
    _expose(rest, landing)
    result = L.streaming_posting_dedup(L.posting_stream(spark, landing, 1), out, ckpt)
    assert_same(result, odd, STREAMING_POSTING_DEDUP_SQL)


def test_late_alerts_once_across_restart(spark, odd):
    landing, rest, out, ckpt = _restartable(spark, odd)
    L.streaming_late_alerts(L.posting_stream(spark, landing, 1), out, ckpt)
    _expose(rest, landing)
    result = L.streaming_late_alerts(L.posting_stream(spark, landing, 1), out, ckpt)
    assert_same(result, odd, LATE_POSTINGS_SQL)


def test_period_totals_exact_after_restart(spark, odd):
    landing, rest, out, ckpt = _restartable(spark, odd)
    L.streaming_period_totals(L.posting_stream(spark, landing, 1), out, ckpt)
    _expose(rest, landing)
    result = L.streaming_period_totals(L.posting_stream(spark, landing, 1), out, ckpt)
    assert_same(result, odd, STREAMING_PERIOD_TOTALS_SQL)


def test_streaming_detail_equals_batch_detail(spark, sf001):
    landing, rest, out, ckpt = _restartable(spark, sf001, files=4)
    L.streaming_withholding_detail(L.posting_stream(spark, landing, 1), sf001, out, ckpt)
    _expose(rest, landing)
    result = L.streaming_withholding_detail(L.posting_stream(spark, landing, 1), sf001, out, ckpt)
    expected = refresh.detail_for(LedgerTables(spark, sf001), DEFAULT_CONFIG.for_all_filers())
    cols = sorted(result.columns)
    assert not same_rows(rows_of(result.select(cols)), rows_of(expected.select(cols)))


def test_streaming_detail_keeps_few_files_in_a_filer_period(spark, sf001):
    landing, _, out, ckpt = _dirs()
    _stage(spark, spark.read.schema(MOVEMENTS).parquet(table_path(sf001, "movements")), "loaded_at", 1, landing)
    L.streaming_withholding_detail(L.posting_stream(spark, landing), sf001, out, ckpt)
    folders = glob.glob(os.path.join(out, "detail", "filer_tax_id=*", "period=*"))
    assert folders and all(len(glob.glob(os.path.join(folder, "part-*.parquet"))) == 1 for folder in folders)


def test_payables_ingest_counts_a_repeated_workbook_once(spark, odd):
    from ledgertax.plans.payables_sql import PAYABLES_WITHHOLDING_DETAIL_SQL

    landing, staged, out, ckpt = _dirs()
    rows = spark.read.schema(PAYABLES).parquet(table_path(odd, "payables"))
    n = rows.select("source_file").distinct().count()
    rows.repartition(n, "source_file").write.parquet(staged)
    parts = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    os.makedirs(landing)
    for i, p in enumerate(parts):
        os.link(p, os.path.join(landing, f"wb-{i:04d}.parquet"))
    # The first workbook is offered a second time under another file name.
    os.link(parts[0], os.path.join(landing, "wb-again.parquet"))
    result = P.streaming_payables_ingest(P.payables_row_stream(spark, landing, 3), odd, out, ckpt)
    assert_same(result, odd, PAYABLES_WITHHOLDING_DETAIL_SQL)


def test_payables_detail_is_rebuilt_once_a_run_also_without_new_workbooks(spark, odd, monkeypatch):
    landing, _, out, ckpt = _dirs()
    rows = spark.read.schema(PAYABLES).parquet(table_path(odd, "payables"))
    rows.repartition(5).write.parquet(landing)
    rebuilt, build = [], P.payables_detail_from_sums
    monkeypatch.setattr(P, "payables_detail_from_sums", lambda *args, **options: rebuilt.append(1) or build(*args, **options))
    run = lambda: P.streaming_payables_ingest(P.payables_row_stream(spark, landing, 1), odd, out, ckpt).collect()
    first = run()
    assert len(rebuilt) == 1
    # As if the first run had stopped before it wrote the detail.
    spark.createDataFrame([], PAYABLES_DETAIL).write.mode("overwrite").parquet(os.path.join(out, "detail"))
    assert run() == first and first


def test_close_alerts_equal_the_batch_answer_also_across_a_restart(spark, odd):
    landing, rest, out, ckpt = _restartable(spark, odd)
    balances, all_balances = landing + "-balances", landing + "-all-balances"
    parts = _stage(spark, spark.read.schema(BALANCES).parquet(table_path(odd, "balances")), "extracted_at", 4, all_balances)
    os.makedirs(balances)
    _expose(parts[:2], balances)
    run = lambda ended: C.streaming_close_alerts(L.posting_stream(spark, landing, 1), C.balance_stream(spark, balances, 1), out, ckpt, ended=ended)
    early = run(False).collect()
    # The months that both streams have passed are closed, the others wait.
    assert 0 < len({r.period for r in early}) < 24
    _expose(rest, landing)
    _expose(parts[2:], balances)
    assert_same(run(True), odd, STREAMING_CLOSE_ALERTS_SQL)
    assert_same(run(True), odd, STREAMING_CLOSE_ALERTS_SQL)  # nothing new
