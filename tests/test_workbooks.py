"""Workbook codec and the distributed workbook jobs: round trips against the tables."""

import math
import os
import tempfile
import weakref

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgertax import jobs
from ledgertax.config import DETAIL_HEADERS, SUMMARY_HEADERS
from ledgertax.plans.payables import payables_workbook_read
from ledgertax.schemas import columns
from ledgertax.sinks.workbooks import _builder, export_workbooks


def _nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def _strip(p):
    return p.removeprefix("file:").removesuffix(".xlsx")


def test_workbooks_are_written_while_their_rows_arrive(tmp_path):
    row = lambda i: {"filer_tax_id": "1", "period": 202501, "book": i // 50, "sheet": 0, "detail": dict.fromkeys(DETAIL_HEADERS, str(i)), "summary": None}
    given = []

    def batches():
        for i in range(0, 100, 10):
            assert sum(batch() is not None for batch in given) <= 1  # earlier ones are no longer held
            batch = pa.RecordBatch.from_pylist([row(i + k) for k in range(10)])
            given.append(weakref.ref(batch))
            yield batch
            del batch

    made = [m for batch in _builder(str(tmp_path))(batches()) for m in batch.to_pylist()]
    assert [(m["book"], m["detail_rows"], m["summary_rows"]) for m in made] == [(1, 50, 0), (2, 50, 0)]
    assert [os.path.getsize(m["path"]) for m in made] == [m["bytes"] for m in made]


def test_the_export_covers_every_period(spark, sf001):
    made = jobs.report_workbook_export(spark, sf001).collect()
    detail = jobs.multi_filer_detail(spark, sf001)
    assert sum(m.detail_rows for m in made) == detail.count()
    assert {m.period for m in made} >= {r.period for r in detail.select("period").distinct().collect()}


def test_a_smaller_rerun_has_only_its_own_workbooks(spark, tmp_path):
    headers = list(DETAIL_HEADERS)
    summary = spark.range(1).select(F.lit(202501).alias("period"), *(F.lit("1").alias(c) for c in SUMMARY_HEADERS))
    for rows in (300, 100):
        detail = spark.range(rows).select(F.lit("1").alias("filer_tax_id"), *(F.lit(202501).alias(c) if c == "period" else F.lit("1").alias(c) for c in headers))
        made = {m.path for m in export_workbooks(detail, summary, str(tmp_path), book_rows=100).collect()}
        run = os.path.dirname(os.path.dirname(next(iter(made))))
        assert {os.path.join(folder, f) for folder, _, files in os.walk(run) for f in files} == made
