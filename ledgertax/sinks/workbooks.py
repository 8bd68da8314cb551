"""The filed workbook: detail and summary sheets under their filed headers,
one workbook per filer and period, built in parallel.

Detail and summary rows are brought together by (filer, period, book) and sorted, so that
a task writes one workbook after the other, row by row, and needs little memory
however large they are.  Workbooks go straight to ``target`` - a folder every executor
can reach, given as a local path or a URI that ``pyarrow.fs`` opens (``hdfs://``, ``s3://``).  Every run has a folder
of its own there, so workbooks of an earlier, larger run never mix with its own.
A filer-period with more rows than one task should write continues in further,
numbered workbooks, each built by a task of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ..config import DETAIL_HEADERS, DETAIL_SHEET, SUMMARY_HEADERS, SUMMARY_SHEET
from ..schemas import columns
from ..sizing import bounded_broadcast
from ..sources.xlsx import MAX_ROWS, stream_workbook
from ..storage import new_file

#: Rows of a sheet before the next workbook begins: a quarter of what a sheet can hold, so that several tasks share a large report.
BOOK_ROWS = 1 << 18

EXPORT_MANIFEST = columns("filer_tax_id STRING, period INT, book INT, path STRING, detail_rows BIGINT, summary_rows BIGINT, bytes BIGINT")
MANIFEST_ARROW = to_arrow_schema(EXPORT_MANIFEST)


SHEETS = ((DETAIL_SHEET, DETAIL_HEADERS), (SUMMARY_SHEET, SUMMARY_HEADERS))


def _both_sheets(rows: Iterator[tuple[int, dict]], counts: list[int]) -> Iterator[tuple[str, Iterator[list]]]:
    """The sheets of one workbook from its rows, given with the number of their sheet in that order; ``counts`` collects their sizes."""
    row = next(rows, None)

    def body(sheet: int, headers: dict[str, str]) -> Iterator[list]:
        nonlocal row
        yield list(headers.values())
        while row is not None and row[0] == sheet:
            counts[sheet] += 1
            yield list(row[1].values())
            row = next(rows, None)

    for sheet, (name, headers) in enumerate(SHEETS):
        yield name, body(sheet, headers)


def _builder(target: str):
    """Writes workbook after workbook from rows in their order, holding one batch of rows at a time."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (filer, period, book), group in groupby(rows, key=itemgetter(0, 1, 2)):
            number = f"-{book + 1}" if book else ""
            path = f"{target}/filer_tax_id={filer}/report-{filer}-{period}{number}.xlsx"
            counts = [0] * len(SHEETS)
            with new_file(path) as out:
                stream_workbook(out, _both_sheets(((sheet, cells[sheet]) for _, _, _, sheet, *cells in group), counts))
                size = out.tell()
            made = (filer, period, book + 1, path, *counts, size)
            yield pa.RecordBatch.from_pylist([dict(zip(EXPORT_MANIFEST.names, made))], schema=MANIFEST_ARROW)

    return build


def _with_books(df: DataFrame, keys: list[str], book_rows: int) -> DataFrame:
    """``df`` with the ``book`` (from 0) of every row, at most ``book_rows`` rows of a key in each.

    Rows are taken in runs of neighbours, and only the sizes of the runs are put in
    order, so a key of any size is numbered without a task that holds all its rows.
    """
    run_rows = max(1, book_rows // 8)
    rows = df.withColumn("run", F.floor(F.monotonically_increasing_id() / run_rows)).checkpoint()
    before = Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys, "run").agg(F.count("*").alias("n"))
    # Shorter than book_rows by almost a run, so that a run which begins in a book also fits there.
    book = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) / (book_rows - run_rows + 1)).cast("int")
    books = sizes.select(*(F.col(k).alias(f"of_{k}") for k in (*keys, "run")), book.alias("book"))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in (*keys, "run")]
    return rows.join(bounded_broadcast(books), same).select(*df.columns, "book")


def export_workbooks(detail: DataFrame, summary: DataFrame, target: str, book_rows: int = BOOK_ROWS) -> DataFrame:
    """The workbooks of every (filer_tax_id, period) present in either dataset, in a new folder under ``target``.

    Returns the manifest of what was written.
    """
    run = f"{target.rstrip('/')}/run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    keys = ["filer_tax_id", "period"]
    d = _with_books(detail.select(*keys, F.struct(*DETAIL_HEADERS).alias("detail")), keys, book_rows).withColumn("sheet", F.lit(0))
    s = _with_books(summary.select(*keys, F.struct(*SUMMARY_HEADERS).alias("summary")), keys, book_rows).withColumn("sheet", F.lit(1))
    place = [*keys, "book", "sheet"]
    rows = d.unionByName(s, allowMissingColumns=True).select(*place, "detail", "summary")
    return rows.repartition(*keys, "book").sortWithinPartitions(*place).mapInArrow(_builder(run), EXPORT_MANIFEST)


SHEET_NAMES = columns("path STRING, sheet_name STRING")


def _sheets(rows: Iterator[list], headers: list[str], sheet_rows: int, names: list[str]) -> Iterator[tuple[str, Iterator[list]]]:
    """``Sheet1``, ``Sheet2``, ... as far as the rows reach, each under the headers; ``names`` collects their names."""
    row = next(rows, None)
    while row is not None or not names:
        names.append(f"Sheet{len(names) + 1}")
        yield names[-1], chain([headers], islice(chain([] if row is None else [row], rows), sheet_rows - 1))
        row = next(rows, None)


def export_one_workbook(df: DataFrame, headers: dict[str, str], path: str, order: list[str], sheet_rows: int = MAX_ROWS) -> DataFrame:
    """All rows in one workbook at ``path``, sorted, under ``headers``; full sheets continue in further ones.

    A workbook is one file, so one task writes it.  The rows reach it sorted from disk and
    leave it one by one, so it needs little memory however many they are.  A rerun replaces
    the file.  Returns the path with the name of each sheet.
    """
    titles = list(headers.values())

    def save(rows: Iterator[list]) -> list[str]:
        names: list[str] = []
        with new_file(path) as out:
            stream_workbook(out, _sheets(rows, titles, sheet_rows, names))
        return names

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = save(list(row) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield pa.RecordBatch.from_pydict({"path": [path] * len(names), "sheet_name": names})

    rows = df.repartition(1).sortWithinPartitions(*order).select(*headers)
    made = [tuple(r) for r in rows.mapInArrow(write, SHEET_NAMES).collect()]  # a row for each sheet
    # Without rows Spark may run no task at all.
    return df.sparkSession.createDataFrame(made or [(path, name) for name in save(iter([]))], SHEET_NAMES)
