"""Packing documents into sequences of a fixed length, by hierarchical best fit.

Each task packs its own documents first: every item goes to the open sequence
with the least room that still holds it.  Sequences that come out nearly full are
finished.  The others travel on as single items, meet those of other tasks, and
are packed again, in fewer and fewer groups, until one group remains or nothing
more combines.  Only descriptions of the pieces travel, never tokens, and a task
holds a bounded number of items at a time.

Only a document longer than a sequence is cut: into full sequences, and one
shorter piece that comes first.

Defined cases: a null or empty text is a document of one token, the end mark;
repeated rows are packed as often as they occur; an empty table gives an empty
result.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_bpe import vocabulary_path
from .public_tokenizer import encoder

LENGTH = 1024
END_TOKEN = 2
#: A sequence with no more room than this is finished.
SLACK = 4
#: Items that a task packs together.
AT_ONCE = 100_000
FAN_IN = 16


def piece_lengths(n: int, length: int = LENGTH) -> list[int]:
    """Lengths of a document's pieces: all full but the first."""
    first = n % length
    return ([first] if first else []) + [length] * (n // length)


def best_fit(sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Positions of ``sizes`` grouped into bins: largest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]  # by room left
    rooms = 0  # bitmap of the rooms for which a bin is open
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[at].append(i)
        else:
            room, at = length, len(bins)
            bins.append([i])
        if room > size:
            open_bins[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def _schema(doc_type: pa.DataType) -> pa.Schema:
    piece = pa.struct([("doc_id", doc_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64())])
    return pa.schema([("bin", pa.int64()), ("fill", pa.int32()), ("pieces", pa.list_(piece))])


DDL = "bin long, fill int, pieces array<struct<doc_id: {0}, piece: int, start: long, length: long, ids_crc32: long, offset: long>>"


def _packed(items: list[tuple[int, list[dict]]], first: int, schema: pa.Schema, length: int) -> pa.RecordBatch:
    """Bins of items, each a fill and its pieces; offsets are those within the bin."""
    rows = []
    for at, members in enumerate(best_fit([fill for fill, _ in items], length)):
        offset, pieces = 0, []
        for i in members:
            fill, inside = items[i]
            pieces += [p | {"offset": p["offset"] + offset} for p in inside]
            offset += fill
        rows.append({"bin": first + at, "fill": offset, "pieces": pieces})
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _numbers(level: int) -> int:
    """The first of the bin numbers that belong to this task at this level."""
    return level << 56 | TaskContext.get().partitionId() << 32


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None, length: int = LENGTH, at_once: int = AT_ONCE) -> DataFrame:
    """One row per piece with its sequence and place there."""
    path = vocabulary_path(folder)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ddl = DDL.format(rows.schema["doc_id"].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(path)
        items, schema, number = [], None, _numbers(0)
        for batch in batches:
            schema = schema or _schema(batch.column("doc_id").type)
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = array("I", ids_of(value.as_py()))
                ids.append(END_TOKEN)
                data, start = memoryview(ids).cast("B"), 0
                for piece, n in enumerate(piece_lengths(len(ids), length)):
                    items.append((n, [{"doc_id": key, "piece": piece, "start": start, "length": n, "ids_crc32": zlib.crc32(data[4 * start : 4 * (start + n)]), "offset": 0}]))
                    start += n
                if len(items) >= at_once:
                    yield (out := _packed(items, number, schema, length))
                    items, number = [], number + out.num_rows
        if items:
            yield _packed(items, number, schema, length)

    def repack(level: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items, schema, number = [], None, _numbers(level)
            for batch in batches:
                schema = schema or _schema(batch.column("pieces").type.value_type.field("doc_id").type)
                items += [(row["fill"], row["pieces"]) for row in batch.select(["fill", "pieces"]).to_pylist()]
                if len(items) >= at_once:
                    yield (out := _packed(items, number, schema, length))
                    items, number = [], number + out.num_rows
            if items:
                yield _packed(items, number, schema, length)

        return run

    bins = rows.mapInArrow(encode, ddl).checkpoint()
    finished = bins.where(F.col("fill") >= length - SLACK)
    level, groups, left, before = 0, 0, bins.where(F.col("fill") < length - SLACK), 0
    while (n := left.count()) and groups != 1 and n != before:
        level, before = level + 1, n
        widest = groups or docs.sparkSession.sparkContext.defaultParallelism * FAN_IN
        groups = max(1, min(widest // FAN_IN, -(-n // 2000)), -(-n // at_once))
        bins = left.repartition(groups, F.xxhash64("bin")).mapInArrow(repack(level), ddl).checkpoint()
        finished = finished.unionByName(bins.where(F.col("fill") >= length - SLACK))
        left = bins.where(F.col("fill") < length - SLACK)
    return finished.unionByName(left).select(F.col("bin").alias("sequence_id"), F.explode("pieces").alias("p")).select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
