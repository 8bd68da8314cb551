"""Repeated passages: removes what an earlier document already says, 50 words at a time.

A window is ``width`` consecutive words of a document.  Words go when a window over
them also starts in a document with a smaller identifier.  Windows are judged on
the texts as they came.

Windows are not shuffled one by one.  Each belongs to the bucket of its minimiser,
the least hash among the shorter word groups in it.  Neighbouring windows mostly
share it, and travel to its bucket together as one packed string of words.  There
the windows of all strings are cut out and sorted, so equal ones stand side by side
whatever their hashes.  Only minimisers that two documents have in common are sent:
a first pass counts them.  A minimiser of very many documents would fill one task;
its windows go on singly, by digest, and are counted with partial sums instead.

Identifiers are whole numbers, or texts that hold one.

Defined cases: a null or blank text has no words; a text shorter than a window
loses nothing; rows without an identifier are left whole; rows that share an
identifier never remove each other's words; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, windows, words_of


@dataclass(frozen=True)
class PassageOptions:
    """``group`` words make up a candidate for the minimiser; more than ``hot`` documents with the same one are dealt singly."""

    width: int = 50
    group: int = 10
    hot: int = 5000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def packed_runs(words: Words, options: PassageOptions) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one minimiser: text, minimiser, first word and number of windows."""
    groups, first = windows(words, options.group)
    count = np.maximum(np.diff(words.first) - options.width + 1, 0)
    if not count.sum():
        return (np.zeros(0, np.int64),) * 4
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    least = _least(groups, options.width - options.group + 1)[first[text] + place]
    begins = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1:] != text[:-1])]))
    return text[begins], least[begins].view(np.int64), place[begins], np.diff(np.append(begins, len(text)))


def _minimisers(rows: DataFrame, options: PassageOptions) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                text, least, _, _ = packed_runs(words, options)
                own = batch.select(["doc_id", "part"]).take(pa.array(text + words.row))
                yield pa.RecordBatch.from_arrays([pa.array(least), *own.columns], names=["least", "doc_id", "part"])

    return rows.mapInArrow(run, "least long, doc_id long, part long")


def _strings(rows: DataFrame, options: PassageOptions) -> DataFrame:
    """The packed strings of each text's minimisers in ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("shared")
            for words in words_of(batch.column("text")):
                text, least, place, count = packed_runs(words, options)
                bounds = np.searchsorted(text, np.arange(len(words.first)))
                body, chosen, packed = words.data.tobytes(), [], []
                for i in range(len(words.first) - 1):
                    a, b = bounds[i], bounds[i + 1]
                    for k in a + np.flatnonzero(np.isin(least[a:b], lists[words.row + i].values.to_numpy())):
                        at = words.first[i] + place[k]
                        chosen.append(k)
                        packed.append(b" ".join(body[words.start[at] : words.end[at + count[k] + options.width - 2]].split()))
                own = batch.select(["doc_id", "part"]).take(pa.array(text[chosen] + words.row))
                yield pa.RecordBatch.from_arrays([pa.array(least[chosen]), *own.columns, pa.array(place[chosen].astype(np.int32)), pa.array(packed, pa.binary())], names=["least", "doc_id", "part", "place", "packed"])

    return rows.mapInArrow(run, "least long, doc_id long, part long, place int, packed binary")


def _cut(packed: bytes, width: int) -> list[bytes]:
    """All windows of a packed string."""
    starts = list(accumulate((len(word) + 1 for word in packed.split(b" ")), initial=0))
    return [packed[a : b - 1] for a, b in zip(starts, starts[width:])]


def repeated_in_bucket(rows: list[tuple[int, int, int, bytes]], width: int) -> list[tuple[int, int, int, int]]:
    """Stretches of words (identifier, part, first, end) covered by windows that an earlier document has.

    ``rows`` are the packed strings of one minimiser: identifier, part, first word, words.
    """
    earliest: dict[bytes, int] = {}
    for doc_id, _, _, packed in rows:
        earliest[packed] = min(doc_id, earliest.get(packed, doc_id))
    if all(row[0] == rows[0][0] for row in rows):
        return []
    strings = list(earliest)
    entries = sorted((window, earliest[packed], s, i) for s, packed in enumerate(strings) for i, window in enumerate(_cut(packed, width)))
    firsts: list[dict[int, int]] = [{} for _ in strings]
    for _, same in groupby(entries, key=lambda entry: entry[0]):
        first = None
        for _, doc_id, s, i in same:
            first = doc_id if first is None else first
            firsts[s][i] = first
    of = dict(zip(strings, firsts))
    out = []
    for doc_id, part, place, packed in rows:
        begin = end = None
        for i in sorted(i for i, first in of[packed].items() if first < doc_id):
            if end is not None and i <= end:
                end = i + width
                continue
            if end is not None:
                out.append((doc_id, part, place + begin, place + end))
            begin, end = i, i + width
        if end is not None:
            out.append((doc_id, part, place + begin, place + end))
    return out


STRETCH = "doc_id long, part long, begin int, end int"


def _sorted_buckets(strings: DataFrame, options: PassageOptions) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((row[0], row[1:]) for batch in batches for at in range(0, len(batch), 2000) for row in zip(*(c.to_pylist() for c in batch.slice(at, 2000).columns)))
        found: list[tuple[int, int, int, int]] = []
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            found += repeated_in_bucket([row for _, row in bucket], options.width)
            if len(found) > 50_000:
                yield _stretches(found)
                found = []
        yield _stretches(found)

    return strings.repartition("least").sortWithinPartitions("least").mapInArrow(run, STRETCH)


def _stretches(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["doc_id", "part", "begin", "end"])


def _single_windows(strings: DataFrame, options: PassageOptions) -> DataFrame:
    """The same stretches from windows that travel singly: their digests are counted with partial sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                digests, owner, places = [], [], []
                for i, (place, packed) in enumerate(zip(batch.column("place")[at : at + 500].to_pylist(), batch.column("packed")[at : at + 500].to_pylist())):
                    cut = _cut(packed, options.width)
                    digests += [hashlib.blake2b(window, digest_size=16).digest() for window in cut]
                    owner += [at + i] * len(cut)
                    places += range(place, place + len(cut))
                own = batch.select(["doc_id", "part"]).take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), *own.columns, pa.array(places, pa.int32())], names=["window", "doc_id", "part", "place"])

    single = strings.mapInArrow(run, "window binary, doc_id long, part long, place int").checkpoint()
    first = single.groupBy(F.col("window").alias("of")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = single.join(first, (F.col("window") == F.col("of")) & (F.col("doc_id") > F.col("first")))
    return later.select("doc_id", "part", F.col("place").alias("begin"), (F.col("place") + options.width).cast("int").alias("end"))


def repeated_stretches(docs: DataFrame, doc_id: str, text: str, options: PassageOptions) -> DataFrame:
    """Per text that repeats an earlier one: the stretches of words to remove."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("part"), F.col(text).alias("text"))
    least = _minimisers(rows.where("doc_id is not null"), options)
    shared = least.groupBy(F.col("least").alias("of")).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).where("low < high").select("of", (F.col("n") > options.hot).alias("hot")).checkpoint()

    def strings(hot: bool) -> DataFrame:
        lists = least.join(shared.where(F.col("hot") == hot), F.col("least") == F.col("of")).groupBy(F.col("doc_id").alias("id"), F.col("part").alias("of_part")).agg(F.collect_set("least").alias("shared"))
        return _strings(rows.join(lists, (F.col("doc_id") == F.col("id")) & (F.col("part") == F.col("of_part"))).select("doc_id", "part", "text", "shared"), options)

    found = _sorted_buckets(strings(False), options)
    if not shared.where("hot").isEmpty():
        found = found.unionByName(_single_windows(strings(True), options))
    return found.groupBy("doc_id", "part").agg(F.collect_set(F.struct("begin", "end")).alias("stretches"))


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: PassageOptions = PassageOptions()) -> DataFrame:
    """Per document: ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by one space."""
    kind = docs.schema[doc_id].dataType.simpleString()
    found = repeated_stretches(docs, doc_id, text, options).toDF("id", "of_part", "stretches")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("part"), F.col(text).alias("text"))
    joined = rows.join(found, (F.col("doc_id").cast("long") == F.col("id")) & (F.col("part") == F.col("of_part")), "left").select("doc_id", "text", "stretches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, stretches in zip(batch.column("text"), batch.column("stretches").to_pylist()):
                words = (value.as_py() or "").encode().split()
                parts, at = [], 0
                for begin, end in sorted((s["begin"], s["end"]) for s in stretches or ()):
                    parts += words[at:begin]
                    at = max(at, end)
                parts += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(parts))
                kept.append(b" ".join(parts).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string")
