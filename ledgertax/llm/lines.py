"""Repeated lines: an exact similarity join of lines, keeping the earliest.

Two lines match when the Jaccard similarity of their sets of words reaches the
threshold; of matching lines the later ones go (by document identifier, then place).

Lines with equal word sets are first reduced to their earliest occurrence.  The
words of each remaining line are ordered from rare to common.  Two sets that are
similar enough have their first common word early in this order, so early that the words
from there on suffice.  Only lines that share such a word are paired, and only if their lengths
and a 128-bit summary of each set still allow enough in common.  Every line is compared first with
the most similar of some earliest lines under its rarest words.  That settles almost all near
copies, however many there are, and only lines that found no match go on to the others.

What travels between tasks to find pairs is those first words and the summary, never whole
lines.  The few candidates that remain are verified on the whole sets.

Texts are split, and first words paired, in numpy batches; all else are joins and aggregates.  Words
are kept as 32-bit hashes.  Rarity is counted over groups of hashes, a table of fixed
size.  The order is the same for every line, which is all that exactness needs.

Defined cases: lines without words are left alone, as are null and empty texts;
equal rows lose or keep the same lines, and so do rows that share an identifier; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast
from ..storage import shared_folder
from .words import BASE, U, Words, distinct, mix, runs, words_of


GROUP_BITS = 18
#: About as many first words are paired by one call.
WORDS_AT_ONCE = 200_000
#: As many pairs are looked at together.
PAIRS_AT_ONCE = 2_000_000
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class LineOptions:
    """``lead_words`` and ``earliest_lines`` only tell how many lines are compared first; the result is the same for any."""

    threshold: float = 0.8
    lead_words: int = 6
    earliest_lines: int = 16


class Lines(NamedTuple):
    """Lines with words: ``text`` (position in the batch), ``place`` in it, and the distinct words ``word[first[i]:first[i + 1]]``."""

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    word: np.ndarray


def _lines(words: Words, rank: np.ndarray | None = None) -> Lines:
    """The lines of some texts; with ``rank``, words become numbers that sort from rare to common."""
    breaks = np.flatnonzero(words.data == 10)
    before = np.searchsorted(breaks, words.start)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    line = before + text
    opening = runs(line)
    code = words.code >> U(32)
    if rank is not None:
        code = rank[code & U((1 << GROUP_BITS) - 1)] << U(32 - GROUP_BITS) | code >> U(GROUP_BITS)
    members = distinct(line.astype(U) << U(32) | code)
    first = np.append(runs(members >> U(32)), len(members))
    place = before[opening] - np.searchsorted(breaks, words.border[text[opening]])
    return Lines(text[opening], place, first, members.astype(np.uint32))


def _word_rank(docs: DataFrame) -> tuple[np.ndarray, int]:
    """The place of every group of word hashes when ordered by the number of lines that hold its words, and the sum of these numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << GROUP_BITS, dtype=np.int64)
        for batch in batches:
            for words in words_of(batch.column("text")):
                counts += np.bincount(_lines(words).word & ((1 << GROUP_BITS) - 1), minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["of", "n"])

    found = docs.select("text").mapInArrow(run, "of long, n long").groupBy("of").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << GROUP_BITS, dtype=np.int64)
    counts[found.column("of").to_numpy()] = found.column("n").to_numpy()
    rank = np.empty(len(counts), dtype=U)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=U)
    return rank, int(counts.sum())


def _as_lists(first: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int32)))


def _order(ids: pa.Array, place: np.ndarray) -> np.ndarray:
    """Numbers that sort lines by identifier, then place."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64) << 32 | place


def _described(docs: DataFrame, rank: np.ndarray) -> DataFrame:
    """The distinct sets of words of some neighbouring lines at a time.

    ``doc_id`` and ``place`` tell the earliest line of each, ``again`` the others; ``a``, ``b`` is a digest of the
    ``words``, ``n`` their number, and ``low``, ``high`` the summary (each bit the parity of the words that hash
    to it, so that two sets differ in at least as many words as bits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                lines = _lines(words, rank)
                if not len(lines.text):
                    continue
                starts, n = lines.first[:-1], np.diff(lines.first)
                wide = lines.word.astype(U)
                with np.errstate(over="ignore"):
                    a, b = (np.add.reduceat(mix(x), starts) for x in (wide * BASE, wide + BASE))
                    spread = mix(wide)
                    bit, upper = U(1) << (spread & U(63)), spread >> U(63)
                    low, high = (np.bitwise_xor.reduceat(bit * x, starts).view(np.int64) for x in (U(1) - upper, upper))
                ids = batch.column("doc_id").take(pa.array(words.row + lines.text))
                at = _order(ids, lines.place)
                by_set = np.lexsort((at, b, a))
                new = np.concatenate([[True], (a[by_set][1:] != a[by_set][:-1]) | (b[by_set][1:] != b[by_set][:-1])])
                first = by_set[new]
                copy = at[by_set] != np.repeat(at[first], np.diff(np.append(np.flatnonzero(new), len(new))))
                copies = np.concatenate([[0], np.cumsum(np.add.reduceat(copy.astype(np.int64), np.flatnonzero(new)))])
                again = pa.StructArray.from_arrays([ids.take(pa.array(by_set[copy])), pa.array(lines.place[by_set[copy]].astype(np.int32))], names=["doc_id", "place"])
                columns = [ids.take(pa.array(first)), pa.array(lines.place[first].astype(np.int32)), *(pa.array(x[first]) for x in (a.view(np.int64), b.view(np.int64), n.astype(np.int32), low, high))]
                columns += [_as_lists(lines.first, lines.word).take(pa.array(first)), pa.ListArray.from_arrays(pa.array(copies.astype(np.int32)), again)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "place", "a", "b", "n", "low", "high", "words", "again"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {id_type}, place int, a long, b long, n int, low long, high long, words array<int>, again array<struct<doc_id: {id_type}, place: int>>")


def _dealt(sets: DataFrame, parts: int) -> DataFrame:
    """The words ``rare`` of every set with what tells whether two sets may match, dealt by word into ``parts``; one row holds many."""
    kept = ["doc_id", "place", "n", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = batch.column("rare")
            word, counts = rare.flatten().to_numpy(), rare.value_lengths().to_numpy()
            line = np.repeat(np.arange(len(counts)), counts)
            spot = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
            part = (mix(word.view(np.uint32).astype(U)) % U(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            opening = runs(part[order])
            borders = pa.array(np.append(opening, len(order)).astype(np.int32))
            values = [*(batch.column(c).take(pa.array(line[order])) for c in kept), pa.array(spot[order].astype(np.int32)), pa.array(word[order])]
            yield pa.RecordBatch.from_arrays([pa.array(part[order][opening]), *(pa.ListArray.from_arrays(borders, v) for v in values)], names=["part", *kept, "spot", "word"])

    id_type = sets.schema["doc_id"].dataType.simpleString()
    return sets.select(*kept, "rare").mapInArrow(run, f"part int, doc_id array<{id_type}>, place array<int>, n array<int>, low array<long>, high array<long>, spot array<int>, word array<int>")


def _paired(sets: DataFrame, parts: int, threshold: float, earliest: int | None = None) -> DataFrame:
    """Lines ``at`` and earlier lines ``other`` that share one of their ``rare`` words and may match; ``differ`` counts the
    bits in which their summaries differ.  With ``earliest``, only so many of the first lines under each word are an
    ``other``, and each line gets the most similar of them.

    A negative ``n`` marks a line that is looked for as ``other`` only."""
    share = threshold / (1 + threshold)

    def run(table: pa.Table) -> pa.Table:
        ids, *values = (pa.concat_arrays([chunk.flatten() for chunk in table.column(c).chunks]) for c in ("doc_id", "place", "n", "low", "high", "spot", "word"))
        place, n, low, high, spot, word = (v.to_numpy() for v in values)
        low, high = low.view(U), high.view(U)
        at, size = _order(ids, place), np.abs(n).astype(np.int64)
        key = word.view(np.uint32).astype(np.int64) << 31 | size
        order = np.lexsort((at, word)) if earliest else np.argsort(key, kind="stable")
        at, size, key, low, high, spot, word, open_ = (x[order] for x in (at, size, key, low, high, spot, word, n > 0))
        here = np.arange(len(order))
        if earliest:
            opening = runs(word)
            lengths = np.diff(np.append(opening, len(order)))
            until = np.where(here < np.repeat(opening + earliest, lengths), np.repeat(opening + lengths, lengths), 0)
        else:
            # The shorter set comes first.  From the shared word on, it must have enough words for both.
            longest = np.floor((size - spot + 1e-9) / share - size + 1e-9).astype(np.int64)
            until = np.where(longest < size, 0, np.searchsorted(key, key - size + np.maximum(longest, 0), side="right"))
        counts = np.maximum(until - here - 1, 0)
        ends = np.cumsum(counts)
        found, start = [], 0
        while start < len(order):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] - counts[start] + PAIRS_AT_ONCE, side="right")))
            some = counts[start:stop]
            x = np.repeat(here[start:stop], some)
            y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(some) - some, some)
            both = size[x] + size[y]
            fits = np.minimum(size[x], size[y]) >= threshold * np.maximum(size[x], size[y]) - 1e-9
            if not earliest:
                fits &= size[y] - spot[y] >= share * both - 1e-9
            x, y, both = x[fits], y[fits], both[fits]
            differ = np.bitwise_count(low[x] ^ low[y]).astype(np.int32) + np.bitwise_count(high[x] ^ high[y])
            later, earlier = np.where(at[x] > at[y], x, y), np.where(at[x] > at[y], y, x)
            fits = (differ <= (1 - threshold) / (1 + threshold) * both + 1e-9) & (at[x] != at[y]) & open_[later]
            found.append(np.stack([order[later[fits]], order[earlier[fits]], differ[fits]]))
            start = stop
        later, earlier, differ = np.concatenate(found, axis=1)
        if earliest:
            line = _order(ids, place)[later]
            closest = np.lexsort((differ, line))
            closest = closest[runs(line[closest])]
            later, earlier, differ = later[closest], earlier[closest], differ[closest]
        lines = (c for which in (later, earlier) for c in (ids.take(pa.array(which)), pa.array(place[which])))
        return pa.Table.from_arrays([*lines, pa.array(differ.astype(np.int32))], names=["doc_id", "place", "other_id", "other_place", "differ"])

    id_type = sets.schema["doc_id"].dataType.simpleString()
    pairs = _dealt(sets, parts).groupBy("part").applyInArrow(run, f"doc_id {id_type}, place int, other_id {id_type}, other_place int, differ int")
    return pairs.select(F.struct("doc_id", "place").alias("at"), F.struct(F.col("other_id").alias("doc_id"), F.col("other_place").alias("place")).alias("other"), "differ")


def _similar(a: Column, b: Column, threshold: float) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common >= threshold * (F.size(a) + F.size(b) - common) - 1e-9


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: LineOptions = LineOptions()) -> DataFrame:
    """``doc_id`` and ``place`` (from 0) of every line that matches an earlier one."""
    t = options.threshold
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    rank, words = _word_rank(texts)
    parts = max(1, math.ceil(words * (1 - t) / WORDS_AT_ONCE))

    at = F.struct("doc_id", "place")
    copy = at != F.min(at).over(Window.partitionBy("a", "b"))
    described = _described(texts, rank).withColumn("copy", copy)
    lines = _written(described.select("doc_id", "place", "copy", "n", "low", "high", F.when(~F.col("copy"), F.col("words")).alias("words"), "again"))
    copies = lines.where("copy").select(at.alias("at")).unionByName(lines.select(F.explode("again").alias("at")))
    sets = lines.where("not copy").drop("copy", "again")

    near = _paired(sets.withColumn("rare", F.slice("words", 1, options.lead_words)), parts, t, options.earliest_lines)
    closest = near.groupBy("at").agg(F.min(F.struct("differ", "other")).alias("of")).select("at", "of.other")
    settled = _written(_verified(closest, sets, t))

    # Settled lines need no further match, but others may match them.
    marked = sets.join(bounded_broadcast(settled.withColumnRenamed("at", "gone")), at == F.col("gone"), "left")
    leading = F.col("n") - F.ceil(F.col("n") * t - 1e-9).cast("int") + 1
    marked = marked.select("doc_id", "place", F.when(F.col("gone").isNull(), F.col("n")).otherwise(-F.col("n")).alias("n"), "low", "high", F.slice("words", F.lit(1), leading).alias("rare"))
    others = _written(_verified(_paired(marked, parts, t).select("at", "other"), sets, t))
    return copies.unionByName(settled).unionByName(others).select("at.doc_id", "at.place").distinct()


def _written(table: DataFrame) -> DataFrame:
    """The table written to the shared folder and read again: compressed, unlike a checkpoint.  What was shuffled for it is freed."""
    spark = table.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(table.schema).parquet(path)


def _verified(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``at`` of the pairs (``at``, ``other``) whose whole sets are similar enough."""
    pairs = _written(pairs.distinct())
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("at").alias("of"), F.lit(True).alias("later")), F.struct(F.col("other").alias("of"), F.lit(False).alias("later")))).alias("side"))
    sides = sides.select(F.struct("at", "other").alias("pair"), "side.*")
    both = sets.select(F.struct("doc_id", "place").alias("line"), "words").join(bounded_broadcast(sides), F.col("line") == F.col("of")).groupBy("pair")
    both = both.agg(F.collect_set(F.when(F.col("later"), F.col("words"))).alias("a"), F.collect_set(F.when(~F.col("later"), F.col("words"))).alias("b"))
    return both.where(F.exists("a", lambda a: F.exists("b", lambda b: _similar(a, b, threshold)))).select("pair.at").distinct()


def removed_by_document(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: LineOptions = LineOptions()) -> DataFrame:
    """Per document: its number of lines and the places of those that go."""
    gone = repeated_lines(docs, doc_id, text, options).groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_list("place")).alias("removed"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "n_lines", F.size(F.coalesce("removed", none)).cast("long").alias("n_removed"), F.coalesce("removed", none).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: LineOptions = LineOptions()) -> DataFrame:
    """The documents with their own columns, and only the lines that stay in the text."""
    gone = repeated_lines(docs, doc_id, text, options).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list("place").alias("removed"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(gone, F.col("row").getField(doc_id).eqNullSafe(F.col("of")), "left")
    body = F.col("row").getField(text)
    kept = F.when(F.col("removed").isNull(), body).otherwise(F.array_join(F.filter(F.split(body, "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n"))
    return rows.select(*((kept if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns))
