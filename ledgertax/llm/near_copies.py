"""Near copies: a similarity join of word shingles by chosen paths.

A text is the set of hashes of its five-word shingles; two texts are linked when
the Jaccard similarity of their sets reaches the threshold.  In every run each set
draws about ``1 / threshold`` of its shingles by a hash that all sets share, and
sets that drew the same one meet in a bucket.  Similar sets meet often, others
rarely.  A bucket that is still large, because many texts quote one passage, is
split again by further shingles, unless its sets mostly stay together, as near copies
do.  Such buckets and small ones are compared outright.  Runs are
repeated until a pair right at the threshold has met with the target probability.
One run goes ahead and finds most classes; the others pass over buckets whose sets are
already known to belong together, so a large group is hardly ever compared again.

Links give classes (connected components).  All links of a text lie in its class,
so its links are then counted there exactly, pair by pair.  Neither step writes
pairs: a comparison gives one row per set.  What cannot be split, a large group of
near copies, is compared in blocks that different tasks take.  Equal sets count as
one throughout.

Most sets that meet are not similar, and whole sets are large.  So a parity summary
goes first, about a thirtieth as long: each shingle flips one of its bits, hence two
sets differ in at least as many shingles as their summaries differ in bits.  Whole
sets follow only where that leaves a partner possible, which loses no link.

Shingles are kept as 32-bit hashes, which moves the similarity of two texts of n
shingles by about n / 2**32.

Identifiers are whole numbers, or texts that hold one.

Defined cases: a text of fewer than five words is one shingle; null and empty
texts have none and stay alone; rows that share an identifier share a class; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sizing import bounded_broadcast, gathered
from .words import BASE, U, Words, distinct, mix, windows, words_of

MEMBERS = "path long, above long, doc_id long, sig binary"
MET = pa.schema([("path", pa.int64()), ("one", pa.int32()), ("two", pa.int32()), ("own", pa.int32()), ("doc_id", pa.int64()), ("sig", pa.binary()), ("copies", pa.int64())])


@dataclass(frozen=True)
class JoinOptions:
    """``recall`` is the probability with which a pair right at ``threshold`` must meet.  Buckets of up
    to ``small`` sets are compared; so are larger ones when ``alike`` of their sets stay together however they are split."""

    shingle: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    first_runs: int = 1
    more_runs: int = 6
    small: int = 64
    max_depth: int = 4
    alike: float = 0.7
    block: int = 1400


def _sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text."""
    codes, first = windows(words, width)
    codes = (codes >> U(32)).astype(np.uint32)
    for i in range(len(first) - 1):
        if first[i] < first[i + 1]:
            yield distinct(codes[first[i] : first[i + 1]])
        else:
            own = words.code[words.first[i] : words.first[i + 1]]
            with np.errstate(over="ignore"):
                value = U(len(own))
                for code in own:
                    value = mix(value * BASE + code)
            yield np.array([value >> U(32)] if len(own) else [], dtype=np.uint32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for about every shingle, in bytes: whether an odd number of them falls there."""
    bits = 1 << max(6, int(len(shingles)).bit_length())
    return np.packbits(np.bincount(shingles & np.uint32(bits - 1), minlength=bits).astype(np.uint8) & 1)


def shingle_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """Per document: ``doc_id``, its ``shingles``, their number and ``parity``, and ``sig``, a 128-bit digest of them (null: no words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text")):
                sigs, sets, sizes, parities = [], [], [], []
                for s in _sets(words, width):
                    wide = s.astype(U)
                    with np.errstate(over="ignore"):
                        sigs.append(np.array([mix(wide * BASE).sum(), mix(wide + BASE).sum()], dtype=U).tobytes() if len(s) else None)
                    sets.append(s.tobytes())
                    sizes.append(len(s))
                    parities.append(parity(s).tobytes())
                ids = batch.column("doc_id").slice(words.row, len(sets))
                columns = [ids, pa.array(sigs, pa.binary()), pa.array(sets, pa.binary()), pa.array(sizes, pa.int32()), pa.array(parities, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "sig", "shingles", "size", "parity"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, sig binary, shingles binary, size int, parity binary")


def draw(paths: np.ndarray, sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The paths on which each set goes on from its path, and the position of the set."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    with np.errstate(over="ignore"):
        hashes = mix(np.concatenate(sets).astype(U) * BASE ^ paths[owner]) if len(sets) else np.zeros(0, U)
    share = np.minimum(1.0, 1.0 / (threshold * np.maximum(sizes, 1)))
    chosen = np.flatnonzero((hashes >> U(11)).astype(np.float64) < share[owner] * 2.0**53)
    return mix(hashes[chosen] ^ BASE), owner[chosen]


def _split(rows: DataFrame, seeds: list[int] | None, threshold: float) -> DataFrame:
    """Bucket members one level down; ``seeds`` starts that many runs, else rows go on from their ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint32) for s in batch.column("shingles")]
                starts = [np.full(len(sets), seed, dtype=np.int64) for seed in seeds] if seeds else [batch.column("path").to_numpy()]
                for start in starts:
                    paths, owner = draw(start.view(U), sets, threshold)
                    members = batch.select(["doc_id", "sig"]).take(pa.array(owner))
                    yield pa.RecordBatch.from_arrays([pa.array(paths.view(np.int64)), pa.array(start[owner]), *members.columns], names=["path", "above", "doc_id", "sig"])

    return rows.mapInArrow(run, MEMBERS)


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets are at least so similar, as a square matrix without its diagonal."""
    n, sizes = len(sets), np.array([len(s) for s in sets], dtype=np.float32)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(int))
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    common = np.zeros((n, n), dtype=np.float32)
    if len(column):
        column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]]))
        for low in range(0, int(column[-1]) + 1, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            held = np.zeros((n, 4096), dtype=np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            common += held @ held.T
    out = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(out, False)
    return out


def possible(sizes: np.ndarray, parities: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets may be so similar, judged by sizes and parity summaries, as a square matrix without its diagonal."""
    out, sizes = np.zeros((len(sizes), len(sizes)), dtype=bool), sizes.astype(np.float32)
    lengths = np.array([len(p) for p in parities])
    for length in np.unique(lengths):
        # Similar sets are of similar size, so their summaries are hardly longer than this; folded, they compare.
        at = np.flatnonzero((lengths >= length) & (lengths <= 2 * length / threshold))
        signs = np.array([np.unpackbits(_folded(parities[i], length)) for i in at], dtype=np.float32) * 2 - 1
        differ = (8 * length - signs @ signs.T) / 2
        both, ratio = np.add.outer(sizes[at], sizes[at]), np.divide.outer(sizes[at], sizes[at])
        near = (differ <= (1 - threshold) / (1 + threshold) * both + 0.1) & (ratio >= threshold - 1e-3) & (ratio <= 1 / (threshold - 1e-3))
        short = lengths[at] == length
        out[np.ix_(at, at)] |= near & (short[:, None] | short)
    np.fill_diagonal(out, False)
    return out


def _folded(summary: np.ndarray, length: int) -> np.ndarray:
    """The summary that the same shingles have in ``length`` bytes."""
    while len(summary) > length:
        summary = summary[: len(summary) // 2] ^ summary[len(summary) // 2 :]
    return summary


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[list[dict]]:
    """Rows that agree in ``keys``, from batches sorted by them."""
    rows: list[dict] = []
    for batch in batches:
        for at in range(0, len(batch), 500):
            for row in batch.slice(at, 500).to_pylist():
                if rows and any(row[k] != rows[0][k] for k in keys):
                    yield rows
                    rows = []
                rows.append(row)
    if rows:
        yield rows


def compare(groups: DataFrame, sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Per set and block: ``doc_id``, ``root`` (smallest identifier it is connected to there) and ``links``.

    ``groups`` has ``path``, ``doc_id``, ``sig``, ``n`` (the group's size) and
    ``copies``.  A group of more than ``block`` sets is dealt into blocks, and every
    two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("n") / options.block).cast("int")
    own = F.pmod(F.xxhash64("sig"), blocks).cast("int")
    cell = ["path", "one", "two"]

    def met(groups: DataFrame, *columns: str) -> DataFrame:
        """The groups' members with columns of their sets, dealt and sorted by cell."""
        of_sets = sets.select(F.col("doc_id").alias("id"), F.col("sig").alias("of"), *columns)
        rows = bounded_broadcast(groups).join(of_sets, (F.col("doc_id") == F.col("id")) & (F.col("sig") == F.col("of")))
        if "one" not in groups.columns:
            rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
        return rows.select(*cell, "own", "doc_id", "sig", "copies", *columns).repartition(*cell).sortWithinPartitions(*cell)

    def rule_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, cell):
            rows = list({row["sig"]: row for row in rows}.values())
            near = possible(np.array([row["size"] for row in rows]), [np.frombuffer(row["parity"], dtype=np.uint8) for row in rows], options.threshold)
            if rows[0]["one"] != rows[0]["two"]:
                side = np.array([row["own"] for row in rows])
                near &= side[:, None] != side[None, :]
            left = [{name: rows[i][name] for name in MET.names} for i in np.flatnonzero(near.any(axis=1))]
            if left:
                yield pa.RecordBatch.from_pylist(left, MET)

    left = met(groups, "size", "parity").mapInArrow(rule_out, "path long, one int, two int, own int, doc_id long, sig binary, copies long").checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, cell):
            rows = list({row["sig"]: row for row in rows}.values())
            if len(rows) < 2:
                continue
            near = linked([np.frombuffer(row["shingles"], dtype=np.uint32) for row in rows], options.threshold)
            if rows[0]["one"] != rows[0]["two"]:
                side = np.array([row["own"] for row in rows])
                near &= side[:, None] != side[None, :]
            links = near @ np.array([row["copies"] for row in rows], dtype=np.int64)
            ids, root, left = np.array([row["doc_id"] for row in rows]), np.full(len(rows), -1), np.argsort([row["doc_id"] for row in rows])
            for i in left:
                edge = np.array([i]) if root[i] < 0 else np.array([], dtype=int)
                while len(edge):
                    root[edge] = i
                    edge = np.flatnonzero(near[edge].any(axis=0) & (root < 0))
            found = np.flatnonzero(links)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(links[found])], names=["doc_id", "root", "links"])

    return met(left, "shingles").mapInArrow(run, "doc_id long, root long, links long")


def _alike(members: DataFrame, large: DataFrame, share: float) -> DataFrame:
    """``path`` of the large buckets whose sets mostly stay together in buckets of at least half the size."""
    before = large.groupBy("path").agg(F.count("*").alias("n_before"))
    after = members.groupBy(F.col("above").alias("path"), F.col("path").alias("bucket")).agg(F.count("*").alias("n"))
    together = F.sum(F.when(2 * F.col("n") >= F.col("n_before"), F.col("n")).otherwise(0))
    return after.join(before, "path").groupBy("path").agg((together >= share * F.sum("n")).alias("alike")).where("alike").select("path")


def _chosen_paths(sets: DataFrame, n_sets: int, labels: DataFrame | None, seeds: list[int], options: JoinOptions) -> tuple[DataFrame, int]:
    """Buckets to compare from the runs that ``seeds`` start, and the depth they needed."""
    found, rows = None, sets.where("sig is not null")
    expected = n_sets * len(seeds) / options.threshold
    for depth in range(1, options.max_depth + 1):
        members = _split(rows, seeds if depth == 1 else None, options.threshold).groupBy("path", "sig").agg(F.min("doc_id").alias("doc_id"), F.min("above").alias("above"))
        if labels is not None:
            members = members.join(labels, F.col("doc_id") == F.col("node"), "left").select("path", "above", "sig", "doc_id", F.coalesce("label", "doc_id").alias("label"))
        else:
            members = members.withColumn("label", F.col("doc_id"))
        members = gathered(members, expected).checkpoint()
        if depth > 1:
            alike = gathered(_alike(members, large, options.alike), expected).checkpoint()
            found = found.unionByName(large.join(alike, "path", "left_semi"))
        sizes = members.groupBy(F.col("path").alias("bucket")).agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.min("above").alias("from")).where("low < high")
        if depth > 1:
            sizes = sizes.join(alike, F.col("from") == F.col("path"), "left_anti")
        sizes = sizes.select("bucket", "n")
        open_ones = gathered(members.join(sizes, F.col("path") == F.col("bucket")).select("path", "doc_id", "sig", "n"), expected).checkpoint()
        last = depth == options.max_depth
        small = open_ones if last else open_ones.where(F.col("n") <= options.small)
        found = small if found is None else found.unionByName(small)
        large = open_ones.where(F.col("n") > options.small)
        n_large = 0 if last else large.count()
        if not n_large:
            return found, depth
        expected = n_large / options.threshold
        rows = bounded_broadcast(large.select("path", "doc_id", "sig")).join(sets.withColumnRenamed("doc_id", "id").withColumnRenamed("sig", "of"), (F.col("doc_id") == F.col("id")) & (F.col("sig") == F.col("of"))).select("path", "doc_id", "sig", "shingles")
    return found, options.max_depth


def meeting_chance(depth: int) -> float:
    """How likely one run brings a pair right at the threshold together after so many splits."""
    chance = 1.0
    for _ in range(depth):
        chance = 1 - math.exp(-chance)
    return chance


def similarity_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: JoinOptions = JoinOptions()) -> DataFrame:
    """Per document: ``class_id`` (its class's smallest identifier), ``n_links`` (other documents
    that are at least so similar, copies included) and ``n_copies`` (those with equal shingles)."""
    sets = shingle_sets(docs, doc_id, text, options.shingle).checkpoint()
    n_sets = sets.count()
    labels: DataFrame | None = None
    missed, runs = 1.0, 0
    while missed > 1 - options.recall:
        n = options.more_runs if runs else options.first_runs
        seeds = [int(mix(np.array([i + 1], dtype=U)).view(np.int64)[0]) for i in range(runs, runs + n)]
        buckets, depth = _chosen_paths(sets, n_sets, labels, seeds, options)
        new = compare(buckets.withColumn("copies", F.lit(1).cast("long")), sets, options).select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
        known = new if labels is None else new.unionByName(labels.select(F.col("node").alias("a"), F.col("label").alias("b")))
        labels = connected_components(known)
        missed, runs = missed * (1 - meeting_chance(depth)) ** n, runs + n

    texts = sets.where("sig is not null").groupBy("sig").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    classes = texts.join(labels, F.col("doc_id") == F.col("node"), "left").select("sig", "doc_id", "copies", F.coalesce("label", "doc_id").alias("path")).checkpoint()
    sizes = classes.groupBy(F.col("path").alias("class")).agg(F.count("*").alias("n")).where("n > 1")
    shared = classes.join(sizes, F.col("path") == F.col("class")).select("path", "doc_id", "sig", "copies", "n").checkpoint()
    links = compare(shared, sets, options).groupBy(F.col("doc_id").alias("node")).agg(F.sum("links").alias("links"))
    of_text = classes.join(links, F.col("doc_id") == F.col("node"), "left").select(F.col("sig").alias("of"), "path", F.coalesce("links", F.lit(0)).alias("links"), F.col("copies") - 1)
    of_text = of_text.toDF("of", "class_id", "links", "n_copies")
    return sets.select("doc_id", "sig").join(of_text, F.col("sig") == F.col("of"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("n_copies"), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
    )


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", options: JoinOptions = JoinOptions()) -> DataFrame:
    """The documents with their own columns, one of every class."""
    gone = similarity_classes(docs, doc_id, text, options).where("class_id != doc_id").select(F.col("doc_id").alias("_gone")).distinct().checkpoint()
    return docs.join(bounded_broadcast(gone), docs[doc_id].cast("long") == F.col("_gone"), "left_anti")
