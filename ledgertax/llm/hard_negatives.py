"""Hard negatives for contrastive training, mined from labelled vectors.

For an anchor, the rows of its own label that score highest are its positives.  A hard
negative of a positive is a row of another label that scores at most as high as the
positive, and at least a stated share of that.  These ranges overlap, so a plain search
would look through the rows once per positive.  Here the positives' scores, which are the
upper ends of the ranges, cut the scores into disjoint slots instead.  Every task keeps the
best few rows of each slot, the tasks' finds are merged, and a range is answered by the
slots from its upper end down: the best few of those together, less what lies below it.

Vectors are first made integers, so that scores are exact and ties are real.  Anchors are
taken some thousand at a time; they go to every task, and the rows stay where they are.
What a group of anchors yields is written before the next one's turn.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..storage import shared_folder

#: Anchors that go to the tasks at once.
ANCHORS = 2048
#: Rows scored at once within a task.
ROWS = 1024
#: Tasks whose finds are merged in one step.
MERGED = 64

FOUND = "anchor_id long, slot int, down long, id long, task int"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Vectors(NamedTuple):
    """Rows with vectors of one length."""

    ids: np.ndarray
    labels: pa.Array
    values: np.ndarray


def _vectors(batch: pa.RecordBatch | pa.Table, scale: int) -> Iterator[Vectors]:
    """Rows that take part, by length of their vector; components become ``floor(scale * x)``."""
    ids, labels, lists = (batch[name].combine_chunks() if isinstance(batch, pa.Table) else batch[name] for name in ("id", "label", "vector"))
    there = np.array(pc.and_(pc.and_(ids.is_valid(), labels.is_valid()), lists.is_valid()))
    rows = np.flatnonzero(there)
    if not len(rows):
        return
    taken = lists.take(pa.array(rows))
    flat = np.floor(scale * taken.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))  # null becomes NaN
    lengths = pc.list_value_length(taken).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        values = flat[starts[at][:, None] + np.arange(length)]
        fine = np.isfinite(values).all(axis=1)
        at = rows[at[fine]]
        if len(at):
            yield Vectors(ids.take(pa.array(at)).to_numpy(), labels.take(pa.array(at)), values[fine])


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by the fastest type that holds them."""
    most = rows.shape[1] * float(np.abs(rows).max()) * float(np.abs(anchors).max())
    for limit, kind in ((2**24, np.float32), (2**53, np.float64), (2**62, np.int64)):
        if most < limit:
            return rows.astype(kind) @ anchors.astype(kind).T
    raise OverflowError("the vectors' inner products do not fit into 64 bits")


class Best:
    """The ``k`` best rows of every slot among those added: the highest scores, ties by identifier; equal rows count once."""

    def __init__(self, slots: int, k: int):
        self.k = k
        self.floor = np.full(slots, -np.inf)  # what a row must reach to be of use
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        use = score >= self.floor[slot]
        if not use.any():
            return
        slot, score, ids = (np.concatenate([old, new[use].astype(np.int64)]) for old, new in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        new = np.ones(len(slot), bool)
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        slot, score, ids = slot[new], score[new], ids[new]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = place < self.k
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]
        full = place == self.k - 1
        self.floor[slot[full]] = score[full]


def _batch(anchor_ids: np.ndarray, best: Best, slots: int) -> pa.RecordBatch:
    task = np.full(len(best.slot), TaskContext.get().partitionId(), np.int32)
    columns = [anchor_ids[best.slot // slots], (best.slot % slots).astype(np.int32), -best.score, best.id, task]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "down", "id", "task"])


def _blocks(batches: Iterator[pa.RecordBatch], anchors: Vectors, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Identifiers, labels (numbered as among the anchors, else -1) and values of rows as long as the anchors."""
    known = anchors.labels.unique()
    for batch in batches:
        for rows in _vectors(batch, scale):
            if rows.values.shape[1] == anchors.values.shape[1]:
                labels = pc.fill_null(pc.index_in(rows.labels, value_set=known), -1).to_numpy()
                for at in range(0, len(labels), ROWS):
                    yield rows.ids[at : at + ROWS], labels[at : at + ROWS], rows.values[at : at + ROWS]


def _find_positives(anchors: Vectors, k: int, scale: int):
    """The best rows of each anchor's own label."""
    own = pc.index_in(anchors.labels, value_set=anchors.labels.unique()).to_numpy()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(own), k)
        for ids, labels, values in _blocks(batches, anchors, scale):
            for label in np.unique(labels[labels >= 0]):
                rows, of = np.flatnonzero(labels == label), np.flatnonzero(own == label)
                scores = _scores(values[rows], anchors.values[of])
                row, anchor = np.nonzero((scores >= best.floor[of]) & (ids[rows][:, None] != anchors.ids[of]))
                best.add(of[anchor], scores[row, anchor], ids[rows][row])
        yield _batch(anchors.ids, best, 1)

    return find


def _find_negatives(anchors: Vectors, limits: np.ndarray, k: int, scale: int, low: int):
    """The best rows of other labels in each slot; slot ``j`` of an anchor ends at ``limits[anchor, j]``, the next one's begin."""
    own = pc.index_in(anchors.labels, value_set=anchors.labels.unique()).to_numpy()
    slots = limits.shape[1]
    lowest = np.floor(np.nanmin(limits, axis=1) * (low / 100)) - 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(own) * slots, k)
        for ids, labels, values in _blocks(batches, anchors, scale):
            scores = _scores(values, anchors.values)
            row, anchor = np.nonzero((scores <= limits[:, 0]) & (scores >= lowest) & (labels[:, None] != own))
            score = scores[row, anchor].astype(np.int64)
            slot = (limits[anchor] >= score[:, None]).sum(axis=1) - 1  # of equal limits the last one's, the others hold nothing
            near = 100 * score >= low * limits[anchor, slot]
            best.add((anchor * slots + slot)[near], score[near], ids[row[near]])
        yield _batch(anchors.ids, best, slots)

    return find


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every slot over all tasks, merged in two steps so that no list grows with the number of tasks alone."""
    first = lambda lists: F.slice(F.array_distinct(F.array_sort(lists)), 1, k)
    some = found.groupBy("anchor_id", "slot", F.floor(F.col("task") / MERGED).alias("tasks")).agg(first(F.collect_list(F.struct("down", "id"))).alias("best"))
    return some.groupBy("anchor_id", "slot").agg(first(F.flatten(F.collect_list("best"))).alias("best"))


def _mined(rows: DataFrame, anchors: Vectors, positives: int, negatives: int, scale: int, low: int) -> DataFrame:
    spark = rows.sparkSession
    pairs = _merged(rows.mapInArrow(_find_positives(anchors, positives, scale), FOUND), positives).collect()  # a few rows an anchor
    place = {int(a): i for i, a in enumerate(anchors.ids)}
    limits = np.full((len(place), positives), np.nan)
    ranges = []
    for pair in pairs:
        for j, (down, positive) in enumerate(pair.best):
            limits[place[pair.anchor_id], j] = -down
            ranges.append((pair.anchor_id, j, positive, -down))
    with_any = np.flatnonzero(~np.isnan(limits[:, 0]))
    if not len(with_any):
        return spark.createDataFrame([], RESULT)
    anchors = Vectors(anchors.ids[with_any], anchors.labels.take(pa.array(with_any)), anchors.values[with_any])
    found = _merged(rows.mapInArrow(_find_negatives(anchors, limits[with_any], negatives, scale, low), FOUND), negatives)

    slots = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", "best"))).alias("slots"))
    ranges = spark.createDataFrame(ranges, "anchor_id long, range int, positive_id long, positive_score long")
    # Slots lie one below the other, so from the range's own slot on, their rows are in order already.
    down = F.flatten(F.transform(F.filter("slots", lambda s: s.slot >= F.col("range")), lambda s: s.best))
    inside = F.filter(F.slice(down, 1, negatives), lambda n: -n.down * 100 >= F.col("positive_score") * low)
    out = ranges.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "negative"))
    return out.select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("negative.id").alias("negative_id"),
        "positive_score", (-F.col("negative.down")).alias("negative_score"),
    )


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256, low: int = 80,
    vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """The ``negatives`` best negatives of each anchor's ``positives`` best positives (fewer where there are fewer).

    A score is the inner product of the vectors after each component became
    ``floor(scale * x)``; ties go to the smaller identifier.  A negative scores from
    ``low`` percent of its positive's score up to that score, so a positive with a
    negative score has none.  Identifiers are whole numbers; labels may have any type.

    Rows without an identifier, a label or a vector, or with a component that is null or
    not finite, take no part.  Vectors are compared with those of their own length.
    Repeated rows count once.  Other columns are ignored, an empty table gives an empty
    result, and scores beyond 64 bits are an error.
    """
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))
    anchors = rows.where("anchor AND id IS NOT NULL").drop("anchor")
    rows = rows.drop("anchor")
    spark = rows.sparkSession
    folder = f"{shared_folder(spark).rstrip('/')}/hard-negatives-{uuid.uuid4().hex}"
    written, last = [], None
    while True:
        some = (anchors if last is None else anchors.where(F.col("id") > last)).orderBy("id").limit(ANCHORS).toArrow()
        if not some.num_rows:
            break
        last = some["id"][-1].as_py()
        for same in _vectors(some, scale):
            _, once = np.unique(same.ids, return_index=True)
            same = Vectors(same.ids[once], same.labels.take(pa.array(once)), same.values[once])
            written.append(f"{folder}/{len(written)}")
            _mined(rows, same, positives, negatives, scale, low).write.parquet(written[-1])
    return spark.read.schema(RESULT).parquet(*written) if written else spark.createDataFrame([], RESULT)
