"""Scores texts with a hashed maximum-entropy model beside a unigram baseline.

The probability of a token is that of its class given the words before it, times
that of the token within its class.  The most frequent words are classes of their
own; other words share a class with those of the same ending.  The class comes from a softmax
over hashed features: the last word, the last two, the one before last and the one
before that (n-grams and skips).  Within a class the softmax has bias features only,
whose best weights are smoothed counts.

Training visits every training document once, in rounds.  In a round each task
starts from the common weights, follows the gradient over its own share, and sends
back how its weights moved; the moves are averaged by the number of tokens.  Texts
are scored in batches of numpy rows that gather only the weights of active features.

Word counts cover all training documents.  Only the most frequent ones, a fixed
number, are sent to the tasks.  Rarer words are looked up by a join afterwards, so
no task holds the whole vocabulary and no frequent word is shuffled.

Defined cases: a null or empty text is one token, the end; repeated rows get
repeated scores and count as often; an empty table gives an empty result; without
any training document all counts are zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import BASE, U, Words, mix, words_of

END = U(0xE0D)
BLOCK = 256


@dataclass(frozen=True)
class ModelOptions:
    """``frequent`` word counts go to every task; ``own_class`` words are classes by themselves."""

    frequent: int = 1 << 17
    own_class: int = 32
    endings: int = 32
    features: int = 1 << 13
    rounds: int = 3
    batch: int = 4096
    rate: float = 0.3
    smoothing: float = 0.5

    @property
    def classes(self) -> int:
        return self.own_class + self.endings


class Tokens(NamedTuple):
    """Tokens of some neighbouring texts: codes, ending classes, the text each is in and its place there."""

    code: np.ndarray
    ending: np.ndarray
    text: np.ndarray
    place: np.ndarray


def tokens_of(words: Words, endings: int) -> Tokens:
    """The words of every text and then its end."""
    texts = len(words.first) - 1
    text = np.repeat(np.arange(texts), np.diff(words.first) + 1)
    begin = words.first[:-1] + np.arange(texts)
    place = np.arange(len(text)) - begin[text]
    ends = words.first[1:] + np.arange(texts)
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    code = np.full(len(text), END)
    code[is_word] = words.code
    last = words.data[words.end - 1].astype(U) if len(words.end) else np.zeros(0, U)
    second = np.where(words.end - words.start > 1, words.data[words.end - 2] if len(words.end) else 0, 0).astype(U)
    ending = np.zeros(len(text), np.int64)
    with np.errstate(over="ignore"):
        ending[is_word] = (mix((last << U(8) | second) * BASE) % U(endings)).astype(np.int64)
    return Tokens(code, ending, text, place)


def features_of(tokens: Tokens, size: int) -> np.ndarray:
    """Hashed rows of the weights that each token's history activates."""
    def back(n: int) -> np.ndarray:
        out = np.zeros(len(tokens.code), dtype=U)
        out[n:] = tokens.code[:-n]
        out[tokens.place < n] = U(n)
        return out

    one, two, three = back(1), back(2), back(3)
    with np.errstate(over="ignore"):
        hashed = [mix(one * BASE), mix(one * BASE + mix(two)), mix(two ^ U(0x5109)), mix(three ^ U(0x7117))]
    return np.stack([(h % U(size)).astype(np.int64) for h in hashed])


def _probabilities(weights: np.ndarray, bias: np.ndarray, active: np.ndarray) -> np.ndarray:
    logits = bias + weights[active[0]]
    for row in active[1:]:
        logits += weights[row]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


@dataclass
class Model:
    """What every task needs: frequent words by code, their counts, totals by class, and the weights."""

    options: ModelOptions
    codes: np.ndarray
    counts: np.ndarray
    singles: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of words (zero: not among the frequent ones) and their class of their own, or -1."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64), np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.counts[at], 0), np.where(known, self.singles[at], -1)


def _as_rows(word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n.astype(np.int64))], names=["word", "ending", "n"])


def word_counts(texts: DataFrame, options: ModelOptions) -> DataFrame:
    """``word`` (a hash), its ``ending`` class and its count ``n`` in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                tokens = tokens_of(words, options.endings)
                word, at, n = np.unique(tokens.code, return_index=True, return_counts=True)
                yield _as_rows(word, tokens.ending[at], n)

    return texts.select("text").mapInArrow(run, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def counted_model(counts: DataFrame, options: ModelOptions) -> Model:
    """A model with counts and totals, and weights that know no context yet."""
    top = counts.orderBy(F.desc("n"), "word").limit(options.frequent).toArrow()
    word, ending, n = (top.column(c).combine_chunks().to_numpy(zero_copy_only=False) for c in ("word", "ending", "n"))
    classes = np.zeros((2, options.classes), dtype=np.float64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        classes[:, options.own_class + row["ending"]] = row["n"], row["words"]
    total, distinct = int(classes[0].sum()), int(classes[1].sum())
    singles = np.full(len(word), -1)
    own = min(options.own_class, len(word))
    singles[:own] = np.arange(own)
    np.subtract.at(classes[0], options.own_class + ending[:own], n[:own])
    np.subtract.at(classes[1], options.own_class + ending[:own], 1)
    classes[0, :own], classes[1, :own] = n[:own], 1
    codes = word.astype(np.int64).view(U)
    order = np.argsort(codes)
    return Model(options, codes[order], n[order], singles[order], total, distinct, *classes, np.zeros((options.features, options.classes), np.float32), np.log(classes[0] + 1).astype(np.float32))


def follow_gradient(model: Model, texts: Iterator[pa.Array]) -> tuple[np.ndarray, np.ndarray, int]:
    """Weights and bias after one pass over the texts, and the number of tokens seen."""
    options = model.options
    weights, bias = model.weights.copy(), model.bias.copy()
    speed, seen = np.full(options.features, 1.0, np.float32), 0
    for column in texts:
        for words in words_of(column, lower=True):
            tokens = tokens_of(words, options.endings)
            active = features_of(tokens, options.features)
            _, single = model.look_up(tokens.code)
            label = np.where(single >= 0, single, options.own_class + tokens.ending)
            for a in range(0, len(label), options.batch):
                part = active[:, a : a + options.batch]
                slope = _probabilities(weights, bias, part)
                slope[np.arange(len(slope)), label[a : a + options.batch]] -= 1
                bias -= options.rate / np.sqrt(len(slope)) * slope.mean(axis=0)
                for rows in part:
                    order = np.argsort(rows, kind="stable")
                    sorted_rows = rows[order]
                    begins = np.flatnonzero(np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]))
                    moved, which = np.add.reduceat(slope[order], begins, axis=0), sorted_rows[begins]
                    speed[which] += np.einsum("ij,ij->i", moved, moved)
                    weights[which] -= options.rate / np.sqrt(speed[which])[:, None] * moved
            seen += len(label)
    return weights, bias, seen


def trained(model: Model, texts: DataFrame) -> Model:
    """The model after one pass over the column ``text`` in rounds of averaged gradient updates."""
    options = model.options
    spark = texts.sparkSession

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, move in zip(batch.column("block").to_pylist(), batch.column("move")):
                move = np.frombuffer(move.as_buffer(), np.float32).astype(np.float64)
                sums[block] = sums[block] + move if block in sums else move
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "move"])

    for turn in range(options.rounds):
        sent = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = sent.value
            weights, bias, seen = follow_gradient(start, (batch.column("text") for batch in batches))
            if not seen:
                return
            moves = np.vstack([weights - start.weights, (bias - start.bias)[None]]) * np.float32(seen)
            blocks = [(i // BLOCK, moves[i : i + BLOCK].tobytes()) for i in range(0, len(moves), BLOCK)]
            blocks.append((-1, np.array([seen], np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in blocks], pa.int32()), pa.array([m for _, m in blocks], pa.binary())], names=["block", "move"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(options.rounds)) == turn).select("text").coalesce(4 * spark.sparkContext.defaultParallelism)
        moved = {row["block"]: np.frombuffer(row["move"], np.float64) for row in share.mapInArrow(run, "block int, move binary").repartition("block").mapInArrow(average, "block int, move binary").collect()}
        if moved:
            moves = np.concatenate([moved[i] for i in sorted(moved) if i >= 0]).reshape(-1, options.classes) / moved[-1][0]
            model.weights = (model.weights + moves[:-1]).astype(np.float32)
            model.bias = (model.bias + moves[-1]).astype(np.float32)
    return model


def scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", options: ModelOptions = ModelOptions()) -> DataFrame:
    """Per document: whether it was held out, its tokens, the known ones, and both log10 probabilities.

    The model learns from the documents for which ``held_out`` is false.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = word_counts(training, options).checkpoint()
    model = trained(counted_model(counts, options), training)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        spread = np.log10(m.class_total + options.smoothing * (m.class_distinct + 1))
        for batch in batches:
            for words in words_of(batch.column("text"), lower=True):
                tokens, texts = tokens_of(words, options.endings), len(words.first) - 1
                active = features_of(tokens, options.features)
                count, single = m.look_up(tokens.code)
                label = np.where(single >= 0, single, options.own_class + tokens.ending)
                chance = np.concatenate([_probabilities(m.weights, m.bias, active[:, a : a + options.batch])[np.arange(len(label[a : a + options.batch])), label[a : a + options.batch]] for a in range(0, len(label), options.batch)])
                inside = np.where(single >= 0, 0, np.log10(np.maximum(count, 1) + options.smoothing) - spread[label])
                rare = count == 0
                inside[rare] = -spread[label[rare]]
                add = lambda values: np.bincount(tokens.text, values, texts)
                first = np.searchsorted(tokens.text[rare], np.arange(texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.select(["doc_id", "held_out"]).slice(words.row, texts).columns,
                        pa.array(np.bincount(tokens.text, minlength=texts)),
                        pa.array(add(~rare).astype(np.int64)),
                        pa.array(add(np.log10(count + 1.0))),
                        pa.array(add(np.log10(np.maximum(chance.astype(np.float64), 1e-30)) + inside)),
                        pa.ListArray.from_arrays(pa.array(first), pa.array(tokens.code[rare].view(np.int64))),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"],
                )

    part = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double, rare array<long>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    smoothing = F.lit(options.smoothing)
    found = part.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("n") <= int(model.counts.min(initial=1 << 62))).select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rare = found.groupBy(F.col("row").alias("of")).agg(F.count("n").alias("more"), F.sum(F.log10(n + 1.0)).alias("rare_base"), F.sum(F.log10(n + smoothing)).alias("rare_score"))
    zero = F.lit(0)
    return part.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero) - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
