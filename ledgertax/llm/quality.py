"""Quality rules with thresholds learned from the corpus.

Every document is measured (symbols per word, word length, repeated lines and
passages).  A document far too short or repetitive fails outright.  The other
measures have no fixed cutoff: mergeable quantile sketches describe each
measure per language and source, and a document fails when it lies far outside
what is usual for its group.  One rule holds for sources of every size: the limit
is the source's own, raised towards its language's where that is higher, the more
so the fewer rows the source has.  So clean but unusual texts stay, however few.

A sketch counts the values by their logarithm, in steps so narrow that a quantile is
right to within a thousandth of itself.  Such counts add up to the same in any order,
so a rerun, or a task repeated after an executor is lost, never changes a verdict.

Only DataFrame functions are used.  Texts are never shuffled: the measures are
taken where the text is read, and the thresholds, one row per language and
source, are joined to them.

Defined cases: a null or blank text has no words and fails; null languages and
sources form groups of their own; repeated rows are judged alike; an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8  # a power of two


@dataclass(frozen=True)
class Measure:
    """A measure with its allowance: a document may exceed the group's median by ``spreads``
    times the distance from the lower quartile to the median, plus ``slack``."""

    name: str
    spreads: float
    slack: float


@dataclass(frozen=True)
class QualityRules:
    """``min_words`` and ``max_repeated_percent`` decide alone; ``measures`` are judged per group.

    A source's language counts as much as ``language_rows`` of the source's own rows.
    Quantiles are right to within ``accuracy`` of their value."""

    min_words: int = 20
    max_repeated_percent: int = 30
    language_rows: int = 200
    accuracy: float = 0.001
    measures: tuple[Measure, ...] = (
        Measure("symbols_per_word", 6.0, 0.15),
        Measure("chars_per_word", 8.0, 4.0),
        Measure("repeated_line_share", 6.0, 0.5),
    )


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        width = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(width, F.lit(0).cast("long"), lambda total, w: total + w)

    def repeated_starts(hashes: Column) -> Column:
        def of_sorted(s: Column) -> Column:
            same = lambda i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
            return F.array_sort(F.transform(F.filter(s, lambda x, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["start"]))

        return bind(F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))), of_sorted)

    def of_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(bind(repeated_starts(hashes), covered))

    def of_windows(hashes: Column, width: int) -> Column:
        """Joins the hashes of neighbouring windows into those of windows twice as wide."""
        if width == WINDOW:
            return bind(F.slice(hashes, F.lit(1), F.size(hashes) - WINDOW + 1), of_hashes)
        return bind(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width))), lambda wider: of_windows(wider, 2 * width))

    def of_words(codes: Column) -> Column:
        return F.when(F.size(codes) < WINDOW, F.lit(0).cast("long")).otherwise(of_windows(codes, 1))

    return bind(F.transform(words, lambda w: F.xxhash64(w)), of_words)


def text_measures(text: Column) -> Column:
    """A struct of the counts that the rules use, for one text."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return bind(words_of(text), of_words)


def _with_measures(docs: DataFrame, text: str, lang: str, source: str, rules: QualityRules, row: Column) -> DataFrame:
    """``row`` (what the caller keeps of each document), its group, counts, ratios and base verdict."""
    out = docs.select(row.alias("row"), F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(F.col(text)).alias("m"))
    n = F.col("m.n_words")
    ratios = F.struct(
        (F.col("m.n_symbols") / n).alias("symbols_per_word"),
        (F.col("m.word_chars") / n).alias("chars_per_word"),
        F.coalesce(F.col("m.lines.again") / F.col("m.lines.n"), F.lit(0.0)).alias("repeated_line_share"),
    )
    failed = (n < rules.min_words) | (100 * F.col("m.n_repeat_words") > rules.max_repeated_percent * n)
    return out.select("row", "lang", "source", "m", F.when(n > 0, ratios).alias("ratios"), failed.alias("base_failed"))


def _sketched(value: Column, accuracy: float) -> Column:
    """The middle of the value's step on a logarithmic scale; zero stays zero."""
    base = (1 + accuracy) / (1 - accuracy)
    return F.when(value > 0, F.pow(F.lit(base), F.ceil(F.log(value) / math.log(base))) * (2 / (base + 1))).otherwise(0.0)


def _quantiles(sketches: DataFrame, groups: tuple[str, ...], names: list[str]) -> DataFrame:
    """Per group its rows ``n``, and the lower quartile and the median of every measure."""
    group = Window.partitionBy(*groups, "measure")  # as many rows as a sketch has steps
    ranked = sketches.select("*", F.sum("n").over(group.orderBy("value")).alias("upto"), F.sum("n").over(group).alias("total"))
    at = lambda name, q: F.min(F.when((F.col("measure") == name) & (F.col("upto") >= q * F.col("total")), F.col("value")))
    return ranked.groupBy(*groups).agg(F.max("total").alias("n"), *(F.struct(at(k, 0.25).alias("quartile"), at(k, 0.5).alias("median")).alias(k) for k in names))


def _limit(quantiles: Column, measure: Measure) -> Column:
    median = quantiles["median"]
    return median + measure.spreads * (median - quantiles["quartile"]) + measure.slack


def group_thresholds(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """One row per language and source with the upper limit of every measure.

    Each partition sketches its rows, sketches of a group merge in the shuffle and
    then into their language's, so a group of any size costs a few small rows per task.
    """
    names = [m.name for m in rules.measures]
    values = F.array(*(F.struct(F.lit(k).alias("measure"), _sketched(F.col("ratios")[k], rules.accuracy).alias("value")) for k in names))
    usable = measured.where(~F.col("base_failed")).select("lang", "source", F.explode(values).alias("of"))
    sketches = usable.groupBy("lang", "source", "of.measure", "of.value").agg(F.count("*").alias("n")).checkpoint()
    per_source = _quantiles(sketches, ("lang", "source"), names)
    per_lang = _quantiles(sketches.groupBy("lang", "measure", "value").agg(F.sum("n").alias("n")), ("lang",), names)
    per_lang = per_lang.select(F.col("lang").alias("of_lang"), *(F.col(k).alias(f"lang_{k}") for k in names))
    both = per_source.join(per_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
    limits = []
    for m in rules.measures:
        own, common = (_limit(F.col(quantiles), m) for quantiles in (m.name, f"lang_{m.name}"))
        share = F.lit(rules.language_rows) / (F.col("n") + rules.language_rows)
        limits.append((own + share * F.greatest(common - own, F.lit(0.0))).alias(m.name))
    return both.select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), F.struct(*limits).alias("limits"))


def judged(docs: DataFrame, row: Column, text: str = "text", lang: str = "lang", source: str = "source", rules: QualityRules = QualityRules()) -> DataFrame:
    """``row`` of every document beside its counts ``m``, ``base_failed`` and the final ``kept``."""
    measured = _with_measures(docs, text, lang, source, rules, row).checkpoint()
    thresholds = bounded_broadcast(group_thresholds(measured, rules).checkpoint())
    usual = F.lit(True)
    for m in rules.measures:
        usual = usual & F.coalesce(F.col("ratios")[m.name] <= F.col("limits")[m.name], F.lit(True))
    joined = measured.join(thresholds, F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source")), "left")
    return joined.select("row", "m", "ratios", "limits", "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def quality_report(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """Counts and verdicts of every document."""
    out = judged(docs, F.col(doc_id), **options)
    return out.select(F.col("row").alias("doc_id"), "m.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.again").alias("n_dup_lines"), "m.n_repeat_words", "base_failed", "kept", "limits")


def keep_good(docs: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judged(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)), **options).where("kept").select("row.*")
