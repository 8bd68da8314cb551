"""Exact copies: a tree merge of sorted digest runs.

Texts are equal when they are identical without their ASCII white space.  Each
input partition is a run of digests.  In every round, ``fan_in`` neighbouring
runs exchange their digests and merge: sorted by digest, equal ones collapse to
a single entry that keeps the longest text's, then the smallest, identifier and
the number of rows.  A run's digests are spread over all tasks, and an entry
meets at most ``fan_in`` others per round, so a text that fills a third of the
corpus costs no task more than ``fan_in`` rows.  Entries merge only when the
digest and the length of the normalised text agree.

Only DataFrame functions are used; texts are read once and never shuffled.

Defined cases: null texts count as empty, and empty texts are copies of each
other; of rows with the same identifier and text one is kept by ``drop_copies``;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _digest(text: Column) -> Column:
    """SHA-256 and length of the text without white space."""
    return F.transform(F.array(F.regexp_replace(text, WHITE_SPACE, "")), lambda t: F.struct(F.unhex(F.sha2(t, 256)).alias("sha"), F.length(t).alias("size")))[0]


def digest_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per document: its run, identifier, length and digest."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.spark_partition_id().alias("run"), F.col(doc_id).alias("doc_id"), F.length(body).alias("n_chars"), _digest(body).alias("key"))


def merge_runs(rows: DataFrame, fan_in: int = 16) -> DataFrame:
    """One entry per distinct text: ``key``, ``best`` (the row that stays) and ``rows``."""
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = rows.select("run", "key", F.struct((-F.col("n_chars")).alias("shorter"), "doc_id").alias("best"), F.lit(1).cast("long").alias("rows"))
    while True:
        merged = merged.groupBy((F.col("run") / fan_in).cast("int").alias("run"), "key").agg(F.min("best").alias("best"), F.sum("rows").alias("rows"))
        runs = -(-runs // fan_in)
        if runs == 1:
            return merged.drop("run")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """Every document with the one of its group that stays, the group's size and its digest."""
    rows = digest_rows(docs, doc_id, text).checkpoint()
    groups = merge_runs(rows, fan_in).where("rows > 1").withColumnRenamed("key", "group_key")
    out = rows.join(groups, F.col("key") == F.col("group_key"), "left")
    alone = F.col("rows").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return out.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("key.sha")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fan_in: int = 16) -> DataFrame:
    """The documents without exact copies, with their own columns.

    The digests of dropped rows, with the identifiers that go, are joined back to
    the documents; rows that repeat both identifier and text are reduced to one.
    """
    rows = digest_rows(docs, doc_id, text).checkpoint()
    groups = merge_runs(rows, fan_in).where("rows > 1").withColumnRenamed("key", "group_key")
    copies = rows.join(groups, F.col("key") == F.col("group_key")).groupBy("key", "doc_id").agg(
        F.count("*").alias("times"), F.first(F.col("doc_id").eqNullSafe(F.col("best.doc_id"))).alias("stays")
    ).checkpoint()
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    gone = copies.where(~F.col("stays") | (F.col("times") > 1)).select(F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key"))
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (_digest(F.col("body")) == F.col("gone_key"))
    kept = whole.join(gone, same, "left_anti").select("row")
    repeated = copies.where("stays and times > 1").select(F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key"))
    if not repeated.isEmpty():
        once = whole.join(repeated, same, "left_semi").groupBy("id", _digest(F.col("body"))).agg(F.any_value("row").alias("row"))
        kept = kept.unionByName(once.select("row"))
    return kept.select("row.*")
