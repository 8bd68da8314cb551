"""Corpus jobs: each takes a Spark session and the folder that holds the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import shared_folder
from . import byte_bpe, copies, language_model, lines, near_copies, packing, pages, passages, quality, warc
from .private_data import with_surrogates


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of exact copies and the one that stays."""
    return copies.copy_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the byte-level vocabulary."""
    return byte_bpe.encode_and_decode(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.main_texts(_table(spark, folder, "pages"))


#: Only for runs without a key of their own; whoever publishes a corpus passes a secret one.
DEFAULT_KEY = b"corpus-surrogates"


def private_data(spark: SparkSession, folder: str, key: bytes = DEFAULT_KEY) -> DataFrame:
    """Every document with surrogates for personal data and secrets."""
    out = with_surrogates(_table(spark, folder, "documents"), key)
    return out.select("row.doc_id", "text", "replaced")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.similarity_classes(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document remains without passages of earlier ones, and a digest of it."""
    out = passages.remove_repeated(_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of the others; one in seven is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.scores(_table(spark, folder, "documents"), held_out)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines that match an earlier line of the corpus."""
    return lines.removed_by_document(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to compressed archives, as its record there reads."""
    archives = warc.write_archives(_table(spark, folder, "pages"), f"{shared_folder(spark).rstrip('/')}/archives-{uuid.uuid4().hex}")
    records = warc.read_archives(archives, with_payload=False)
    return records.select(
        warc.page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id("refers_to").alias("refers_to"), "fault"
    )
