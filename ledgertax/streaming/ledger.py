"""Structured Streaming jobs over the ledger posting stream.

Postings arrive in ``loaded_at`` order (rows with equal ``loaded_at`` in any
order), and a re-delivered copy is identical to its original, ``loaded_at``
included.  De-duplication therefore keys on (posting_id, loaded_at) under a
watermark on ``loaded_at``: a copy always falls inside the watermark delay of
its original, state is evicted once the watermark passes, and a posting is
never dropped for being late relative to its *period* - lateness in the
ledger sense is measured against ``period``, not against the stream clock.

Every query writes through a checkpoint location, so a restart resumes
where the last committed micro-batch ended: file sinks are exactly-once
through their metadata log, and ``foreachBatch`` sinks are idempotent
(they overwrite the partitions a batch computes with absolute values).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT_CONFIG, ReportConfig
from ..functions import scalar as X
from ..plans.refresh import read_detail_table, refresh_detail
from ..schemas import MOVEMENTS, columns
from ..sinks.reports import write_partitions
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables
from ..storage import read_if_exists

DEFAULT_DELAY = "1 day"
ALERTS = columns("posting_id BIGINT, period INT, company_id BIGINT, loaded_at TIMESTAMP, days_late INT")
LANDED = columns(
    "posting_id BIGINT, period INT, company_id BIGINT, chart_id INT, account STRING, party_id BIGINT, "
    "amount DECIMAL(18,2), posted_at TIMESTAMP, loaded_at TIMESTAMP, voucher STRING, memo STRING, batch_id BIGINT"
)
TOTALS = columns("period INT, company_id BIGINT, account STRING, postings BIGINT, amount DECIMAL(38,2), last_loaded_at TIMESTAMP")


def posting_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings landing as Parquet files under ``path``, oldest file first."""
    reader = spark.readStream.schema(MOVEMENTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def dedupe_postings(stream: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Each posting once: the first of its identical copies, with state bounded by the watermark."""
    return stream.withWatermark("loaded_at", delay).dropDuplicates(["posting_id", "loaded_at"])


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and surfaces its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df_writer, checkpoint: str) -> StreamingQuery:
    return df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def streaming_posting_dedup(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Appends each posting once to a clean Parquet table; returns the table."""
    spark = stream.sparkSession
    query = _start(dedupe_postings(stream).writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    run_to_end(query)
    return spark.read.schema(MOVEMENTS).parquet(target).select(*MOVEMENTS.fieldNames())


def late_alerts(stream: DataFrame, grace_days: int = 10) -> DataFrame:
    """One alert per posting first seen after its period closed plus a grace."""
    close = X.period_close("period", grace_days)
    late = dedupe_postings(stream).where(F.col("loaded_at") >= close)
    days = F.floor((F.unix_micros("loaded_at") - F.unix_micros(close)) / F.lit(86_400_000_000)).cast("int")
    return late.select("posting_id", "period", "company_id", "loaded_at", days.alias("days_late"))


def streaming_late_alerts(stream: DataFrame, target: str, checkpoint: str, grace_days: int = 10) -> DataFrame:
    """Appends alerts to a Parquet table as postings arrive; returns the alerts."""
    spark = stream.sparkSession
    query = _start(late_alerts(stream, grace_days).writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    run_to_end(query)
    return spark.read.schema(ALERTS).parquet(target).select(*ALERTS.fieldNames())


TOTAL_KEY = ["period", "company_id", "account"]


def _merge_totals(table: str):
    """foreachBatch sink: updated groups (absolute values) replace their rows; only touched periods are rewritten."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        # Used several times below: keep the micro-batch so the stateful aggregate runs once.
        updates = updates.select(*TOTAL_KEY, "postings", "amount", "last_loaded_at").persist()
        try:
            current = read_if_exists(spark, table, TOTALS)
            if current is not None:
                current = current.select(*TOTALS.fieldNames())
                touched = updates.select("period").distinct()
                current = current.join(bounded_broadcast(touched), "period", "left_semi")
                keys = updates.select(*[F.col(c).alias(f"_u_{c}") for c in TOTAL_KEY])
                same = None
                for c in TOTAL_KEY:
                    cond = current[c].eqNullSafe(keys[f"_u_{c}"])
                    same = cond if same is None else same & cond
                merged = current.join(keys, same, "left_anti").unionByName(updates)
            else:
                merged = updates
            write_partitions(merged.checkpoint(eager=True), table, ("period",))
        finally:
            updates.unpersist()

    return merge


def period_totals(stream: DataFrame) -> DataFrame:
    """Running totals per period, company and account (NULL keys group); late postings update their own period."""
    return dedupe_postings(stream).groupBy(*TOTAL_KEY).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("amount").cast("decimal(38,2)").alias("amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def streaming_period_totals(stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Keeps a totals table current (update mode, merged per micro-batch); returns the table."""
    spark = stream.sparkSession
    writer = period_totals(stream).writeStream.outputMode("update").foreachBatch(_merge_totals(target))
    run_to_end(_start(writer, checkpoint))
    return spark.read.schema(TOTALS).parquet(target).select(*TOTALS.fieldNames())


def _refresh_detail(spark: SparkSession, tables_folder: str, postings_table: str, detail_table: str, cfg: ReportConfig):
    """foreachBatch sink: lands the batch's postings, then recomputes the filer-periods they touch.

    The recomputation runs in ``spark``, the caller's session.  A micro-batch's own session has no
    adaptive execution: there every task would write a file into every filer-period it holds rows of.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select(*MOVEMENTS.fieldNames()).withColumn("batch_id", F.lit(batch_id))
        # Partitions of its own for every micro-batch, so that a replayed batch overwrites its own rows.
        write_partitions(landed, postings_table, ("batch_id", "period"))
        all_landed = spark.read.schema(LANDED).parquet(postings_table)
        tables = LedgerTables(spark, tables_folder)
        tables.movements = all_landed.select(*MOVEMENTS.fieldNames())
        refresh_detail(tables, all_landed.where(F.col("batch_id") == batch_id), detail_table, cfg)

    return refresh


def streaming_withholding_detail(
    stream: DataFrame, tables_folder: str, target: str, checkpoint: str, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keeps the all-filer detail table current as postings stream in; returns the table.

    Balances and master data are read as they stand from ``tables_folder``.
    """
    spark = stream.sparkSession
    postings_table = os.path.join(target, "postings")
    detail_table = os.path.join(target, "detail")
    writer = dedupe_postings(stream).writeStream.outputMode("append").foreachBatch(
        _refresh_detail(spark, tables_folder, postings_table, detail_table, cfg)
    )
    run_to_end(_start(writer, checkpoint))
    return read_detail_table(spark, detail_table)
