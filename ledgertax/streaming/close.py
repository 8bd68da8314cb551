"""Alerts at the moment a month closes, for balances that its postings don't explain.

Postings and balance extractions arrive as two streams, each in its own order of time.  Every
micro-batch lands what arrived, by month, and notes how far both streams have come.  A
month's turn comes once both are past its close: its postings and balances received before
that instant are compared, in one distributed job, and its alerts written as one partition.
What arrives later changes nothing.  Landed rows and alerts are overwritten when a batch is
repeated, so a restart neither loses nor doubles an alert, and no state grows with the keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions import scalar as X
from ..operators.ledger import current_balances, distinct_postings
from ..schemas import BALANCE_KEY, BALANCES, columns
from ..sinks.reports import write_partitions
from ..storage import read_if_exists
from .ledger import run_to_end

EVENTS = columns(
    "kind STRING, period INT, company_id BIGINT, chart_id INT, account STRING, party_id BIGINT, posting_id BIGINT, amount DECIMAL(18,2), "
    "opening DECIMAL(18,2), closing DECIMAL(18,2), seen_at TIMESTAMP"
)
RECEIVED = StructType([*columns("batch BIGINT").fields, *EVENTS.fields])
PROGRESS = columns("postings BIGINT, balances BIGINT")
ALERTS = columns(
    "period INT, company_id BIGINT, chart_id INT, account STRING, party_id BIGINT, opening DECIMAL(18,2), movement DECIMAL(38,2), "
    "closing DECIMAL(18,2), difference DECIMAL(38,2)"
)


def balance_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Balance extractions landing as Parquet files under ``path``, oldest file first."""
    reader = spark.readStream.schema(BALANCES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _events(postings: DataFrame, balances: DataFrame) -> DataFrame:
    posted = postings.select(F.lit("posting").alias("kind"), *BALANCE_KEY, "posting_id", "amount", F.col("loaded_at").alias("seen_at"))
    stood = balances.select(F.lit("balance").alias("kind"), *BALANCE_KEY, "opening", "closing", F.col("extracted_at").alias("seen_at"))
    return posted.unionByName(stood, allowMissingColumns=True).select(*EVENTS.fieldNames())


def unexplained_balances(received: DataFrame, grace_days: int) -> DataFrame:
    """Balances known at their month's close that differ from opening plus the postings known by then."""
    known = received.where(F.col("seen_at") < X.period_close("period", grace_days))
    postings = distinct_postings(known.where("kind = 'posting'").select("posting_id", *BALANCE_KEY, "amount"))
    moved = postings.groupBy(*BALANCE_KEY).agg(F.sum("amount").alias("moved"))
    stood = known.where("kind = 'balance'").select(*BALANCE_KEY, "opening", "closing", F.col("seen_at").alias("extracted_at"))
    both = current_balances(stood).join(moved, BALANCE_KEY, "left").withColumn("movement", F.coalesce("moved", F.lit(0)).cast(X.MONEY_SUM))
    both = both.withColumn("difference", (F.col("closing") - F.col("opening") - F.col("movement")).cast(X.MONEY_SUM))
    return both.where("opening IS NULL OR difference != 0").select(*ALERTS.fieldNames())


class MonthlyClose:
    """Tables of received rows, of how far the streams have come, and of alerts, under one folder."""

    def __init__(self, spark: SparkSession, target: str, grace_days: int):
        self.spark, self.grace_days = spark, grace_days
        self.received, self.progress, self.alerts = (f"{target}/{name}" for name in ("received", "progress", "alerts"))

    def reached(self, batch_id: int) -> tuple[int, int]:
        """The times (in microseconds) that both streams had reached after a batch."""
        row = read_if_exists(self.spark, f"{self.progress}/{batch_id}", PROGRESS) if batch_id >= 0 else None
        return tuple(row.first()) if row is not None else (-1, -1)

    def land(self, batch: DataFrame, batch_id: int) -> None:
        """Lands a micro-batch, then closes the months that both streams have now passed."""
        write_partitions(batch.withColumn("batch", F.lit(batch_id).cast("long")), self.received, ("batch", "period"))
        landed = self.spark.read.schema(RECEIVED).parquet(self.received).where(F.col("batch") == batch_id)
        latest = {r.kind: r.at for r in landed.groupBy("kind").agg(F.max(F.unix_micros("seen_at")).alias("at")).collect()}
        before = self.reached(batch_id - 1)
        now = tuple(max(old, latest.get(kind, -1)) for kind, old in zip(("posting", "balance"), before))
        self.spark.createDataFrame([now], PROGRESS).write.mode("overwrite").parquet(f"{self.progress}/{batch_id}")
        self.close(min(before), min(now))

    def close(self, after: int, until: int | None) -> None:
        """Writes the alerts of months that close later than ``after``, up to ``until`` (None: all)."""
        if until is not None and until <= after:
            return
        close = F.unix_micros(X.period_close("period", self.grace_days))
        due: Column = close > after
        if until is not None:
            due &= close <= until
        received = read_if_exists(self.spark, self.received, RECEIVED)
        if received is not None:
            write_partitions(unexplained_balances(received.where(due), self.grace_days), self.alerts, ("period",))


def streaming_close_alerts(postings: DataFrame, balances: DataFrame, target: str, checkpoint: str, grace_days: int = 10, ended: bool = True) -> DataFrame:
    """Appends each month's alerts as it closes; returns all alerts so far.

    With ``ended`` the streams bring nothing more after this run, and the months still open
    close with it.  Otherwise they wait for the next run.
    """
    spark = postings.sparkSession
    months = MonthlyClose(spark, target, grace_days)
    writer = _events(postings, balances).writeStream.foreachBatch(months.land)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
    if ended:
        last = query.lastProgress["batchId"] if query.lastProgress else -1
        months.close(min(months.reached(last)), None)
    alerts = read_if_exists(spark, months.alerts, ALERTS)
    return alerts.select(*ALERTS.fieldNames()) if alerts is not None else spark.createDataFrame([], ALERTS)
