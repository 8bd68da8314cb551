"""Accounts-payable workbooks picked up as they land.

Each workbook's selected sheet rows are reduced to partial sums per
(tax ID, vendor, account) and written into a table partitioned by
``source_file``: a workbook offered twice overwrites its own partition, so
it counts once, and a restart replays at most the uncommitted batch.  Once a
run has taken in all workbooks that have landed, it rebuilds the payables
detail from the partial sums, which are far fewer than the sheet rows.  Every
run does so, also one that finds nothing new, so a run that stopped before it
is made good by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, ReportConfig
from ..operators import filters as flt
from ..plans.payables import payables_detail_from_sums, select_sheet_rows, sheet_rows_with_codes
from ..schemas import PAYABLES, PAYABLES_DETAIL, columns
from ..sinks.reports import write_partitions
from ..sources.tables import LedgerTables
from ..storage import read_if_exists
from .ledger import _start, run_to_end

BINARY_FILE = columns("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
PARTIALS = columns("source_file STRING, tax_id STRING, vendor_name STRING, account STRING, amount DECIMAL(38,2), sheet_rows BIGINT")
PARTIAL_COLUMNS = PARTIALS.fieldNames()


def payables_row_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Sheet rows landing as one Parquet file per workbook under ``path``."""
    reader = spark.readStream.schema(PAYABLES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def partial_sums(rows: DataFrame, cfg: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per workbook: sums per (tax ID, vendor name, account) of its selected rows in the withholding subtree.

    A workbook offered twice in the same rows counts once.
    """
    rows = rows.dropDuplicates(["source_file", "sheet_name", "row_number"])
    coded = flt.filter_account_prefix(sheet_rows_with_codes(select_sheet_rows(rows, cfg, check=False)), cfg.account_prefix)
    return (
        coded.where(F.col("vendor_name").isNotNull())
        .groupBy("source_file", "tax_id", "vendor_name", "account")
        .agg(F.sum("amount").cast("decimal(38,2)").alias("amount"), F.count(F.lit(1)).alias("sheet_rows"))
    )


def _ingest(partials_table: str, cfg: ReportConfig):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The batch is read once: its partial sums are the only thing written from it.
        write_partitions(partial_sums(batch, cfg).select(*PARTIAL_COLUMNS), partials_table, ("source_file",))

    return ingest


def _rebuild_detail(tables: LedgerTables, partials_table: str, detail_table: str, cfg: ReportConfig) -> None:
    """Replaces the payables detail by that of all partial sums."""
    partials = read_if_exists(tables.spark, partials_table, PARTIALS)
    if partials is None:
        partials = tables.spark.createDataFrame([], PARTIALS)
    sums = (
        partials
        .groupBy("tax_id", "vendor_name", "account")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    )
    detail = payables_detail_from_sums(
        sums, tables.parties, tables.accounts, tables.rules, cfg, ordered=False,
        parties_small=tables.small("parties"), accounts_small=tables.small("accounts"),
        rules_small=tables.small("withholding_rules"),
    )
    detail.checkpoint(eager=True).write.mode("overwrite").parquet(detail_table)


def streaming_payables_ingest(
    stream: DataFrame, tables_folder: str, target: str, checkpoint: str, cfg: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keeps the payables withholding detail current as workbooks land; returns it in report order."""
    spark = stream.sparkSession
    partials = os.path.join(target, "partial_sums")
    detail_table = os.path.join(target, "detail")
    run_to_end(_start(stream.writeStream.foreachBatch(_ingest(partials, cfg)), checkpoint))
    _rebuild_detail(LedgerTables(spark, tables_folder), partials, detail_table, cfg)
    return spark.read.schema(PAYABLES_DETAIL).parquet(detail_table).orderBy("tax_id", "party_name", "account")


def workbook_file_stream(spark: SparkSession, path: str, cfg: ReportConfig = DEFAULT_CONFIG, files_per_batch: int | None = 1) -> DataFrame:
    """Sheet rows of accounts-payable workbooks as they land under ``path``, decoded on executors.

    Files are picked up by Spark's ``binaryFile`` stream source (name marker
    as a glob filter); each micro-batch decodes its workbooks with the same
    function as the batch reader.
    """
    from ..sources.workbooks import PAYABLES_HEADERS, SHEET_ROWS, decode_workbooks

    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", f"*{cfg.file_marker}*")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(path).select("path", "content")
    decode = decode_workbooks(cfg.sheet, cfg.skip_rows, PAYABLES_HEADERS)
    return files.mapInPandas(decode, SHEET_ROWS).withColumn("row_number", F.col("row_number").cast("int"))
