"""Cases that small inputs must get right: reruns that empty a partition, repeated files, long chains, time zones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgertax.functions.scalar import period_close
from ledgertax.operators.components import connected_components
from ledgertax.plans import approximate
from ledgertax.sinks.reports import replace_partitions
from ledgertax.sources.tables import LedgerTables
from ledgertax.streaming.payables import partial_sums


def test_a_rerun_without_rows_leaves_none(spark, tmp_path):
    rows = spark.createDataFrame([(1, 202501), (2, 202502)], "n int, period int")
    for part in (rows, rows.where("period = 202501")):
        replace_partitions(part, str(tmp_path / "t"), rows.schema, ("period",))
    assert [r.n for r in spark.read.schema(rows.schema).parquet(str(tmp_path / "t")).collect()] == [1]


def test_a_workbook_offered_twice_in_a_batch_counts_once(spark, sf001):
    rows = LedgerTables(spark, sf001).payables
    once, twice = (sorted(map(tuple, partial_sums(df).collect()), key=str) for df in (rows, rows.unionByName(rows)))
    assert once and once == twice


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(700).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 701)}


def test_components_of_a_few_links_do_not_fill_every_partition_with_files(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
        found = connected_components(links)
        assert found.rdd.getNumPartitions() == 1
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 41)}
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_periods_close_in_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        (row,) = spark.range(1).select(F.unix_seconds(period_close(F.lit(202502), 10)).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == int(dt.datetime(2025, 3, 11, tzinfo=dt.timezone.utc).timestamp())


def test_small_strata_are_sampled_too(spark, sf001):
    tables = LedgerTables(spark, sf001)
    postings = tables.movements.select("posting_id").distinct().count()
    assert abs(approximate.audit_sample_postings(tables).count() - postings / 100) < 5 * (postings / 100) ** 0.5
