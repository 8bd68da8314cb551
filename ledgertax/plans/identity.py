"""Counterparty identity resolution: records that denote the same
counterparty, linked through shared tax IDs or names, grouped transitively.

Parties and the keys they share are the nodes of a graph whose connected components are
the counterparties (see ``operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalar import digits_value
from ..operators.components import connected_components
from ..sources.tables import LedgerTables


def link_keys(parties: DataFrame) -> DataFrame:
    """(party_id, key) edges: the tax ID as an integer (exact text when not digits) and the trimmed, upper-cased name."""
    value = digits_value("tax_id")
    tax = F.when(value.isNotNull(), F.concat(F.lit("T:"), value.cast("string"))).otherwise(
        F.concat(F.lit("X:"), F.col("tax_id"))
    )
    name = F.upper(F.regexp_replace("party_name", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    name_key = F.when(name.isNotNull() & (name != ""), F.concat(F.lit("N:"), name))
    edges = parties.select("party_id", F.explode(F.array(tax, name_key)).alias("key"))
    return edges.where(F.col("key").isNotNull()).distinct()


def party_links(edges: DataFrame) -> DataFrame:
    """Each party linked to the smallest party that shares a key with it."""
    first = edges.groupBy("key").agg(F.min("party_id").alias("first"))
    return edges.join(first, "key").where("party_id != first").select(F.col("party_id").alias("a"), F.col("first").alias("b"))


def party_identity_clusters(tables: LedgerTables) -> DataFrame:
    """Each party with its cluster (smallest party_id of its component) and the cluster's size."""
    parties = tables.parties.select("party_id", "tax_id", "party_name")
    labels = connected_components(party_links(link_keys(parties)))
    clusters = parties.select("party_id").join(labels.withColumnRenamed("node", "party_id"), "party_id", "left").select(
        "party_id", F.coalesce("label", "party_id").alias("cluster_id")
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("party_id", "cluster_id", "cluster_size")


def cluster_withholding_totals(detail: DataFrame, tables: LedgerTables, clusters: DataFrame | None = None) -> DataFrame:
    """Yearly tax withheld per filer and counterparty cluster; detail rows of unknown parties form cluster NULL.

    A detail row carries its counterparty's tax ID, name and type; all
    parties with those three values share a tax ID and hence a cluster.
    """
    clusters = clusters if clusters is not None else party_identity_clusters(tables)
    identity = (
        tables.parties.select("party_id", "tax_id", "party_name", "party_type")
        .join(clusters.select("party_id", "cluster_id"), "party_id")
        .groupBy("tax_id", "party_name", "party_type")
        .agg(F.min("cluster_id").alias("cluster_id"))
        .select(F.col("tax_id").alias("_t"), F.col("party_name").alias("_n"), F.col("party_type").alias("_y"), "cluster_id")
    )
    cond = (
        detail["tax_id"].eqNullSafe(identity["_t"])
        & detail["party_name"].eqNullSafe(identity["_n"])
        & detail["party_type"].eqNullSafe(identity["_y"])
    )
    rows = detail.join(identity, cond, "left").withColumn("year", (F.col("period") / 100).cast("int"))
    return rows.groupBy("filer_tax_id", "year", "cluster_id").agg(
        F.sum("withheld").cast("decimal(38,2)").alias("withheld"), F.count(F.lit(1)).alias("detail_rows")
    )
