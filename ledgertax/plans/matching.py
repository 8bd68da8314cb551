"""Vendors of the payables system linked to ledger counterparties despite typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import LedgerTables
from .corrections import plain_name

#: Edits (characters inserted, deleted or replaced) by which tax IDs, and names, may differ.
MOST_EDITS = 2


def _without_one(texts: Column) -> Column:
    """The texts, and each of them with any one character left out."""
    shorter = lambda text: F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.flatten(F.transform(texts, lambda text: F.when(text == "", F.array(text)).otherwise(F.concat(F.array(text), shorter(text))))))


def _close_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct texts of ``a`` and ``b`` at most two edits apart, with their ``distance``.

    Texts that close have a common form, reached by leaving out up to two characters of
    each.  Meeting on such forms is an equi-join, and only texts that meet are compared.

    A text has dozens of forms, which Spark's size estimates don't foresee.  So the texts are
    spread over all tasks before they grow, and their forms are shuffled, never broadcast.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def forms(df: DataFrame, text: str) -> DataFrame:
        hashes = F.transform(_without_one(_without_one(F.array(text))), lambda form: F.xxhash64(form))
        return df.select(text).distinct().repartition(tasks, F.xxhash64(text)).select(text, F.explode(hashes).alias("form"))

    pairs = forms(left, "a").hint("merge").join(forms(right, "b"), "form").select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b")).where(F.col("distance") <= MOST_EDITS)


def vendor_party_match(tables: LedgerTables) -> DataFrame:
    """For each vendor, the counterparty whose tax ID and name are both at most two edits away, the closest first.

    Tax IDs are short and mostly differ, so they find the candidates; names are compared
    within those.  Records that agree in both texts are compared once, however many there
    are.  Case, extra spaces and leading zeros don't count; missing texts match nothing.
    """
    def prepared(df: DataFrame, name: str) -> DataFrame:
        tax_id = F.regexp_replace(F.regexp_replace("tax_id", r"^[\s\x0B\p{Z}]+|[\s\x0B\p{Z}]+$", ""), "^0+", "")
        return df.withColumns({"tax": tax_id, "name": plain_name(F.col(name))}).where("tax != '' AND name != ''")

    vendors = prepared(tables.payee_register, "vendor_name").select("vendor_id", F.col("tax").alias("a"), "name")
    parties = prepared(tables.parties, "party_name").groupBy(F.col("tax").alias("b"), F.col("name").alias("party_name"))
    parties = parties.agg(F.min("party_id").alias("party_id"), F.count("*").alias("records"))
    pairs = vendors.select("a", "name").distinct().join(_close_texts(vendors, parties), "a").join(parties, "b")
    pairs = pairs.withColumn("name_distance", F.levenshtein("name", "party_name", MOST_EDITS)).where("name_distance >= 0")  # -1: further apart
    best = F.min(F.struct((F.col("distance") + F.col("name_distance")).alias("both"), F.col("distance").alias("tax_distance"), "party_id", "name_distance"))
    found = pairs.groupBy("a", "name").agg(best.alias("best"), F.sum("records").alias("matches"))
    linked = vendors.join(found, ["a", "name"])
    return tables.payee_register.select("vendor_id").join(linked, "vendor_id", "left").select(
        "vendor_id", "best.party_id", "best.tax_distance", "best.name_distance", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )
