"""Approximate and sampled views of the whole ledger, cheap at any scale.

All are single-pass aggregations with mergeable sketches (HyperLogLog++,
quantile summaries) or hash-based sampling, so they combine map-side and a
hot group never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ledger import distinct_postings
from ..sizing import bounded_broadcast
from ..sources.tables import LedgerTables


def approx_distinct_parties(tables: LedgerTables, lg_registers: int = 14) -> DataFrame:
    """Estimated distinct counterparties per filer and period (HyperLogLog sketch of ``2 ** lg_registers`` registers, near exact for small counts).

    Re-delivered copies cannot change a distinct count, so no de-duplication
    shuffle is needed.
    """
    mv = tables.movements.select("company_id", "period", "party_id")
    comp = tables.companies.where(F.col("filer_tax_id").isNotNull()).select("company_id", "filer_tax_id")
    df = mv.join(bounded_broadcast(comp, small=tables.small("companies")), "company_id", "inner")
    return df.groupBy("filer_tax_id", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("party_id", lg_registers)).cast("double").alias("distinct_parties")
    )


def approx_withheld_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the tax withheld per filer and concept.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at
    most ``n / accuracy``, well inside 1% of the group size.
    """
    rows = detail.where(F.col("withheld").isNotNull())
    q = F.percentile_approx(F.col("withheld").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("filer_tax_id", "concept").agg(F.count(F.lit(1)).alias("detail_rows"), q.alias("_q")).select(
        "filer_tax_id", "concept", "detail_rows",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def posting_heavy_hitters(tables: LedgerTables, share: float = 0.01) -> DataFrame:
    """Counterparties holding at least ``share`` of all postings, with exact counts.

    Counting per counterparty is a map-side-combined aggregate, so exact
    counts cost no more than a sketch; the total comes from the same counts
    through a scalar subquery.
    """
    mv = distinct_postings(tables.movements.select("posting_id", "party_id").where(F.col("party_id").isNotNull()))
    counts = mv.groupBy("party_id").agg(F.count(F.lit(1)).alias("postings"))
    total = counts.agg(F.sum("postings")).scalar()
    return counts.where(F.col("postings") >= F.lit(share) * total).select(
        "party_id", "postings", (F.col("postings") / total).cast("double").alias("share")
    )


def _unit_hash(seed: int, *cols) -> F.Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)).alias("_u")


def audit_sample_postings(tables: LedgerTables, fraction: float = 0.01, seed: int = 20250601, bucket_rows: int = 50_000) -> DataFrame:
    """A reproducible stratified sample of ``fraction * n`` postings of each company and period.

    The whole part of that number is always drawn, and one posting more with the
    probability of the rest, so strata of a few postings are sampled as well.

    Each posting draws a seeded hash value ``u``; a stratum's sample is its
    postings with the smallest ``u``, so every posting has the same chance.
    To keep large strata out of a single task, ``u`` is cut into buckets of
    about ``bucket_rows`` postings: whole buckets below the cut are taken
    as they are, and only the one bucket the cut falls in is ranked.
    The distinct postings are checkpointed, since sizes, buckets and sample all read them.
    """
    cols = ["posting_id", "company_id", "period", "account", "party_id", "amount"]
    mv = distinct_postings(tables.movements.select(*cols)).withColumns(
        {
            "_u": _unit_hash(seed, F.col("posting_id")),
            # NULL company_id is a stratum of its own; these two columns make it an equi-join key.
            "_cid": F.coalesce(F.col("company_id"), F.lit(0)),
            "_cnull": F.col("company_id").isNull(),
        }
    ).checkpoint()
    strata = ["_cid", "_cnull", "period"]
    sizes = mv.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_postings"))
    sizes = sizes.withColumns(
        {
            "_buckets": F.greatest(F.lit(1), F.ceil(F.col("stratum_postings") / bucket_rows)).cast("long"),
            "_k": F.floor(F.col("stratum_postings") * fraction + _unit_hash(seed, *strata)).cast("long"),
        }
    )
    mv = mv.join(sizes, strata, "inner").withColumn("_b", F.floor(F.col("_u") * F.col("_buckets")).cast("long"))
    per_bucket = mv.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_n"), F.first("_k").alias("_k"))
    # Buckets of one stratum are few (n / bucket_rows), so this window is small.
    upto = F.sum("_n").over(Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = per_bucket.withColumn("_before", upto - F.col("_n")).withColumn(
        "_take", F.least(F.col("_n"), F.greatest(F.lit(0), F.col("_k") - F.col("_before")))
    ).where(F.col("_take") > 0)
    chosen = mv.join(per_bucket.select(*strata, "_b", "_n", "_take"), [*strata, "_b"], "inner")
    whole = chosen.where(F.col("_take") == F.col("_n"))
    partial = chosen.where(F.col("_take") < F.col("_n"))
    partial = partial.withColumn("_r", F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_u", "posting_id")))
    partial = partial.where(F.col("_r") <= F.col("_take")).drop("_r")
    out = [*cols, "stratum_postings"]
    return whole.select(*out).unionByName(partial.select(*out))
