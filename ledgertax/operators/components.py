"""Connected components of a graph given as edges.

Alternates large-star and small-star steps: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows.  The number of
steps grows with the logarithm of the longest chain, and there is no limit on it.
A node's neighbours are never gathered in one place; edges are checkpointed after
every step, so a lost executor costs one step.  Edges never grow in number, so the
partitions of a step follow from the count of the step before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sizing import gathered


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``label`` (the component's smallest node) of every node but the smallest ones themselves."""
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.where("high > low").distinct().checkpoint()
        return df, tuple(df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    stars, state = settled(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    while state[0]:
        stars = gathered(stars, state[0])
        around = stars.select(F.col("high").alias("node"), F.col("low").alias("next")).unionByName(stars.select(F.col("low").alias("node"), F.col("high").alias("next")))
        smallest = around.groupBy(F.col("node").alias("at")).agg(F.min("next").alias("least"))
        large = around.where("next > node").join(smallest, F.col("node") == F.col("at")).select(F.col("next").alias("high"), F.least("node", "least").alias("low"))
        large = gathered(gathered(large, 2 * state[0]).distinct(), state[0]).checkpoint()
        first = large.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
        small = large.join(first, F.col("high") == F.col("at"))
        linked = small.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(first.select(F.col("at").alias("high"), F.col("least").alias("low")))
        before = state
        stars, state = settled(gathered(linked, 2 * state[0]))
        if state == before:
            break
    return gathered(stars, state[0]).select(F.col("high").alias("node"), F.col("low").alias("label"))
