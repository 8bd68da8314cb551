"""Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each.

Rows are leaves, in order within their group.  Eight neighbours at a time become their
parent, whose digest is that of theirs, until one node remains; the groups' last nodes are
combined in the same way into the root.  With its proof, the digests beside its way up, a
row can be checked against the root without the others.

A row's rank says which parents it has: written with base-8 digits, dropping the last digit
names the parent.  Blocks of some hundred neighbours are rolled up by grouping these digits
away one by one, each time nesting the children in their parent.  The nested block then
holds all that its rows' proofs need, so they come out of it by unfolding, without a join.
The blocks' own digests are the leaves of the next, much smaller tree, whose proofs the
blocks take over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast

FAN = 8
#: Levels of a block: it holds FAN ** DEPTH rows at most.
DEPTH = 3


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the length in UTF-8 bytes, a colon and the value as text."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's ``rank`` (from 0) within its ``group`` and the group's ``size``.

    Rows are dealt in ranges and sorted; only the number of each range's rows of each
    group is then put in order, so a group of any size is ranked by many tasks.
    """
    place = F.monotonically_increasing_id()
    sorted_rows = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    sorted_rows = sorted_rows.withColumn("place", place).withColumn("range", F.shiftright("place", 33)).checkpoint()
    ranges = sorted_rows.groupBy("group", "range").agg(F.min("place").alias("start"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(F.col("group").alias("of"), F.col("range").alias("in"), (before - F.col("start")).alias("shift"), F.sum("n").over(group).alias("size"))
    same = F.col("group").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in"))
    return sorted_rows.join(bounded_broadcast(ranges), same).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "range", "of", "in", "shift")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Blocks of nested nodes, with ``top``, the digest that the group combines to, and the block's ``way`` there.

    ``nodes`` has the columns ``group``, ``rank``, ``size``, ``digest`` and ``row``.  A way
    lists what stands left and right of each step up.
    """
    block = (F.col("rank") / FAN**DEPTH).cast("long")
    digits = [(F.shiftright("rank", 3 * level) % FAN).cast("int").alias(f"digit{level}") for level in range(DEPTH)]
    tree = nodes.select("group", "size", block.alias("block"), *digits, F.struct("digest", "row").alias("node"))
    tree = tree.repartition("group", "block")
    for level in range(DEPTH):
        rest = [f"digit{above}" for above in range(level + 1, DEPTH)]
        children = F.transform(F.array_sort(F.collect_list(F.struct(f"digit{level}", "node"))), lambda child: child.node)
        tree = tree.groupBy("group", "size", "block", *rest).agg(children.alias("children"))
        # A group that is down to one node has no more steps; the node passes as it is.
        digest = F.when(F.col("size") > FAN**level, F.sha2(F.array_join("children.digest", ""), 256)).otherwise(F.col("children")[0].digest)
        tree = tree.select("group", "size", "block", *rest, F.struct(digest.alias("digest"), "children").alias("node"))
    tree = tree.checkpoint()

    if tree.where(F.col("size") > FAN**DEPTH).isEmpty():
        return tree.withColumns({"top": F.col("node.digest"), "way": F.expr("cast(array() as array<struct<left: string, right: string>>)")})
    size = F.ceil(F.col("size") / FAN**DEPTH)
    above = _rolled_up(tree.select("group", F.col("block").alias("rank"), size.alias("size"), "node.digest", F.struct("block").alias("row")))
    above = _unfolded(above).select(F.col("group").alias("of"), F.col("row.block").alias("at"), "top", "way")
    return tree.join(above, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).drop("of", "at")


def _unfolded(tree: DataFrame) -> DataFrame:
    """The rows of nested blocks, each with its own way."""
    found = F.array(F.struct("node", "way"))
    for level in reversed(range(DEPTH)):
        is_step = F.col("size") > FAN**level
        found = F.flatten(F.transform(found, lambda one: _children(one, is_step)))
    return tree.select("group", "top", F.explode(found).alias("found")).select("group", "top", "found.node.row", "found.way")


def _children(parent: Column, is_step: Column) -> Column:
    """A node's children, each with its way up: its own neighbours, then the parent's way."""
    digests = parent.node.children.digest

    def child(node: Column, place: Column) -> Column:
        left = F.array_join(F.slice(digests, 1, place), "")
        right = F.array_join(F.slice(digests, place + 2, FAN), "")
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        return F.struct(node.alias("node"), F.when(is_step, F.concat(step, parent.way)).otherwise(parent.way).alias("way"))

    return F.transform(parent.node.children, child)


def manifest(rows: DataFrame, digest: str, group: str, order: list[str]) -> DataFrame:
    """Adds ``subroot`` (of the row's group), ``root`` and ``way`` to rows that have a ``digest``.

    Leaves ascend by ``order``, then by digest; nulls come first and form a group like any
    other.  Repeated rows are leaves of their own.  An empty table gives an empty result.
    Keep ``rows`` narrow: all its columns travel with the leaves.
    """
    row = F.struct(*rows.columns)
    keys = [f"key{i}" for i in range(len(order))]
    leaves = rows.select(F.col(group).alias("group"), F.col(digest).alias("digest"), row.alias("row"), *[F.col(c).alias(k) for c, k in zip(order, keys)])
    tree = _rolled_up(_ranked(leaves, [*keys, "digest"]).drop(*keys))
    tops = tree.select(F.lit(0).alias("group"), F.col("top").alias("digest"), F.struct("group").alias("row"), F.col("group").alias("key")).distinct()
    tops = _unfolded(_rolled_up(_ranked(tops, ["key"]).drop("key")))
    tops = tops.select(F.col("row.group").alias("of"), F.col("top").alias("root"), F.col("way").alias("rest"))
    tree = tree.join(bounded_broadcast(tops), F.col("group").eqNullSafe(F.col("of")))
    # Both digests above a block ride with its way until the rows are out.
    tree = tree.withColumns({"way": F.concat("way", "rest"), "top": F.struct(F.col("top").alias("subroot"), "root")})
    return _unfolded(tree).select("row.*", "top.*", "way")


def proof_digest(way: str = "way") -> Column:
    """Digest of all digests beside a row's way up, from the leaf's neighbours to the last ones below the root."""
    return F.sha2(F.array_join(F.transform(way, lambda step: F.concat(step.left, step.right)), ""), 256)


def folded(digest: str | Column, way: str = "way") -> Column:
    """The root to which a row's digest leads; another than the manifest's means that the row was changed."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(way, digest, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))
