import hashlib

import pytest
from pyspark.sql import functions as F

from ledgertax.llm.manifest import folded, leaf_digest, manifest, proof_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def combined(nodes):
    """The digest that a list of digests combines to, and each one's neighbours on the way."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for own in run:
                for leaf in members[own]:
                    ways[leaf].append(([nodes[i] for i in run if i < own], [nodes[i] for i in run if i > own]))
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], ways


def expected(rows):
    groups = {}
    for key, group, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, g or ""))
    below = {g: combined([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = combined([below[g][0] for g in names])
    out = []
    for g, rest in zip(names, above):
        for (_, _, leaf), way in zip(sorted(groups[g]), below[g][1]):
            out.append((g or "-", leaf, below[g][0], root, digest(*(d for left, right in way + rest for d in left + right))))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 1}, {"a": 9, "b": 65, "c": 1, None: 3}, {"a": 4700, "b": 513, "é": 512}, {str(i): 1 for i in range(70)}])
def test_equals_a_tree_built_by_hand(spark, sizes):
    rows = [(i * 7 % n if i else None, g, digest(f"{g}{i}")) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "place long, root_group string, leaf string").repartition(5).withColumn("size", F.lit(1))
    out = manifest(table, "leaf", "root_group", ["place"]).withColumn("fits", folded("leaf") == F.col("root"))
    out = out.withColumns({"proof": proof_digest(), "changed": folded(F.sha2("leaf", 256)) == F.col("root")}).collect()
    assert sorted((r.root_group or "-", r.leaf, r.subroot, r.root, r.proof) for r in out) == expected(rows)
    assert all(r.fits and not r.changed for r in out)


def test_repeated_rows_are_leaves_and_no_rows_give_none(spark):
    row = (1, "a", digest("x"))
    table = spark.createDataFrame([row] * 3, "place long, lang string, leaf string")
    assert [r.root for r in manifest(table, "leaf", "lang", ["place"]).collect()] == [digest(*[row[2]] * 3)] * 3
    assert manifest(table.limit(0), "leaf", "lang", ["place"]).collect() == []


def test_leaf_digest_keeps_values_apart(spark):
    row = spark.createDataFrame([(12, None, "é\n", "")], "a int, b string, c string, d string")
    assert row.select(leaf_digest("a", "b", "c", "d")).first()[0] == digest("2:12-3:é\n0:")
    assert row.select(leaf_digest(F.lit("1"), F.lit("23"))).first()[0] != row.select(leaf_digest(F.lit("12"), F.lit("3"))).first()[0]
