import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgertax.llm.hard_negatives import Best, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string"


def brute_force(rows, anchors_every, k=5, scale=256, low=80):
    usable = sorted({(i, l, tuple(np.floor(scale * np.array(v)).astype(int))) for i, l, v, _ in rows if i is not None and l is not None and v and all(x is not None and np.isfinite(x) for x in v)})
    out = []
    for anchor, label, vector in usable:
        if anchor % anchors_every:
            continue
        scored = sorted((-sum(map(int.__mul__, map(int, vector), map(int, v))), i, l) for i, l, v in usable if len(v) == len(vector) and i != anchor)
        for down, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [s for s in scored if s[2] != label and low * -down <= 100 * -s[0] <= 100 * -down][:k]
            out += [(anchor, positive, rank, i, -down, -d) for rank, (d, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, every):
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return sorted(map(tuple, hard_negatives(table, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("values", [3, 40])  # three values a component make many ties
def test_equals_brute_force_with_odd_rows(spark, values):
    rng = np.random.default_rng(1)
    draw = lambda n: [float(x) / 256 for x in rng.integers(-1, values, n)]
    rows = [(i, int(rng.integers(0, 3)), draw(4), "x") for i in range(200)]
    rows += rows[:20]  # repeated rows
    rows += [(None, 1, draw(4), "x"), (300, None, draw(4), "x"), (310, 1, None, "x"), (320, 1, [], "x"), (330, 1, [1.0, None, 0.0, 0.0], None), (340, 1, [float("nan")] * 4, "x")]
    rows += [(350 + i, i % 2, draw(2), None) for i in range(12)]  # shorter vectors meet only their like
    want = brute_force(rows, 10)
    assert want and mined(spark, rows, 10) == want


def test_without_rows_anchors_or_positives_there_is_no_result(spark):
    assert mined(spark, [], 1) == []
    assert mined(spark, [(1, 0, [1.0], "a"), (3, 1, [1.0], "a")], 2) == []
    assert mined(spark, [(2, 0, [1.0], "a"), (3, 1, [1.0], "a")], 2) == []


def test_large_components_stay_exact_or_fail(spark):
    near = [(0, 0, [2.0**20, 1.0], None), (1, 0, [2.0**20, 1.0], None), (2, 1, [2.0**20, 1 - 1 / 256], None)]
    assert mined(spark, near, 10) == brute_force(near, 10)
    with pytest.raises(Exception, match="64 bits"):
        mined(spark, [(0, 0, [1e15], None), (1, 0, [1e15], None)], 10)


def test_best_rows_do_not_depend_on_the_order_they_come_in():
    rng = np.random.default_rng(2)
    slot, score, ids = rng.integers(0, 3, 500), rng.integers(0, 20, 500), rng.permutation(500)
    best = Best(3, 4)
    for at in range(0, 500, 37):
        best.add(slot[at : at + 37], score[at : at + 37], ids[at : at + 37])
    want = [x for s in range(3) for x in sorted((-c, i) for t, c, i in zip(slot, score, ids) if t == s)[:4]]
    assert [(-c, i) for c, i in zip(best.score, best.id)] == want
