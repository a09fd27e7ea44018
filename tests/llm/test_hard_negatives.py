from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from windward.llm.hard_negatives import hard_negatives, mined, packed, unpacked

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_hand(rows, step, positives, negatives, least, most):
    """All anchors against all rows, sorted in full."""
    rows = [(i, label, [np.floor(256 * x) for x in v]) for i, v, label in rows]
    found = set()
    for a, label, vector in rows:
        if a % step:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other == label) for i, other, v in rows if i != a)
        for p, i, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and least * -p <= 100 * -s[0] <= most * -p]
            found |= {(a, i, rank + 1, n[1], -p, -n[0]) for rank, n in enumerate(fits[:negatives])}
    return found


def test_equals_sorting_everything(spark):
    draw = random.Random(3)
    # Few distinct components, so that scores tie often; some anchors have few of their label.
    rows = [(i - 50, [draw.choice([-0.5, 0.0, 0.25, 0.5]) for _ in range(6)], draw.choice([1, 1, 1, 1, 2, 3])) for i in range(400)]
    rows += [(1000, [0.0] * 6, 9), (1010, [0.0] * 6, 9)]
    data = spark.createDataFrame(rows, SCHEMA)
    for blocks in (10_000, 37):
        found = hard_negatives(data, F.col("vec_id") % 10 == 0, positives=4, negatives=6, block_rows=blocks).collect()
        assert len(found) > 200 and {tuple(r) for r in found} == by_hand(rows, 10, 4, 6, 30, 90)
        assert len(found) == len(set(found))


def test_odd_rows(spark):
    inf = float("inf")
    rows = [(0, [1.0], 1), (0, [2.0], 1), (1, [1.0], 1), (2, [0.5], 2), (2, [0.5], 2), (3, [0.5, 0.0], 3)]
    unused = [(None, [1.0], 1), (4, None, 2), (5, [0.6], None), (6, [None], 2), (7, [inf], 2)]
    data = spark.createDataFrame(rows + unused, SCHEMA).withColumn("id", F.lit(3)).withColumn("best", F.lit("x"))
    found = hard_negatives(data, F.col("vec_id") == 0).select("positive_id", "rank", "negative_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 2, 2), (1, 3, 3)]
    assert hard_negatives(data, F.lit(False)).count() == 0
    assert hard_negatives(data.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(data.where("label = 1"), F.lit(None).cast("boolean")).count() == 0


def test_keys_sort_by_their_parts():
    draw = random.Random(1)
    parts = [(draw.randrange(-3, 3), draw.randrange(-5, 5), draw.random() < 0.5, draw.randrange(-(2**62), 2**62)) for _ in range(300)]
    keys = [packed(np.array([a]), np.array([s]), n, np.array([i]))[0].as_py() for a, s, n, i in parts]
    assert [unpacked(k) for k in keys] == parts
    assert [unpacked(k) for k in sorted(keys)] == sorted(parts, key=lambda p: (p[0], -p[1], p[2], p[3]))


def test_windows_close_before_the_anchor_ends():
    one = np.array([1])
    keys = [packed(one, one * 100, False, one)[0].as_py()]
    keys += [packed(one, one * s, True, one * s)[0].as_py() for s in range(99, 0, -1)]
    assert [r[3] for r in mined(iter(keys), 100, 30, 90)] == list(range(90, 29, -1))
    assert [r[3] for r in mined(iter(keys), 3, 30, 90)] == [90, 89, 88]
