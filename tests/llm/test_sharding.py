from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from windward.llm.sharding import RoomTree, best_fit_decreasing, shard_rows


def test_the_tree_finds_the_tightest_room():
    draw, tree, rooms = random.Random(1), RoomTree(), []
    for shard in range(500):
        room = draw.randrange(200)
        tree.add(room, shard)
        rooms.append((room, shard))
        if shard % 2:
            need = draw.randrange(220)
            best = min((r for r in rooms if r[0] >= need), default=None)
            assert tree.take(need) == best
            if best:
                rooms.remove(best)


def test_packing_is_best_fit_decreasing_and_keeps_to_the_capacity():
    draw = random.Random(2)
    sizes = {i: draw.randrange(1, 60) for i in range(300)}
    shard_of, filled = best_fit_decreasing(sizes, 100)
    rooms = []
    for size in sorted(sizes.values(), reverse=True):
        fits = [r for r in rooms if r >= size]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - size)
    assert len(filled) == len(rooms) and max(filled) <= 100 and sorted(100 - f for f in filled) == sorted(rooms)
    assert set(shard_of) == set(sizes)


def shards_of(docs, shards):
    return shard_rows(docs, F.coalesce(F.length("text"), F.lit(0)), F.coalesce("text", F.lit("")), shards).collect()


def test_even_sizes_whole_groups_and_gapless_slots(spark):
    draw = random.Random(3)
    texts = [f"{i:04} " + "w" * draw.randrange(400) for i in range(600)] * 2
    rows = shards_of(documents(spark, texts), 7)
    size, slots, home = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += len(r.text)
        slots[r.shard].append(r.slot)
        home[r.text].add(r.shard)
    assert len(rows) == len(texts) and set(size) == set(range(7))
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(len(s) == 1 for s in home.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(spark):
    rows = shards_of(documents(spark, ODD_TEXTS), 3)
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    assert shards_of(documents(spark, []), 3) == []
    same = spark.createDataFrame([(None, None, None, None, None)] * 9, SCHEMA).withColumn("slot", F.lit("old"))
    assert sorted(r.slot for r in shards_of(same, 3)) == list(range(9))
