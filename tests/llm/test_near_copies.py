from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from windward.llm.near_copies import Links, connected, drop_near_copies, fingerprint_links, near_copy_groups


def components(points, distance):
    """Smallest position reachable from each position, by plain search."""
    found = {}
    for i in range(len(points)):
        if i in found:
            continue
        found[i], todo = i, [i]
        while todo:
            a = todo.pop()
            for b in range(len(points)):
                if b not in found and (points[a] ^ points[b]).bit_count() <= distance:
                    found[b] = i
                    todo.append(b)
    return [found[i] for i in range(len(points))]


def scattered(seed, size, clusters):
    """Random fingerprints and long chains of near ones."""
    draw = random.Random(seed)
    points = [draw.getrandbits(64) for _ in range(size)]
    for _ in range(clusters):
        point = draw.getrandbits(64)
        for _ in range(size // clusters):
            for _ in range(draw.choice([1, 2, 4, 5])):
                point ^= 1 << draw.randrange(64)
            points.append(point)
    return sorted(set(points))


@pytest.mark.parametrize("seed,size,clusters", [(1, 30, 3), (2, 700, 7), (3, 600, 1)])
def test_tree_finds_every_link(seed, size, clusters):
    points = scattered(seed, size, clusters)
    assert Links(np.array(points, np.uint64), 4).roots().tolist() == components(points, 4)


def test_tree_on_a_dense_cluster():
    points = sorted({a | b << 8 for a in range(64) for b in range(16)})
    assert set(Links(np.array(points, np.uint64), 1).roots().tolist()) == {0}


@pytest.mark.parametrize("shard_rows,tree_rows", [(8192, 2048), (20, 2048), (20, 40), (8192, 1)])
def test_links_over_shards_connect_the_same_groups(spark, shard_rows, tree_rows):
    points = [p - (1 << 63) for p in scattered(4, 400, 3)]
    prints = spark.createDataFrame([(p,) for p in points], "fp long")
    roots = {r.a: r.b for r in connected(fingerprint_links(prints, 4, shard_rows, tree_rows)).collect()}
    expected = components([p + (1 << 63) for p in points], 4)
    assert [roots.get(p, p) for p in points] == [points[i] for i in expected]


def fingerprint_by_hand(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_by_hand(spark):
    long = " ".join(f"Word{i % 97}x{i}" for i in range(900))
    texts = ODD_TEXTS + [long, long + " more", long.upper(), long.replace("x7 ", "y7 "), "É ü\xa0ü É a b"]
    rows = {r.doc_id: r for r in near_copy_groups(documents(spark, texts)).collect()}
    prints = [fingerprint_by_hand(t) for t in texts]
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == components(prints, 4)
    kept = drop_near_copies(documents(spark, texts)).collect()
    assert {r.doc_id for r in kept} == set(components(prints, 4)) and len(kept) == len(set(components(prints, 4)))
    assert all(r.text == texts[r.doc_id] for r in kept)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(None, "one text", None, None, None)] * 3 + [(8, "one text", "", "", 1), (5, None, "", "", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("fp", F.lit(1)).withColumn("_mark", F.lit("x"))
    assert sorted(r.component_id for r in near_copy_groups(docs).collect()) == [5, 8, 8, 8, 8]
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [5, 8]
    assert drop_near_copies(docs.where("doc_id is null")).count() == 1
    assert near_copy_groups(documents(spark, [])).count() == 0
