from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from windward.llm import exact_copies
from windward.llm.exact_copies import drop_copies, mark_copies, split_buckets


def by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for doc_id in ids
    }


@pytest.mark.parametrize("key_bits", [64, 2])
def test_groups_equal_texts_even_when_keys_collide(spark, key_bits):
    texts = ODD_TEXTS + ["copy"] * 40 + [f"text {i % 25}" for i in range(60)]
    docs = documents(spark, texts)
    marked = mark_copies(docs, key_bits=key_bits, capacity=3)
    got = {tuple(r) for r in marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    assert got == by_hand(enumerate(texts))
    assert marked.count() == len(texts)


def test_the_row_with_the_largest_id_stays_whole(spark):
    texts = ODD_TEXTS + ["copy"] * 5
    kept = drop_copies(documents(spark, texts))
    assert kept.columns == documents(spark, ["a"]).columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {k for _, k, _, _, _ in by_hand(enumerate(texts))}
    assert all(r.text == texts[i] and r.source == f"src{i % 3}" for i, r in rows.items())


@pytest.mark.parametrize("key_bits", [64, 2])
def test_kept_rows_are_looked_up_in_the_split_index(spark, monkeypatch, key_bits):
    directories = []
    monkeypatch.setattr(exact_copies, "split_buckets", lambda *a: directories.append(split_buckets(*a)) or directories[-1])
    texts = ["copy"] * 30 + [f"text {i % 25}" for i in range(60)]
    kept = drop_copies(documents(spark, texts), key_bits=key_bits, capacity=3)
    assert {r.doc_id for r in kept.collect()} == {k for _, k, _, _, _ in by_hand(enumerate(texts))}
    assert len(directories) == 1 and len(directories[0]) > 1


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "a", None, None, None)] * 2 + [(3, "b", "x", "y", 1)] * 3
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("old")).withColumn("_key", F.lit(1))
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 2, True)] * 2 + [(3, 3, 3, True)] * 3, key=str)
    assert drop_copies(docs).count() == 2


def test_empty_table(spark):
    assert mark_copies(documents(spark, [])).count() == 0
    assert drop_copies(documents(spark, [])).count() == 0


def test_overfull_buckets_split_until_they_fit():
    cells = {0b0000: 5, 0b0001: 5, 0b0110: 2, 0b1000: 1}
    assert split_buckets(cells, 100, 4) == [(0, 0)]
    assert split_buckets(cells, 9, 4) == [(0, 4), (1, 4), (1, 3), (1, 2), (1, 1)]
    assert split_buckets({0b0011: 50}, 10, 4)[-1] == (1, 1)
