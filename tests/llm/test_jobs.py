from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import test_personal_data
from windward.llm import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "documents.parquet")).collect()
    return {r.doc_id: r.text or "" for r in rows}


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, kind, b in spans).encode()).hexdigest()


def test_personal_data_digest(spark, tables, texts):
    rows = jobs.document_personal_data(spark, tables).collect()
    kinds = list(test_personal_data.BY_HAND)
    found = {i: [(a, kinds[k], b) for a, k, b in test_personal_data.by_hand(t)] for i, t in texts.items()}
    assert {r.doc_id: r.base_sha256 for r in rows} == {i: digest(s) for i, s in found.items()}
    assert all(r.n_email + r.n_ip + r.n_card + r.n_phone == len(found[r.doc_id]) for r in rows)


def test_packed_pieces(spark, tables, texts):
    rows, ends = jobs.packed_documents(spark, tables).collect(), defaultdict(list)
    for r in rows:
        ends[r.sequence_id].append((r.offset, r.length))
    assert {r.doc_id for r in rows} == set(texts)
    for placed in ends.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096
    one = next(r for r in rows if r.length == 1) if any(r.length == 1 for r in rows) else None
    assert one is None or one.ids_crc32 == zlib.crc32(np.array([1], "<u4").tobytes())


def test_shards(spark, tables, texts):
    rows = jobs.document_shards(spark, tables).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()}


def test_pages(spark, tables):
    rows = jobs.page_languages(spark, tables).collect()
    assert np.mean([f"/{r.language}/" in r.url for r in rows]) > 0.95
