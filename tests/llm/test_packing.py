from __future__ import annotations

import itertools
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, SCHEMA, documents
from windward.llm.packing import best_fit_runs, pack_documents
from windward.llm.tokens import WordTokenizer

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def best_fit_by_hand(lengths, capacity):
    """Number of bins when each length, longest first, goes to the tightest bin."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_runs_are_the_best_fit_packing(seed):
    draw = random.Random(seed)
    capacity = draw.choice([7, 20, 100])
    lengths = [min(capacity, int(draw.expovariate(3 / capacity)) + 1) for _ in range(400)]
    counts, bins = Counter(lengths), defaultdict(list)
    runs = best_fit_runs(counts, capacity)
    for length, number in counts.items():
        own = sorted(r for r in runs if r[0] == length)
        for rank in range(number):
            _, first_rank, each, first, offset = max(r for r in own if r[1] <= rank)
            bins[first + (rank - first_rank) // each].append((offset + (rank - first_rank) % each * length, length))
    rooms = []
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
        rooms.append(capacity - end)
    assert sorted(rooms) == best_fit_by_hand(lengths, capacity)


def test_pieces_hold_each_documents_tokens_without_gaps(spark):
    texts = ODD_TEXTS + ["It's a plain text, number 42!", "é é  x y ΟΔΟΣ ΣΑΣ", "a\tb\x0bc", "Σςİ ½. ²! J\u030c É\u0301_ don't!? 12,5 |"] * 3
    pieces = pack_documents(documents(spark, texts), FILE, 64).collect()
    tokenizer = Tokenizer.from_file(FILE)
    ids, bins = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert (p.start, p.piece) == (len(ids[p.doc_id]), p.start // 64)
        assert p.length == len(p.token_ids) and p.source == f"src{p.doc_id % 3}"
        ids[p.doc_id] += p.token_ids
        bins[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for placed in bins.values():
        ends = [0, *(o + n for o, n in sorted(placed))]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64


def test_null_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None, None)] * 5, SCHEMA)
    pieces = pack_documents(docs.withColumnRenamed("lang", "piece").withColumnRenamed("source", "_mark"), FILE, 8)
    placed = pieces.select("sequence_id", "offset").collect()
    assert len({tuple(p) for p in placed}) == 5 and len({p.sequence_id for p in placed}) == 3
    assert pack_documents(documents(spark, []), FILE).count() == 0


def test_a_plain_word_is_remembered_once():
    with open(FILE, encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    tokenizer.encode("warm up.")
    text = " ".join(map("".join, itertools.islice(itertools.product("abcdefghij", repeat=5), 30_000)))
    tracemalloc.start()
    try:
        tokenizer.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 150 * 30_000
    finally:
        tracemalloc.stop()
