from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from windward.llm.decontamination import drop_leaks, find_leaks


def by_hand(texts, items):
    """(document, item, shingles found, shingles); a short item is one run of all its words."""

    def words(text):
        return re.findall(r"\w+", (text or "").lower())

    def runs(text, length):
        found = words(text)
        return {tuple(found[i : i + length]) for i in range(len(found) - length + 1)}

    lengths = [min(5, len(words(t))) for _, t in items]
    own = [(i, n, runs(t, n)) for (i, t), n in zip(items, lengths) if n]
    docs = [{n: runs(t, n) for n in set(lengths) if n} for t in texts]
    return [(d, i, len(s & t[n]), len(s)) for d, t in enumerate(docs) for i, n, s in own if len(s & t[n]) >= 0.8 * len(s)]


@pytest.mark.parametrize("block", [20_000, 7])
def test_finds_items_inside_documents_of_any_length(spark, block):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(draw.choice(vocabulary) for _ in range(draw.randrange(3, 40)))) for i in range(30)]
    texts = []
    for i in range(120):  # pieces of items of all lengths, in other case and punctuation, amid filler
        words = draw.choice(items)[1].split()
        cut = draw.randrange(0, max(1, len(words) // 3))
        words = words[cut:] if draw.random() < 0.5 else words[: len(words) - cut]
        filler = [draw.choice(vocabulary) for _ in range(draw.choice([0, 10, 5000]))]
        texts.append(" ".join(filler) + "\n" + ", ".join(words).upper() + "! " + " ".join(filler))
    texts += ODD_TEXTS
    items += [(30, None), (31, ""), (None, items[3][1]), (3, items[3][1]), (32, "Same words, twice"), (33, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    found = find_leaks(docs, benchmark, block=block).select("doc_id", "item_id", "found", "shingles").collect()

    def key(row):
        return tuple(-1 if v is None else v for v in row)

    expected = by_hand(texts, items)
    assert sorted(map(key, found)) == sorted(map(key, expected)) and len(expected) > 50
    clean = drop_leaks(docs.withColumn("_hits", F.lit(1)), benchmark, block=block).collect()
    long_items = [(i, t) for i, t in items if len((t or "").split()) >= 5]
    assert {r.doc_id for r in clean} == set(range(len(texts))) - {r[0] for r in by_hand(texts, long_items)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ODD_TEXTS)
    assert find_leaks(docs, none).count() == 0
    assert drop_leaks(docs, none).count() == len(ODD_TEXTS)
    assert find_leaks(documents(spark, []), none).count() == 0
