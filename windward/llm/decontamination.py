"""Benchmark decontamination: find test items inside training documents.

An item is found in a document when at least ``CONTAINED`` of its five-word
shingles occur there.  How much of an item is searched for depends on its size: an
item of ``n`` distinct shingles has a sketch of the ``n - ceil(0.8 n) + 1``
shingles with the smallest hashes.  A document that holds 80 % of the item must
hold one shingle of the sketch, so the search over sketches misses nothing, however
long the document is.  Candidates are then verified by exact shingle containment.

An item of fewer than five words is a phrase: it has no shingle and is found where its
words occur in sequence.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh

SHINGLE_WORDS = 5
CONTAINED = 0.8
#: Items searched for in one go; larger benchmarks are searched block by block.
BLOCK_ITEMS = 20_000

_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased words, punctuation left out."""
    return _WORDS.findall((text or "").lower())


def runs(words: list[str], length: int = SHINGLE_WORDS) -> Iterator[tuple[str, ...]]:
    """Every run of ``length`` words; of five words, the shingles."""
    return zip(*(words[i:] for i in range(length)))


class Sketches:
    """A block of items, ready to be searched for in any document."""

    def __init__(self, items: list[tuple[int | None, str | None]], phrases: bool = True) -> None:
        self.items, holders = [], defaultdict(list)
        #: Items of fewer than five words by their words, for each number of words.
        self.phrases: dict[int, dict[tuple[str, ...], list[int | None]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            words = words_of(text)
            own = set(runs(words))
            if not own:
                if words and phrases:
                    self.phrases[len(words)][tuple(words)].append(item_id)
                continue
            sketch = len(own) - math.ceil(CONTAINED * len(own)) + 1
            for shingle in sorted(own, key=lambda s: (xxhash.xxh64_intdigest(" ".join(s)), s))[:sketch]:
                holders[shingle].append(len(self.items))
            self.items.append((item_id, own))
        self.holders = dict(holders)
        words = sorted({w for _, own in self.items for s in own for w in s})
        self.number = {w: i for i, w in enumerate(words)}
        self.keys = np.unique(self._keys(np.array([[self.number[w] for w in s] for s in self.holders] or [[0] * 5])))

    @staticmethod
    def _keys(numbers: np.ndarray) -> np.ndarray:
        """One 64-bit key per row of five word numbers."""
        key = np.zeros(len(numbers), np.uint64)
        for i in range(SHINGLE_WORDS):
            key = key * np.uint64(0x9E3779B97F4A7C15) + numbers[:, i].astype(np.uint64) + np.uint64(1)
        return key

    def search(self, text: str) -> list[tuple[int | None, int, int]]:
        """(item, shingles found, shingles of the item) for each contained item."""
        words = words_of(text)
        return self._contained(words) + self._phrases_in(words)

    def _phrases_in(self, words: list[str]) -> list[tuple[int | None, int, int]]:
        found = []
        for length, known in self.phrases.items():
            present = {run for run in runs(words, length) if run in known}
            found += [(item_id, 1, 1) for run in sorted(present) for item_id in known[run]]
        return found

    def _contained(self, words: list[str]) -> list[tuple[int | None, int, int]]:
        numbers = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        if len(numbers) < SHINGLE_WORDS:
            return []
        windows = np.lib.stride_tricks.sliding_window_view(numbers, SHINGLE_WORDS)
        known = np.flatnonzero(windows.min(axis=1) >= 0)  # all five words occur in the benchmark
        if not len(known):
            return []
        hits = known[np.isin(self._keys(windows[known]), self.keys)]
        candidates = {i for at in hits for i in self.holders.get(tuple(words[at : at + SHINGLE_WORDS]), ())}
        if not candidates:
            return []
        present = {tuple(words[at : at + SHINGLE_WORDS]) for at in known}
        counts = [(self.items[i][0], len(self.items[i][1] & present), len(self.items[i][1])) for i in sorted(candidates)]
        return [c for c in counts if c[1] >= CONTAINED * c[2]]


def _search(block: list, phrases: bool) -> callable:
    sketches = Sketches(block, phrases)

    @F.arrow_udf("array<struct<item_id: bigint, found: int, shingles: int>>")
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("found", pa.int32()), ("shingles", pa.int32())]))
        names = ("item_id", "found", "shingles")
        return pa.array([[dict(zip(names, hit)) for hit in sketches.search(t.as_py() or "")] for t in texts], kind)

    return search


def leaks(
    text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text", block: int = BLOCK_ITEMS, phrases: bool = True
) -> Column:
    """The benchmark items that ``text`` contains, as an array of (item_id, found, shingles).

    Items of fewer than five words count as one shingle, and are left out without
    ``phrases``.  Items without a word are never found, nor is anything in a NULL text.
    Repeated items are each reported.  The benchmark, a set of test items, is sent to
    the workers in blocks.
    """
    blocks, waiting = [], []
    for row in benchmark.select(column(benchmark, item), column(benchmark, item_text)).toLocalIterator():
        waiting.append(tuple(row))
        if len(waiting) == block:
            blocks.append(waiting)
            waiting = []
    return F.concat(*[_search(b, phrases)(text) for b in [*blocks, waiting]])


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", order: str = "doc_id", **options) -> DataFrame:
    """One row per document and contained item, with the share of the item's shingles found."""
    hits = docs.select(column(docs, order).alias(order), F.explode(leaks(column(docs, text), benchmark, **options)).alias("hit"))
    share = F.col("hit.found") / F.col("hit.shingles")
    return hits.select(order, "hit.item_id", "hit.found", "hit.shingles", share.alias("containment"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, unchanged.

    Items of fewer than five words drop no document, since clean ones hold such phrases too.
    """
    (hits,) = fresh(docs, "hits")
    return docs.withColumn(hits, leaks(column(docs, text), benchmark, phrases=False, **options)).where(F.size(hits) == 0).drop(hits)
