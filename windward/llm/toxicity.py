"""Toxicity by cumulative-link ordinal regression on sparse text features.

The chance that a text's severity exceeds grade ``k`` is ``sigmoid(score - cut[k])``:
all grades share one weight per feature and differ only in their cut.  Features
are the beginnings of words, which also catch inflected forms, hashed into a
fixed number of cells.  The result is the expected severity.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, sampled

#: Labelled documents that the model is fitted on, and the longest text among them.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 20_000
#: Grades above harmless.
GRADES = 3
#: Lengths of the word beginnings that are features.
BEGINNINGS = range(3, 11)

_CELLS = 1 << 18
_SEPARATE = {c: " " for c in range(128) if not chr(c).isalnum()}


def _words(text: str) -> list[str]:
    return text.lower().translate(_SEPARATE).split()


@lru_cache(maxsize=200_000)
def _cells(word: str) -> tuple[int, ...]:
    """Cells of a word's beginnings and of the whole word."""
    parts = {word[:n] for n in BEGINNINGS if n < len(word)} | {f"{word} "}
    return tuple(sorted({xxhash.xxh32_intdigest(p) % _CELLS for p in parts}))


def _weighed(counts: np.ndarray) -> np.ndarray:
    """What repeated word parts weigh: every further occurrence adds, though less and less."""
    return np.log2(1 + counts)


def _scale(words: int) -> float:
    return 1 / max(1, words) ** 0.35


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Severity:
    """Shared weights and ordered cuts."""

    def __init__(self, texts: list[str], grades: list[int], passes: int = 150, ridge: float = 2e-4) -> None:
        rows, cells, values = [], [], []
        for i, text in enumerate(texts):
            words = _words(text)
            found, counts = np.unique(np.array([c for w in words for c in _cells(w)], np.int64), return_counts=True)
            rows.append(np.full(len(found), i))
            cells.append(found)
            values.append(_weighed(counts) * _scale(len(words)))
        rows, cells, values = (np.concatenate([np.empty(0, np.int64), *x]).astype(t) for x, t in ((rows, int), (cells, int), (values, float)))
        common = np.bincount(cells, minlength=_CELLS)[cells] >= 4
        rows, cells, values = rows[common], cells[common], values[common]
        grade = np.array(grades, int)
        above = (grade[:, None] > np.arange(GRADES)).astype(float)
        share = np.clip(above.mean(axis=0) if len(grade) else np.zeros(GRADES), 1e-3, 1 - 1e-3)
        # The first cut and the steps between cuts, kept positive as exponentials.
        cuts = np.log((1 - share) / share)
        self.weight, steps = np.zeros(_CELLS), np.log(np.maximum(np.diff(cuts), 1e-2))
        free = np.concatenate([self.weight, cuts[:1], steps])
        mean, square = np.zeros_like(free), np.zeros_like(free)
        for turn in range(1, passes + 1 if len(grade) else 1):  # Adam on the likelihood of the observed grades
            cuts = free[_CELLS] + np.concatenate([[0], np.cumsum(np.exp(free[_CELLS + 1 :]))])
            score = np.bincount(rows, values * free[cells], len(grade))
            chance = np.column_stack([np.ones(len(grade)), _sigmoid(score[:, None] - cuts), np.zeros(len(grade))])
            at = np.arange(len(grade))
            own = np.maximum(chance[at, grade] - chance[at, grade + 1], 1e-9)
            slope = chance * (1 - chance)
            by_cut = np.zeros((len(grade), GRADES + 2))
            by_cut[at, grade] += slope[at, grade] / own
            by_cut[at, grade + 1] -= slope[at, grade + 1] / own
            by_cut = by_cut[:, 1:-1] / len(grade)
            down = np.concatenate([np.bincount(cells, values * by_cut.sum(axis=1)[rows], _CELLS) - ridge * free[:_CELLS], np.zeros(GRADES)])
            per_cut = -by_cut.sum(axis=0)
            down[_CELLS] = per_cut.sum()
            down[_CELLS + 1 :] = np.cumsum(per_cut[::-1])[::-1][1:] * np.exp(free[_CELLS + 1 :])
            mean, square = 0.9 * mean + 0.1 * down, 0.99 * square + 0.01 * down**2
            free = free + 0.05 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        self.weight = free[:_CELLS].astype(np.float32)
        self.cuts = free[_CELLS] + np.concatenate([[0], np.cumsum(np.exp(free[_CELLS + 1 :]))])
        used = np.flatnonzero(self.weight)
        self._used, self._place = self.weight[used], {cell: i for i, cell in enumerate(used.tolist())}
        self._known: dict[str, tuple[int, ...]] = {}

    def chances(self, text: str) -> np.ndarray:
        """The chance to exceed each grade."""
        words, known = _words(text), self._known
        if len(known) > 400_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = tuple(self._place[c] for c in _cells.__wrapped__(word) if c in self._place)
        places = np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int64)
        found, counts = np.unique(places, return_counts=True)
        score = _weighed(counts) @ self._used[found]
        return _sigmoid(score * _scale(len(words)) - self.cuts)


def graded(texts: list[str], toxic: list[bool]) -> list[int]:
    """Severity grades from yes-or-no labels.

    Harmless rows have grade 0.  Toxic rows are split into equal thirds by the
    share of their words that are typical of toxic rows (at least eight times as
    frequent there as in harmless ones).
    """
    held = [{c for w in set(_words(t)) for c in _cells(w)} for t in texts]
    count = np.zeros((2, _CELLS))
    for cells, bad in zip(held, toxic):
        count[int(bad), list(cells)] += 1
    rate = (count + 0.5) / (np.array([[toxic.count(False)], [toxic.count(True)]]) + 1)
    typical = (rate[1] >= 8 * rate[0]) & (count[1] >= 4)
    split = [_words(t) for t in texts]
    density = [sum(bool(typical[list(_cells(w))].any()) for w in words) / max(1, len(words)) for words in split]
    order = sorted(d for d, bad in zip(density, toxic) if bad)
    limits = [order[len(order) * k // GRADES] for k in range(1, GRADES)] if order else []
    return [1 + sum(d >= limit for limit in limits) if bad else 0 for d, bad in zip(density, toxic)]


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", toxic: str = "toxic", key: str = "doc_id") -> Severity:
    """Fit on a sample of about ``SAMPLE_ROWS`` rows of ``labels`` with texts of up to ``SAMPLE_CHARS`` characters."""
    rows = labels.select(column(labels, key).alias("key"), (column(labels, toxic) > 0).alias("bad"))
    sample = sampled(rows.where(F.col("bad").isNotNull()), SAMPLE_ROWS)  # its bound makes it fit for a broadcast
    known = docs.select(column(docs, key).alias("key"), column(docs, text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
    found = known.join(F.broadcast(sample), "key").collect()
    texts, bad = [r.text for r in found], [r.bad for r in found]
    return Severity(texts, graded(texts, bad))


def severity(text: Column, model: Severity) -> Column:
    """Expected severity (0 to ``GRADES``) and the chance that a text is toxic at all.

    NULL and empty texts are scored as texts without words, that is by the cuts alone.
    """

    @F.arrow_udf("struct<severity: double, toxic_chance: double>")
    def score(texts: pa.Array) -> pa.Array:
        chances = np.array([model.chances(t.as_py() or "") for t in texts]).reshape(-1, GRADES)
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, 0])], ["severity", "toxic_chance"])

    return score(text)
