"""Hard negatives: rows of other labels that an anchor resembles nearly as much as its own kind.

Anchors are scored against all rows in products of blocks.  Scores go into packed
keys of (anchor, descending score, id); a shuffle partitions them by anchor and
sorts them within each partition, and one pass over the sorted keys opens a window at
each positive and gives out the negatives that fall into it.  No anchor's rows are
ever gathered: the pass remembers open windows only.

Each block sends on only what can matter.  A first round finds every anchor's best
positives; with their scores known, a block sends for each window its own first
negatives, which hold all that can be among the first of all blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windward.llm.common import column, written
from windward.llm.vectors import doubles, matrix, usable

#: Rows, and anchors, of one product.
BLOCK_ROWS = 8_192
#: Scores held at once while a block is ranked.
STRIP_SCORES = 1 << 22

#: A key's parts, in sorting order: anchor, score from the highest, positives before negatives, id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
_KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63


def packed(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> pa.Array:
    """Keys whose bytes sort by anchor, descending score, positives first, and id."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"], keys["id"] = (x.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN) for x in (anchors, ids))
    keys["score"] = ~(scores.astype(np.int64).view(np.uint64) ^ np.uint64(_SIGN))
    keys["negative"] = negative
    ends = np.arange(len(keys) + 1, dtype=np.int32) * KEY.itemsize
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(keys.tobytes())])


def unpacked(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, id = _KEY.unpack(key)
    return anchor - _SIGN, (_SIGN - 1) - score, bool(negative), id - _SIGN


def mined(keys: Iterator[bytes], negatives: int, least: int, most: int) -> Iterator[tuple]:
    """Read sorted keys once: (anchor, positive, rank, negative, their scores) for each negative in a window."""
    anchor, windows = None, []
    for key in keys:
        its_anchor, score, negative, id = unpacked(key)
        if its_anchor != anchor:
            anchor, windows = its_anchor, []
        if not negative:
            windows.append([id, score, 0])
            continue
        for window in windows:
            if least * window[1] <= 100 * score <= most * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], id, window[1], score
        windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]


def _strips(block: pa.Table):
    """Scores of a few of the block's anchors with all its rows, rows by id."""
    is_anchor = block["is_anchor"].to_numpy()
    vectors, ids = matrix(block["vector"]), block["id"].to_numpy()
    labels = np.unique(np.array(block["label"].to_pylist(), object).astype(str), return_inverse=True)[1]
    best = block["best"].to_pylist()
    anchors, rows = np.flatnonzero(is_anchor), np.flatnonzero(~is_anchor)
    rows = rows[np.argsort(ids[rows], kind="stable")]
    height = max(1, STRIP_SCORES // max(1, len(rows)))
    for at in range(0, len(anchors) if len(rows) else 0, height):
        own = anchors[at : at + height]
        scores = np.clip(vectors[own] @ vectors[rows].T, -(2.0**62), 2.0**62)
        same = labels[own][:, None] == labels[rows]
        yield ids[own], ids[rows], scores, same, [best[i] or [] for i in own]


def _best_positives(number: int):
    """For a block: the first positives of each anchor in it."""

    def found(block: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64),) * 3]
        for anchors, ids, scores, same, _ in _strips(block):
            order = np.where(same & (ids != anchors[:, None]), -scores, np.inf)
            first = np.argsort(order, axis=1, kind="stable")[:, :number]
            a, n = np.nonzero(np.isfinite(np.take_along_axis(order, first, axis=1)))
            parts.append((anchors[a], ids[first[a, n]], scores[a, first[a, n]].astype(np.int64)))
        return pa.table(dict(zip(("anchor", "id", "score"), map(np.concatenate, zip(*parts)))))

    return found


def _best_negatives(number: int, least: int, most: int):
    """For a block: keys of the first negatives in the window of each anchor's positives."""

    def found(block: pa.Table) -> pa.Table:
        keys = [pa.array([], pa.binary())]
        for anchors, ids, scores, same, best in _strips(block):
            order = np.where(same, np.inf, -scores)
            ranked = np.argsort(order, axis=1, kind="stable")
            for a, positives in enumerate(best):
                sorted_scores = -order[a, ranked[a]]
                taken = set()
                for positive in set(positives):
                    at = int(np.searchsorted(-100 * sorted_scores, -most * positive))
                    for n in range(at, min(at + number, len(ids))):
                        if 100 * sorted_scores[n] < least * positive:
                            break
                        taken.add(n)
                taken = ranked[a, sorted(taken)] if taken else ranked[a, :0]
                keys.append(packed(np.full(len(taken), anchors[a]), scores[a, taken], True, ids[taken]))
        return pa.table({"key": pa.concat_arrays(keys)})

    return found


def _blocks(rows: DataFrame, anchors: DataFrame, row_blocks: int, anchor_blocks: int):
    """Every block of anchors together with every block of rows."""

    def part(count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    none = F.lit(None).cast("array<long>")
    all_rows = rows.select(part(row_blocks).alias("rows"), each(anchor_blocks).alias("anchors"), "id", "label", "vector", F.lit(False).alias("is_anchor"), none.alias("best"))
    own = anchors.select(each(row_blocks).alias("rows"), part(anchor_blocks).alias("anchors"), "id", "label", "vector", F.lit(True).alias("is_anchor"), "best")
    return all_rows.union(own).groupBy("rows", "anchors")


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring negatives in the positive's window.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  ``anchors`` says which rows are anchors.  Components are
    multiplied by ``scale`` and rounded down, so that scores are integers (exact
    up to 2**53) and order the same everywhere; ties go by id.  An anchor's positives
    are its first ``positives`` other rows of the same label.  Negatives have another
    label and a score from ``least`` to ``most`` percent of the positive's.

    Rows with a NULL id, label or vector, or a NULL, NaN or infinite component take no
    part.  Shorter vectors count as filled up with zeros.  Of rows that repeat an
    anchor's id the smallest is the anchor; repeated rows otherwise count as often as
    they occur.  An anchor without positives, or without fitting negatives, has
    no rows; neither has an empty table.
    """
    whole = F.transform(doubles(vectors, vector), lambda x: F.floor(x * scale).cast("double"))
    there = column(vectors, id).isNotNull() & column(vectors, label).isNotNull() & usable(doubles(vectors, vector))
    chosen = vectors.where(there).select(
        column(vectors, id).cast("long").alias("id"), column(vectors, label).cast("string").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("chosen")
    )
    rows = written(chosen, "labelled-vectors")
    own = rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    row_blocks, anchor_blocks = (max(1, -(-x.count() // block_rows)) for x in (rows, own))

    scored = _blocks(rows, own.withColumn("best", F.lit(None).cast("array<long>")), row_blocks, anchor_blocks)
    first = scored.applyInArrow(_best_positives(positives), "anchor long, id long, score long").groupBy("anchor")
    first = first.agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "id"))), 1, positives).alias("best"))
    first = written(first, "positives")
    scores = first.select(F.col("anchor").alias("id"), F.transform("best", lambda b: -b["score"]).alias("best"))
    found = _blocks(rows, own.join(scores, "id"), row_blocks, anchor_blocks)
    others = found.applyInArrow(_best_negatives(negatives, least, most), "key binary")

    @F.arrow_udf("binary")
    def positive_keys(anchor: pa.Array, score: pa.Array, id: pa.Array) -> pa.Array:
        return packed(anchor.to_numpy(), score.to_numpy(), False, id.to_numpy())

    opening = first.select("anchor", F.explode("best").alias("b")).select("anchor", (-F.col("b.score")).alias("score"), "b.id")
    keys = opening.select(positive_keys("anchor", "score", "id").alias("key")).union(others)
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.rdd.map(lambda row: (bytes(row[0]), None)).repartitionAndSortWithinPartitions(parts, lambda key: zlib.crc32(key[:8]))
    result = ordered.mapPartitions(lambda part: mined((key for key, _ in part), negatives, least, most))
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return spark.createDataFrame(result, T.StructType([T.StructField(n, T.IntegerType() if n == "rank" else T.LongType()) for n in names]))
