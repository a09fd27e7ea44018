"""Near-duplicate removal by SimHash fingerprints and vantage-point trees.

A document's fingerprint is the bitwise majority of its shingles' 64-bit hashes.
Documents whose fingerprints differ in few bits are linked, and everything
reachable over links forms one group.

Fingerprints within ``distance`` bits of each other agree on at least one of
``distance + 1`` bands of bits.  So each fingerprint is put into one shard per
band, by as many bits of it as leave a few thousand fingerprints to a shard, and a pair across the border of two shards of one band meets inside a
shard of another.  Inside a shard a vantage-point tree splits the fingerprints
by their Hamming distance to a chosen one, and the triangle inequality rules out
branches that hold no partner.  A shard hands on a spanning forest of its links,
never all its pairs, and shards beyond ``SHARD_ROWS`` are searched block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh, written

#: Fingerprints that one search holds at a time; larger shards are searched in pairs of blocks.
SHARD_ROWS = 8_192
#: Fingerprints that an average shard holds, at least; more of them take more bits of a band to shard.
TREE_ROWS = 2_048
#: Fingerprint pairs compared at once instead of splitting further.
LEAF_PAIRS = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """SimHash over shingles of ``words`` words, repeats included; 0 without any word."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), LEAF_PAIRS):
        bits = np.unpackbits(hashes[at : at + LEAF_PAIRS].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


class Links:
    """Disjoint sets of the positions of ``points``, joined wherever two are at most ``distance`` bits apart."""

    def __init__(self, points: np.ndarray, distance: int) -> None:
        self.points, self.distance, self.parent = points, distance, np.arange(len(points))
        self._within(self.parent.copy())

    def _root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def roots(self) -> np.ndarray:
        """The smallest position of each position's set."""
        while (above := self.parent[self.parent]).tolist() != self.parent.tolist():
            self.parent = above
        return self.parent

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        for i, j in zip(a.tolist(), b.tolist()):
            i, j = self._root(i), self._root(j)
            self.parent[max(i, j)] = min(i, j)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join all close pairs between ``a`` and ``b``, directly."""
        rows = max(1, LEAF_PAIRS // len(b))
        for at in range(0, len(a), rows):
            part = a[at : at + rows]
            near = np.bitwise_count(self.points[part][:, None] ^ self.points[b][None, :]) <= self.distance
            if np.count_nonzero(near) <= len(part) + len(b):
                i, j = np.nonzero(near)
                self._join(part[i], b[j])
                continue
            # A dense block: spread the smallest position over the links first.
            of_a, of_b, last = part, b, -1
            while last != (last := int(of_a.sum() + of_b.sum())):
                of_b = np.minimum(of_b, np.where(near, of_a[:, None], len(self.points)).min(axis=0))
                of_a = np.minimum(of_a, np.where(near, of_b[None, :], len(self.points)).min(axis=1))
            self._join(part, of_a)
            self._join(b, of_b)

    def _split(self, positions: np.ndarray, vantage: int, radius: int | None = None):
        """Positions inside and outside the ball, those near its surface on either side, and the radius."""
        far = np.bitwise_count(self.points[positions] ^ self.points[vantage]).astype(int)
        radius = int(np.median(far)) if radius is None else radius
        inner = far <= radius
        return (
            positions[inner],
            positions[~inner],
            positions[inner & (far > radius - self.distance)],
            positions[~inner & (far <= radius + self.distance)],
            radius,
        )

    def _within(self, a: np.ndarray) -> None:
        if len(a) < 2:
            return
        if len(a) ** 2 <= LEAF_PAIRS:
            return self._compare(a, a)
        inner, outer, rim, edge, _ = self._split(a, a[0])
        if not len(outer):
            return self._compare(a, a)
        self._within(inner)
        self._within(outer)
        self._between(rim, edge)

    def _between(self, a: np.ndarray, b: np.ndarray) -> None:
        if not len(a) or not len(b):
            return
        if len(a) * len(b) <= LEAF_PAIRS:
            return self._compare(a, b)
        inner, outer, rim, edge, radius = self._split(a, b[0])
        inner_b, outer_b, rim_b, edge_b, _ = self._split(b, b[0], radius)
        parts = [(inner, inner_b), (outer, outer_b), (rim, edge_b), (edge, rim_b)]
        if sum(len(x) * len(y) for x, y in parts) > 0.9 * len(a) * len(b):
            return self._compare(a, b)  # the triangle bounds rule out too little here
        for x, y in parts:
            self._between(x, y)


def _shard_links(distance: int):
    """For sorted rows of (shard, fingerprint): each fingerprint with the first of its set in the shard."""

    def links(shards: np.ndarray, points: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(shards)) + 1
        nodes, roots = [points[:0]], [points[:0]]
        for a, b in zip([0, *cuts], [*cuts, len(points)]):
            if b - a > 1:
                own = points[a:b]
                root = Links(own.view(np.uint64), distance).roots()
                linked = root != np.arange(b - a)
                nodes.append(own[linked])
                roots.append(own[root[linked]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(roots))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, points = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            points = np.concatenate([points, batch.column(1).to_numpy()])
            done = int(np.argmax(shards == shards[-1])) if len(shards) else 0
            if done:  # all shards but the last, which may go on in the next batch
                yield links(shards[:done], points[:done])
                shards, points = shards[done:], points[done:]
        yield links(shards, points)

    return run


def fingerprint_links(prints: DataFrame, distance: int, shard_rows: int = SHARD_ROWS, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fp`` values within ``distance`` bits, directly or by others."""
    bands, width = distance + 1, 64 // (distance + 1)
    bits = min(width, max(1, prints.count() // tree_rows).bit_length() - 1)
    if not bits:
        bands = 1  # one shard holds everything
    cells = [F.lit(i).cast("long") * (1 << width) + F.shiftright("fp", i * width).bitwiseAND((1 << bits) - 1) for i in range(bands)]
    sharded = prints.select("fp", F.explode(F.array(*cells)).alias("shard"))
    blocks = F.ceil(F.col("count") / shard_rows).cast("int")
    large = sharded.groupBy("shard").count().where(F.col("count") > shard_rows).select("shard", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("shard", F.least(other, F.col("block")), F.greatest(other, F.col("block"))),
    )
    searched = (
        sharded.join(large, "shard", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .select(F.explode(others).alias("search"), "fp")
    )
    return searched.repartition("search").sortWithinPartitions("search", "fp").mapInArrow(_shard_links(distance), "a long, b long")


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node it knows."""
    ends = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        ends = ends.union(links.select("b", "a"))
    else:
        ends = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = ends.join(least, "u")
    if larger:
        return tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return tied.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(own).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Tie every node ``a`` of ``links`` to the smallest node ``b`` it can reach (itself left out).

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until nothing changes.
    """
    links, seen = links.where("a != b").checkpoint(), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        links = _star(_star(links, True), False).where("a != b").checkpoint()


def _grouped(docs: DataFrame, keep: list, text: str, words: int, distance: int) -> DataFrame:
    """``keep`` columns with ``fp`` and ``root``, the group's name."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())

    stored = written(docs.select(*keep, prints(column(docs, text).cast("binary")).alias("fp")), "fingerprints")
    roots = connected(fingerprint_links(stored.select("fp").distinct(), distance))
    grouped = stored.join(roots.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left")
    return grouped.withColumn("root", F.coalesce("root", "fp"))


def near_copy_groups(
    docs: DataFrame, text: str = "text", order: str = "doc_id", words: int = 4, distance: int = 4
) -> DataFrame:
    """One row per document: its ``order`` value, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``order`` value in its group (NULLs left
    out).  NULL, empty and blank texts have fingerprint 0; repeated rows and ties
    share a group; an empty table gives an empty result.
    """
    grouped = _grouped(docs, [column(docs, order).alias("id")], text, words, distance)
    names = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    joined = grouped.join(names, "root")
    return joined.select(F.col("id").alias(order), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(
    docs: DataFrame, text: str = "text", order: str = "doc_id", words: int = 4, distance: int = 4
) -> DataFrame:
    """The document with the smallest ``order`` value of each group, with the columns it came with."""
    mark = F.xxhash64(*[column(docs, c) for c in docs.columns])
    grouped = _grouped(docs, [column(docs, order).alias("id"), mark.alias("mark")], text, words, distance)
    first = F.min(F.struct(F.col("id").isNull().alias("n"), "id", "mark")).alias("first")
    (name,) = fresh(docs, "mark")
    stays = grouped.groupBy("root").agg(first).select(F.col("first.mark").alias(name))
    return docs.withColumn(name, mark).join(stays, name, "left_semi").dropDuplicates([name]).drop(name)
