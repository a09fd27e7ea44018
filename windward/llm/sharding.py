"""Sharding: best-fit-decreasing packing of indivisible groups into shards.

Rows with an equal group value always share a shard.  Groups are first hashed
into a fixed number of parcels, so that what is packed on the driver is
bounded whatever the size of the corpus.  Parcels go in by decreasing size,
each into the shard whose remaining capacity fits it most tightly; a balanced
tree ordered by remaining capacity finds that shard.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh, number_within

#: Parcels packed on the driver: an upper bound on the rows it receives.
PARCELS = 65_536


class RoomTree:
    """Shards ordered by remaining capacity, in a treap (a randomly balanced search tree)."""

    def __init__(self) -> None:
        self._root = None
        self._seed = 1

    def _split(self, node, key):
        """Parts of ``node`` below ``key`` and from ``key`` on."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _merge(self, left, right):
        if left is None or right is None:
            return left or right
        if left[1] > right[1]:
            left[3] = self._merge(left[3], right)
            return left
        right[2] = self._merge(left, right[2])
        return right

    def add(self, room: int, shard: int) -> None:
        self._seed = self._seed * 6364136223846793005 % 2**64 + 1442695040888963407
        left, right = self._split(self._root, (room, shard))
        node = [(room, shard), self._seed % 2**64, None, None]
        self._root = self._merge(self._merge(left, node), right)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the tightest (room, shard) with at least ``need`` room."""
        left, right = self._split(self._root, (need, -1))
        if right is None:
            self._root = left
            return None
        parent, node = None, right
        while node[2] is not None:
            parent, node = node, node[2]
        if parent is None:
            right = node[3]
        else:
            parent[2] = node[3]
        self._root = self._merge(left, right)
        return node[0]


def best_fit_decreasing(sizes: dict, capacity: int, most: int | None = None) -> tuple[dict, list[int]]:
    """Pack ``sizes`` (item to size) into as few shards of ``capacity`` as best fit finds.

    Returns the shard of each item and the filled size of each shard.  An item
    above ``capacity`` gets a shard of its own.  With ``most``, no further shard
    is opened: an item that fits nowhere goes to the emptiest one at the end.
    """
    rooms, shard_of, filled, over = RoomTree(), {}, [], []
    for item in sorted(sizes, key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        found = rooms.take(size)
        if found is None and most is not None and len(filled) >= most:
            over.append(item)
            continue
        if found is None:
            found = (max(capacity, size), len(filled))
            filled.append(0)
        room, shard = found
        shard_of[item] = shard
        filled[shard] += size
        rooms.add(room - size, shard)
    filled += [0] * ((most or 0) - len(filled))
    emptiest = [(size, shard) for shard, size in enumerate(filled)]
    heapq.heapify(emptiest)
    for item in over:
        size, shard = emptiest[0]
        shard_of[item] = shard
        filled[shard] = size + sizes[item]
        heapq.heapreplace(emptiest, (filled[shard], shard))
    return shard_of, filled


def shard_rows(rows: DataFrame, size: Column, group: Column, shards: int) -> DataFrame:
    """Deal ``rows`` into ``shards`` shards of nearly equal total ``size``.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, 2, ... inside the
    shard).  Rows with an equal ``group`` value stay together, so a group above
    the fair share makes its shard larger than the others.  A NULL group is a
    group like any other; a NULL size counts as 0.  An empty table gives an
    empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.select(*[column(rows, c) for c in rows.columns if c.lower() not in ("shard", "slot")])
    parcel, weight, mark = fresh(rows, "parcel", "weight", "mark")
    dealt = rows.withColumn(parcel, F.pmod(F.xxhash64(group), F.lit(PARCELS)).cast("int"))
    weights = dealt.groupBy(parcel).agg(F.sum(F.coalesce(size, F.lit(0))).cast("long").alias(weight)).collect()
    sizes = {r[0]: r[1] for r in weights}
    shard_of, _ = best_fit_decreasing(sizes, math.ceil(sum(sizes.values()) / shards), shards)
    # At most PARCELS rows of two integers: a bounded broadcast.
    plan = rows.sparkSession.createDataFrame(list(shard_of.items()), f"{parcel} int, shard int")
    placed = dealt.join(F.broadcast(plan), parcel).withColumn(mark, F.xxhash64(*[column(rows, c) for c in rows.columns]))
    return number_within(placed.drop(parcel), ["shard"], [mark], "slot").drop(mark)
