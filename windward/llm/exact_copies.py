"""Exact duplicate removal over an extendible-hash index on shared files.

Every text has a 64-bit key.  A directory of ``2**depth`` cells, addressed by
the key's leading bits, points to buckets; while a bucket holds more keys than
its capacity it is split, and the directory doubles when the bucket was as deep
as the directory.  The index (one entry per distinct text) is written to the
shared folder with its bucket, and each bucket's key range is joined on its own.

Copies are combined before they are shuffled, and texts that share a key are
told apart by their bytes: they form a chain of separate entries.
Only DataFrame functions touch the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh, written

#: The directory never has more than ``2**DEEPEST`` cells, which bounds what the driver counts.
DEEPEST = 16
#: Keys that a bucket holds before it is split.
BUCKET_KEYS = 10_000


def split_buckets(keys_in_cell: dict[int, int], capacity: int, deepest: int = DEEPEST) -> list[tuple[int, int]]:
    """Buckets as (leading bits, depth) after splitting each overfull one.

    ``keys_in_cell`` counts keys by their ``deepest`` leading bits.  A bucket
    that is still overfull at that depth keeps all its keys.
    """
    found, waiting = [], [(0, 0, keys_in_cell)]
    while waiting:
        bits, depth, cells = waiting.pop()
        if sum(cells.values()) <= capacity or depth == deepest:
            found.append((bits, depth))
            continue
        shift = deepest - depth - 1
        for bit in (0, 1):
            half = {c: n for c, n in cells.items() if c >> shift & 1 == bit}
            waiting.append((bits << 1 | bit, depth + 1, half))
    return sorted(found, key=lambda b: b[0] << (deepest - b[1]))


def _cell(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DEEPEST).cast("int")


def _bucketed(rows: DataFrame, key: str, buckets: list[tuple[int, int]], name: str) -> DataFrame:
    """Add the bucket number that the directory has for each row's key."""
    cells, number = [], 0
    for number, (bits, depth) in enumerate(buckets):
        width = DEEPEST - depth
        cells += [(cell, number) for cell in range(bits << width, (bits + 1) << width)]
    (cell,) = fresh(rows, "cell")
    directory = rows.sparkSession.createDataFrame(cells, f"{cell} int, {name} int")
    return rows.withColumn(cell, _cell(F.col(key))).join(F.broadcast(directory), cell).drop(cell)


def _looked_up(docs: DataFrame, text: str, order: str, key_bits: int, capacity: int) -> tuple[DataFrame, DataFrame, list[str]]:
    """Build the index; returns the rows with their place in it, the entries, and the columns that name a place."""
    whole, key, bucket, digest = fresh(docs, "whole", "key", "bucket", "digest")
    plain = F.coalesce(column(docs, text), F.lit(""))
    hashed = F.xxhash64(plain) if key_bits == 64 else F.shiftleft(F.xxhash64(plain), 64 - key_bits)
    chains = (
        docs.select(hashed.alias(key), plain.alias(whole), column(docs, order).alias("keep_id"))
        .groupBy(key, whole)
        .agg(F.max("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(key, F.unhex(F.sha2(whole, 256)).alias(digest), "keep_id", "group_size")
    )
    entries = written(chains, "text-index")
    counts = {r[0]: r[1] for r in entries.groupBy(_cell(F.col(key))).count().collect()}
    buckets = split_buckets(counts, capacity)
    rows = docs.withColumns({key: hashed, digest: F.unhex(F.sha2(plain, 256))})
    return _bucketed(rows, key, buckets, bucket), _bucketed(entries, key, buckets, bucket), [bucket, key, digest]


def mark_copies(
    docs: DataFrame, text: str = "text", order: str = "doc_id", key_bits: int = 64, capacity: int = BUCKET_KEYS
) -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Adds ``keep_id`` (the largest ``order`` value of the group), ``group_size``,
    ``kept`` and ``text_sha256``.  A NULL text counts as an empty one.  A NULL
    ``order`` value stays only where the whole group has none.  Rows that share
    both text and ``order`` value get the same answer.  Columns that already
    have one of those names are replaced.  An empty table gives an empty result.
    ``key_bits`` shortens the keys, which makes chains longer, never results wrong.
    """
    added = {"keep_id", "group_size", "kept", "text_sha256"}
    docs = docs.select(*[column(docs, c) for c in docs.columns if c.lower() not in added])
    rows, index, place = _looked_up(docs, text, order, key_bits, capacity)
    marked = rows.join(index, place)
    return marked.select(
        *[column(marked, c) for c in docs.columns],
        "keep_id",
        "group_size",
        column(marked, order).eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex(place[-1])).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, text: str = "text", order: str = "doc_id", key_bits: int = 64, capacity: int = BUCKET_KEYS
) -> DataFrame:
    """The rows that stay, one per distinct text, with the columns they came with.

    Every row is looked up in the index, whose entry names the row that stays: of equal
    texts the one with the largest ``order`` value, whole; among rows that tie there, the
    largest remaining values decide.  NULL and empty texts are equal.
    """
    named, keep, best = fresh(docs, "named", "keep", "best")
    rows, index, place = _looked_up(docs, text, order, key_bits, capacity)
    # The named row is part of the join's key, so that the copies of one text are spread over the tasks.
    index = index.select(*place, F.xxhash64("keep_id").alias(named), F.col("keep_id").alias(keep))
    rows = rows.withColumn(named, F.xxhash64(column(rows, order)))
    stay = rows.join(index, [*place, named]).where(column(rows, order).eqNullSafe(F.col(keep)))
    rest = [c for c in docs.columns if c not in (order, text)]
    row = F.struct(
        column(stay, text).isNotNull().alias("t"),
        *[column(stay, c).alias(f"c{i}") for i, c in enumerate(rest)],
        column(stay, order).alias("o"),
        column(stay, text).alias("text"),
    )
    one = stay.select(*place, named, row.alias(best)).groupBy(*place, named).agg(F.max(best).alias(best))
    back = {order: "o", text: "text"} | {c: f"c{i}" for i, c in enumerate(rest)}
    return one.select(*[F.col(f"{best}.{back[c]}").alias(c) for c in docs.columns])
