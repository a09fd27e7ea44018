"""Best-fit packing of tokenized documents into fixed-length training sequences.

Best-fit decreasing places each piece, longest first, in the fullest open
sequence that still has room for it.  Pieces of one length are interchangeable,
so the packing is worked out on the counts per length (at most one number for
each possible length) and every piece finds its place by its rank among the
pieces of its length.  The result is the global best-fit-decreasing packing of
the whole corpus, and no task sees more than its own rows.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, fresh, number_within, written
from windward.llm.tokens import token_ids


class Rooms:
    """Segment tree over remaining capacities: which of them some open sequence has."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)

    def add(self, room: int, by: int) -> None:
        at = room + self._leaves
        while at:
            self._count[at] += by
            at >>= 1

    def tightest(self, need: int) -> int | None:
        """The smallest remaining capacity of at least ``need``, in logarithmic time."""
        at = need + self._leaves
        if not self._count[at]:
            while at & 1 or not self._count[at + 1]:
                at >>= 1
                if at <= 1:
                    return None
            at += 1
            while at < self._leaves:
                at *= 2
                if not self._count[at]:
                    at += 1
        return at - self._leaves


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` (length to number of pieces) by best-fit decreasing.

    Returns runs (length, first rank, pieces in a sequence, first sequence,
    offset): from that rank on, pieces of that length go to consecutive
    sequences, so many in each, starting at that offset.
    """
    rooms, open_runs, runs, sequences = Rooms(capacity), defaultdict(list), [], 0

    def give_back(room: int, first: int, number: int) -> None:
        if room and number:
            open_runs[room].append((first, number))
            rooms.add(room, 1)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            else:
                first, number = open_runs[room].pop()
                rooms.add(room, -1)
            each = room // length
            taken = min(left, number * each)
            runs.append((length, rank, each, first, capacity - room))
            full, some = divmod(taken, each)
            give_back(room - each * length, first, full)
            give_back(room - some * length, first + full, 1 if some else 0)
            used = full + (some > 0)
            give_back(room, first + used, number - used)
            rank, left = rank + taken, left - taken
    return runs


def place_pieces(pieces: DataFrame, length: str, order: list[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``pieces`` is read twice and should be stored.  ``order`` columns decide
    which of two equally long pieces comes first.
    """
    (rank,) = fresh(pieces, "rank")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}  # at most ``capacity`` rows
    runs = np.array(best_fit_runs(counts, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts = runs[:, 0] << 44 | runs[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: int>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, nth = lengths.to_numpy(zero_copy_only=False).astype(np.int64), ranks.to_numpy(zero_copy_only=False)
        _, first_rank, each, first, offset = runs[np.searchsorted(starts, size << 44 | nth, "right") - 1].T
        sequence, inside = np.divmod(nth - first_rank, each)
        return pa.StructArray.from_arrays(
            [pa.array(first + sequence), pa.array((offset + inside * size).astype(np.int32))], ["sequence_id", "offset"]
        )

    ranked = number_within(pieces, [length], order, rank)
    (spot,) = fresh(ranked, "spot")
    return ranked.withColumn(spot, place(length, rank)).select(*pieces.columns, f"{spot}.sequence_id", f"{spot}.offset")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, text: str = "text"
) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences of ``capacity`` tokens as best fit finds.

    A document's tokens end with ``end_id``; only documents longer than
    ``capacity`` are cut.  Returns one row per piece: the document's other
    columns, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``token_ids``, ``sequence_id`` and ``offset``.  A NULL or empty
    text is the end token alone; repeated rows are packed each on their own; an
    empty table gives no pieces.  Columns that have one of those names are
    replaced.
    """
    added = {"piece", "start", "length", "token_ids", "sequence_id", "offset"}
    rest = [c for c in docs.columns if c != text and c.lower() not in added]
    (mark,) = fresh(docs, "mark")
    encode = token_ids(tokenizer_file, end_id)
    encoded = docs.select(
        *[column(docs, c) for c in rest],
        F.xxhash64(*[column(docs, c) for c in docs.columns]).alias(mark),
        encode(column(docs, text)).alias("token_ids"),
    )
    encoded = written(encoded.withColumn("length", F.size("token_ids")), "tokens")
    firsts = F.expr(f"sequence(0, length - 1, {capacity})")
    pieces = encoded.select(*[column(encoded, c) for c in rest], mark, "length", "token_ids", F.posexplode(firsts).alias("piece", "start"))
    pieces = pieces.select(
        *[column(pieces, c) for c in rest],
        mark,
        "piece",
        F.col("start").cast("long").alias("start"),
        F.least(F.lit(capacity), F.col("length") - F.col("start")).alias("length"),
        F.slice("token_ids", F.col("start") + 1, F.lit(capacity)).alias("token_ids"),
    )
    return place_pieces(pieces, "length", [mark, "piece"], capacity).drop(mark)
