"""Near-duplicate embeddings by spherical k-means and blocked cosine products.

Spherical k-means, fitted on a bounded sample, divides the vectors among cells.  A
vector lives in the cell of its most similar centre and visits every cell whose
border is closer than ``reach``.  Vectors are compared with those of the same cell
by products of blocks, so a cell may hold any share of the rows.

Two vectors on either side of a border meet unless both are further than ``reach``
from it.  With a ``reach`` of half the distance between two vectors of the least
cosine (0.2236 for 0.9) no link can be lost; the default visits far fewer cells and
loses about one link in a hundred of those right at the least cosine, and hardly
any between closer vectors.

Within a dense group every pair of rows is compared, block by block, but only a
spanning forest of the links is handed on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column, sampled, written
from windward.llm.near_copies import connected
from windward.llm.vectors import doubles, matrix, unit, usable

#: Vectors on which the cells are fitted, and the most cells there are.
SAMPLE_ROWS, MOST_CELLS = 50_000, 4_096
#: A cell is meant for so many vectors.
CELL_ROWS = 1_024
#: Vectors on each side of one product.
BLOCK_ROWS = 2_048
#: Centres closer than this count as one, so that a dense group isn't cut up.
SAME_CENTRE = 0.7


def _apart(centres: np.ndarray) -> np.ndarray:
    """The centres without those close to an earlier one that stays."""
    close, stays = centres @ centres.T > SAME_CENTRE, []
    for i in range(len(centres)):
        if not close[i, stays].any():
            stays.append(i)
    return centres[stays]


def fit_cells(sample: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of up to ``cells`` cells: spherical k-means over the rows of ``sample``, each of length one."""
    order = np.random.default_rng(5).permutation(len(sample))
    centres = _apart(sample[order[:cells]])
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(np.any(sums, axis=1)[:, None], unit(sums), centres)
    return _apart(centres)


def _cells_of(centres: np.ndarray, reach: float):
    """An Arrow function giving each vector its own cell, followed by those it visits."""
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(vectors), BLOCK_ROWS):
            close = unit(matrix(vectors[at : at + BLOCK_ROWS], centres.shape[1])) @ centres.T
            own = np.argmax(close, axis=1)
            best = np.take_along_axis(close, own[:, None], axis=1)
            visits = (best - close) / between[own] <= reach
            visits[np.arange(len(own)), own] = False
            found += [[home, *np.flatnonzero(row)] for home, row in zip(own, visits)]
        return pa.array(found, pa.list_(pa.int32()))

    return cells


def _joined(size: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The smallest position that each position reaches over the links between ``x`` and ``y``."""
    lowest = np.arange(size)
    while True:
        new, low = lowest.copy(), np.minimum(lowest[x], lowest[y])
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if np.array_equal(new, lowest):
            return lowest
        lowest = new


def _compared(least: float):
    """For two blocks of one cell: each linked vector, the first of its set here, and its number of links."""

    def links(rows: pa.Table) -> pa.Table:
        cell, left, right = (rows[c][0].as_py() for c in ("cell", "left", "right"))
        nodes, block = rows["node"].to_numpy(), rows["block"].to_numpy()
        vectors, places = unit(matrix(rows["vector"])), rows["cells"].combine_chunks()
        home = np.asarray(places.flatten())[np.asarray(places.offsets)[:-1] - places.offsets[0].as_py()]
        # Which of the homes in this block each vector lives in or visits.
        homes, place = np.unique(home, return_inverse=True)
        row = np.repeat(np.arange(len(nodes)), np.diff(np.asarray(places.offsets)))
        cells = np.asarray(places.flatten())
        at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
        there = np.zeros((len(nodes), len(homes)), bool)
        there[row[homes[at] == cells], at[homes[at] == cells]] = True

        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        x, y = np.nonzero(vectors[a] @ vectors[b].T >= least)
        x, y = a[x], b[y]
        if left == right:
            x, y = x[x < y], y[x < y]
        # A pair may meet in the home of either; it counts in the first of these.
        in_x, in_y = there[y, place[x]], there[x, place[y]]
        none = np.iinfo(np.int32).max
        first = np.minimum(np.where(in_x, home[x], none), np.where(in_y, home[y], none))
        x, y = x[first == cell], y[first == cell]
        number = np.bincount(x, minlength=len(nodes)) + np.bincount(y, minlength=len(nodes))
        linked = np.flatnonzero(number)
        roots = _joined(len(nodes), x, y)
        return pa.table({"a": nodes[linked], "b": nodes[roots[linked]], "links": number[linked]})

    return links


def vector_links(vectors: DataFrame, centres: np.ndarray, least: float, reach: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b, links) between rows (node, vector) of at least that cosine.

    ``b`` ties ``a`` to a vector of its group, ``links`` are new links of ``a``;
    a vector has one row for each product that found any.
    """
    placed = vectors.select("node", "vector", _cells_of(centres, reach)("vector").alias("cells"))
    placed = written(placed, "vector-cells").withColumn("cell", F.explode("cells"))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    dealt = placed.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    copies = dealt.withColumn("other", F.explode(others)).select(
        "cell", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "node", "vector", "cells"
    )
    return copies.groupBy("cell", "left", "right").applyInArrow(_compared(least), "a long, b long, links long")


def near_vector_groups(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    least: float = 0.9,
    cells: int | None = None,
    reach: float = 0.06,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id in the group that links connect, and one row of each group is
    ``kept``, the one with that id.

    Vectors that are NULL, all zeros, or hold NULL, NaN or infinite components link
    with nothing and are groups of their own.  Shorter vectors count as filled up
    with zeros.  Rows with a NULL id are compared as others are, and name a group or
    stay only if no row of the group has an id.  Repeated rows are rows of their own,
    linked with each other.  Other columns are ignored; an empty table gives an empty result.
    """
    named = vectors.select(F.monotonically_increasing_id().alias("node"), column(vectors, id).alias("id"), doubles(vectors, vector).alias("vector"))
    rows = written(named, "vectors")
    compared = rows.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select("node", "vector")
    sample = unit(matrix(sampled(compared, SAMPLE_ROWS).select("vector").toArrow()["vector"]))
    ids = rows.select("node", "id")
    if len(sample):
        number = cells or min(MOST_CELLS, -(-compared.count() // CELL_ROWS))
        found = written(vector_links(compared, fit_cells(sample, number), least, reach), "vector-links")
        links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
        roots = connected(found.select("a", "b")).select(F.col("a").alias("node"), F.col("b").alias("root"))
        ids = ids.join(links, "node", "left").join(roots, "node", "left")
    else:
        ids = ids.withColumns({"n_links": F.lit(0), "root": F.col("node")})
    ids = ids.withColumn("root", F.coalesce("root", "node"))
    firsts = ids.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "node")).alias("first"))
    firsts = written(firsts, "vector-groups")  # so that the join can split a large group
    return ids.join(firsts, "root").select(
        F.col("id").alias(id),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("first.id").alias("component_id"),
        (F.col("node") == F.col("first.node")).alias("kept"),
    )
