"""Helpers for embedding vectors kept in array columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.common import column


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers; never NULL."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def doubles(df: DataFrame, vector: str) -> Column:
    return column(df, vector).cast("array<double>")


def matrix(lists: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """The vectors as rows of one matrix, shorter ones filled up with zeros.

    It has at least ``width`` columns.
    """
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = np.diff(np.asarray(lists.offsets))
    found = np.zeros((len(lists), max([width, *lengths.tolist()])))
    found[np.arange(found.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten(), float)
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, initial=0), 1e-300)[:, None]
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]
