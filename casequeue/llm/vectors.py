"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(rows: DataFrame, column: str) -> int:
    """The most common length of the vectors, the larger one among equals; 0 without any."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("n")).count()
    most = counts.orderBy(F.desc("count"), F.desc("n")).first()
    return most["n"] if most else 0


def usable(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and doubles of the vectors of ``size`` finite components that are not all zero."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False).to_numpy(zero_copy_only=False))
    values = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
    good = np.isfinite(values).all(axis=1) & (values != 0).any(axis=1)
    return rows[good], values[good]


def lists(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(matrix.ravel()))
