"""Whitening of vectors: uncorrelated components of unit variance.

Tasks add up the products of the centred vectors, so that only one matrix of
the vectors' dimension reaches the driver, however many rows there are.  That
scatter matrix is factored by a pivoted Cholesky decomposition, and one-sided
Jacobi rotations then work directly on the triangular factor: once its columns
are orthogonal, their squared norms are the eigenvalues and the normalised
columns the components.  The matrix is never multiplied out again, which keeps
small eigenvalues accurate.

Defined cases: vectors that are null, of another length than most, or that
hold null or non-finite entries are left out of the fit and of the result;
zero vectors and repeated rows count like any other.  Directions without any
spread give no component, so equal vectors, a single row or an empty table
have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casequeue.llm.vectors import dimension, lists

# Vectors whose products are added up at a time.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: components are the rows of ``components``, by falling variance."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f @ f.T == matrix`` and one column for each independent direction.

    Each step takes the largest remaining diagonal entry as its pivot; with its
    rows in pivot order the factor is lower triangular.
    """
    left, columns = np.diag(matrix).astype(np.float64), []
    least = len(matrix) * np.finfo(np.float64).eps * left.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while len(columns) < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[columns] = 0
        factor = np.column_stack([factor, column])
        columns.append(pivot)
        left = left - column**2
        left[columns] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; every step of a sweep rotates disjoint pairs at once."""
    a = np.array(factor, dtype=np.float64)
    if a.shape[1] % 2:
        a = np.column_stack([a, np.zeros(len(a))])
    n = a.shape[1]
    places = np.arange(n)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(n - 1):
            p, q = places[: n // 2], places[: n // 2 - 1 : -1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            worst = max(worst, float((np.abs(xy[turn]) / size[turn]).max(initial=0)))
            zeta = (yy - xx) / (2 * np.where(turn, xy, 1))
            t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            t = np.where(turn, t, 0.0)
            c = 1 / np.hypot(1, t)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            places = np.concatenate([places[:1], np.roll(places[1:], 1)])
        if worst < 1e-15:
            break
    return a


def _whole(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and doubles of the vectors of ``size`` finite entries."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
    good = np.isfinite(values).all(axis=1)
    return rows[good], values[good]


def _sums(rows: DataFrame, vector: str, size: int, centre: np.ndarray | None) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of them, or of the products of all their entries once ``centre`` is taken off."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, np.zeros((1, size) if centre is None else (size, size))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                _, values = _whole(batch.column(0).slice(at, ROWS), size)
                count += len(values)
                total += values.sum(0) if centre is None else (values - centre).T @ (values - centre)
        if count:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array([count] * len(total), pa.int64()), lists(total)], ["line", "n", "part"])

    parts = rows.select(F.col(vector).cast("array<double>").alias("vector")).mapInArrow(run, "line int, n long, part array<double>")
    # Every line of the matrix is added up on its own, entry by entry, before anything reaches the driver.
    entries = parts.select("line", "n", F.posexplode("part").alias("entry", "value"))
    found = entries.groupBy("line", "entry").agg(F.sum("n").alias("n"), F.sum("value").alias("value")).collect()
    total = np.zeros((1, size) if centre is None else (size, size))
    for r in found:
        total[r["line"], r["entry"]] = r["value"]
    return (found[0]["n"] if found else 0), total


def covariance(rows: DataFrame, vector: str) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, their mean, and their covariance, centred before multiplying and divided by the number."""
    size = dimension(rows, vector)
    count, total = _sums(rows, vector, size, None)
    mean = total[0] / max(count, 1)
    _, scatter = _sums(rows, vector, size, mean) if count else (0, np.zeros((size, size)))
    return count, mean, (scatter + scatter.T) / (2 * max(count, 1))


def fit(rows: DataFrame, vector: str = "embedding", components: int = 32) -> Whitening:
    """The transformation to at most ``components`` components, learnt from all rows."""
    count, mean, spread = covariance(rows, vector)
    turned = orthogonal_columns(pivoted_cholesky(spread)) if len(spread) else np.zeros((0, 0))
    variances = np.square(turned).sum(0)
    order = np.argsort(-variances, kind="stable")
    order = order[variances[order] > len(spread) * np.finfo(np.float64).eps * variances.max(initial=0)][:components]
    unit = (turned[:, order] / np.sqrt(variances[order])).T
    return Whitening(count, mean, unit, variances[order], variances[order] / max(np.trace(spread), np.finfo(np.float64).tiny))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows with their components in ``whitened``, which replaces a column of that name."""
    size, turn = len(fitted.mean), (fitted.components / np.sqrt(fitted.variances)[:, None]).T
    kept = rows.drop("whitened")
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found, values = _whole(part[vector], size)
                out = (values - fitted.mean) @ turn
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(found)).columns, lists(out)], schema.names)

    return kept.mapInArrow(run, schema)
