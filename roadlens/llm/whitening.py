"""Whitening of embeddings: uncorrelated components of equal variance, the strongest first.

The covariance is added up on the cluster after centring, one small matrix per task. Its pivoted Cholesky factor is
triangular, and one-sided Jacobi rotations make the columns of that factor orthogonal: their squared norms are the
eigenvalues of the covariance, and the columns at length 1 are its components. The covariance itself is never
diagonalised, so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors; ``components`` has one column per component, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float

    @property
    def weights(self) -> np.ndarray:
        """The matrix that turns centred vectors into whitened ones."""
        return self.components / np.sqrt(self.eigenvalues)


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector.cast("array<double>"), bad), F.lit(False))


def learn_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int | None = None) -> Whitening:
    """Learn from all complete vectors; null ones and those with null or non-finite entries are left out.

    Sums of whole numbers are exact. A vector that is shorter than the longest one counts as if it ended in zeros. There are
    at most ``components`` components, and none without variance, so a table without vectors has none.
    The matrix that reaches the driver grows with the length of a vector only.
    """
    element = vectors.schema[vector_col].dataType.elementType
    whole = isinstance(element, T.IntegralType)
    rows = vectors.where(complete(F.col(vector_col))).select(F.col(vector_col).alias("v"))
    n, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    kind = np.int64 if whole else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += _matrix(batch.column("v"), size, kind).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "value"])

    sums = np.zeros(size, kind)
    for row in rows.mapInArrow(add, f"i long, value {'long' if whole else 'double'}").groupBy("i").agg(F.sum("value")).collect():
        sums[row[0]] = row[1]
    scatter = _scatter(rows, size, sums / max(n, 1), np.eye(size))
    factor = pivoted_cholesky(scatter / max(n, 1))
    directions, eigenvalues = jacobi(factor)
    return Whitening(n, sums, directions[:, :components], eigenvalues[:components], float(np.trace(scatter)) / max(n, 1))


def whitened(vectors: DataFrame, learned: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add ``component``, from 1, and ``whitened``: one row per complete vector and component, in place of ``vector_col``.

    The other columns stay; their names must differ from these two.
    """
    kept = [c for c in vectors.columns if c != vector_col]
    size, weights, mean = len(learned.sums), learned.weights, learned.sums / max(learned.n, 1)
    count = weights.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(vector_col), size) - mean) @ weights
            take = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(take) for c in kept),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)), pa.array(values.ravel())],
                [*kept, "component", "whitened"])

    schema = T.StructType([vectors.schema[c] for c in kept]).add("component", T.IntegerType()).add("whitened", T.DoubleType())
    return vectors.where(complete(F.col(vector_col))).select(*kept, vector_col).mapInArrow(project, schema)


def identity_error(vectors: DataFrame, learned: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, by its worst entry; 0 without components."""
    rows = vectors.where(complete(F.col(vector_col))).select(F.col(vector_col).alias("v"))
    found = _scatter(rows, len(learned.sums), learned.sums / max(learned.n, 1), learned.weights) / max(learned.n, 1)
    return float(np.abs(found - np.eye(len(found))).max(initial=0))


def deviation(vector: Column, learned: Whitening) -> Column:
    """The squared distance to the mean times ``n ** 2``, exact for whole numbers; null if no 64-bit number can hold it."""
    sums = F.array(*[F.lit(int(s)) for s in learned.sums]) if len(learned.sums) else F.array().cast("array<long>")
    apart = F.zip_with(vector, sums, lambda x, s: F.try_subtract(
        F.try_multiply(F.coalesce(x, F.lit(0)).cast("long"), F.lit(learned.n).cast("long")), s.cast("long")))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whitening_report(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 8) -> DataFrame:
    """Whitened vectors of whole numbers, with what tells how good the whitening is.

    Returns one row per complete vector and component: ``(id_col, component, n, deviation, whitened, explained,
    identity_error)``; ``explained`` is the component's share of the whole variance. Rows with equal ids stay apart.
    """
    learned = learn_whitening(vectors, vector_col, components)
    rows = vectors.select(id_col, deviation(F.col(vector_col), learned).alias("deviation"), vector_col)
    shares = F.array(*[F.lit(float(e / learned.total)) for e in learned.eigenvalues]).cast("array<double>")
    return whitened(rows, learned, vector_col).select(
        id_col, "component", F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"),
        F.lit(identity_error(vectors, learned, vector_col)).alias("identity_error"))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T`` equal to a positive semidefinite matrix, with a column for each rank.

    The largest remaining variance comes first. Its rows are in the order of the matrix, so it is triangular up to the order of rows.
    """
    rest, columns = matrix.copy(), []
    least = np.diag(matrix).max(initial=0) * len(matrix) * np.finfo(float).eps
    for _ in range(len(matrix)):
        pivot = int(np.diag(rest).argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest = rest - np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).T.reshape(len(matrix), len(columns))


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Rotate the columns of a factor until they are orthogonal; return them at length 1, and their squared norms, largest first.

    Each step of a sweep rotates all columns in disjoint pairs; after a sweep every pair has met once.
    """
    rows, count = factor.shape
    columns = np.concatenate([factor, np.zeros((rows, count % 2))], axis=1)
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = np.split(order, 2)
            q = q[::-1]
            x, y = columns[:, p], columns[:, q]
            a, b, c = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            turn = np.abs(c) > 1e-15 * np.sqrt(a * b)
            worst = max(worst, float((np.abs(c[turn]) / np.sqrt(a * b)[turn]).max(initial=0)))
            slope = (b - a) / np.where(turn, 2 * c, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = tangent * cosine
            columns[:, p], columns[:, q] = cosine * x - sine * y, sine * x + cosine * y
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-14:
            break
    norms = np.sqrt((columns * columns).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:count]
    order = order[norms[order] > 0]
    return columns[:, order] / norms[order], norms[order] ** 2


def _matrix(vectors: pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    """Vectors as rows of a matrix, with zeros at the end of shorter ones."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.asarray(vectors.flatten()).astype(kind)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(vectors), size), kind)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _scatter(rows: DataFrame, size: int, mean: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of the products of all entries of the centred and weighted vectors ``v``."""
    i, j = np.triu_indices(weights.shape[1])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((weights.shape[1],) * 2)
        for batch in batches:
            x = (_matrix(batch.column("v"), size) - mean) @ weights
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    found = np.zeros((weights.shape[1],) * 2)
    for row in rows.mapInArrow(multiply, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        found[row[0], row[1]] = found[row[1], row[0]] = row[2]
    return found
