"""Whitening of embeddings: leading principal components scaled to unit variance.

Entries are rounded down to whole steps, so that sums are exact and equal vectors
are found as equal.  The fit counts each distinct vector once.  Spark sums the
centred products of the vectors; the eigenvectors of the resulting matrix, which
has one row per dimension, are found on the driver: Householder reflections make it
tridiagonal, Sturm counts bracket the leading eigenvalues and inverse iteration
gives their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadscope.llm.tables import work_folder

# Steps per unit, and the number that stands for zero.
STEPS_PER_UNIT = 64
ZERO = 1_000_000
# Entries further from zero can't be summed exactly; they count as not finite.
LARGEST = 2.0**30
COMPONENTS = 16
EPSILON = np.finfo(float).eps
# Vectors that a task turns into one matrix at a time.
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the unit vectors of the reflections used."""
    a = matrix.copy()
    beside, mirrors = np.zeros(max(0, len(a) - 1)), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= beside[k]
        v /= np.linalg.norm(v) or 1.0
        rest = a[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        mirrors.append(v)
    if len(a) > 1:
        beside[-1] = a[-1, -2]
    return np.diag(a).copy(), beside, mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """For every ``x``, how many eigenvalues of the tridiagonal matrix are smaller: the signs of its Sturm sequence."""
    tiny = np.finfo(float).tiny
    pivot = diagonal[0] - x
    count = (pivot < 0).astype(int)
    for d, b in zip(diagonal[1:], beside, strict=True):
        pivot = d - x - b * b / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, by bisection down to neighbouring floating-point numbers."""
    reach = np.abs(np.concatenate(([0], beside))) + np.abs(np.concatenate((beside, [0])))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += EPSILON * np.abs(high) + np.finfo(float).tiny
    below = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) > below
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) y = right for all shifts at once, by elimination with row exchange; pivots are at least ``least``."""
    n, k = right.shape
    upper = np.zeros((3, n, k))
    right, zero = right.copy(), np.zeros(k)
    row = [diagonal[0] - shifts, np.full(k, beside[0]) if n > 1 else zero, zero]
    for i in range(n - 1):
        following = [np.full(k, beside[i]), diagonal[i + 1] - shifts, np.full(k, beside[i + 1]) if i + 2 < n else zero]
        swap = np.abs(following[0]) > np.abs(row[0])
        top = [np.where(swap, b, a) for a, b in zip(row, following, strict=True)]
        rest = [np.where(swap, a, b) for a, b in zip(row, following, strict=True)]
        right[i], right[i + 1] = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        top[0] = np.where(np.abs(top[0]) < least, least, top[0])
        factor = rest[0] / top[0]
        upper[:, i] = top
        right[i + 1] -= factor * right[i]
        row = [rest[1] - factor * top[1], rest[2] - factor * top[2], zero]
    upper[0, -1] = np.where(np.abs(row[0]) < least, least, row[0])
    y = np.zeros((n + 2, k))
    for i in range(n - 1, -1, -1):
        y[i] = (right[i] - upper[1, i] * y[i + 1] - upper[2, i] * y[i + 2]) / upper[0, i]
    return y[:n]


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix in falling order, and their unit eigenvectors as columns.

    Vectors of eigenvalues that lie close together are kept at right angles
    throughout the inverse iteration.
    """
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, k)
    size = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0))
    vectors = np.random.default_rng(1).normal(size=(len(matrix), k))
    for _ in range(6):
        vectors = solve_shifted(diagonal, beside, values, vectors, EPSILON * size or 1.0)
        vectors /= np.abs(vectors).max(axis=0)
        first = 0
        for j in range(k):
            if j and values[j - 1] - values[j] > 1e-3 * size:
                first = j
            for _ in range(2):
                vectors[:, j] -= vectors[:, first:j] @ (vectors[:, first:j].T @ vectors[:, j])
            vectors[:, j] /= np.linalg.norm(vectors[:, j])
    for i in range(len(mirrors) - 1, -1, -1):
        vectors[i + 1 :] -= 2 * np.outer(mirrors[i], mirrors[i] @ vectors[i + 1 :])
    return values, vectors


@dataclass
class Whitening:
    """A fitted whitening.  ``explained`` is each component's share of the whole variance.

    ``identity_error`` is the largest difference between the covariance of the
    whitened fit vectors and the identity matrix.
    """

    n: int
    sums: list[int]
    explained: list[float] = field(default_factory=list)
    identity_error: float = 0.0
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))

    def __post_init__(self) -> None:
        self.middle = np.array([round(s / self.n) if self.n else 0 for s in self.sums], np.int64)
        self.left = np.array([s - self.n * int(m) for s, m in zip(self.sums, self.middle, strict=True)], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus their mean; whole numbers are subtracted first, so that no digits are lost."""
        return (x - self.middle) - self.left / max(1, self.n)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of (n * x - sums)**2; null where they exceed a long."""
        apart = self.n * (x - self.middle) - self.left
        rough = np.square(self.n * self.centred(x)).sum(axis=1)
        return pa.array(np.square(apart).sum(axis=1), mask=rough >= 2.0**63 * (1 - 1e-12))


def stepped(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole, and these as rows of steps."""
    full = np.asarray(vectors.value_lengths().fill_null(-1)) == dimensions
    rows = vectors.filter(pa.array(full))
    entries = rows.flatten()
    missing = np.asarray(entries.is_null()).reshape(-1, dimensions)
    values = entries.fill_null(0).to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
    with np.errstate(invalid="ignore"):
        good = ~(missing | ~(np.abs(values) <= LARGEST)).any(axis=1)
    full[full] = good
    return full, np.floor(values[good] * STEPS_PER_UNIT).astype(np.int64) + ZERO


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def matrix_of(rows: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.int64).reshape(len(rows), -1)


def distinct_vectors(vectors: DataFrame, column: str, dimensions: int) -> DataFrame:
    """``x``: every distinct vector once, as the bytes of its steps."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, x = stepped(batch[column], dimensions)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], ["x"])

    return vectors.select(column).mapInArrow(convert, "x binary").distinct()


def column_sums(distinct: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in slices(batches):
            n, total = n + batch.num_rows, matrix_of(batch["x"]).sum(axis=0) + (total if n else 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total), pa.array(np.full(len(total), n))], ["d", "total", "n"])

    rows = distinct.mapInArrow(add, "d bigint, total bigint, n bigint").groupBy("d").agg(F.sum("total"), F.sum("n")).collect()
    return (rows[0][2] if rows else 0), [r[1] for r in sorted(rows)]


def covariance(distinct: DataFrame, model: Whitening, whitened: bool = False) -> np.ndarray:
    """Covariance of the distinct vectors, as they are or ``whitened``; centred before multiplying.

    Every task sends one matrix, whose rows are summed apart from each other.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | None = None
        for batch in slices(batches):
            x = matrix_of(batch["x"])
            centred = model.whitened(x) if whitened else model.centred(x)
            total = centred.T @ centred + (0 if total is None else total)
        rows = [] if total is None else list(total)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int64()), pa.array(rows, pa.list_(pa.float64()))], ["d", "row"])

    parts = distinct.mapInArrow(multiply, "d bigint, row array<double>")
    rows = parts.groupBy("d").agg(Summarizer.sum(array_to_vector("row")).alias("row")).collect()
    return np.array([r["row"].toArray() for r in sorted(rows, key=lambda r: r["d"])]) / model.n


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Fit on every distinct vector of ``column``.

    Null vectors and those with null, missing or non-finite entries are left out;
    the longest vector sets the number of dimensions.  Directions without variance
    give no component, so fewer than ``components`` may result, and none without two different vectors.
    """
    dimensions = vectors.agg(F.max(F.size(column))).first()[0] or 0
    if dimensions < 1:
        return Whitening(0, [])
    with work_folder(vectors.sparkSession, "whitening") as work:
        distinct = work.save(distinct_vectors(vectors, column, dimensions), "distinct")
        n, sums = column_sums(distinct)
        model = Whitening(n, sums or [0] * dimensions, directions=np.zeros((dimensions, 0)))
        if n < 2:
            return model
        spread = covariance(distinct, model)
        values, directions = leading_eigenvectors(spread, min(components, dimensions))
        varied = values > dimensions * EPSILON * values[0]
        model.explained = (values[varied] / np.trace(spread)).tolist()
        model.directions = directions[:, varied] / np.sqrt(values[varied])
        model.identity_error = float(np.abs(covariance(distinct, model, whitened=True) - np.eye(varied.sum())).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` of every whole vector.

    ``deviation`` is the exact sum of squares of n times the vector minus the
    fit's sums, null if it exceeds a long.
    """
    known = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = known.value
        for batch in slices(batches):
            whole, x = stepped(batch[column], len(model.sums))
            found = model.whitened(x)
            ends = pa.array(np.arange(len(x) + 1) * found.shape[1], pa.int32())
            columns = [batch[key].filter(pa.array(whole)), model.deviations(x), pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))]
            yield pa.RecordBatch.from_arrays(columns, [key, "deviation", "whitened"])

    fields = T.StructType([vectors.schema[key], *T.StructType.fromDDL("deviation bigint, whitened array<double>")])
    if not model.sums:
        return vectors.sparkSession.createDataFrame([], fields)
    return vectors.select(key, column).mapInArrow(project, fields)
