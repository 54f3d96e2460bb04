"""Whiten vectors: shift, turn and scale them so that their leading components are uncorrelated, each with variance 1.

Every task adds up the sums, and then the centred products, of its own vectors;
only one matrix of the vectors' length squared reaches the driver.  There it is
made tridiagonal by Householder reflections.  Counting the sign changes of its
Sturm sequence bisects to the greatest eigenvalues, and inverse iteration finds
their vectors, made orthogonal to each other where eigenvalues lie close together.
The components are sent to all tasks, which project their vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from refundline.llm.vectors import matrix, usable_vectors
from refundline.sources.tables import read_table

COMPONENTS = 32
# Eigenvalues nearer than this, relative to the matrix, have their vectors made orthogonal together.
CLUSTER_GAP = 1e-3
# Eigenvalues below this share of the greatest are rounding errors of zero.
NO_VARIANCE = 1e-12
EPSILON = np.finfo(float).eps


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar tridiagonal matrix, and the reflections that lead to it."""
    a = symmetric.copy()
    n, reflections = len(a), []
    off = np.zeros(max(n - 1, 0))
    for i in range(n - 1):
        column, rest = a[i + 1 :, i].copy(), a[i + 1 :, i + 1 :]
        off[i] = -np.copysign(np.linalg.norm(column), column[0])
        column[0] -= off[i]
        length = np.linalg.norm(column)
        v = column / length if length else column
        reflections.append(v)
        turned = 2 * rest @ v
        turned -= (v @ turned) * v
        rest -= np.outer(v, turned) + np.outer(turned, v)
    return a.diagonal().copy(), off, reflections


def values_below(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, tiny: float = EPSILON**2) -> np.ndarray:
    """How many eigenvalues are less than each shift: the negative terms of its Sturm sequence."""
    term, count = 1.0, np.zeros(len(shifts), int)
    for d, e in zip(diagonal, np.append(0, off)):
        term = d - shifts - e * e / term
        term = np.where(np.abs(term) < tiny, -tiny, term)
        count += term < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, of a matrix with entries up to 1, bisected as far as numbers go."""
    n = len(diagonal)
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low = np.full(k, (diagonal - reach).min() - EPSILON)
    high = np.full(k, (diagonal + reach).max() + EPSILON)
    wanted = n - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((high - low <= EPSILON * np.abs(middle)) | (high - low < EPSILON**2)):
            return middle
        above = values_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) x = b for each shift with its column of ``right``, exchanging rows for stability."""
    n, none = len(diagonal), np.zeros_like(shifts)
    kept = []
    row = [diagonal[0] - shifts, none + (off[0] if n > 1 else 0), none, right[0]]
    for i in range(1, n):
        below = [none + off[i - 1], diagonal[i] - shifts, none + (off[i] if i < n - 1 else 0), right[i]]
        swap = np.abs(below[0]) > np.abs(row[0])
        first = [np.where(swap, b, r) for b, r in zip(below, row)]
        second = [np.where(swap, r, b) for b, r in zip(below, row)]
        first[0] = np.where(np.abs(first[0]) < tiny, tiny, first[0])
        factor = second[0] / first[0]
        row = [second[1] - factor * first[1], second[2] - factor * first[2], none, second[3] - factor * first[3]]
        kept.append(first)
    row[0] = np.where(np.abs(row[0]) < tiny, tiny, row[0])
    kept.append(row)
    x = np.zeros((n + 2, len(shifts)))
    for i in range(n - 1, -1, -1):
        pivot, one, two, b = kept[i]
        x[i] = (b - one * x[i + 1] - two * x[i + 2]) / pivot
    return x[:n]


def leading_components(symmetric: np.ndarray, k: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit vectors as columns."""
    scale = np.abs(symmetric).max() or 1.0
    diagonal, off, reflections = tridiagonal(symmetric / scale)
    values = leading_values(diagonal, off, k)
    clusters = np.split(np.arange(k), np.flatnonzero(-np.diff(values) > CLUSTER_GAP) + 1)
    found = np.random.default_rng(0).standard_normal((len(diagonal), k))
    for _ in range(rounds):
        found = solve_shifted(diagonal, off, values, found, EPSILON)
        found /= np.abs(found).max(axis=0)
        for cluster in clusters:
            found[:, cluster] = np.linalg.qr(found[:, cluster])[0]
    for i in range(len(reflections) - 1, -1, -1):
        v = reflections[i]
        found[i + 1 :] -= 2 * np.outer(v, v @ found[i + 1 :])
    return values * scale, found


def added_up(rows: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of vectors; None without vectors.

    Each task sends one array.  These are added in two steps, so neither a task
    nor the driver takes in more than the square root of their number.
    """
    def sums(batches: Iterator[pa.RecordBatch], of: Callable) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in of(batch):
                total = value if total is None else total + value
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.dtype.str]), pa.array([total.tobytes()])], ["kind", "total"])

    def arrays(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (np.frombuffer(total.as_py(), kind.as_py()) for kind, total in zip(*batch.columns))

    schema = "kind string, total binary"
    found = rows.mapInArrow(lambda batches: sums(batches, lambda b: [part(matrix(b, length)[1]).ravel()] if b.num_rows else []), schema)
    for n in (isqrt(rows.rdd.getNumPartitions()) + 1, 1):
        found = found.repartition(n).mapInArrow(lambda batches: sums(batches, arrays), schema)
    total = found.first()
    return None if total is None else np.frombuffer(total["total"], total["kind"])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening of whole-number vectors: their number, sums and leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean; the whole part is subtracted first, so that no digits are lost."""
        return centred(x, self.n, self.sums)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.values)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    whole = sums // n
    return (x - whole) - (sums - n * whole) / n


def fit_whitening(rows: DataFrame, length: int, k: int = COMPONENTS) -> Whitening | None:
    """Fit to rows (id, vector) of whole numbers; None without rows.

    There are at most ``k`` components, and none for directions without variance.
    """
    counted = added_up(rows, length, lambda x: np.append(len(x), x.astype(np.int64).sum(axis=0)))
    if counted is None:
        return None
    n, sums = int(counted[0]), counted[1:]

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x, n, sums)
        return y.T @ y

    covariance = added_up(rows, length, products).reshape(length, length) / n
    values, components = leading_components(covariance, min(k, length))
    used = (values > NO_VARIANCE * values[0]) & (values > 0)
    return Whitening(n, sums, values[used], components[:, used], values[used] / max(covariance.trace(), np.finfo(float).tiny))


def whiten(rows: DataFrame, length: int, k: int = COMPONENTS) -> DataFrame:
    """Each row (id, vector of whole numbers) projected on up to ``k`` leading components, one row for each.

    Returns vec_id, component (from 1), n, deviation, whitened, explained and
    identity_error.  ``deviation`` is the sum of (n * x - sum of all x) squared
    over the vector, exact, and NULL where that exceeds a 64-bit number.
    ``identity_error`` is the greatest distance of the result's covariance from
    the identity matrix.  Without rows, or where all rows are equal, there are none.
    """
    spark = rows.sparkSession
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    fit = fit_whitening(rows, length, k)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], schema)
    shipped = spark.sparkContext.broadcast(fit)

    def moments(x: np.ndarray) -> np.ndarray:
        y = shipped.value.project(x)
        return np.vstack([y.sum(axis=0), y.T @ y])

    moment = added_up(rows, length, moments).reshape(-1, len(fit.values)) / fit.n
    error = float(np.abs(moment[1:] - np.outer(moment[0], moment[0]) - np.eye(len(fit.values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = shipped.value
        k = len(fit.values)
        for batch in batches:
            ids, x = matrix(batch, length)
            apart = fit.n * x.astype(np.int64) - fit.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**62
            columns = [
                pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))),
                pa.array(np.full(len(ids) * k, fit.n)),
                pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array(fit.project(x).ravel()), pa.array(np.tile(fit.explained, len(ids))), pa.array(np.full(len(ids) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(project, schema)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings that hold finite numbers, in steps of 1/64, whitened to their 32 leading components."""
    rows, length = usable_vectors(read_table(spark, tables_dir, "embeddings"), zero_too=True)
    return whiten(rows.selectExpr("id", "transform(vector, x -> CAST(floor(64 * x) + 1000000 AS DOUBLE)) AS vector"), length)
