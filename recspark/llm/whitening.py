"""Whitening of embeddings: their principal components, each brought to unit variance.

Covariances come from variances alone. For two dimensions a and b,
var(a + b) = var(a) + var(b) + 2 cov(a, b), so it is enough to add up squares
of every dimension and of the sum of every two. Entries are fixed-point
numbers, which makes those sums whole numbers, and exact whatever the order in
which tasks deliver them.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fixed-point steps in one unit of an embedding.
STEPS = 1024
#: Entries further out than this many steps count as this far out.
MOST_STEPS = 1 << 52
#: Vectors whose sums of two dimensions are held at once.
ROWS_AT_ONCE = 2_000


class Whitening(NamedTuple):
    """What projects a vector on the components: fitted once, the same for all vectors."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def _steps(batch: pa.RecordBatch, vector: str) -> np.ndarray:
    """The vectors of a batch in whole steps, a row each."""
    values = np.asarray(batch.column(vector).flatten()).astype(np.float64)
    return np.floor(values * STEPS).clip(-MOST_STEPS, MOST_STEPS).astype(np.int64).reshape(len(batch), -1)


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The values in a type in which ``terms`` squares of them, or of sums of two, add up exactly."""
    largest = int(np.abs(values).max(initial=0))
    return values if 4 * largest * largest * terms < 1 << 63 else values.astype(object)


def _rows(i: list[int], j: list[int], totals: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], ["i", "j", "total"])


def _add_up(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[pa.RecordBatch]:
    """The sum of every dimension, over one task's vectors."""
    for batch in batches:
        if len(batch):
            sums = _steps(batch, vector).astype(object).sum(axis=0)
            dimensions = list(range(len(sums)))
            yield _rows(dimensions, dimensions, sums.tolist())


def _add_up_squares(batches: Iterator[pa.RecordBatch], vector: str, centre: list[int]) -> Iterator[pa.RecordBatch]:
    """Sums of squares of every centred dimension (i = j) and of every two added (i < j), over one task's vectors."""
    n = len(centre)
    totals = np.zeros((n, n), object)
    for batch in batches:
        steps = _steps(batch, vector) - np.array(centre, np.int64)
        for first in range(0, len(steps), ROWS_AT_ONCE):
            rows = _exact(steps[first : first + ROWS_AT_ONCE], ROWS_AT_ONCE)
            for i in range(n):
                totals[i, i] += int((rows[:, i] ** 2).sum())
                totals[i, i + 1 :] += ((rows[:, i : i + 1] + rows[:, i + 1 :]) ** 2).sum(axis=0).astype(object)
    i, j = np.triu_indices(n)
    yield _rows(i.tolist(), j.tolist(), totals[i, j].tolist())


def covariance(n: int, left: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix (divisor n) from exact sums of squares.

    ``left`` has each dimension's sum after centring on a whole number, which is
    not quite zero; its share is taken off exactly.
    """
    variance = {(i, j): n * total - (left[i] + (left[j] if i != j else 0)) ** 2 for (i, j), total in squares.items()}
    matrix = np.zeros((len(left), len(left)))
    for i, j in combinations_with_replacement(range(len(left)), 2):
        twice = variance[i, j] - variance[i, i] - variance[j, j] if i != j else 2 * variance[i, i]
        matrix[i, j] = matrix[j, i] = twice / (2 * n * n)
    return matrix


def usable_vectors(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there, finite throughout and as long as most are."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
    usual = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (usual.length if usual else 0))


def fit_whitening(rows: DataFrame, vector: str, most: int = 8) -> Whitening | None:
    """Fit on all rows, as :func:`usable_vectors` gives them; None without rows.

    The driver gets one number for each two dimensions, however many rows there are.
    """
    only = rows.select(vector)
    summed = only.mapInArrow(partial(_add_up, vector=vector), "i int, j int, total decimal(38,0)")
    sums = [int(row.total) for row in summed.groupBy("i").agg(F.sum("total").alias("total")).orderBy("i").collect()]
    if not sums:
        return None
    n = only.count()
    centre = [(2 * total + n) // (2 * n) for total in sums]
    squared = only.mapInArrow(partial(_add_up_squares, vector=vector, centre=centre), "i int, j int, total decimal(38,0)")
    squares = {(row.i, row.j): int(row.total) for row in squared.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}
    matrix = covariance(n, [total - n * c for total, c in zip(sums, centre)], squares)
    eigenvalues, vectors = np.linalg.eigh(matrix)
    eigenvalues, vectors = eigenvalues[::-1][:most], vectors[:, ::-1][:, :most]
    trace = np.trace(matrix)
    # What is left of a zero eigenvalue after rounding is no variance.
    eigenvalues = np.where(eigenvalues > trace * len(sums) * np.finfo(float).eps, eigenvalues, 0.0)
    return Whitening(n, sums, vectors, eigenvalues, eigenvalues / trace if trace else eigenvalues)


def _project(batches: Iterator[pa.RecordBatch], vector: str, fit: Whitening) -> Iterator[pa.RecordBatch]:
    centre = [(2 * total + fit.n) // (2 * fit.n) for total in fit.sums]
    left = np.array([(total - fit.n * c) / fit.n for total, c in zip(fit.sums, centre)])
    held = fit.eigenvalues > 0
    scaled = fit.components[:, held] / np.sqrt(fit.eigenvalues[held])
    for batch in batches:
        steps = _steps(batch, vector) - np.array(centre, np.int64)
        whitened = np.zeros((len(steps), len(held)))
        whitened[:, held] = (steps - left) @ scaled
        rest = np.array([total - fit.n * c for total, c in zip(fit.sums, centre)], object)
        bound = (int(np.abs(steps).max(initial=0)) + 1) * fit.n
        kind = np.int64 if bound * bound * len(rest) < 1 << 63 else object
        apart = ((steps.astype(kind) * fit.n - rest.astype(kind)) ** 2).sum(axis=1)
        missing = np.broadcast_to(~held, whitened.shape).ravel()
        ends = pa.array(np.arange(len(steps) + 1, dtype=np.int32) * len(held))
        lists = pa.ListArray.from_arrays(ends, pa.array(whitened.ravel(), mask=missing))
        exact = pa.array(map(Decimal, apart.tolist()), pa.decimal128(38, 0))
        yield pa.record_batch([batch.column("vec_id"), exact, lists], ["vec_id", "deviation", "whitened"])


def _identity_error(whitened: DataFrame, components: list[int]) -> float:
    """The largest difference between the covariance of the whitened values and the identity."""
    value = lambda k: F.col("whitened")[k]
    gaps = [F.abs(F.covar_pop(value(a), value(b)) - float(a == b)) for a, b in combinations_with_replacement(components, 2)]
    return whitened.agg(F.greatest(*gaps, F.lit(0.0), F.lit(0.0)).alias("gap")).first().gap


def whiten(table: DataFrame, vector: str = "embedding", most: int = 8) -> DataFrame:
    """Per vector and principal component: the vector's place on it, in standard deviations.

    Columns: vec_id, component (from 1, by falling variance), n (vectors the
    fit took), deviation (squared distance from the mean, times n squared, in
    steps, exact), whitened, explained (the component's share of the variance)
    and identity_error (one value: how far the covariance of the whitened
    values is from the identity).

    Only ``vec_id`` and the vector column are read. Vectors that are null,
    empty, of another length than most, or hold a null or non-finite entry are
    left out; a null vec_id is kept, and repeated rows all count. A component
    without variance, as with equal or very few vectors, has null for
    ``whitened``. An empty table gives an empty result.
    """
    rows = usable_vectors(table.select("vec_id", vector), vector)
    fit = fit_whitening(rows, vector, most)
    kinds = f"vec_id {dict(table.dtypes)['vec_id']}, deviation decimal(38,0), whitened array<double>"
    if fit is None:
        placed, explained, error = rows.sparkSession.createDataFrame([], kinds), [], 0.0
    else:
        placed = rows.mapInArrow(partial(_project, vector=vector, fit=fit), kinds).checkpoint()
        explained = fit.explained.tolist()
        error = _identity_error(placed, np.flatnonzero(fit.eigenvalues > 0).tolist())
    each = placed.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return each.select(
        "vec_id", (F.col("component") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"),
    )
