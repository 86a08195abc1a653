"""Whiten embeddings: turn them so that their components are uncorrelated and of equal spread.

Spark adds up one scatter matrix from all rows.  Its pivoted Cholesky factor
stops at the rank of the data.  One-sided Jacobi then turns the columns of that
triangular factor until they are orthogonal: their squared norms are the
eigenvalues of the covariance, and the columns over their norms its
eigenvectors.  The covariance itself is never diagonalised, which keeps small
eigenvalues as exact as large ones.

Vectors are put on a grid first, so sums and means over any number of rows are
exact whole numbers, whatever the order in which they are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Steps of the grid in one unit of an entry.
GRID = 64
#: Entries from here on would leave the range of whole numbers on the grid.
_TOO_LARGE = 2.0**56


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: sums on the grid, eigenvectors (columns) and eigenvalues, largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, grid: np.ndarray) -> np.ndarray:
        return _centred(grid, self.sums, self.n) @ (self.components / np.sqrt(self.variances))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix`` and as many columns as the matrix has rank.

    Each step takes the largest entry left on the diagonal as its pivot; with
    the rows put in the order of the pivots, the factor is triangular.
    """
    left = np.diag(matrix).copy()
    factor = np.zeros_like(matrix)
    waiting = np.ones(len(matrix), bool)
    smallest = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(matrix)):
        pivot = int(np.argmax(np.where(waiting, left, -np.inf)))
        if left[pivot] <= smallest:
            return factor[:, :k]
        factor[waiting, k] = (matrix[waiting, pivot] - factor[waiting, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        left[waiting] -= factor[waiting, k] ** 2
        waiting[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray, max_sweeps: int = 60) -> np.ndarray:
    """Turn pairs of columns until all are orthogonal (one-sided Jacobi).

    A sweep meets every pair once, in rounds of pairs that share no column, as in a tournament.
    """
    columns = factor.T.copy()
    if len(columns) % 2:
        columns = np.vstack([columns, np.zeros(columns.shape[1])])
    seats = np.arange(len(columns))
    half = len(columns) // 2
    for _ in range(max_sweeps):
        skewest = 0.0
        for _ in range(len(columns) - 1):
            p, q = seats[:half], seats[half:][::-1]
            a, b = columns[p], columns[q]
            aa, bb, ab = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            if skew.any():
                skewest = max(skewest, float((np.abs(ab[skew]) / np.sqrt(aa[skew] * bb[skew])).max()))
                ratio = (bb - aa) / np.where(skew, 2 * ab, 1)
                tangent = np.where(skew, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[p] = cosine[:, None] * a - sine[:, None] * b
                columns[q] = sine[:, None] * a + cosine[:, None] * b
            seats[1:] = np.roll(seats[1:], 1)
        if skewest < 1e-14:
            break
    return columns[:factor.shape[1]].T


def _grid(vectors: pa.Array, dims: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(GRID * entries).astype(np.int64).reshape(len(vectors), dims)


def _centred(grid: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    # Whole parts of the means go first, exactly.
    return (grid - sums // n) - (sums % n) / n


def usable(vectors: DataFrame, vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """The rows that can be whitened, and the number of their dimensions.

    Left out are null vectors, those with entries that are null, not finite or
    beyond 2**56, and those of another length than most (of two lengths found
    equally often, the longer counts).
    """
    sound = vectors.filter(F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < _TOO_LARGE, F.lit(False))))
    size = F.size(vector_col)
    most = sound.groupBy(size.alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = most["dims"] if most else 0
    return sound.filter(size == dims), dims


def _scatter(rows: DataFrame, vector_col: str, dims: int, width: int, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of ``prepare(vector)`` with itself.

    Each task adds up its own rows; ``width ** 2`` sums reach Spark's driver.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = prepare(_grid(batch[0], dims))
            total += part.T @ part
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])

    cells = rows.select(vector_col).mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(width * width)
    out[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return out.reshape(width, width)


def fit_whitening(rows: DataFrame, dims: int, max_components: int | None = None, vector_col: str = "embedding") -> Whitening:
    """Learn a whitening from all ``rows``, which must come from :func:`usable`.

    Directions in which the vectors don't differ have no component, so equal
    vectors, or no rows at all, give none.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(dims, np.int64)
        for batch in batches:
            n += batch.num_rows
            sums += _grid(batch[0], dims).sum(0)
        yield pa.record_batch([pa.array(np.arange(dims + 1)), pa.array(np.append(sums, n))], ["cell", "total"])

    cells = rows.select(vector_col).mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(dims + 1, np.int64)
    totals[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    n, sums = int(totals[-1]), totals[:-1]
    if not n or not dims:
        return Whitening(0, sums, np.zeros((dims, 0)), np.zeros(0), 0.0)
    covariance = _scatter(rows, vector_col, dims, dims, lambda grid: _centred(grid, sums, n)) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (turned**2).sum(0)
    order = np.argsort(-variances, kind="stable")[:max_components]
    return Whitening(n, sums, turned[:, order] / np.sqrt(variances[order]), variances[order], float(np.trace(covariance)))


def identity_error(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened ``rows`` is from the identity, at its worst entry."""
    width = len(model.variances)
    if not width:
        return 0.0
    covariance = _scatter(rows, vector_col, len(model.sums), width, model.apply) / model.n
    return float(np.abs(covariance - np.eye(width)).max())


def whiten(rows: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each row's ``whitened`` vector, largest component first, and its ``deviation``.

    ``deviation`` is the squared distance from the mean on the grid, times
    ``n ** 2``: an exact whole number.  Repeated rows and ids do no harm, and
    other columns are neither read nor returned.
    """
    n, sums = model.n, model.sums

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # (n * x - s) ** 2 is added up as n * n * x * x - 2 * n * x * s + s * s, in Python's unbounded numbers.
        squares = sum(int(s) ** 2 for s in sums)
        for batch in batches:
            grid = _grid(batch["vector"], len(sums))
            wide = grid.astype(object) if len(grid) and _leaves_range(grid, sums) else grid
            own, cross = (wide * wide).sum(1).tolist(), (wide * (sums.astype(object) if wide is not grid else sums)).sum(1).tolist()
            deviation = pa.array([n * n * a - 2 * n * b + squares for a, b in zip(own, cross)], pa.decimal128(38))
            whitened = model.apply(grid)
            cuts = np.arange(len(grid) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.record_batch([batch["id"], deviation, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(whitened.ravel()))],
                                  ["id", "deviation", "whitened"])

    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = f"id {given.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    return given.mapInArrow(turn, schema).withColumnRenamed("id", id_col)


def _leaves_range(grid: np.ndarray, sums: np.ndarray) -> bool:
    """Whether products of grid values could be too large for 64 bits."""
    largest = float(np.abs(grid).max(initial=0))
    return len(sums) * largest * max(largest, float(np.abs(sums).max(initial=0))) >= 2.0**62


def run_whiten(spark: SparkSession, base_dir: str, max_components: int = 32) -> DataFrame:
    """The leading whitened components of every embedding, one row each, with figures on the whole table."""
    rows, dims = usable(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    model = fit_whitening(rows, dims, max_components)
    error = identity_error(rows, model)
    explained = F.array(*(F.lit(float(x)) for x in model.explained)).cast("array<double>")
    parts = whiten(rows, model).select("vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))))
    return parts.select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                        F.col("deviation").cast("long").alias("deviation"), "col.whitened", "col.explained",
                        F.lit(error).alias("identity_error"))
