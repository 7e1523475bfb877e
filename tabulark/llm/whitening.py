"""Whitening of embedding vectors by spectral divide and conquer.

The covariance comes from whole-number sums over all distinct vectors. It is split again and again
in two: the polar factor of the covariance less a shift tells the directions whose variance lies
above the shift from those below. What is left in the end are the principal components, and a small
matrix made of them whitens every vector where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.session import run_dir
from tabulark.sources.tables import read_table

#: Variance below this share of the largest is rounding, and nothing can be scaled by it.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What whitens a vector x: (x - sums / n) @ components, each column then divided by sqrt(variances)."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The components that have variance, scaled; the others are NaN."""
        filled = self.variances > NO_VARIANCE * self.variances.max(initial=0)
        return self.components / np.sqrt(np.where(filled, self.variances, np.nan))


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by the dynamically weighted Halley iteration (QDWH).

    It has the matrix's eigenvectors, with 1 for its positive eigenvalues and -1 for the negative ones.
    """
    size = len(matrix)
    found, low = matrix / np.linalg.norm(matrix), 1e-17
    while low < 1 - 1e-15:
        step = (4 * (1 - low**2) / low**4) ** (1 / 3)
        a = np.sqrt(1 + step) + np.sqrt(8 - 4 * step + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + step))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * found, np.eye(size)]))
        found = b / c * found + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        found = (found + found.T) / 2
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
    return found


def principal_components(matrix: np.ndarray, wanted: int, scale: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    A shift at the mean eigenvalue always leaves some on either side, so every split makes progress.
    Eigenvalues that are equal but for rounding stay together, with any orthonormal basis.
    """
    size, scale = len(matrix), scale or float(np.linalg.norm(matrix)) or 1.0
    level = np.trace(matrix) / max(size, 1)
    spread = np.linalg.norm(matrix - level * np.eye(size))
    if size < 2 or spread <= 4 * np.finfo(float).eps * scale:
        return np.full(min(size, wanted), level), np.eye(size)[:, :wanted]
    for nudge in (0, 0.01, -0.01, 0.03, -0.03, 0.1, -0.1):
        # On an eigenvalue itself the sign is undecided, and the shift moves on a little.
        above = (polar_factor(matrix - (level + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-9:
            break
    else:
        raise np.linalg.LinAlgError("no shift separates the eigenvalues")
    basis, _ = np.linalg.qr(above @ np.random.default_rng(1).normal(size=(size, rank)))
    basis, _ = np.linalg.qr(above @ basis, mode="complete")
    parts = [basis[:, :rank], basis[:, rank:]] if rank < wanted else [basis[:, :rank]]
    values, vectors = [], []
    for part in parts:
        inner = part.T @ matrix @ part
        own_values, own_vectors = principal_components((inner + inner.T) / 2, wanted - sum(map(len, values)), scale)
        values.append(own_values)
        vectors.append(part @ own_vectors)
    return np.concatenate(values), np.hstack(vectors)


def whole_steps(vector: str, steps: int = 256) -> Column:
    """The entries of a vector as whole numbers of 1/``steps``, rounded down; null if an entry is null or not finite."""
    unusable = F.exists(vector, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return F.when(~unusable, F.transform(vector, lambda entry: F.floor(entry.cast("double") * steps)))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), size), np.int64)
    rows[np.arange(size) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return rows


def _summed(vectors: DataFrame, size: int, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of`` over all rows of the column ``x``: an array for each task, added up by place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column("x"), size)).ravel() for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = vectors.select("x").mapInArrow(run, f"place long, value {kind}")
    return np.array([row.value for row in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()])


def _products(centred: np.ndarray) -> np.ndarray:
    """Exact sums of products of whole-number columns; floating point is exact, and faster, below 2**53."""
    bound = float(np.abs(centred).max()) ** 2 * len(centred)
    if bound >= 2**62:
        raise OverflowError("entries are too large for whole-number sums; take fewer steps")
    return np.rint(centred.T.astype(float) @ centred).astype(np.int64) if bound < 2**53 else centred.T @ centred


def fit_whitening(vectors: DataFrame, folder: str, wanted: int) -> tuple[Whitening, float | None]:
    """Fit on each distinct vector of whole numbers in the column ``x``, once; null vectors are left out.

    The ``wanted`` principal components are kept, or all that there are. The second value tells how well
    it went: the largest difference between the covariance of the whitened vectors and the identity,
    measured over all of them (null if nothing varies). Vectors shorter than the longest end in zeros.
    The driver gets as many numbers as the covariance has, whatever the number of vectors.
    """
    vectors.select("x").where("x IS NOT NULL").distinct().write.parquet(folder)
    fit = vectors.sparkSession.read.parquet(folder)
    n, size = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not size:
        return Whitening(n, [], np.empty(0), np.empty((size, 0)), 0.0), None
    sums = _summed(fit, size, "long", lambda rows: rows.sum(axis=0)).astype(object)
    # Centring on whole numbers next to the mean keeps the products exact; what is left of it is taken off after.
    centre = sums // n
    nearby, left = centre.astype(np.int64), sums - n * centre
    products = _summed(fit, size, "long", lambda rows: _products(rows - nearby)).reshape(size, size).astype(object)
    covariance = ((n * products - np.outer(left, left)) / n**2).astype(float)
    variances, components = principal_components(covariance, wanted)
    fitted = Whitening(n, [int(s) for s in sums], np.maximum(variances, 0), components, float(np.trace(covariance)))

    mean, matrix = (sums / n).astype(float), fitted.matrix
    matrix = matrix[:, ~np.isnan(matrix[0])]
    if not matrix.shape[1]:
        return fitted, None
    spread = lambda rows: (lambda white: white.T @ white)((rows - mean) @ matrix)
    whitened = _summed(fit, size, "double", spread).reshape(matrix.shape[1], -1) / n
    return fitted, float(np.abs(whitened - np.eye(len(whitened))).max())


def whitened(x: str, fitted: Whitening) -> Column:
    """The vector in column ``x`` on each fitted component, scaled to variance 1; null where a component has none."""
    size, matrix = len(fitted.sums), fitted.matrix
    mean = np.array([total / fitted.n for total in fitted.sums])

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        white = (_matrix(vectors, size) - mean) @ matrix
        offsets = np.arange(len(white) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, pa.array(white.ravel(), from_pandas=True))

    return project(x)


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every usable embedding on the four largest principal components, whitened.

    One row for each embedding and component. Rows without a usable vector are left out. ``deviation``
    is the exact squared distance from the mean times n squared, null where that is beyond a long.
    """
    rows = read_table(spark, location, "embeddings").select("vec_id", whole_steps("embedding").alias("x")).where("x IS NOT NULL")
    fitted, error = fit_whitening(rows, run_dir(spark, "whitening"), wanted=4)
    sums, n = F.lit(fitted.sums).cast("array<long>"), F.lit(fitted.n).cast("long")
    apart = F.zip_with("x", sums, lambda entry, total: F.try_subtract(F.try_multiply(n, F.coalesce(entry, F.lit(0).cast("long"))), total))
    squares = F.aggregate(apart, F.lit(0).cast("long"), lambda total, entry: F.try_add(total, F.try_multiply(entry, entry)))
    shares = [float(variance / fitted.total_variance) if fitted.total_variance else None for variance in fitted.variances]
    return (
        rows.select("vec_id", squares.alias("deviation"), F.posexplode(whitened("x", fitted)).alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        )
    )
