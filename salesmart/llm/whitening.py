"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Embeddings are first put on a grid of whole numbers, so that counts and sums are
exact. The model is fitted on every distinct grid vector once. Its covariance is
summed from centred vectors and factored by a Cholesky decomposition that always
takes the largest remaining variance next. One-sided Jacobi rotations then make
the columns of the triangular factor orthogonal: their squared norms are the
variances of the components, and their directions are the components. Working on the
factor instead of the covariance keeps small variances accurate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.tables import read_corpus, stored

COMPONENTS = 16
STEPS_PER_UNIT = 64
ORIGIN = 1_000_000
# Beyond this size of an entry, sums of squares may no longer fit 64 bits.
LARGEST_ENTRY = 2.0**20
# A variance this much smaller than the largest is rounding error, not a component.
RANK_TOLERANCE = 1e-13
# Ten sweeps are usual; the bound only guards against rotations that rounding keeps alive.
MOST_SWEEPS = 60


class Whitening(NamedTuple):
    """A fitted model: `components` holds one unit vector per column, `variances` falls."""

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    explained: tuple[float, ...]
    identity_error: float


def _usable(vector: str) -> Column:
    """Vectors whose entries are all finite numbers within the supported range."""
    return F.forall(vector, lambda e: e.isNotNull() & (F.abs(e.cast("double")) < LARGEST_ENTRY)) & (F.size(vector) > 0)


def _on_grid(vector: str) -> Column:
    return F.transform(vector, lambda e: F.floor(e.cast("double") * STEPS_PER_UNIT) + ORIGIN)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _centred_products(grid: DataFrame, count: int, sums: tuple[int, ...], basis: np.ndarray) -> np.ndarray:
    """Covariance of the grid vectors in the columns of `basis`; each task sums its own rows first."""
    width = len(sums)
    whole = np.array([s // count for s in sums], dtype=np.int64)
    rest = np.array([s % count / count for s in sums])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            part = (_matrix(batch.column("grid"), width) - whole - rest) @ basis
            total += part.T @ part
        yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype=np.int32), "products": list(total)})

    parts = grid.mapInArrow(add, "row int, products array<double>")
    sums_by_place = parts.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product"))
    result = np.zeros((basis.shape[1], basis.shape[1]))
    for row, column, value in sums_by_place.collect():
        result[row, column] = value / count
    return result


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with `matrix` = L @ L.T and one column per rank; up to the order of rows it is triangular."""
    rest, columns = matrix.copy(), []
    largest = max(rest.diagonal().max(initial=0), 0)
    while len(columns) < len(matrix):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= RANK_TOLERANCE * largest:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def _meetings(n: int) -> Iterator[tuple[list[int], list[int]]]:
    """Rounds of disjoint pairs in which each of `n` columns meets each other one once."""
    ring = list(range(n + n % 2))
    for _ in range(len(ring) - 1):
        half = len(ring) // 2
        pairs = [(a, b) for a, b in zip(ring[:half], ring[:half - 1:-1]) if max(a, b) < n]
        yield [a for a, _ in pairs], [b for _, b in pairs]
        ring = [ring[0], ring[-1], *ring[1:-1]]


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, then sort them by falling norm."""
    columns = factor.copy()
    for _ in range(MOST_SWEEPS):
        turned = False
        for a, b in _meetings(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            needed = np.abs(xy) > 1e-15 * len(columns) * np.sqrt(xx * yy)
            turned |= bool(needed.any())
            lean = (yy - xx) / np.where(needed, 2 * xy, 1)
            tangent = np.where(needed, np.copysign(1, lean) / (np.abs(lean) + np.hypot(1, lean)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
        if not turned:
            break
    return columns[:, np.argsort(-(columns * columns).sum(0), kind="stable")]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> Whitening | None:
    """Learn the components from every distinct vector of the grid once; None without usable vectors.

    Vectors of the most common length count (of equally common ones, the longest).
    Fewer components than asked for come back if the vectors span fewer dimensions;
    a single distinct vector has none.
    """
    grid = stored(vectors.where(_usable(vector)).select(_on_grid(vector).alias("grid")).distinct(), "whitening-grid")
    lengths = grid.groupBy(F.size("grid").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return None
    width, count = lengths
    grid = grid.where(F.size("grid") == width)
    sums = tuple(r[1] for r in grid.select(F.posexplode("grid").alias("place", "x")).groupBy("place").agg(F.sum("x")).orderBy("place").collect())
    covariance = _centred_products(grid, count, sums, np.eye(width))
    columns = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    variances = (columns * columns).sum(0)
    unit = columns / np.sqrt(variances)
    error = np.abs(_centred_products(grid, count, sums, unit / np.sqrt(variances)) - np.eye(len(variances))).max(initial=0) if len(variances) else 0.0
    return Whitening(count, sums, variances, unit, tuple((variances / covariance.trace()).tolist()), float(error))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add `whitened` (one number per component) and `deviation` to every usable row.

    `deviation` is the exact sum over the dimensions of (n * x - sum)^2, where x is the
    row on the grid and n and sum describe the vectors of the model. Rows whose vector is
    NULL, empty, of another length than the model's or holds NULL, a number that is not
    finite or one of 2^20 and more are left out. Repeated rows all stay. Columns named
    like the new ones are replaced.
    """
    width, count = len(model.sums), model.count
    whole = np.array([s // count for s in model.sums], dtype=np.int64)
    rest = np.array([s % count for s in model.sums], dtype=np.int64)
    basis = model.components / np.sqrt(model.variances)

    @F.arrow_udf("struct<whitened: array<double>, squares: bigint, mixed: bigint>")
    def project(grid: pa.Array) -> pa.Array:
        steps = _matrix(grid, width) - whole
        values = (steps - rest / count) @ basis
        ends = np.arange(len(steps) + 1, dtype=np.int32) * basis.shape[1]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, values.ravel()), pa.array((steps * steps).sum(1)), pa.array(steps @ rest)],
            names=["whitened", "squares", "mixed"])

    # With x = whole + step and sum = n * whole + rest, the deviation is the sum of (n * step - rest)^2.
    exact = lambda value: value.cast("decimal(38,0)")
    number = lambda value: F.lit(str(value)).cast("decimal(38,0)")
    deviation = exact(number(count * count) * exact(F.col("_projected.squares"))) \
        - exact(number(2 * count) * exact(F.col("_projected.mixed"))) + number(sum(int(r) ** 2 for r in rest))
    kept = [f"`{c}`" for c in vectors.columns if c not in ("whitened", "deviation")]
    usable = vectors.where(_usable(vector) & (F.size(vector) == width))
    return usable.select(*kept, project(_on_grid(vector)).alias("_projected")).select(
        *kept, F.col("_projected.whitened").alias("whitened"), exact(deviation).alias("deviation"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per usable embedding and component, with what the component explains and the model's error."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return whiten(vectors, model).select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
