"""Whitening of embedding vectors: uncorrelated components of equal variance.

Vectors are put on a grid of 1/`SCALE`, where many are equal.  Equal ones are
counted, and every later step works on distinct vectors with their counts as
weights: the mean in whole numbers, the covariance by products of centred
blocks, and the whitening itself.  Rows get their vector's result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.frames import plain_names
from bourse.llm.storage import stored
from bourse.sources.tables import read_landed

#: Steps of the grid in a unit, and what is added to keep grid values positive.
SCALE, SHIFT = 64, 1_000_000
#: Vectors handled at a time.
ROWS = 4096
#: A vector with more than this share of all rows is joined by broadcast: at most 10,000 such vectors exist.
FREQUENT = 1e-4


@dataclass
class Whitening:
    """What a fit found: `count` vectors, their `sums` per dimension, unit
    `directions` (one a column) and `variances`, largest first, and the `total`
    variance.  `error` is how far the whitened vectors' covariance is from the identity."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Distance of grid vectors from the mean, rounded once."""
        return (grid * self.count - self.sums) / self.count

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Sum of squares of count * x - sums; null if that doesn't fit a long."""
        apart = grid * self.count - self.sums
        if np.abs(apart).max(initial=0) < 2 ** 31 / max(1, len(self.sums)) ** 0.5:
            return (apart * apart).sum(1).tolist()
        return [total if (total := sum(v * v for v in row)) < 2 ** 63 else None for row in apart.tolist()]


def on_grid(vector: str) -> Column:
    """The vector in whole steps; null if it is null or holds a null, NaN or infinite
    entry, or one of 2^40 or more, whose sums would not fit a long."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 40))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    return F.when(F.coalesce(finite, F.lit(False)), steps)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _total(distinct: DataFrame, part, dtype: type) -> np.ndarray | None:
    """Sum over all batches of the arrays that `part` makes of grid vectors and their
    counts: first within tasks, then row by row of the array."""
    kind = "long" if dtype is np.int64 else "double"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in _slices(batches):
            own = part(_matrix(batch.column("_grid")), batch.column("_count").to_numpy())
            found = own if found is None else found + own
        if found is not None:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(found)), pa.int32()), "row": pa.array(found.tolist())})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column("i").to_pylist(), _matrix(batch.column("row"))):
                found[i] = found[i] + row if i in found else row
        if found:
            yield pa.RecordBatch.from_pydict({"i": pa.array(list(found), pa.int32()), "row": pa.array([r.tolist() for r in found.values()])})

    schema = f"i int, row array<{kind}>"
    rows = distinct.select("_grid", "_count").mapInArrow(sums, schema).repartition("i").mapInArrow(joined, schema).collect()
    return np.array([r.row for r in sorted(rows)], dtype=dtype) if rows else None


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit on grid vectors (_grid) weighted by _count; null if there are none.

    Only the sums and the covariance, whose size is the square of a vector's length,
    reach the driver.  Directions without variance (fewer vectors than dimensions,
    or a constant one) can't be whitened and are left out.
    """
    sums = _total(distinct, lambda x, n: np.vstack([n @ x, np.full(x.shape[1], n.sum())]), np.int64)
    if sums is None or not sums.shape[1]:
        return None
    dims, count = sums.shape[1], int(sums[1, 0])
    start = Whitening(count, sums[0], np.eye(dims), np.ones(dims), 0.0)

    def covariance(fit: Whitening) -> np.ndarray:
        width = len(fit.variances)
        mean = _total(distinct, lambda x, n: (n @ fit.whitened(x))[None], np.float64)[0] / fit.count

        def products(x: np.ndarray, n: np.ndarray) -> np.ndarray:
            centred = fit.whitened(x) - mean
            return (centred * n[:, None]).T @ centred

        return (_total(distinct, products, np.float64) / fit.count).reshape(width, width)

    spread = covariance(start)
    values, vectors = np.linalg.eigh((spread + spread.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * dims * np.finfo(float).eps * 16]
    fit = Whitening(count, sums[0], vectors[:, order], values[order], float(np.trace(spread)))
    if len(order):
        fit.error = float(np.abs(covariance(fit) - np.eye(len(order))).max())
    return fit


def with_whitened(vectors: DataFrame, vector: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """`vectors` with _whitened, their first `components` whitened components, and
    _deviation, how far they are from the mean (see `Whitening.deviations`); also the fit.

    Rows whose vector is null, empty, or can't be put on the grid (`on_grid`) are left
    out, and so are those of another length than most have (of two equally frequent
    lengths the greater counts).  Repeated rows all count.
    """
    names = vectors.columns
    plain = plain_names(vectors, vector).withColumn("_grid", on_grid(vector)).filter(F.size("_grid") > 0)
    # Two hashes stand for a grid vector wherever rows are joined.
    plain = plain.withColumns({"_key": F.xxhash64("_grid"), "_check": F.xxhash64(F.lit(1), "_grid")})
    distinct = stored(plain.groupBy("_key", "_check", "_grid").agg(F.count("*").alias("_count")), "grid-vectors")
    lengths = distinct.groupBy(F.size("_grid").alias("n")).agg(F.sum("_count").alias("rows"))
    length = lengths.agg(F.max(F.struct("rows", "n"))["n"]).first()[0]
    distinct = distinct.filter(F.size("_grid") == F.lit(length or 0))
    fit = fit_whitening(distinct, components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            grid = _matrix(batch.column("_grid"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), batch.column("_check"), batch.column("_count"),
                 pa.array(fit.whitened(grid).tolist(), pa.list_(pa.float64())), pa.array(fit.deviations(grid), pa.int64())],
                names=["_key", "_check", "_count", "_whitened", "_deviation"])

    once = distinct.mapInArrow(whiten, "_key long, _check long, _count long, _whitened array<double>, _deviation long")
    plain, keys = plain.drop("_grid"), ["_key", "_check"]
    often = F.col("_count") > (fit.count if fit else 0) * FREQUENT + 1
    common = F.broadcast(once.filter(often).drop("_count"))
    rare = once.filter(~often).drop("_count")
    marked = plain.join(common, keys, "left")
    found = marked.filter(F.col("_whitened").isNotNull()).unionByName(
        marked.filter(F.col("_whitened").isNull()).drop("_whitened", "_deviation").join(rare, keys))
    return found.drop(*keys).toDF(*names, "_whitened", "_deviation"), fit


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one a row, with the share of
    variance each explains and the fit's error."""
    found, fit = with_whitened(read_landed(spark, root, "embeddings").select("vec_id", "embedding"))
    shares = F.array(*(F.lit(float(v / fit.total)) for v in fit.variances)) if fit else F.array().cast("array<double>")
    return found.select("vec_id", "_deviation", F.posexplode("_whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("long").alias("n"),
        F.col("_deviation").alias("deviation"), "whitened", F.get(shares, "_at").alias("explained"),
        F.lit(fit.error if fit else 0.0).alias("identity_error"))
