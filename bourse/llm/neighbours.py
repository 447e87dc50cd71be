"""Nearest vectors by inner product, with collision-counting hashing.

Each hash function is one projection; its index is the sorted array of all
projected values.  A query opens a window around its own value in every
array.  Vectors that fall into enough of the windows are verified with the
exact product; while too few do, all windows grow (virtual rehashing: the
arrays stay as they are).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.sources.tables import read_landed

#: Vectors indexed, and queries answered, by one task.
SHARD, BLOCK = 1 << 15, 1 << 11
#: Share of windows that a vector must fall into.
THRESHOLD = 0.62
#: Share of a shard's vectors that are verified at least, and 120 for each one wanted.
VERIFIED = 0.12
FOUND = "query_id long, vec_id long, score double"


class CollisionIndex:
    """Sorted projections of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        # With this extra coordinate all vectors are equally long, so that the
        # largest product belongs to the smallest distance.
        norms = np.linalg.norm(vectors, axis=1)
        self.vectors, self.radius = vectors, norms.max()
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.radius ** 2 - norms ** 2, 0))]) / self.radius
        size = lifted.shape[1]
        generator = np.random.default_rng(seed)
        # Directions at right angles tell more than as many independent ones.
        turns = [np.linalg.qr(generator.normal(size=(size, size)))[0] for _ in range(-(-64 // size))]
        self.directions = np.concatenate(turns, axis=1) * math.sqrt(size)
        values = lifted @ self.directions
        self.order = np.ascontiguousarray(np.argsort(values, axis=0, kind="stable").T.astype(np.int32))
        self.values = np.take_along_axis(values.T, self.order, axis=1)

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Rows of all vectors that collide often enough, `least` or more of them
        unless there are fewer."""
        middle = (query / np.linalg.norm(query)) @ self.directions[:-1]
        count, (functions, size) = np.zeros(len(self.vectors), dtype=np.int64), self.order.shape
        low = high = None
        width = 0.8
        while True:
            edges = [(np.searchsorted(v, m - width), np.searchsorted(v, m + width, side="right"))
                     for v, m in zip(self.values, middle)]
            if low is None:
                new = [order[a:b] for order, (a, b) in zip(self.order, edges)]
            else:  # only what the windows have gained
                new = [part for order, a, b, (c, d) in zip(self.order, low, high, edges) for part in (order[c:a], order[b:d])]
            low, high = zip(*edges)
            count += np.bincount(np.concatenate(new), minlength=size)
            found = np.flatnonzero(count >= THRESHOLD * functions)
            if len(found) >= min(least, size):
                return found
            width *= 1.15

    def nearest(self, query: np.ndarray, k: int, ids: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the k best candidates but `own`; ties go to smaller ids."""
        found = self.candidates(query, max(120 * k, math.ceil(VERIFIED * len(ids))))
        found = found[ids[found] != own]
        scores = self.vectors[found] @ query
        best = np.lexsort([ids[found], -scores])[:k]
        return ids[found[best]], scores[best]


def usable(vector: Column) -> Column:
    """Whether a vector is set, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int, shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the k nearest to each vector for
    which `queries` holds, out of all others; fewer if there are fewer.

    `vectors` has vec_id and embedding.  Vectors that aren't `usable`, have no id, or
    differ in length from most take no part.  Of rows that share an id, the smallest
    vector counts.  Equal scores go by vec_id.  Vectors are indexed in shards and
    queries come in blocks; every block meets every shard, in a task of its own.
    """
    known = vectors.filter(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    known = known.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sizes = known.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("rows"), F.count_if(queries).alias("asking")).orderBy(F.desc("rows"), "length").first()
    length, rows, asking = sizes or (0, 0, 0)
    known = known.filter(F.size("embedding") == length)
    shards, blocks = max(1, -(-rows // shard)), max(1, -(-asking // block))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    indexed = known.select(part(shards).alias("shard"), each(blocks).alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = known.filter(queries).select(each(shards).alias("shard"), part(blocks).alias("block"),
                                         F.lit(True).alias("asks"), "vec_id", "embedding")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        asks, ids = table["asks"].to_numpy(), table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(ids), -1)
        if asks.all():
            return
        index, ids_in = CollisionIndex(values[~asks]), ids[~asks]
        for own, query in zip(ids[asks], values[asks]):
            near, scores = index.nearest(query, k, ids_in, own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), own)), pa.array(near), pa.array(scores)],
                                             ["query_id", "vec_id", "score"])

    found = indexed.union(asked).groupBy("shard", "block").applyInArrow(
        lambda table: pa.Table.from_batches(search(table.to_batches()), _FOUND), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings to every twentieth one."""
    return nearest_vectors(read_landed(spark, root, "embeddings").select("vec_id", "embedding"),
                           F.col("vec_id") % 20 == 0, 20)
