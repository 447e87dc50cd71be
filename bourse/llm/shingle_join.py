"""Documents that share most of their word shingles, linked into groups.

A document is its set of shingles.  Hashing shingles into `GROUPS` groups and
counting each group makes the set a point; the sum of two points' coordinate
minima is at least the size of the sets' intersection.  An R-tree over such
points therefore finds all pairs that can be similar enough, and the sets
themselves decide.

One tree over all points would meet every other point of like size, so the
points are first dealt to leaves: sets that agree in their least shingles out
of `DEPTH` parts of the hash range.  Each set lies in so many leaves that two
similar enough sets share none with a chance below one in a billion.  What the
trees connect by their bound is a neighbourhood; no link leaves one, and
only sets with neighbours are read again.  Leaves and neighbourhoods of any
size are searched in cells of at most about 2 * `CELL` sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected
from bourse.llm.storage import stored
from bourse.llm.words import SPACED, Words, mix, sequence_hashes, small_batches
from bourse.sources.tables import read_landed

GROUPS = 64
DEPTH = 4
CELL = 2048
#: Entries of a tree node.
FAN = 8


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's different shingles as sorted hashes; a text of fewer words has one."""
    words = Words(column, SPACED)
    shingles = sequence_hashes(words.hashes, length)
    return [np.unique(shingles[a:b - length + 1]) if b - a >= length else sequence_hashes(words.hashes[a:b], max(1, b - a))
            for a, b in zip(words.rows.tolist(), words.rows[1:].tolist())]


def group_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype("<u4")


class Leaves:
    """Gives each set the leaves that it lies in."""

    def __init__(self, percent: int):
        share = percent / 100
        # Sets below this size are equal or not similar enough.
        self.least = -(-percent // (100 - percent)) if share < 1 else math.inf
        self.count = math.ceil(math.log(1e-9) / math.log(1 - share ** DEPTH)) if share < 1 else 0
        parts = self.count * DEPTH
        self.edges = (np.arange(1, parts) * (2 ** 64 // max(1, parts))).astype(np.uint64)
        # An empty part takes the value of the first part in its row that isn't.
        self.others = np.random.default_rng(3).integers(0, max(1, parts), (parts, 256))
        self.salt = mix(np.arange(1, self.count + 1, dtype=np.uint64))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if len(shingles) < self.least or not self.count:
            return np.zeros(0, dtype=np.int64)
        starts = np.concatenate([[0], np.searchsorted(shingles, self.edges), [len(shingles)]])
        full = starts[:-1] < starts[1:]
        values = shingles[np.minimum(starts[:-1], len(shingles) - 1)]
        empty = np.flatnonzero(~full)
        if len(empty):
            usable = full[self.others[empty]]
            first = usable.argmax(axis=1)
            found = usable[np.arange(len(empty)), first]
            values[empty] = np.where(found, values[self.others[empty, first]], shingles[0])
        total = self.salt.copy()
        for part in values.reshape(self.count, DEPTH).T:
            total = mix(total + part)
        return total.view(np.int64)


def possible_pairs(counts: np.ndarray, sizes: np.ndarray, share: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that may be similar enough, by an R-tree over `counts`;
    sizes rise from row to row.  Pairs come in portions."""
    needed = share / (1 + share) - 1e-9
    levels = [(counts, sizes)]
    while len(levels[-1][1]) > FAN:
        most, least = levels[-1]
        first = np.arange(0, len(least), FAN)
        levels.append((np.maximum.reduceat(most, first), least[first]))
    top = len(levels[-1][1])
    i, j = np.triu_indices(top)
    pending = [(len(levels) - 1, i, j)]
    while pending:
        level, i, j = pending.pop()
        most, least = levels[level]
        overlap = np.minimum(most[i], most[j]).sum(axis=1, dtype=np.int64)
        open_ = overlap >= needed * (least[i] + least[j])
        i, j = i[open_], j[open_]
        if level == 0:
            apart = i != j
            yield i[apart], j[apart]
            continue
        below = len(levels[level - 1][1])
        step = np.arange(FAN)
        i, j = ((i * FAN)[:, None, None] + step[:, None] + 0 * step).ravel(), ((j * FAN)[:, None, None] + step + 0 * step[:, None]).ravel()
        real = (i <= j) & (i < below) & (j < below)
        i, j = i[real], j[real]
        pending += [(level - 1, i[k:k + 16384], j[k:k + 16384]) for k in range(0, len(i), 16384)]


def linked_groups(counts: np.ndarray, sizes: np.ndarray, share: float,
                  similar: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """A label for each row: equal where a chain of pairs within the bound, and
    `similar` if it is given, connects them.  Connected pairs aren't looked at again."""
    labels = np.arange(len(sizes))
    for i, j in possible_pairs(counts, sizes, share):
        apart = labels[i] != labels[j]
        for a, b in zip(i[apart].tolist(), j[apart].tolist()):
            if labels[a] != labels[b] and (similar is None or similar(a, b)):
                labels[labels == labels[b]] = labels[a]
    return labels


def _in_cells(members: DataFrame, group: str) -> DataFrame:
    """`members` (group, rows: the group's size, and others) in cells.  The cells of a
    group together hold every pair of its members."""
    cuts = F.ceil(F.col("rows") / CELL).cast("int")
    own = F.pmod(F.xxhash64("id", "set_id"), cuts).cast("int")
    dealt = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), cuts - 1)))
    cell = [group, "_low", "_high"]
    return dealt.withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}).drop(
        "_own", "_other", "rows").repartition(*cell).sortWithinPartitions(*cell)


def _links(cells: DataFrame, group: str, columns: list[str], find: Callable[[list[list]], np.ndarray]) -> DataFrame:
    """Links (a, b) between the ids of a cell's rows that `find` gives equal labels."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found_a, found_b = [], []

        def close(ids: list[int], values: list[list]) -> None:
            if len(ids) > 1:
                labels, ids = find(values), np.array(ids)
                order = np.lexsort([ids, labels])
                labels, ids = labels[order], ids[order]
                first = np.flatnonzero(np.diff(labels, prepend=labels[0] - 1))
                least = np.repeat(ids[first], np.diff(np.append(first, len(ids))))
                found_a.append(ids[ids != least])
                found_b.append(least[ids != least])

        cell, ids, values = None, [], [[] for _ in columns]
        for batch in batches:
            keys = list(zip(*(batch.column(name).to_pylist() for name in (group, "_low", "_high"))))
            batch_ids, rows = batch.column("id").to_pylist(), [batch.column(name).to_pylist() for name in columns]
            start = 0
            while start < len(keys):
                stop = start
                while stop < len(keys) and keys[stop] == keys[start]:
                    stop += 1
                if keys[start] != cell:
                    close(ids, values)
                    cell, ids, values = keys[start], [], [[] for _ in columns]
                ids += batch_ids[start:stop]
                for kept, new in zip(values, rows):
                    kept += new[start:stop]
                start = stop
        close(ids, values)
        if found_a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found_a)), pa.array(np.concatenate(found_b))], ["a", "b"])

    return cells.mapInArrow(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    Two documents link when their sets of `length`-word shingles share at least
    `percent` percent of their union; component_id is the smallest doc_id that links
    can reach.  A-Z count as a-z, words end at white space.  A text of fewer words is
    one shingle; one without words, or null, has none and links with nothing.  Rows
    that share an id are one document.  A row without an id is in no group.
    """
    share, leaves = percent / 100, Leaves(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), length)
            marks = [int(mix(s).sum().view(np.int64)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks, pa.int64()),
                 pa.array([leaves.of(s) for s in sets], pa.list_(pa.int64())),
                 pa.array([group_counts(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_id", "leaves", "counts"])

    texts = docs.select("doc_id", "text")
    points = stored(texts.mapInArrow(
        describe, "doc_id long, n_shingles long, set_id long, leaves array<long>, counts binary"), "shingle-points")
    # Equal sets are one point, known by the smallest id among them.
    sets = stored(points.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("leaves").alias("leaves"), F.first("counts").alias("counts")), "shingle-sets")

    in_leaves = sets.select("id", "set_id", F.explode("leaves").alias("leaf"))
    shared = in_leaves.groupBy("leaf").agg(F.count("*").alias("rows")).filter("rows > 1")
    members = in_leaves.join(shared, "leaf").join(sets.select("set_id", "counts"), "set_id")

    def by_bound(values: list[list]) -> np.ndarray:
        counts = np.frombuffer(b"".join(values[0]), dtype="<u4").reshape(-1, GROUPS)
        sizes = counts.sum(axis=1, dtype=np.int64)
        order = np.argsort(sizes, kind="stable")
        labels = np.empty(len(order), dtype=np.int64)
        labels[order] = linked_groups(counts[order], sizes[order], share)
        return labels

    near = connected(_links(_in_cells(members, "leaf"), "leaf", ["counts"], by_bound))

    wanted = sets.select("id", "set_id").join(near, "id")
    wanted = wanted.join(near.groupBy("component").agg(F.count("*").alias("rows")), "component")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = shingle_sets(batch.column("text"), length)
            # Another row may share the id; only the set that was compared counts.
            same = [len(s) > 0 and int(mix(s).sum().view(np.int64)) == mark
                    for s, mark in zip(found, batch.column("set_id").to_pylist())]
            columns = [batch.column(name) for name in ("id", "set_id", "component", "rows")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([s.tobytes() for s in found], pa.binary())],
                                             ["id", "set_id", "component", "rows", "shingles"]).filter(pa.array(same))

    read = texts.join(wanted.hint("shuffle_hash"), texts.doc_id == wanted.id).select(
        "id", "set_id", "component", "rows", "text").mapInArrow(
        read_sets, "id long, set_id long, component long, rows long, shingles binary")

    def by_sets(values: list[list]) -> np.ndarray:
        found = [np.frombuffer(value, dtype=np.uint64) for value in values[0]]
        sizes = np.array([*map(len, found)])
        order = np.argsort(sizes, kind="stable")
        found, sizes = [found[i] for i in order], sizes[order]

        def similar(a: int, b: int) -> bool:
            place = np.searchsorted(found[b], found[a])
            both = int((found[b][np.minimum(place, sizes[b] - 1)] == found[a]).sum())
            return 100 * both >= percent * (int(sizes[a] + sizes[b]) - both)

        labels = np.empty(len(order), dtype=np.int64)
        labels[order] = linked_groups(np.array([group_counts(s) for s in found]), sizes, share, similar)
        return labels

    groups = connected(_links(_in_cells(read, "component"), "component", ["shingles"], by_sets))
    known = points.select("doc_id", "n_shingles", "set_id").join(sets.select("set_id", "id"), "set_id", "left")
    return known.join(groups, "id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of a smaller id; rows without an id stay."""
    groups = near_duplicates(docs, length, percent)
    dropped = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near_duplicates(read_landed(spark, root, "documents"), length=4, percent=85)
