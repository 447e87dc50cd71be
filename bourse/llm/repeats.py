"""Passages that stand more than once in a corpus, by seeds and their extension.

Of every stretch of `length` words the run of `SEED` words with the least hash
is its anchor (winnowing), so equal stretches share their anchor.  Documents
are first joined on their anchors.  Around each anchor that stands at two
places or more, all stretches of `length` words that reach over it are compared,
which extends the match both ways.  Neighbouring stretches found twice join
into maximal repeats.

Texts are dealt to blocks of a bounded size.  A block sends each hash at most
twice, however often it holds it, so a passage that a third of all documents
share weighs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.frames import plain_names
from bourse.llm.words import SPACED, Words, sequence_hashes, small_batches
from bourse.sources.tables import read_landed

#: Words of an anchor.
SEED = 12
#: Bytes of text in a block, on average.
BLOCK_BYTES = 1 << 24
REPEATS = "array<struct<first: int, words: int>>"


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) of each run of `width` values, by its first."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values


class Stretches:
    """All runs of `length` words in a text column: `starts`, their first words, and `anchors`, their anchors' hashes."""

    def __init__(self, texts: pa.Array, length: int):
        self.words, self.length = Words(texts, SPACED, exact=True), length
        seed = min(SEED, length)
        self.seeds = sequence_hashes(self.words.hashes, seed)
        least = sliding(self.seeds, length - seed + 1, np.minimum)
        ends = np.repeat(self.words.rows[1:], np.diff(self.words.rows))[:len(least)]
        self.whole = np.arange(len(least)) + length <= ends
        self.starts, self.anchors, self._least = np.flatnonzero(self.whole), least[self.whole], least

    def anchor_places(self) -> np.ndarray:
        """The hash at each place that anchors a stretch."""
        width = len(self.seeds) - len(self._least)
        around = np.concatenate([np.zeros(width, np.uint64), np.where(self.whole, self._least, 0), np.zeros(width, np.uint64)])
        return self.seeds[(sliding(around, width + 1, np.maximum) == self.seeds) & (self.seeds > 0)]

    def hashes(self) -> np.ndarray:
        """Hash of each stretch."""
        return sequence_hashes(self.words.hashes, self.length)[self.starts]


def _messages(block: int, hashes: list[np.ndarray], buckets: int) -> pa.Table:
    """The block's hashes for each bucket; one that stands at several places is sent twice."""
    values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    parts = np.split(values[order], first[1:]) if len(used) else []
    return pa.table({"bucket": pa.array(used, pa.int64()), "block": pa.array(np.full(len(used), block), pa.int64()),
                     "hashes": pa.array([p.tobytes() for p in parts], pa.binary())})


def _hashes(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(h.as_py(), dtype=np.uint64) for h in table.column("hashes")]


def _seen_twice(table: pa.Table) -> pa.Table:
    """For each block of a bucket: those of its hashes that the bucket got twice or more."""
    parts = _hashes(table)
    hashes, owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    kept = counts[which] > 1
    kept[1:] &= (np.diff(owner) > 0) | (hashes[1:] != hashes[:-1])  # a block's own repeats come back once
    found = np.split(hashes[kept], np.searchsorted(owner[kept], np.arange(1, len(parts))))
    some = [i for i, part in enumerate(found) if len(part)]
    return pa.table({"block": table.column("block").take(pa.array(some, pa.int64())),
                     "hashes": pa.array([found[i].tobytes() for i in some], pa.binary())})


def _answers(table: pa.Table) -> np.ndarray:
    """The hashes that came back to a block, in order."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *_hashes(table)]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _marked(batch: pa.RecordBatch, repeated: np.ndarray, length: int) -> pa.RecordBatch:
    """The batch with its repeats and the text that is left without them."""
    stretches = Stretches(batch.column("text"), length)
    words, starts = stretches.words, stretches.starts
    starts = starts[_among(stretches.hashes(), repeated)]
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    gone = np.cumsum(covered)[:-1] > 0
    removed = np.concatenate([[0], np.cumsum(gone)])[words.rows]

    row = np.searchsorted(words.rows, starts, side="right") - 1
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = (np.diff(starts) > 1) | (np.diff(row) > 0)
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(starts))[:len(first)] - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[first] - words.rows[row[first]], pa.int32()), pa.array(starts[last] - starts[first] + length, pa.int32())],
        names=["first", "words"])
    repeats = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(batch.num_rows + 1)), pa.int32()), spans)

    # Kept words and the byte after each, which becomes the space before the next one.
    kept = np.flatnonzero(~gone)
    owner = np.searchsorted(words.rows, kept, side="right") - 1
    final = np.append(np.diff(owner) > 0, True)[:len(kept)]
    edges = np.zeros(len(words.data) + 2, dtype=np.int64)
    np.add.at(edges, words.first[kept], 1)
    np.add.at(edges, words.last[kept] + np.where(final, 1, 2), -1)
    stays = np.cumsum(edges)[:len(words.data)] > 0
    data = words.data.copy()
    data[words.last[kept[~final]] + 1] = 0x20
    bounds = np.concatenate([[0], np.cumsum(stays)])[words.bounds]
    text = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[stays]))
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(np.diff(words.rows), pa.int64()), pa.array(np.diff(removed), pa.int64()), repeats,
         text.cast(pa.string())], names=[*batch.schema.names, "_words", "_removed", "_repeats", "_kept"])


def with_repeats(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs` (doc_id, text and any others) with _words, the number of words, _repeats,
    the maximal runs of words whose every stretch of `length` words also starts
    elsewhere, here or in another document (`REPEATS`; they may overlap), _removed,
    how many words they cover, and _kept, the other words with a space between them.

    Words are parted by ASCII white space and compared as they are.  A null or empty
    text, or one shorter than `length` words, has no repeats.  Copies are repeats of
    each other.  Two different stretches count as equal with a chance of 2^-64.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    plain = plain_names(docs, "doc_id", "text").withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    by_block = plain.groupBy("_block")
    message, answer = "bucket long, block long, hashes binary", "block long, hashes binary"

    def pieces(table: pa.Table):
        return small_batches(table.select(["_block", "text"]).to_batches(), "text")

    def anchors(table: pa.Table) -> pa.Table:
        found = [Stretches(piece.column("text"), length).anchor_places() for piece in pieces(table)]
        return _messages(table.column("_block")[0].as_py(), found, blocks)

    def extended(table: pa.Table, shared: pa.Table) -> pa.Table:
        known, found = _answers(shared), []
        for piece in pieces(table) if len(known) else ():
            stretches = Stretches(piece.column("text"), length)
            found.append(stretches.hashes()[_among(stretches.anchors, known)])
        return _messages(table.column("_block")[0].as_py() if found else 0, found, blocks)

    def marked(table: pa.Table, shared: pa.Table) -> pa.Table:
        known = _answers(shared)
        return pa.Table.from_batches([_marked(piece, known, length) for piece in small_batches(table.to_batches(), "text")])

    def joined(found: DataFrame):
        return found.groupBy("bucket").applyInArrow(_seen_twice, answer).groupBy("block")

    shared = joined(by_block.applyInArrow(anchors, message))
    repeated = joined(by_block.cogroup(shared).applyInArrow(extended, message))
    schema = plain.withColumns({"_words": F.lit(0).cast("long"), "_removed": F.lit(0).cast("long"),
                                "_repeats": F.lit(None).cast(REPEATS), "_kept": F.lit("")}).schema
    out = by_block.cogroup(repeated).applyInArrow(marked, schema).drop("_block")
    return out.toDF(*docs.columns, "_words", "_removed", "_repeats", "_kept")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with the words of repeats taken out of their texts.  A text
    without repeats stays as it is; one that is all repeats becomes empty."""
    found = with_repeats(plain_names(docs, "doc_id", "text"), length)
    text = F.when(F.col("_removed") > 0, F.col("_kept")).otherwise(F.col("text"))
    names = found.columns[:len(docs.columns)]
    return found.withColumn("text", text).select(*names).toDF(*docs.columns)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are repeats of 35 words or more, and a digest of the rest."""
    found = with_repeats(read_landed(spark, root, "documents").select("doc_id", "text"), length=35)
    return found.select("doc_id", F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"),
                        F.sha2(F.col("_kept").cast("binary"), 256).alias("kept_sha256"), F.col("_repeats").alias("repeats"))
