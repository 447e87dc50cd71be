"""Benchmark passages in training documents, by suffix arrays.

Documents are cut into shards of about a million bytes.  A shard's suffix
array sorts the places of its text by the words that follow them.  Every
suffix of every benchmark item is looked up in it by binary search, which
finds all places where at least a window of the item stands word for word;
neighbouring windows join into the longest verbatim matches.

Only places that open with words that also open a window are sorted: no
other place can be found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.frames import plain_names, with_values
from bourse.llm.storage import stored
from bourse.llm.words import ALPHANUMERIC, Words, sequence_hashes, small_batches
from bourse.sources.tables import read_landed

#: Benchmark text that is broadcast at once; a larger benchmark is searched part by part.
PART_BYTES = 1 << 25
MATCHES = "array<struct<item_id: long, item_word: int, doc_word: int, words: int>>"


class Suffixes:
    """The suffixes of benchmark items that are a window or longer."""

    def __init__(self, item_ids: list[int | None], texts: pa.Array, window: int):
        words = Words(texts, ALPHANUMERIC)
        counts = np.diff(words.rows)
        lengths = np.minimum(counts, window)
        windows = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(counts)), windows)
        self.word = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = lengths[self.item]
        self.item_ids = item_ids
        places = words.rows[:-1][self.item] + self.word
        padded = np.concatenate([words.hashes, np.zeros(window, dtype=np.uint64)])
        self.windows = np.where(np.arange(window) < self.length[:, None], padded[places[:, None] + np.arange(window)], 0)
        self.opening = int(min(4, self.length.min(initial=4)))
        self.openings = np.unique(sequence_hashes(words.hashes, self.opening)[places]) if len(places) else places


def _compare(text: np.ndarray, places: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """-1, 0 or 1: how the text at each place compares with each suffix's window."""
    order = np.zeros(len(places), dtype=np.int8)
    for k in range(suffixes.windows.shape[1]):
        ours, theirs = text[places + k], suffixes.windows[:, k]
        undecided = (order == 0) & (k < suffixes.length)
        order[undecided] = (ours > theirs)[undecided].astype(np.int8) - (ours < theirs)[undecided]
    return order


def find_windows(words: Words, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a place in the words and a suffix whose window stands there:
    the place's row, its word in the shard, and the suffix."""
    window = suffixes.windows.shape[1]
    # Rows are parted by zeros, which no word hashes to in practice, so no match spans two.
    row_of = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    text = np.zeros(len(words.hashes) + window * len(words.rows), dtype=np.uint64)
    at = np.arange(len(words.hashes)) + window * row_of
    text[at] = words.hashes
    opens = sequence_hashes(text, suffixes.opening)[at]
    slot = np.minimum(np.searchsorted(suffixes.openings, opens), max(0, len(suffixes.openings) - 1))
    kept = np.flatnonzero(suffixes.openings[slot] == opens) if len(suffixes.openings) else slot[:0]
    array = kept[np.lexsort([text[at[kept] + k] for k in reversed(range(window))])]
    bounds = []
    for side in (0, 1):  # first place not before, and first place after, each window
        low, high = np.zeros(len(suffixes.item), dtype=np.int64), np.full(len(suffixes.item), len(array))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, max(0, len(array) - 1))
            before = _compare(text, at[array[middle]], suffixes) < side
            low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
        bounds.append(low)
    found = bounds[1] - bounds[0]
    suffix = np.repeat(np.arange(len(found)), found)
    places = array[np.repeat(bounds[0] - np.cumsum(found) + found, found) + np.arange(len(suffix))]
    return row_of[places], places, suffix


def _search(batch: pa.RecordBatch, suffixes: Suffixes) -> pa.RecordBatch:
    """The batch with n_words, and with hits and matches added to those it has."""
    words = Words(batch.column("text"), ALPHANUMERIC)
    rows, places, suffix = find_windows(words, suffixes)
    hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(hit, places, 1)
    np.add.at(hit, places + suffixes.length[suffix], -1)
    hit = np.cumsum(hit)[:-1] > 0
    # Windows of one item that move on together are one match.
    item, shift = suffixes.item[suffix], places - suffixes.word[suffix]
    order = np.lexsort([places, shift, item, rows])
    rows, places, suffix, item, shift = (a[order] for a in (rows, places, suffix, item, shift))
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (np.diff(rows) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(places) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    matches: dict[int, list] = {}
    for i, j in zip(first, last):
        matches.setdefault(int(rows[i]), []).append({
            "item_id": suffixes.item_ids[item[i]], "item_word": int(suffixes.word[suffix[i]]),
            "doc_word": int(places[i] - words.rows[rows[i]]), "words": int(places[j] - places[i] + suffixes.length[suffix[j]])})
    bits, found, n_hit = [], [], np.zeros(batch.num_rows, dtype=np.int64)
    for row, (a, b, old, before) in enumerate(zip(words.rows, words.rows[1:], batch.column("_hits"), batch.column("_matches"))):
        if row in matches or old.is_valid:
            mask = np.packbits(hit[a:b])
            mask = mask | np.frombuffer(old.as_py(), dtype=np.uint8) if old.is_valid else mask
            bits.append(mask.tobytes())
            n_hit[row] = np.unpackbits(mask).sum()
            found.append((before.as_py() or []) + matches.get(row, []))
        else:
            bits.append(None)
            found.append(None)
    return with_values(batch, _words=pa.array(np.diff(words.rows), pa.int64()), _n_hit=pa.array(n_hit),
                       _hits=pa.array(bits, pa.binary()),
                       _matches=pa.array(found, batch.schema.field("_matches").type))


def with_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """`docs` (text and any others) with _words, the number of words, _n_hit, how many of
    them are inside a found window, _hits, a bit for each word (null: none found),
    and _matches, `MATCHES`.

    A window is `window` consecutive words of an item's text, or all of a shorter
    one.  A null or empty text, here or there, has no words and no matches.  An item
    without an id matches under a null id.  Repeated items match one by one.
    """
    spark = docs.sparkSession
    found = docs.withColumns({"_words": F.lit(0).cast("long"), "_n_hit": F.lit(0).cast("long"),
                              "_hits": F.lit(None).cast("binary"),
                              "_matches": F.lit(None).cast(MATCHES)})
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    for part in range(parts):
        items = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").toArrow()
        shared = spark.sparkContext.broadcast(
            Suffixes(items["item_id"].to_pylist(), items["text"].combine_chunks(), window))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                yield _search(batch, shared.value)

        found = found.mapInArrow(search, found.schema)
        if part < parts - 1:
            found = stored(found, "benchmark-matches")
    return found


def decontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no window of any benchmark item, as they are."""
    plain = plain_names(docs, "text")
    kept = with_matches(plain, benchmark, window).filter(F.col("_hits").isNull())
    return kept.select(*plain.columns).toDF(*docs.columns)


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    found = with_matches(docs, read_landed(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform(
        F.filter(F.coalesce("_matches", F.array().cast(MATCHES)), lambda m: m.item_id.isNotNull()),
        lambda m: m.item_id.cast("string"))))
    return found.select("doc_id", F.col("_words").alias("n_words"),
                        F.col("_n_hit").alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        F.col("_hits").isNotNull().alias("contaminated"), F.col("_matches").alias("matches"))
