"""Toxicity scores by a factorization machine over hashed words.

Next to a weight for each word, the model gives each word a short vector;
the product of two words' vectors is the weight of meeting both.  So an insult
can count for more beside the mention of a group than either does alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.frames import plain_names, with_values
from bourse.llm.words import ALPHANUMERIC, Words, mix, small_batches
from bourse.sources.tables import read_landed

BUCKETS = 1 << 22
#: Labelled documents to learn from, at most; they are drawn by a hash of their id.
SAMPLE = 16_000
#: Labelled documents that a term must be in for the model to learn about it.
USES = 3
#: Pairs of document and term that one step of learning looks at.
PAIRS = 1 << 17
STEMS = (4, 5, 6)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)

_LABELLED = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("buckets", pa.list_(pa.int32()))])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def word_buckets(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different terms as (row, bucket) pairs, sorted; with `known`, a
    flag for each bucket, only of those.  Terms are words, and the first `STEMS`
    bytes of words, which inflected forms share."""
    words = Words(column, ALPHANUMERIC)
    rows = np.repeat(np.arange(len(column)), np.diff(words.rows))
    size, value = words.last - words.first + 1, np.zeros(len(rows), dtype=np.uint64)
    found = [(rows, words.hashes)]
    for place in range(max(STEMS)):
        value = value * np.uint64(257) + _LOWER[words.data[np.minimum(words.first + place, words.last)]]
        if place + 1 in STEMS:
            longer = size > place + 1
            found.append((rows[longer], mix(value[longer])))
    pairs = []
    for row, hashes in found:
        bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        if known is not None:
            row, bucket = row[known[bucket]], bucket[known[bucket]]
        pairs.append(row * BUCKETS + bucket)
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


class FactorizationMachine:
    """Logistic regression with pairwise interactions, on sets of terms."""

    def __init__(self, factors: int = 4, penalty: float = 2e-5, steps: int = 200, rate: float = 0.05):
        self.factors, self.penalty, self.steps, self.rate = factors, penalty, steps, rate

    def fit(self, row: np.ndarray, bucket: np.ndarray, label: np.ndarray) -> FactorizationMachine:
        """Learn from (row, bucket) pairs, sorted by row, and a label of 0 or 1 for each row.

        Every term in at least `USES` rows enters the model.  Terms that tell the labels
        apart by themselves move at the full rate, others slower: hundreds of them meet in
        a text, and would drown the few that matter if all moved at once.
        """
        share = np.clip(label.mean() if len(label) else 0.0, 1e-3, 1 - 1e-3)
        uses = np.bincount(bucket, minlength=BUCKETS)
        self.terms = np.flatnonzero(uses >= USES)
        expected = share * uses[self.terms]
        positive = np.bincount(bucket, weights=label[row], minlength=BUCKETS)[self.terms]
        strength = ((positive - expected) ** 2 / np.maximum(expected, 1)) ** 2
        row, term = self._terms(row, bucket)
        speed = np.maximum(len(label) / max(1, len(label), len(row)), strength / (strength + 400))
        self.bias = float(np.log(share / (1 - share)))
        self.weights = np.random.default_rng(1).normal(0, 0.05, (1 + self.factors, len(self.terms))) * speed
        self.weights[0] = 0
        parts = self._parts(row, term, label)
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        bias_first = bias_second = 0.0
        for step in range(1, self.steps + 1):  # Adam, on the terms of one part at a time
            labels, row, term, used = parts[step % len(parts)]
            weights = self.weights[:, used]
            score, totals = self._raw(weights, row, term, len(labels))
            error = (1 / (1 + np.exp(-score)) - labels) / max(1, len(labels))
            slope = np.empty_like(weights)
            slope[0] = np.bincount(term, error[row], len(used))
            for k, total in enumerate(totals, 1):
                slope[k] = np.bincount(term, (error * total)[row], len(used)) - weights[k] * slope[0]
            slope += self.penalty * weights
            first[:, used] = 0.9 * first[:, used] + 0.1 * slope
            second[:, used] = 0.99 * second[:, used] + 0.01 * slope ** 2
            bias_first, bias_second = 0.9 * bias_first + 0.1 * error.sum(), 0.99 * bias_second + 0.01 * error.sum() ** 2
            move = lambda one, two: self.rate * one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
            self.weights[:, used] = weights - speed[used] * move(first[:, used], second[:, used])
            self.bias -= float(move(bias_first, bias_second))
        return self

    @staticmethod
    def _parts(row: np.ndarray, term: np.ndarray, label: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """All rows in parts of about `PAIRS` pairs: labels, each pair's row and term within
        the part, and the part's terms."""
        count, parts = max(1, -(-len(row) // PAIRS)), []
        dealt = (row % count).astype(np.min_scalar_type(count))
        cuts = np.cumsum(np.bincount(dealt, minlength=count))[:-1]
        for part, own in enumerate(np.split(np.argsort(dealt, kind="stable"), cuts)):
            used, place = np.unique(term[own], return_inverse=True)
            parts.append((label[part::count], (row[own] // count).astype(np.int32), place.astype(np.int32), used))
        return parts

    def known(self) -> np.ndarray:
        """A flag for each bucket: whether it is in the model."""
        flags = np.zeros(BUCKETS, dtype=bool)
        flags[self.terms] = True
        return flags

    def _terms(self, row: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.terms):
            return row[:0], bucket[:0]
        slot = np.minimum(np.searchsorted(self.terms, bucket), len(self.terms) - 1).astype(np.int32)
        known = self.terms[slot] == bucket
        return row[known], slot[known]

    def _raw(self, weights: np.ndarray, row: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each row's log-odds, and its sum of each factor."""
        alone = weights[0] - (weights[1:] ** 2).sum(0) / 2
        totals = [np.bincount(row, factor[term], count) for factor in weights[1:]]
        score = self.bias + np.bincount(row, alone[term], count) + sum(total ** 2 for total in totals) / 2
        return np.clip(score, -30, 30), totals

    def score(self, row: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
        """Probability of label 1 for each of `count` rows."""
        return 1 / (1 + np.exp(-self._raw(self.weights, *self._terms(row, bucket), count)[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Learn `labels.toxic` from at most `sample` documents outside the held-out quarter.

    The sample goes through one task.  Rows without a label or id teach nothing; a
    null text has no words.  Without any labelled rows every score is near 0.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    drawn = known.select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, bucket = word_buckets(batch.column("text"))
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), lists],
                                             ["doc_id", "toxic", "buckets"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _LABELLED).sort_by("doc_id").combine_chunks()
        lists = rows["buckets"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
        counts = np.diff(lists.offsets.to_numpy()) if rows.num_rows else np.zeros(0, dtype=int)
        row = np.repeat(np.arange(rows.num_rows, dtype=np.int32), counts)
        model = FactorizationMachine().fit(row, lists.flatten().to_numpy(), rows["toxic"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([model.bias]), pa.array([model.terms.astype("<i8").tobytes()]),
                                          pa.array([model.weights.astype("<f4").tobytes()])], ["bias", "terms", "weights"])

    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "toxic", "text")
    rows = rows.mapInArrow(buckets, "doc_id long, toxic int, buckets array<int>").repartition(1)
    found = rows.mapInArrow(fit, "bias double, terms binary, weights binary").first()
    model = FactorizationMachine()
    model.bias, model.terms = found.bias, np.frombuffer(found.terms, dtype="<i8")
    model.weights = np.frombuffer(found.weights, dtype="<f4").reshape(1 + model.factors, -1)
    return model


def with_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """`docs` (text and any others) with _toxicity, from 0 to 1, of the whole text.
    Null and empty texts get the score of a text without any known word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.withColumn("_toxicity", F.lit(0.0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.known()
        for batch in small_batches(batches, "text"):
            scores = shared.value.score(*word_buckets(batch.column("text"), known), batch.num_rows)
            yield with_values(batch, _toxicity=pa.array(scores))

    return scored.mapInArrow(score, scored.schema)


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The documents that a model of `labels` scores below `limit`, as they are."""
    plain = plain_names(docs, "doc_id", "text")
    kept = with_toxicity(plain, fit_toxicity(plain, labels)).filter(F.col("_toxicity") < limit)
    return kept.select(*plain.columns).toDF(*docs.columns)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; those with `held_out` had no part in the model."""
    docs = read_landed(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_landed(spark, root, "labels"))
    return with_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= 0.3).cast("int").alias("predicted"))
