"""Repeated passages, whitening and conversation repair against plain Python versions."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import dialogue, repeats, whitening

WORDS = [a + b for a in "bdfklmnt" for b in ("an", "est", "ir", "ö")]


@pytest.fixture(scope="module")
def texts():
    """Random words with shared passages, copies, periodic and very long texts, nulls and blanks."""
    rng = random.Random(9)
    some = [" ".join(rng.choices(WORDS, k=rng.choice([1, 11, 12, 30, 90]))) for _ in range(50)]
    shared = [" ".join(rng.choices(WORDS, k=k)) for k in (11, 12, 13, 40)]
    mixed = [f"{a}\t{rng.choice(shared)}\n{b}" for a, b in zip(some, some[7:])]
    return [None, "", " \n ", *some, *mixed, *some[:5], "ban " * 50, "ban kest " * 30, some[9].upper(),
            " ".join(rng.choices(WORDS, k=20_000)) + " " + shared[3], shared[1], shared[0]]


@pytest.mark.parametrize("length, block", [(12, 1 << 24), (12, 900), (15, 5000), (3, 5000)])
def test_repeats_equal_counted_windows(spark, texts, length, block):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _words string")
    rows = {r[0]: r for r in repeats.with_repeats(docs, length, block).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    for i, own in enumerate(words):
        found = [k for k in range(len(own) - length + 1) if seen[tuple(own[k:k + length])] > 1]
        gone = {k + j for k in found for j in range(length)}
        _, text, _, n_words, removed, spans, kept = rows[i]
        assert (text, n_words, removed) == (texts[i], len(own), len(gone))
        assert kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert [k for s in spans for k in range(s.first, s.first + s.words - length + 1)] == found


def test_texts_without_repeats_stay_as_they_are(spark):
    docs = spark.createDataFrame([(1, "a  b\tc", 5), (2, "d e f g", 6), (3, "x d e f g", 7), (None, None, 8)],
                                 "doc_id long, text string, n int")
    got = repeats.without_repeats(docs, 3)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "a  b\tc", 5), (2, "", 6), (3, "x", 7), (None, None, 8)}


@pytest.mark.parametrize("often", [1, 300])
def test_whitened_vectors_equal_a_direct_computation(spark, often):
    values = np.random.default_rng(3).normal(size=(200, 6)) @ np.random.default_rng(4).normal(size=(6, 6))
    values = np.concatenate([values, np.repeat(values[:1], often, axis=0)])
    odd = [(-1, None), (-2, []), (-3, [1.0, None] * 3), (-4, [float("nan")] * 6), (-5, [float("inf")] * 6), (-6, [1.0])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(values)), *odd], "_deviation long, embedding array<double>")
    found, fit = whitening.with_whitened(table, components=4)
    rows = {r[0]: r for r in found.collect()}
    grid = np.floor(values * 64).astype(np.int64) + 1_000_000
    n, sums = len(grid), grid.sum(0)
    variances, directions = np.linalg.eigh(np.cov((grid - grid.mean(0)).T, bias=True))
    want = (grid - grid.mean(0)) @ directions[:, :1:-1] / np.sqrt(variances[:1:-1])
    got = np.array([rows[i]["_whitened"] for i in range(n)])
    assert len(rows) == n and np.allclose(np.abs(got), np.abs(want), atol=1e-8)
    assert np.allclose(got.T @ got / n, np.eye(4), atol=1e-9) and fit.error < 1e-9
    assert [rows[i][3] for i in range(n)] == [sum(int(n * x - s) ** 2 for x, s in zip(row, sums)) for row in grid]


def test_equal_vectors_and_no_vectors_have_no_components(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    found, fit = whitening.with_whitened(table)
    assert fit.count == 3 and [r["_whitened"] for r in found.collect()] == [[], [], []]
    found, fit = whitening.with_whitened(table.limit(0))
    assert fit is None and found.count() == 0


def test_deviations_beyond_a_long_are_null():
    fit = whitening.Whitening(2 ** 33, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert fit.deviations(np.array([[1, 0], [0, 0]])) == [None, 0]


def cheapest(codes):
    """All edits in order of cost and letters, until some give a sound conversation."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if at == len(codes) and last in ("", "a"):
            return cost, letters
        if (at, last) in seen:
            continue
        seen.add((at, last))
        answer = after[last][-1]
        heapq.heappush(heap, (cost + 2, letters + "I", at, answer))
        if at < len(codes):
            heapq.heappush(heap, (cost + 3, letters + "D", at + 1, last))
            if codes[at] != "-":
                cut = codes[at].isupper()
                heapq.heappush(heap, (cost + 2 + cut, letters + "R", at + 1, answer))
                if codes[at].lower() in after[last]:
                    heapq.heappush(heap, (cost + cut, letters + "K", at + 1, codes[at].lower()))


def test_auction_finds_the_cheapest_edits_with_the_first_letters():
    rng = random.Random(1)
    for _ in range(2000):
        codes = "".join(rng.choices("uasxUASX-", weights=[6, 6, 1, 1, 2, 2, 1, 1, 2], k=rng.randrange(12)))
        assert dialogue.cheapest_edits(codes) == cheapest(codes), codes
    assert dialogue.cheapest_edits("ua" * 5000) == (0, "K" * 10_000)


def test_conversations_are_repaired(spark):
    # Made-up messages with faults put in.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "user", "It is so"),
            (1, 6, "user", " "), (2, None, None, None), (3, 1, "assistant", "Yes."), (None, 1, "user", "Why?")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: r for r in dialogue.repaired_conversations(table).collect()}
    first = got[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (3, 1, 1, 1, 3)
    assert (first.cost, first.audit) == (9, "KKDRD")
    assert [tuple(m) for m in first.messages] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "It is so")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].messages) == (0, 1, "D", [])
    assert [tuple(m) for m in got[3].messages] == [("user", ""), ("assistant", "Yes.")]
    assert got[None].audit == "KI" and dialogue.repaired_conversations(table.limit(0)).count() == 0
    assert dialogue.repair_digests(table).filter(F.col("repaired_sha256").isNull()).count() == 0
