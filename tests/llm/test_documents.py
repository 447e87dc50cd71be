"""Operators on documents against plain Python versions, on rows built here."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from bourse.llm import decontamination, mixing, sharding, shingle_join, token_files, toxicity
from bourse.llm.storage import stored

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, target string, _size string"
WORDS = [a + b + c for a in "bdfklmnt" for b in "aeiou" for c in ("n", "r", "st", "é")]


def make_documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or ""), "x", "y")
                                  for i, t in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Random words, with copies, near copies, nulls, blanks, short and very long texts."""
    rng = random.Random(5)
    some = [" ".join(rng.choices(WORDS, k=rng.choice([1, 3, 6, 40, 200]))) for _ in range(60)]
    near = []
    for text in some[:30]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        near.append("\t".join(words).upper())
    few = " ".join(WORDS[:8])  # with a ninth word it shares 4 of 5 shingles of 5 words: 80 percent
    return [None, "", " \n", *some, *near, *some[:9], " ".join(rng.choices(WORDS, k=30_000)), few, f"{few} {WORDS[8]}"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return make_documents(spark, texts)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, texts, length, percent):
    sets = [shingles(text, length) for text in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           shingle_join.near_duplicates(documents, length, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(label) - 9


def test_large_groups_are_searched_in_cells(documents, monkeypatch):
    want = sorted(map(tuple, shingle_join.near_duplicates(documents).collect()))
    monkeypatch.setattr(shingle_join, "CELL", 2)
    assert sorted(map(tuple, shingle_join.near_duplicates(documents).collect())) == want


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(2)
    counts = np.repeat(rng.poisson(4, (40, 64)), 5, axis=0) + rng.poisson(0.2, (200, 64))
    counts = counts[np.argsort(counts.sum(1), kind="stable")].astype("<u4")
    sizes = counts.sum(1).astype(np.int64)
    got = {tuple(sorted(p)) for i, j in shingle_join.possible_pairs(counts, sizes, 0.8) for p in zip(i.tolist(), j.tolist())}
    want = {(i, j) for j in range(200) for i in range(j)
            if np.minimum(counts[i], counts[j]).sum() * 1.8 >= 0.8 * (sizes[i] + sizes[j])}
    assert got == want and want


@pytest.mark.parametrize("part_bytes", [1 << 25, 300])
def test_benchmark_words_equal_a_direct_search(spark, documents, texts, part_bytes):
    items = {1: " ".join(texts[20].split()[:25]), 2: "changed", 3: None, 4: "", 10: texts[40]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.with_matches(documents, benchmark, part_bytes=part_bytes).collect()
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    for row in found:
        own, hit, which = words(row.text), set(), set()
        for item, text in items.items():
            test = words(text)
            size = min(10, len(test))
            windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if test else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    which.add(item)
        assert (row["_words"], row["_n_hit"]) == (len(own), len(hit))
        assert {m.item_id for m in row["_matches"] or []} == which
    kept = decontamination.decontaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(row["_n_hit"] == 0 for row in found)


def test_longest_match_is_reported_once(spark):
    text = " ".join(WORDS[:30])
    docs = make_documents(spark, [f"before {text} after"])
    benchmark = spark.createDataFrame([(7, f"other {text} words")], "item_id long, text string")
    match, = decontamination.with_matches(docs, benchmark).first()["_matches"]
    assert (match.item_id, match.item_word, match.doc_word) == (7, 1, 1)
    assert match.words == len(re.findall(r"\w+", text))


def test_packed_integers_come_back():
    values = np.array([0, 255, 256, 65535, 65536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1, 3], dtype=np.uint32)
    for count in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:count]), count) == values[:count]).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_hold_what_the_tokenizer_gives(spark, texts, name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*texts[:50], "it's 'tis 'S x'll 42a.b—c «É»…", "<|endoftext|> A<|startoftext|>b <|ENDOFTEXT|>", "a b ́c"]
    got = sorted(token_files.token_digests(make_documents(spark, texts), path).collect())
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())), text
        start += len(ids)


def test_shards_are_contiguous_and_even(documents, texts):
    rows = sorted(sharding.balanced_shards(documents, 5).collect())
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    for shard in range(5):
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert max(abs(size - sum(sizes) / 5) for size in sizes) <= max(r.size for r in rows)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(40))) for _ in range(600)]
    rows = mixing.mixed(make_documents(spark, texts)).select(
        "doc_id", "source", size_in_words(), "_source_size", "_target", "_moments").collect()
    assert len(rows) == 600 and all(len(r["_moments"]) <= 3 for r in rows)
    assert all(0 <= m <= 1 for r in rows for m in r["_moments"])
    have = {s: sum(len(texts[r.doc_id].split()) for r in rows if r.source == s) for s in ("s0", "s1", "s2", "s3", None)}
    left, want = dict(zip(have, (5, 2, 1, 5, 2))), {}
    while True:  # share, cap those above, share again
        level = (sum(have.values()) - sum(want.values())) / sum(left.values())
        above = [s for s in left if level * left[s] > 3 * have[s]]
        if not above:
            break
        for s in above:
            want[s] = 3 * have[s]
            del left[s]
    want |= {s: level * left[s] for s in left}
    for source, size in have.items():
        own = [r for r in rows if r.source == source]
        assert own[0]["_source_size"] == size and own[0]["_target"] == pytest.approx(want[source])
        assert sum(r.words * len(r["_moments"]) for r in own) == pytest.approx(want[source], abs=20)


def size_in_words():
    from pyspark.sql import functions as F
    return F.col("_size").alias("words")


def test_training_order_keeps_columns_and_repeats(documents):
    out = mixing.training_order(documents)
    assert out.columns == documents.columns and out.count() > 0


def test_token_files_keep_the_training_order(spark, documents):
    import corpus_pipeline
    mix = stored(corpus_pipeline.mix_sources(spark, documents, ""), "mix")
    want = [r.doc_id for r in sorted(mix.select("_moment", "doc_id").collect())]
    files = corpus_pipeline.write_tokens(spark, mix.repartition(5), "").collect()
    assert [r.doc_id for r in sorted(files, key=lambda r: r.start)] == want
    assert want != sorted(want) and len(set(want)) < len(want)


def test_pairs_of_terms_decide():
    """Made-up labels: term 1 is bad only together with term 2."""
    rng = np.random.default_rng(0)
    has = rng.random((4000, 3)) < 0.5
    label = (has[:, 1] & has[:, 2]).astype(int)
    row, bucket = np.nonzero(has)
    score = toxicity.FactorizationMachine(steps=400).fit(row, bucket, label).score(row, bucket, len(has))
    assert ((score >= 0.5) == label).mean() > 0.99


def test_every_term_in_use_is_learned():
    """Made-up labels: each of 600 rare terms makes a row bad, 600 others don't."""
    row = np.arange(12_000)
    bucket, label = row % 1200, row % 2
    score = toxicity.FactorizationMachine().fit(row, bucket, label).score(row, bucket, len(row))
    assert ((score >= 0.5) == label).all()


def test_toxicity_on_held_out_documents(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=50) + ["grobbel", "snarfing"] * (i % 6 == 0)) for i in range(1200)]
    docs = make_documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(1200)] + [(5000, 1), (None, 1), (3, None)],
                                   "doc_id long, toxic int")
    rows = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    held = [r for r in rows if zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.doc_id < 1200]
    assert len(held) > 200 and all((r["_toxicity"] >= 0.3) == (r.doc_id % 6 == 0) for r in held)
