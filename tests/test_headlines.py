"""Bronze and silver headlines against a direct Python computation from
the landed posts (Python's str.strip / str.split use the same Unicode
white-space rule), on the smallest folder and the odd folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bourse.functions.text import FINANCE_KEYWORDS
from bourse.plans import layers
from bourse.sources.posts import valid_posts
from bourse.sources.tables import read_landed


def direct_bronze(posts) -> dict:
    usable = []
    for p in posts:
        if p["created_utc"] in (None, 0) or p["title"] is None:
            continue
        headline = p["title"].strip()
        day = dt.datetime.fromtimestamp(p["created_utc"], dt.timezone.utc).date()
        if not headline or day != p["fetched_day"]:
            continue
        usable.append((p, headline, day))
    first_by_id = {}
    rest = []
    for p, headline, day in usable:
        if p["post_id"]:
            best = first_by_id.get(p["post_id"])
            if best is None or p["fetch_seq"] < best[0]["fetch_seq"]:
                first_by_id[p["post_id"]] = (p, headline, day)
        else:
            rest.append((p, headline, day))
    out = {}
    for p, headline, day in list(first_by_id.values()) + rest:
        key = (day, headline)
        if key not in out or p["fetch_seq"] < out[key][1]:
            out[key] = (p["subreddit"], p["fetch_seq"])
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_headlines_match_direct_computation(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    posts = read_landed(spark, root, "posts").collect()
    bronze = direct_bronze(posts)
    got_bronze = {(r["date"], r["headline"]): r["subreddit"] for r in layers.bronze_news(spark, root).collect()}
    assert got_bronze == {k: v[0] for k, v in bronze.items()}

    silver = {}
    for (day, headline), (forum, seq) in bronze.items():
        clean = " ".join(headline.split())
        if not clean:
            continue
        key = (day, clean)
        if key not in silver or seq < silver[key][1]:
            silver[key] = (forum, seq)
    got = {(r["date"], r["headline"]): r for r in layers.silver_news(spark, root).collect()}
    assert set(got) == set(silver)
    for (day, clean), (forum, _) in silver.items():
        row = got[(day, clean)]
        assert row["subreddit"] == forum
        assert row["headline_length"] == len(clean)
        assert row["word_count"] == len(clean.split(" "))
        assert row["has_finance_keyword"] == any(k in clean.lower() for k in FINANCE_KEYWORDS)
        assert row["quality_score"] == 1.0


def test_only_what_is_asked_of_a_post_is_kept_with_it(spark):
    day = dt.date(2024, 3, 4)  # made-up posts, one fetched twice
    posts = spark.createDataFrame([("a1", "valuepit", 1709550000, title, day, seq) for title, seq in ((" Later ", 7), (" First ", 3))],
                                  "post_id string, subreddit string, created_utc long, title string, fetched_day date, fetch_seq long")
    kept = valid_posts(posts, ["date", "headline"])
    assert kept.columns == ["date", "headline"]
    assert [tuple(r) for r in kept.collect()] == [(day, "First")]
