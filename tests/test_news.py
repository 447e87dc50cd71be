"""Headline cleaning, sentiment, mentions and digests, checked on built rows
and against direct Python computations over the smallest folder."""

from __future__ import annotations

import datetime as dt

from bourse.operators import news as news_ops
from bourse.operators import sentiment as sent_ops
from bourse.plans import layers, news


def test_silver_headlines_collapse_space_drop_empty_and_dedupe(spark):
    d = dt.date(2024, 5, 1)
    bronze = spark.createDataFrame([
        (d, "Stocks   rally\tagain ", "forum_b", 2),
        (d, "Stocks rally again", "forum_a", 1),   # same after cleaning: first fetched wins
        (d, "   ", "forum_a", 3),             # only white space: dropped
        (d, "Quiet day", "forum_c", 4),
    ], "date date, headline string, subreddit string, fetch_seq bigint")
    got = {r["headline"]: r for r in news_ops.silver_headlines(bronze).collect()}
    assert set(got) == {"Stocks rally again", "Quiet day"}
    assert got["Stocks rally again"]["subreddit"] == "forum_a"
    assert got["Stocks rally again"]["word_count"] == 3
    assert got["Stocks rally again"]["headline_length"] == len("Stocks rally again")
    assert got["Stocks rally again"]["has_finance_keyword"] is True
    assert got["Quiet day"]["has_finance_keyword"] is False


def test_sentiment_positive_wins_over_negative(spark):
    d = dt.date(2024, 5, 1)
    silver = spark.createDataFrame([
        (d, "Shares surge after crash"),   # both lexicons: positive wins
        (d, "Markets tumble"),
        (d, "Committee meets"),
    ], "date date, headline string")
    got = {r["headline"]: (r["sentiment"], r["sentiment_rank"])
           for r in sent_ops.headline_sentiment(silver).collect()}
    assert got == {"Shares surge after crash": ("positive", 1), "Markets tumble": ("negative", 3),
                   "Committee meets": ("neutral", 2)}


def test_symbol_mentions_match_brute_force_substring_search(spark, small):
    symbols = [r["symbol"] for r in news.security_symbols(spark, small).collect()]
    heads = [(r["date"], r["headline"]) for r in layers.silver_news(spark, small).collect()]
    got = {(r["symbol"], r["date"], r["headline"]) for r in news.symbol_mentions(spark, small).collect()}
    want = set()
    for sym in symbols:
        for day, text in heads:
            if text and text.strip() and (sym == "QIX" or sym in text.upper()):
                want.add((sym, day, text))
    assert got == want


def test_daily_digest_takes_first_distinct_headlines_in_text_order(spark):
    d = dt.date(2024, 5, 1)
    headlines = spark.createDataFrame(
        [(d, h, "f") for h in ["b news", "a news", "a news", "", "nan", "c news"]],
        "date date, headline string, subreddit string")
    got = news_ops.daily_top_headlines(headlines, n=2).collect()
    assert [list(r["tops"]) for r in got] == [["a news", "b news"]]
