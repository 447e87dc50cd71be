"""News jobs: sentiment, symbol mentions, intensity and headline loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import sentiment as sent
from bourse.plans import layers, market
from bourse.sources import posts
from bourse.sources.tables import read_landed


def headline_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sent.headline_sentiment(layers.silver_news(spark, root))


def daily_sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many cleaned headlines are positive, neutral and negative."""
    return sent.daily_sentiment_counts(headline_sentiment(spark, root))


def security_symbols(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "securities").select(F.col("act_symbol").alias("symbol"))


def symbol_mentions(spark: SparkSession, root: str,
                    default_symbol: str = sent.DEFAULT_SYMBOL) -> DataFrame:
    return sent.symbol_mentions(security_symbols(spark, root), layers.silver_news(spark, root),
                                default_symbol)


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sent.sentiment_distribution(symbol_mentions(spark, root))


def mention_intensity(spark: SparkSession, root: str, start: _dt.date | None = None,
                      end: _dt.date | None = None) -> DataFrame:
    return sent.mention_intensity(symbol_mentions(spark, root), layers.daily_news_kpis(spark, root),
                                  sent.DEFAULT_SYMBOL, start, end)


def sentiment_vs_return(spark: SparkSession, root: str, symbol: str = sent.DEFAULT_SYMBOL,
                        start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    return sent.sentiment_vs_return(market.split_adjusted_bars(spark, root),
                                    mention_intensity(spark, root), symbol, start, end)


def capped_daily_posts(spark: SparkSession, root: str, max_per_day: int = 50,
                       max_total: int | None = None) -> DataFrame:
    return posts.capped_posts(read_landed(spark, root, "posts"), max_per_day, max_total)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Date range of bars, of news and their envelope (three rows)."""
    bars = layers.bronze_bars(spark, root).select(F.lit("bars").alias("dataset"), "date")
    news = layers.bronze_news(spark, root).select(F.lit("news").alias("dataset"), "date")
    both = bars.unionByName(news).where(F.col("date").isNotNull())
    per = both.groupBy("dataset").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    env = per.agg(F.lit("all").alias("dataset"), F.min("first_date").alias("first_date"),
                  F.max("last_date").alias("last_date"))
    return per.unionByName(env)
