"""Symbol mentions in headlines, headline sentiment and mention intensity."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.text import sentiment, sentiment_rank

DEFAULT_SYMBOL = "QIX"


def headline_sentiment(silver: DataFrame) -> DataFrame:
    """Keyword sentiment of every cleaned headline (positive wins)."""
    s = sentiment(F.col("headline"))
    return (silver.select("date", "headline", s.alias("sentiment"))
            .withColumn("sentiment_rank", sentiment_rank(F.col("sentiment"))))


def daily_sentiment_counts(classified: DataFrame) -> DataFrame:
    """Headlines of each class per day that has any."""
    classes = ("positive", "neutral", "negative")
    return (classified.groupBy("date")
            .agg(*[F.count_if(F.col("sentiment") == name).alias(name) for name in classes]))


def symbol_lengths(symbols: DataFrame) -> list[int]:
    """Distinct code lengths of the symbols: a handful of small integers, bounded
    by the longest code, never by the number of symbols or headlines."""
    rows = symbols.select(F.length("symbol").alias("n")).where(F.col("n") > 0).distinct().collect()
    return sorted(r["n"] for r in rows)


def symbol_mentions(symbols: DataFrame, headlines: DataFrame,
                    default_symbol: str | None = DEFAULT_SYMBOL) -> DataFrame:
    """(symbol, date, headline) where the upper-cased headline contains the
    symbol as a substring; the default symbol takes every headline.

    Instead of testing every (headline, symbol) pair, each headline emits its
    distinct substrings of the lengths symbols actually have, and those are
    matched to symbols with an equi join.  The work grows with headline text,
    not with headlines x symbols, and the join is exact.  Substrings carry a
    compact key; only those that are symbols get their headline back.
    """
    syms = symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    text = (headlines.where(F.col("headline").isNotNull() & (F.trim("headline") != ""))
            .select("date", "headline").distinct()
            .withColumn("_key", F.sha2(F.to_json(F.struct("date", "headline")), 256)))
    lengths = F.array(*map(F.lit, symbol_lengths(syms))).cast("array<int>")
    up = F.col("_up")
    of_length = lambda n: F.transform(F.sequence(F.lit(1), F.length(up) - n + 1), lambda i: F.substring(up, i, n))
    parts = F.flatten(F.transform(F.filter(lengths, lambda n: n <= F.length(up)), of_length))
    # A plain explode would first build every array once more, to filter empty ones.
    found = (text.select("_key", F.upper("headline").alias("_up"))
             .select("_key", F.explode_outer(F.array_distinct(parts)).alias("symbol")).join(syms, "symbol"))
    if default_symbol:
        listed = syms.where(F.col("symbol") == default_symbol).exists()
        everything = text.where(listed).select(F.lit(default_symbol).alias("symbol"), "date", "headline")
        found = found.where(F.col("symbol") != default_symbol)
    matched = found.join(text, "_key").select("symbol", "date", "headline")
    return matched.unionByName(everything) if default_symbol else matched


def sentiment_distribution(mentions: DataFrame) -> DataFrame:
    """Per symbol and sentiment class: headlines counted, every row included.
    Sentiment is a function of the text, so it is computed on the mention rows
    rather than joined back."""
    s = sentiment(F.col("headline"))
    return (mentions.withColumn("sentiment", s)
            .groupBy("symbol", "sentiment").agg(F.count(F.lit(1)).alias("headlines"))
            .select("symbol", "sentiment", sentiment_rank(F.col("sentiment")).alias("sentiment_rank"),
                    "headlines"))


def mention_intensity(mentions: DataFrame, news_kpis: DataFrame,
                      default_symbol: str | None = DEFAULT_SYMBOL,
                      start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Per (symbol, date): mentions and mentions over the symbol's busiest day.
    The default symbol uses that day's finance share instead.  The maximum is
    taken over all dates before the optional range filter."""
    daily = mentions.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("symbol")
    out = daily.withColumn("intensity", F.col("mentions") / F.max("mentions").over(w))
    if default_symbol:
        fin = news_kpis.select("date", F.col("finance_news_ratio").alias("_fin"))
        out = (out.join(fin, "date", "left")
               .withColumn("intensity", F.when(F.col("symbol") == default_symbol, F.col("_fin"))
                           .otherwise(F.col("intensity")))
               .drop("_fin"))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    return out.select("symbol", "date", "mentions", F.col("intensity").cast("double").alias("intensity"))


def sentiment_vs_return(bars: DataFrame, intensity: DataFrame, symbol: str = DEFAULT_SYMBOL,
                        start: _dt.date | None = None, end: _dt.date | None = None) -> DataFrame:
    """Daily return, mention intensity and its 5-row mean for one symbol, in
    long form (date, series, value).  Returns use the full history; the mean
    is taken after the range filter and the zero fill."""
    w = Window.partitionBy("symbol").orderBy("date")
    one = bars.where((F.col("symbol") == symbol) & F.col("date").isNotNull())
    prev = F.lag("close").over(w)
    rets = one.select("symbol", "date",
                      F.when(prev != 0, (F.col("close") / prev - 1.0) * 100.0).alias("return_pct"))
    if start is not None:
        rets = rets.where(F.col("date") >= F.lit(start))
    if end is not None:
        rets = rets.where(F.col("date") <= F.lit(end))
    inten = intensity.where(F.col("symbol") == symbol).select("date", F.col("intensity").alias("_i"))
    joined = (rets.join(inten, "date", "left")
              .withColumn("intensity", F.coalesce("_i", F.lit(0.0)))
              .withColumn("intensity_ma5", F.avg("intensity").over(w.rowsBetween(-4, 0))))
    return joined.unpivot("date", ["return_pct", "intensity", "intensity_ma5"],
                          "series", "value").select("date", "series", F.col("value").cast("double"))
