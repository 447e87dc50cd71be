"""Bronze, silver and gold tables from the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import bars as bar_ops
from bourse.operators import kpis, news
from bourse.session import ensure_checkpoint_dir
from bourse.sources import flat_files, posts
from bourse.sources.tables import read_landed

NEWS_COLUMNS = ["date", "headline", "subreddit"]
SILVER_NEWS_COLUMNS = ["date", "headline", "subreddit", "headline_length", "word_count",
                       "has_finance_keyword", "quality_score"]
DEFAULT_SYMBOL = "QIX"


def bronze_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor flat files as one bronze bar per symbol and trading day."""
    return flat_files.bronze_bars_from_day_aggs(read_landed(spark, root, "day_aggs"))


def bronze_bars_rest(spark: SparkSession, root: str) -> DataFrame:
    """Paged REST responses as bronze bars (rejected pages contribute nothing)."""
    return flat_files.bronze_bars_from_pages(read_landed(spark, root, "bar_pages"))


def rejected_bar_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages that landed no bars, with the days to be fetched again."""
    return flat_files.rejected_pages(read_landed(spark, root, "bar_pages"))


def bar_source_check(spark: SparkSession, root: str) -> DataFrame:
    """Days on which flat files and REST bars disagree or one has no bar."""
    return bar_ops.source_differences(bronze_bars(spark, root), bronze_bars_rest(spark, root))


def bronze_news_full(spark: SparkSession, root: str) -> DataFrame:
    """Bronze headlines with the fetch position of their first occurrence."""
    return posts.bronze_news(read_landed(spark, root, "posts"))


def bronze_news(spark: SparkSession, root: str) -> DataFrame:
    return bronze_news_full(spark, root).select(*NEWS_COLUMNS)


def silver_bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ops.silver_bars(bronze_bars(spark, root))


def silver_news_full(spark: SparkSession, root: str) -> DataFrame:
    return news.silver_headlines(bronze_news_full(spark, root))


def silver_news(spark: SparkSession, root: str) -> DataFrame:
    return silver_news_full(spark, root).select(*SILVER_NEWS_COLUMNS)


def silver_digests(spark: SparkSession, root: str) -> DataFrame:
    return news.silver_digests(read_landed(spark, root, "news_digests"))


def daily_news_kpis(spark: SparkSession, root: str) -> DataFrame:
    return news.daily_news_kpis(silver_news(spark, root))


def gold_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: how did each symbol move each day, and what was the news like."""
    return kpis.gold_daily_kpis(silver_bars(spark, root), silver_news(spark, root))


def next_open_labels(bars: DataFrame) -> DataFrame:
    """label = 1 when the next bar opens higher, else 0 (ties, nulls and the
    last bar included)."""
    w = kpis.by_symbol()
    up = F.lead("open").over(w) > F.col("open")
    return bars.withColumn("label", F.coalesce(up, F.lit(False)).cast("int"))


def bronze_digest(spark: SparkSession, root: str, symbol: str = DEFAULT_SYMBOL,
                  n: int = 25, check_empty: bool = True) -> DataFrame:
    """The daily digest of one symbol from the landed tables."""
    return digest_from(bronze_bars(spark, root), bronze_news(spark, root), symbol, n, check_empty)


def digest_from(bars: DataFrame, headlines: DataFrame, symbol: str = DEFAULT_SYMBOL,
                n: int = 25, check_empty: bool = True) -> DataFrame:
    """The daily digest of one symbol: next-open label and the day's first
    ``n`` distinct headlines (code-point order) as top1..topn.

    A day needs both a bar and a headline.  With ``check_empty`` an empty
    result raises, as a digest without rows is useless for training."""
    bars = bars.where(F.col("symbol") == symbol.strip().upper())
    labels = next_open_labels(bars).select("date", "label")
    tops = news.daily_top_headlines(headlines.select(*NEWS_COLUMNS), n=n)
    out = news.tops_to_columns(labels.join(tops, "date", "inner"), n=n)
    if check_empty:
        ensure_checkpoint_dir(bars.sparkSession)
        out = out.checkpoint()  # the check and the caller read the same rows
        if out.isEmpty():
            raise ValueError(f"digest for {symbol} is empty: no day has both a bar and a headline")
    return out.select("date", "label", *[f"top{i + 1}" for i in range(n)])
