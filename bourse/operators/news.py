"""Silver headlines and digests, daily news KPIs and headline loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse import schemas
from bourse.functions.text import clean_ws, finance_keyword, unwrap_headline
from bourse.sources.posts import forum_rank


def silver_headlines(bronze: DataFrame) -> DataFrame:
    """Clean bronze headlines: collapse white space, drop empty, dedupe on
    (date, headline) keeping the first in fetch order, add text features.

    ``bronze`` carries ``fetch_seq``; without it the survivor is chosen by
    forum name so that the result stays deterministic.
    """
    order = "fetch_seq" if "fetch_seq" in bronze.columns else "subreddit"
    cleaned = (bronze.withColumn("headline", clean_ws(F.col("headline")))
               .where(F.length("headline") > 0))
    first = (cleaned.groupBy("date", "headline")
             .agg(F.min_by(F.col("subreddit"), F.struct(order, "subreddit")).alias("subreddit"),
                  F.min(order).alias("_order")))
    return (first
            .withColumn("headline_length", F.length("headline").cast("int"))
            .withColumn("word_count", F.size(F.split("headline", " ")).cast("int"))
            .withColumn("has_finance_keyword", finance_keyword(F.col("headline")))
            .withColumn("quality_score", F.when(F.col("date").isNotNull(), 1.0).otherwise(0.0))
            .select("date", "headline", "subreddit", "headline_length", "word_count",
                    "has_finance_keyword", "quality_score", F.col("_order").alias("fetch_seq")))


def daily_news_kpis(silver: DataFrame) -> DataFrame:
    """Per date with headlines: count, mean length, finance share (unrounded)."""
    return (silver.groupBy("date")
            .agg(F.count(F.lit(1)).alias("news_count"),
                 F.avg("headline_length").alias("avg_headline_length"),
                 F.avg(F.col("has_finance_keyword").cast("double")).alias("finance_news_ratio")))


def silver_digests(digests: DataFrame) -> DataFrame:
    """Clean the legacy daily digest row by row (repeated dates stay)."""
    tops = [c for c in schemas.TOP_COLUMNS if c in digests.columns]
    cleaned = digests.select(
        F.try_to_date(F.col("digest_date"), "yyyy-MM-dd").alias("date"),
        F.col("label").cast("bigint").alias("label"),
        *[unwrap_headline(F.col(c)).alias(c) for c in tops])
    kept = F.filter(F.array(*[F.col(c) for c in tops]), lambda x: x != "")
    count = F.size(kept)
    fin = F.size(F.filter(kept, lambda x: finance_keyword(x)))
    total_len = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, x: acc + F.length(x))
    out = (cleaned
           .withColumn("headline_count", count.cast("int"))
           .withColumn("finance_ratio", F.when(count > 0, fin / count).otherwise(0.0))
           .withColumn("avg_length", F.when(count > 0, total_len / count).otherwise(0.0))
           .withColumn("quality_score",
                       F.when(F.col("date").isNotNull() & F.col("label").isin(0, 1)
                              & (count > 0), 1.0).otherwise(0.0)))
    for c in schemas.TOP_COLUMNS:
        if c not in tops:
            out = out.withColumn(c, F.lit(""))
    return out.select("date", "label", "headline_count", "finance_ratio", "avg_length",
                      "quality_score", *schemas.TOP_COLUMNS)


def digest_text(tops: list) -> "F.Column":
    """Join a digest's headlines with single spaces, each trimmed, skipping
    empty ones and ``nan`` in any case."""
    arr = F.transform(F.array(*tops), lambda x: F.trim(F.coalesce(x, F.lit(""))))
    kept = F.filter(arr, lambda x: (x != "") & (F.lower(x) != "nan"))
    return F.array_join(kept, " ")


def daily_top_headlines(news: DataFrame, n: int = 25, skip_nan_any_case: bool = False) -> DataFrame:
    """Per date, the first ``n`` distinct trimmed headlines in code-point order
    as an array ``tops``; empty headlines and ``nan`` are skipped.

    The rank filter becomes a partial top-k ahead of the shuffle, so a very
    busy day ships at most ``n`` headlines per task.
    """
    h = F.trim(F.col("headline"))
    nan_test = (F.lower(h) != "nan") if skip_nan_any_case else (h != "nan")
    distinct = (news.select("date", h.alias("headline"))
                .where(F.col("date").isNotNull() & F.col("headline").isNotNull()
                       & (F.col("headline") != "") & nan_test)
                .distinct())
    w = Window.partitionBy("date").orderBy("headline")
    ranked = distinct.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return (ranked.groupBy("date")
            .agg(F.array_sort(F.collect_list(F.struct("_rn", "headline"))).alias("_t"))
            .select("date", F.transform("_t", lambda x: x["headline"]).alias("tops")))


def tops_to_columns(df: DataFrame, n: int = 25, col: str = "tops") -> DataFrame:
    """Spread an array of headlines to top1..topn, padding with ``""``."""
    return df.withColumns({f"top{i + 1}": F.coalesce(F.get(F.col(col), i), F.lit(""))
                           for i in range(n)}).drop(col)


def merge_forum_tables(tables: list[DataFrame], ranking: list[str] | None = None) -> DataFrame:
    """Union per-forum headline tables (missing columns tolerated) and keep,
    per (date, headline), the best-ranked forum carrying it."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t, allowMissingColumns=True)
    ranked = union.withColumn("_fr", forum_rank(F.col("subreddit"), ranking))
    best = (ranked.groupBy("date", "headline")
            .agg(F.min_by(F.col("subreddit"), F.struct("_fr", "subreddit")).alias("subreddit")))
    return best.select("date", "headline", "subreddit").orderBy("date", "headline")


def incremental_load(existing: DataFrame, incoming: DataFrame, start: _dt.date | None = None,
                     end: _dt.date | None = None) -> DataFrame:
    """Rows to append: incoming rows dated after the existing table's latest
    day and inside [start, end], where given.  Earlier gaps are not refilled.

    The latest day is a scalar subquery: Spark evaluates it once and inlines
    it, so nothing is joined or pulled to the driver."""
    latest = existing.agg(F.max("date")).scalar()
    new = incoming.where(latest.isNull() | (F.col("date") > latest))
    if start is not None:
        new = new.where(F.col("date") >= F.lit(start))
    if end is not None:
        new = new.where(F.col("date") <= F.lit(end))
    return new
