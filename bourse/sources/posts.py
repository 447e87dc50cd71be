"""Forum posts landed as bronze headlines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.functions.numeric import epoch_s_to_date
from bourse.functions.text import strip_ws

# Forum preference, best first: used to order capped fetches and to pick the
# source of a headline carried by several forums.
FORUM_RANK = ["tickertalk", "marketchatter", "valuepit", "optionsden", "macrowatch"]


def forum_rank(col: Column, ranking: list[str] | None = None) -> Column:
    """0-based rank of a forum; unknown forums rank after all listed ones."""
    ranking = ranking or FORUM_RANK
    expr = F.lit(len(ranking))
    for i, name in reversed(list(enumerate(ranking))):
        expr = F.when(col == name, F.lit(i)).otherwise(expr)
    return expr


def valid_posts(posts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable posts, one per non-empty post id (the lowest fetch_seq wins).  Only the
    ``columns`` asked for are sent to find it; all, and headline and date, unless asked.

    Dropped: missing or zero creation time, blank titles, and posts created on
    a UTC day other than the day the fetch asked for.  Posts with a null or
    empty id are never treated as repeats.
    """
    usable = (posts
              .withColumn("headline", strip_ws(F.col("title")))
              .withColumn("date", epoch_s_to_date(F.col("created_utc")))
              .where(F.col("created_utc").isNotNull() & (F.col("created_utc") != 0)
                     & F.col("headline").isNotNull() & (F.length("headline") > 0)
                     & (F.col("date") == F.col("fetched_day"))))
    # A post without an id stands for itself, by its place in the fetch.
    post_id = F.nullif(F.col("post_id"), F.lit(""))
    own = F.struct(post_id.alias("id"), F.when(post_id.isNull(), F.col("fetch_seq")).alias("seq"))
    return (usable.groupBy(own.alias("_own"))
            .agg(F.min_by(F.struct(*(columns or usable.columns)), F.col("fetch_seq")).alias("_p")).select("_p.*"))


def bronze_news(posts: DataFrame) -> DataFrame:
    """Bronze headlines: one row per (date, headline) with the forum and the
    fetch position of its first occurrence.  Text is compared exactly."""
    valid = valid_posts(posts, ["date", "headline", "subreddit", "fetch_seq"])
    first = (valid.groupBy("date", "headline")
             .agg(F.min_by(F.struct("subreddit", "fetch_seq"), F.col("fetch_seq")).alias("_f")))
    return first.select("date", "headline", F.col("_f.subreddit").alias("subreddit"),
                        F.col("_f.fetch_seq").alias("fetch_seq"))


def capped_posts(posts: DataFrame, max_per_day: int = 50, max_total: int | None = None,
                 ranking: list[str] | None = None) -> DataFrame:
    """The earliest ``max_per_day`` valid posts per forum and requested day,
    then (optionally) the first ``max_total`` by day, forum rank and time.

    The per-group cut is a ``row_number`` filter, which Spark turns into a
    partial top-k before the shuffle, so a busy forum-day ships at most
    ``max_per_day`` rows per task.
    """
    w = Window.partitionBy("subreddit", "fetched_day").orderBy("created_utc", "fetch_seq")
    kept = (valid_posts(posts)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= max_per_day))
    out = kept.select("fetch_seq", "post_id", "subreddit", "fetched_day", "created_utc", "title")
    if max_total is not None:
        out = (out.withColumn("_fr", forum_rank(F.col("subreddit"), ranking))
               .orderBy("fetched_day", "_fr", "subreddit", "created_utc", "fetch_seq")
               .limit(max_total).drop("_fr"))
    return out
