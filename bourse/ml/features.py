"""Numeric scaling and TF-IDF text features, learned from train rows only.

All functions take ``keys``: the columns naming a task (for example
``["symbol"]`` or ``["symbol", "fold"]``).  Rows are identified inside a task
by ``row_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.ml.datasets import NUMERIC_FEATURES, TRAIN, text_key

Z_NAMES = {"daily_return_pct": "z_return", "volatility_5d": "z_volatility",
           "news_count": "z_news_count", "finance_news_ratio": "z_finance_ratio"}
TOKEN_PATTERN = r"(?U)\w{2,}"


def english_stop_words(spark: SparkSession) -> list[str]:
    """The English stop list that ships with Spark ML."""
    from pyspark.ml.feature import StopWordsRemover
    return StopWordsRemover.loadDefaultStopWords("english")


def scaling_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per task: mean and population deviation (0 taken as 1) of each numeric
    feature over train rows, nulls counted as 0."""
    train = rows.where(F.col("role") == TRAIN)
    aggs = []
    for c in NUMERIC_FEATURES:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        aggs += [F.avg(v).alias(f"_mean_{c}"), F.stddev_pop(v).alias(f"_sd_{c}")]
    stats = train.groupBy(*keys).agg(*aggs)
    return stats.select(*keys, *[F.col(f"_mean_{c}") for c in NUMERIC_FEATURES],
                        *[F.when(F.col(f"_sd_{c}") == 0, 1.0).otherwise(F.col(f"_sd_{c}")).alias(f"_sd_{c}")
                          for c in NUMERIC_FEATURES])


def scale(rows: DataFrame, keys: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Add z_* columns: (value - train mean) / train deviation."""
    stats = scaling_stats(rows, keys) if stats is None else stats
    joined = rows.join(stats, keys, "inner")
    for c, z in Z_NAMES.items():
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        joined = joined.withColumn(z, (v - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}"))
    return joined.drop(*[f"_mean_{c}" for c in NUMERIC_FEATURES], *[f"_sd_{c}" for c in NUMERIC_FEATURES])


def text_terms(texts: DataFrame, stop_words: list[str]) -> DataFrame:
    """(text_key, words) for each distinct text that has any: what its terms are made of,
    the lower-cased word runs of 2+ characters without stop words, joined by spaces.

    The terms themselves would take several times the room wherever a text is sent."""
    toks = F.regexp_extract_all(F.lower(F.col("text")), F.lit(TOKEN_PATTERN), 0)
    stops = sorted(set(stop_words or []))
    kept = F.filter(toks, lambda t: ~t.isin(stops)) if stops else toks
    return (texts.select(text_key(F.col("text")).alias("text_key"), F.array_join(kept, " ").alias("words"))
            .where(F.col("words") != "").dropDuplicates(["text_key"]))


def counted_terms(words: DataFrame) -> DataFrame:
    """(text_key, terms) of :func:`text_terms`: (term, tf) of the unigrams and adjacent bigrams."""
    n = F.size("_k")
    bigrams = F.zip_with(F.slice("_k", 1, F.greatest(n - 1, F.lit(1))),
                         F.slice("_k", 2, F.greatest(n - 1, F.lit(1))),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return (words.select("text_key", F.split("words", " ").alias("_k"))
            .select("text_key", F.explode(F.when(n >= 2, F.concat("_k", bigrams)).otherwise(F.col("_k"))).alias("term"))
            .groupBy("text_key", "term").agg(F.count(F.lit(1)).alias("tf"))
            .groupBy("text_key").agg(F.collect_list(F.struct("term", "tf")).alias("terms")))


def term_counts(rows: DataFrame, keys: list[str], terms: DataFrame) -> DataFrame:
    """(keys, row_key, role, term, tf), from the rows' text_key and the ``text_terms`` of
    all texts.  Terms are spread over the rows only while they are read, so
    nothing that is stored grows with the number of symbols."""
    named = terms.join(rows.select("text_key").distinct(), "text_key", "left_semi")
    return (rows.select(*keys, "row_key", "role", "text_key").join(counted_terms(named), "text_key", "inner")
            .select(*keys, "row_key", "role", F.inline("terms")))


def vocabulary(counts: DataFrame, rows: DataFrame, keys: list[str], min_df: int = 3,
               max_features: int = 300, settings: list[tuple[int, int]] | None = None) -> DataFrame:
    """Per task: terms in at least ``min_df`` train rows, the ``max_features``
    most frequent (ties by term), with idf = ln((1 + n) / (1 + df)) + 1,
    where n counts the task's train rows in ``rows``, those without any term too.

    When ``min_df`` / ``max_features`` are task key columns their per-task
    values are used instead of the arguments.  ``settings`` lists
    (max_features, min_df) pairs: term statistics are computed once per task
    and each setting selects its own vocabulary from them; the result then
    carries ``max_features`` and ``min_df`` columns."""
    train = counts.where(F.col("role") == TRAIN)
    n_rows = rows.where(F.col("role") == TRAIN).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = (train.groupBy(*keys, "term")
             .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("_total"))
             .join(n_rows, keys, "inner"))
    vkeys = list(keys)
    if settings:
        setting = F.explode(F.array(*[F.struct(F.lit(mf).alias("max_features"), F.lit(md).alias("min_df"))
                                      for mf, md in settings])).alias("_s")
        stats = stats.select("*", setting).select("*", "_s.*").drop("_s")
        vkeys += ["max_features", "min_df"]
    min_df_col = F.col("min_df") if "min_df" in vkeys else F.lit(min_df)
    max_feat_col = F.col("max_features") if "max_features" in vkeys else F.lit(max_features)
    w = Window.partitionBy(*vkeys).orderBy(F.col("_total").desc(), F.col("term"))
    top = (stats.where(F.col("df") >= min_df_col)
           .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_feat_col))
    return (top.withColumn("idf", F.log((1.0 + F.col("_n")) / (1.0 + F.col("df"))) + 1.0)
            .select(*vkeys, "term", "df", "idf", F.col("_rank").alias("term_index")))


def tfidf_raw(counts: DataFrame, vocab: DataFrame, keys: list[str],
              join_keys: list[str] | None = None) -> DataFrame:
    """(keys, row_key, role, term, weight): sublinear tf times idf, before
    the per-row length normalisation."""
    join_keys = join_keys or keys
    return (counts.join(vocab.select(*keys, "term", "idf"), [*join_keys, "term"], "inner")
            .select(*keys, "row_key", "role", "term",
                    ((1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf")).alias("weight")))


def tfidf_weights(counts: DataFrame, vocab: DataFrame, keys: list[str],
                  join_keys: list[str] | None = None) -> DataFrame:
    """(keys, row_key, role, term, weight): sublinear tf times idf, each row
    scaled to unit Euclidean length over its vocabulary terms.  ``join_keys``
    (default ``keys``) are the task columns the counts carry."""
    of_row = Window.partitionBy(*keys, "row_key")
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(of_row))
    return (tfidf_raw(counts, vocab, keys, join_keys).withColumn("_length", length)
            .where(F.col("_length") > 0)
            .select(*keys, "row_key", "role", "term", (F.col("weight") / F.col("_length")).alias("weight")))
