"""Training rows per symbol and their time-based roles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse import schemas
from bourse.operators import news as news_ops
from bourse.operators import splits as split_ops
from bourse.plans import layers, updates
from bourse.session import ensure_checkpoint_dir
from bourse.sources.lake import current_loads, read_layer
from bourse.sources.tables import read_landed

INDEX_SYMBOL = "QIX"
HOLDOUT_YEAR = 2025
TRAIN, TEST, VALIDATE = "train", "test", "validate"
NUMERIC_FEATURES = ["daily_return_pct", "volatility_5d", "news_count", "finance_news_ratio"]
TRAINING_COLUMNS = ["symbol", "date", "label", "text", *NUMERIC_FEATURES]
DIGEST = "news_combined"


@dataclass(frozen=True)
class TrainingTables:
    """What models are trained from: bronze bars and headlines, split filings, silver
    headlines and digests, and gold KPIs."""

    bars: DataFrame
    splits: DataFrame
    headlines: DataFrame
    silver_headlines: DataFrame
    digests: DataFrame
    gold: DataFrame

    @cached_property
    def daily_news(self) -> DataFrame:
        """Per date the text of ``daily_text``, its key and the news features, stored once for
        all steps of a model job: both come from one pass over the headlines."""
        ensure_checkpoint_dir(self.bars.sparkSession)
        kpis = news_ops.daily_news_kpis(self.silver_headlines).select("date", "news_count", "finance_news_ratio")
        return daily_text(self).withColumn("text_key", text_key(F.col("text"))).join(kpis, "date", "full").checkpoint()

    @property
    def daily_texts(self) -> DataFrame:
        """``daily_text`` with its key."""
        return self.daily_news.where(F.col("text_key").isNotNull()).select("date", "text", "text_key")


def landed_tables(spark: SparkSession, root: str) -> TrainingTables:
    """Computed from the landed tables of a folder."""
    return TrainingTables(layers.bronze_bars(spark, root), read_landed(spark, root, "splits"), layers.bronze_news(spark, root),
                          layers.silver_news(spark, root), layers.silver_digests(spark, root), layers.gold_daily_kpis(spark, root))


def stored_tables(spark: SparkSession, lake: str, splits: DataFrame) -> TrainingTables:
    """Read from the stored layers; headlines that have no silver table yet are cleaned here."""
    headlines = read_layer(spark, lake, "bronze", updates.HEADLINES)
    cleaned = current_loads(spark, lake, "silver", updates.HEADLINES)
    silver = read_layer(spark, lake, "silver", updates.HEADLINES) if cleaned else updates.silver_headlines(headlines)
    return TrainingTables(updates.stored_bars(spark, lake), splits, headlines, silver,
                          read_layer(spark, lake, "silver", DIGEST), updates.current_kpis(spark, lake))


def text_key(col) -> "F.Column":
    """A compact key standing for a whole text (the first 16 bytes of the SHA-256 of its UTF-8
    bytes), so that long texts are neither shuffled as keys nor stored with every row that has them."""
    return F.substring(F.unhex(F.sha2(col, 256)), 1, 16)


def training_set_gold(tables: TrainingTables, symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Training rows for the index: its gold KPIs joined to the cleaned
    digest (label 0/1, quality 1, non-empty text).  A date listed twice in the
    digest gives two rows."""
    return (tables.gold.where(F.col("symbol") == symbol).join(digest_text(tables), "date", "inner")
            .select("date", "label", "text", "daily_return_pct", "volatility_5d", "news_count", "finance_news_ratio"))


def digest_text(tables: TrainingTables) -> DataFrame:
    """Label and text of each usable digest that has any text."""
    return (tables.digests.where(F.col("label").isin(0, 1) & (F.col("quality_score") == 1.0))
            .select("date", F.col("label").cast("int").alias("label"),
                    news_ops.digest_text([F.col(c) for c in schemas.TOP_COLUMNS]).alias("text"))
            .where(F.col("text") != ""))


def daily_text(tables: TrainingTables, n: int = 25) -> DataFrame:
    """Per date the first ``n`` distinct headlines (code-point order, empty and
    exact ``nan`` skipped) joined by spaces, ``nan`` in any case left out."""
    tops = news_ops.daily_top_headlines(tables.headlines, n=n)
    kept = F.filter("tops", lambda x: F.lower(x) != "nan")
    return tops.select("date", F.array_join(kept, " ").alias("text"))


def all_texts(tables: TrainingTables, with_index: bool = True) -> DataFrame:
    """Every text of any training row, by day and not by symbol; ``with_index`` the digests' too."""
    texts = tables.daily_texts.select("text")
    return (texts.union(digest_text(tables).select("text")) if with_index else texts).distinct()


def training_set_symbol(tables: TrainingTables, symbols: list[str] | None = None,
                        exclude: tuple[str, ...] = (INDEX_SYMBOL,)) -> DataFrame:
    """Per symbol and day with headlines: the features of ``symbol_features`` and the text itself."""
    return symbol_features(tables, symbols, exclude, "text").where(F.col("text").isNotNull()).select(*TRAINING_COLUMNS)


def symbol_features(tables: TrainingTables, symbols: list[str] | None = None,
                    exclude: tuple[str, ...] = (INDEX_SYMBOL,), text: str = "text_key") -> DataFrame:
    """Per symbol and day: next-open label, return, 5-row volatility of returns, news
    features and the key of the day's headline text, or with "text" that text itself;
    null on days without any."""
    events = split_ops.split_events(tables.bars, tables.splits)
    bars = split_ops.adjust_for_splits(tables.bars, events).where(F.col("date").isNotNull())
    if symbols is not None:
        bars = bars.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
    elif exclude:
        bars = bars.where(~F.col("symbol").isin(list(exclude)))
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    rows = (bars
            .withColumn("label", F.coalesce(F.lead("open").over(w) > F.col("open"), F.lit(False)).cast("int"))
            .withColumn("daily_return_pct", F.when(prev != 0, (F.col("close") - prev) / prev * 100.0))
            .withColumn("volatility_5d", F.stddev_samp("daily_return_pct").over(w.rowsBetween(-4, 0))))
    news = tables.daily_news.select("date", text, "news_count", "finance_news_ratio")
    return (rows.join(news, "date", "left")
            .select("symbol", "date", "label", text, "daily_return_pct", "volatility_5d",
                    F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
                    F.coalesce("finance_news_ratio", F.lit(0.0)).alias("finance_news_ratio")))


def training_rows(tables: TrainingTables, symbols: list[str] | None = None,
                  exclude: tuple[str, ...] = (INDEX_SYMBOL,)) -> DataFrame:
    """Rows of ``training_set_symbol`` with their texts' keys and a row number."""
    return with_row_key(symbol_features(tables, symbols, exclude).where(F.col("text_key").isNotNull()))


def all_training_rows(tables: TrainingTables, symbols: list[str] | None = None,
                      index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """Training rows of every symbol; the index symbol uses its digest rows."""
    wanted = None if symbols is None else [s.strip().upper() for s in symbols]
    parts = (symbol_features(tables, [s for s in wanted if s != index_symbol] if wanted is not None else None,
                             exclude=(index_symbol,)).where(F.col("text_key").isNotNull()))
    if wanted is None or index_symbol in wanted:
        parts = parts.unionByName(training_set_gold(tables, index_symbol).select(
            F.lit(index_symbol).alias("symbol"), "date", "label", text_key(F.col("text")).alias("text_key"),
            "daily_return_pct", "volatility_5d", F.col("news_count").cast("bigint"), "finance_news_ratio"))
    return with_row_key(parts)


def with_row_key(rows: DataFrame) -> DataFrame:
    """A deterministic per-symbol row number (dates can repeat for the index)."""
    w = Window.partitionBy("symbol").orderBy("date", "label", "text_key")
    return rows.withColumn("row_key", F.row_number().over(w))


def temporal_roles(rows: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """Role per row: train before the holdout year, test in it; later years
    are left out.  A symbol without rows in that year uses its latest year."""
    w = Window.partitionBy("symbol")
    yr = F.year("date")
    has = F.max(F.when(yr == holdout_year, 1).otherwise(0)).over(w)
    y = F.when(has == 1, F.lit(holdout_year)).otherwise(F.max(yr).over(w))
    out = rows.withColumn("holdout_year", y.cast("int"))
    return (out.withColumn("role", F.when(yr < F.col("holdout_year"), TRAIN)
                           .when(yr == F.col("holdout_year"), TEST))
            .where(F.col("role").isNotNull()))


def time_series_folds(train_rows: DataFrame, n_splits: int = 5) -> DataFrame:
    """Expanding folds per symbol over train rows in date order: with
    t = n div (n_splits + 1), fold k validates on the t rows starting at
    n - (n_splits - k) * t and trains on every earlier row."""
    return in_folds(with_places(train_rows), n_splits)


def with_places(train_rows: DataFrame) -> DataFrame:
    """Each row's place in its symbol's date order, and the symbol's number of rows."""
    w = Window.partitionBy("symbol").orderBy("date", "row_key")
    ws = Window.partitionBy("symbol")
    return train_rows.withColumn("_pos", F.row_number().over(w) - 1).withColumn("_n", F.count(F.lit(1)).over(ws))


def in_folds(pos: DataFrame, n_splits: int) -> DataFrame:
    """The folds of rows that know their place; each row once for every fold that it is in."""
    t = F.floor(F.col("_n") / (n_splits + 1))
    folds = pos.withColumn("_t", t).where(F.col("_t") > 0).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))))
    start = F.col("_n") - (n_splits - F.col("fold")) * F.col("_t")
    role = (F.when(F.col("_pos") < start, F.lit(TRAIN))
            .when(F.col("_pos") < start + F.col("_t"), F.lit(VALIDATE)))
    return (folds.withColumn("role", role).where(F.col("role").isNotNull())
            .withColumn("fold", F.col("fold").cast("int"))
            .drop("_pos", "_n", "_t"))
