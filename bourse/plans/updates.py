"""Stored layer tables that grow load by load, and what each load changed.

Bronze tables only ever gain rows: a corrected bar is appended as the newer
version of its key and keeps its own lineage stamps, and so does the bar that it
replaces.  Silver and gold gain the rows that the new bronze rows reach: a
changed bar its own row and the next sessions whose figures look back on it, a
new post the news figures of its day.  Each gold row says how it changed, so the
table's loads tell each load's effect.
"""

from __future__ import annotations

import datetime as _dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse import schemas
from bourse.functions.numeric import truncate_to_long
from bourse.operators import bars as bar_ops
from bourse.operators import kpis
from bourse.operators import news as news_ops
from bourse.plans import layers
from bourse.session import ensure_checkpoint_dir, fresh_scratch
from bourse.sources import posts as post_source
from bourse.sources.flat_files import BAR_VERSION, versioned_bars
from bourse.sources.lake import (compact_layer, current_loads, export_csv, layer_sql, read_layer, read_loads,
                                 write_layer)

BARS, HEADLINES, POSTS, GOLD = "stock_prices", "news_reddit", "posts", "daily_market_kpis"
# One row per refresh of gold: the last loads of bronze bars and posts that it took in.
PROGRESS = "refreshed_loads"
BAR_KEYS = ["symbol", "date"]
KPI_COLUMNS = [c for c in schemas.GOLD_COLUMNS if c not in (*BAR_KEYS, "computed_at")]
# Calendar days that hold the sessions before a changed bar for nearly every symbol;
# older bars are read for the others alone.
LOOKBACK_DAYS = 21

# How many silver bars of each symbol the quality rules kept out of gold.
HELD_BACK_SQL = """
SELECT bars.symbol, count(*) AS silver_rows, count(kpis.symbol) AS gold_rows,
       count(*) - count(kpis.symbol) AS held_back
FROM bars LEFT JOIN kpis ON kpis.symbol = bars.symbol AND kpis.date = bars.date
GROUP BY bars.symbol
"""
HELD_BACK_TABLES = {"bars": ("silver", BARS), "kpis": ("gold", GOLD)}


def storable_bars(bars: DataFrame) -> DataFrame:
    """Bars in the types of the stored table, whoever made them.

    Volume is stored as a double, as streamed sizes can be fractions.  ``vendor``
    is the version of the vendor's bar that a row holds or replaced, if any."""
    vendor = F.col("vendor") if "vendor" in bars.columns else F.lit(None)
    return bars.select(*[F.col(c).cast("double" if c == "volume" else schemas.BARS[c].dataType).alias(c)
                         for c in schemas.BAR_COLUMNS], vendor.cast(schemas.VENDOR_VERSION).alias("vendor"))


def upsert_bars(bars: DataFrame, lake: str, batch_id: str, source: str) -> None:
    """Append bars, one per symbol and day, as the present version of their keys."""
    write_layer(storable_bars(bars), lake, "bronze", BARS, batch_id, source, append=True)


def upsert_candles(candles: DataFrame, lake: str, batch_id: str) -> None:
    """Append daily candles; each replaces the whole bar of its day.  It keeps the
    version of the vendor's bar, so that only a newer one can take its place again."""
    if current_loads(candles.sparkSession, lake, "bronze", BARS):
        first, last = candles.agg(F.min("date"), F.max("date")).first()
        held = read_layer(candles.sparkSession, lake, "bronze", BARS, since=first, until=last)
        candles = candles.join(held.select(*BAR_KEYS, "vendor"), BAR_KEYS, "left")
    upsert_bars(candles, lake, batch_id, "trade_stream")


def stored_bars(spark: SparkSession, lake: str, since: _dt.date | None = None, until: _dt.date | None = None) -> DataFrame:
    """The present bronze bars, from ``since`` to ``until`` where given."""
    return as_bars(read_layer(spark, lake, "bronze", BARS, since=since, until=until))


def as_bars(stored: DataFrame) -> DataFrame:
    return stored.withColumn("volume", truncate_to_long(F.col("volume"))).select(*schemas.BAR_COLUMNS)


def store_headlines(headlines: DataFrame, lake: str, batch_id: str, source: str) -> None:
    """Append headlines as they are."""
    write_layer(headlines, lake, "bronze", HEADLINES, batch_id, source, append=True)


def append_headlines(spark: SparkSession, headlines: DataFrame, lake: str, batch_id: str, source: str,
                     start: _dt.date | None = None, end: _dt.date | None = None) -> None:
    """Append the headlines in [start, end] of days after the last stored one;
    loaded days stay as they are."""
    stored = bool(current_loads(spark, lake, "bronze", HEADLINES))
    if stored or end or start:
        existing = read_layer(spark, lake, "bronze", HEADLINES) if stored else headlines.limit(0)
        headlines = news_ops.incremental_load(existing, headlines, start, end)
    store_headlines(headlines, lake, batch_id, source)


def store_merged_headlines(spark: SparkSession, tables: list[DataFrame], lake: str, batch_id: str) -> DataFrame:
    """Merge the forums' headline tables into one stored table, with a CSV copy."""
    write_layer(news_ops.merge_forum_tables(tables), lake, "bronze", HEADLINES, batch_id, "forum_posts")
    merged = read_layer(spark, lake, "bronze", HEADLINES)
    export_csv(merged, os.path.join(lake, "exports", HEADLINES))
    return merged.orderBy("date", "headline")


def silver_headlines(bronze: DataFrame) -> DataFrame:
    return news_ops.silver_headlines(bronze).select(*layers.SILVER_NEWS_COLUMNS)


def stored_kpis(spark: SparkSession, lake: str) -> DataFrame:
    """KPIs computed from the stored silver tables."""
    return kpis.gold_daily_kpis(read_layer(spark, lake, "silver", BARS), read_layer(spark, lake, "silver", HEADLINES))


def build_layers(spark: SparkSession, lake: str, batch_id: str) -> None:
    """Silver and gold from the stored bronze bars and headlines, as one batch."""
    write_layer(bar_ops.silver_bars(stored_bars(spark, lake)), lake, "silver", BARS, batch_id)
    write_layer(silver_headlines(read_layer(spark, lake, "bronze", HEADLINES)), lake, "silver", HEADLINES, batch_id)
    write_layer(stored_kpis(spark, lake), lake, "gold", GOLD, batch_id)


def kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or holds with other values, and keys that are gone."""
    old = before.select(*BAR_KEYS, F.struct(*KPI_COLUMNS).alias("_old"))
    new = after.select(*BAR_KEYS, "computed_at", F.struct(*KPI_COLUMNS).alias("_new"))
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed"))
    return (old.join(new, BAR_KEYS, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*BAR_KEYS, "change", *[F.col(f"_new.{c}").alias(c) for c in KPI_COLUMNS], "computed_at"))


def current_kpis(spark: SparkSession, lake: str, since: _dt.date | None = None) -> DataFrame:
    """The gold table after all loads."""
    return read_layer(spark, lake, "gold", GOLD, since=since).select(*schemas.GOLD_COLUMNS)


def vendor_bars(day_aggs: DataFrame) -> DataFrame:
    """One bar per symbol and day of the vendor's files, with its version."""
    return versioned_bars(day_aggs).withColumn("vendor", F.struct(*BAR_VERSION))


def _new_bars(spark: SparkSession, lake: str, day_aggs: DataFrame) -> DataFrame:
    """Bars of the files that are newer than the stored version of their key."""
    bars = vendor_bars(day_aggs)
    if not current_loads(spark, lake, "bronze", BARS):
        return bars
    first, last = bars.agg(F.min("date"), F.max("date")).first()
    held = (read_layer(spark, lake, "bronze", BARS, since=first, until=last)
            .select(*BAR_KEYS, F.col("vendor").alias("_held")))
    return (bars.join(held, BAR_KEYS, "left")
            .where(F.col("_held").isNull() | (F.col("vendor") > F.col("_held"))).drop("_held"))


def store_vendor_bars(day_aggs: DataFrame, lake: str, batch_id: str) -> None:
    """Append the bars of vendor files that are newer than those stored."""
    upsert_bars(_new_bars(day_aggs.sparkSession, lake, day_aggs), lake, batch_id, "flat_files")


def _new_posts(spark: SparkSession, lake: str, posts: DataFrame) -> DataFrame:
    """Posts that aren't stored yet."""
    posts = posts.dropDuplicates(["fetch_seq"])
    if not current_loads(spark, lake, "bronze", POSTS):
        return posts
    first, last = posts.agg(F.min("fetched_day"), F.max("fetched_day")).first()
    held = read_layer(spark, lake, "bronze", POSTS, since=first, until=last, day="fetched_day")
    return posts.join(held.select("fetch_seq"), "fetch_seq", "left_anti")


def reached_sessions(bars: DataFrame) -> DataFrame:
    """Keys of the valid bars whose figures look back on a bar that is ``changed``,
    given each symbol's silver bars from a volatility window before its first change."""
    w = kpis.by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = kpis.valid_bar().cast("int")
    counted = bars.withColumn("_valid", valid).withColumn("_session", F.sum("_valid").over(w))
    # Sessions before the latest change: its reach ends a window later.
    before = F.max(F.when(F.col("changed"), F.col("_session") - F.col("_valid"))).over(w)
    return (counted.withColumn("_before", before)
            .where((F.col("_valid") == 1) & (F.col("_session") <= F.col("_before") + kpis.VOLATILITY_SESSIONS))
            .select(*BAR_KEYS))


def _bars_around(spark: SparkSession, lake: str, changed: DataFrame, since: _dt.date) -> DataFrame:
    """Silver bars of the changed symbols, from enough sessions before their first change."""
    start = since - _dt.timedelta(days=LOOKBACK_DAYS)
    first = changed.groupBy("symbol").agg(F.min("date").alias("_first"))
    near = read_layer(spark, lake, "silver", BARS, since=start).join(first, "symbol")
    before = F.count_if(kpis.valid_bar() & (F.col("date") < F.col("_first")))
    enough = near.groupBy("symbol").agg(before.alias("_n")).where(F.col("_n") >= kpis.VOLATILITY_SESSIONS - 1)
    short = first.join(enough, "symbol", "left_anti")
    older = read_layer(spark, lake, "silver", BARS, until=start - _dt.timedelta(days=1)).join(short, "symbol")
    return (near.unionByName(older).drop("_first")
            .join(changed.withColumn("changed", F.lit(True)), BAR_KEYS, "left"))


def _gold_changes(spark: SparkSession, lake: str, changed: DataFrame, days: DataFrame, since: _dt.date | None,
                  first_day: _dt.date | None) -> DataFrame:
    """KPI rows altered by changed silver bars (their keys, the first one ``since``)
    and by new news on ``days`` (the first one ``first_day``)."""
    found, scope = [], changed
    if since:
        bars = _bars_around(spark, lake, changed, since)
        reached = reached_sessions(bars)
        news = read_layer(spark, lake, "silver", HEADLINES, since=since)
        after = kpis.gold_daily_kpis(bars, news).join(reached, BAR_KEYS, "left_semi")
        scope = reached.union(changed).distinct().checkpoint()
        found.append(kpi_changes(current_kpis(spark, lake, since).join(scope, BAR_KEYS, "left_semi"), after))
    if first_day:
        # Other rows of those days keep all but their news figures.
        held = current_kpis(spark, lake, first_day).join(days, "date", "left_semi").join(scope, BAR_KEYS, "left_anti")
        news = read_layer(spark, lake, "silver", HEADLINES, since=first_day)
        after = kpis.with_news(held, news).withColumn("computed_at", F.current_timestamp())
        found.append(kpi_changes(held, after.select(*schemas.GOLD_COLUMNS)))
    return reduce(DataFrame.unionByName, found)


def refresh(spark: SparkSession, lake: str, day_aggs: DataFrame, posts: DataFrame, batch_id: str) -> DataFrame:
    """Bring the stored tables up to date with newly landed files and posts.

    Returns the KPI rows that this altered.  Rows that were loaded before, or
    that lose against a stored later version, alter nothing.  A load that is
    repeated after a failure completes what is missing."""
    ensure_checkpoint_dir(spark)
    store_vendor_bars(day_aggs, lake, batch_id)
    write_layer(_new_posts(spark, lake, posts), lake, "bronze", POSTS, batch_id, "forum_posts", append=True, day="fetched_day")
    return refresh_gold(spark, lake, batch_id)


def refresh_gold(spark: SparkSession, lake: str, batch_id: str) -> DataFrame:
    """Take the bronze bars and posts stored since the last refresh into silver and
    gold, whoever stored them; returns the altered KPI rows.

    Only the years from a window before the first new bar on are read.  A post's
    day of creation is taken to never change."""
    last, done = _last_loads(spark, lake), _progress(spark, lake)
    first_time = not current_loads(spark, lake, "gold", GOLD)
    new = [read_loads(spark, lake, "bronze", table, after=number) for table, number in zip((BARS, POSTS), done)]

    changed = new[0].select(*BAR_KEYS).distinct()
    since, until = changed.agg(F.min("date"), F.max("date")).first()
    if since or first_time:
        bars = stored_bars(spark, lake, since, until).join(changed, BAR_KEYS, "left_semi")
        write_layer(bar_ops.silver_bars(bars), lake, "silver", BARS, batch_id, append=True)
    days = new[1].select(F.col("fetched_day").alias("date")).distinct()
    first_day, last_day = days.agg(F.min("date"), F.max("date")).first()
    if first_day or first_time:
        posts = read_layer(spark, lake, "bronze", POSTS, since=first_day, until=last_day, day="fetched_day")
        posts = posts.join(days.withColumnRenamed("date", "fetched_day"), "fetched_day", "left_semi")
        write_layer(silver_headlines(post_source.bronze_news(posts)), lake, "silver", HEADLINES, batch_id, append=True)

    if first_time:
        after = stored_kpis(spark, lake)
        changes = kpi_changes(after.limit(0), after)
    elif since or first_day:
        changes = _gold_changes(spark, lake, changed, days, since, first_day)
    else:
        changes = kpi_changes(*[current_kpis(spark, lake).limit(0)] * 2)
    changes = changes.checkpoint()
    write_layer(changes, lake, "gold", GOLD, batch_id, append=True)
    _note_progress(spark, lake, batch_id, last)
    return changes.select(*BAR_KEYS, "change", *KPI_COLUMNS)


def _last_loads(spark: SparkSession, lake: str) -> list[int]:
    """Numbers of the last loads of bronze bars and posts."""
    return [current_loads(spark, lake, "bronze", table)[-1].number for table in (BARS, POSTS)]


def _progress(spark: SparkSession, lake: str) -> list[int]:
    """Numbers of the last loads that gold has taken in."""
    if not current_loads(spark, lake, "gold", PROGRESS):
        return [0, 0]
    return list(read_layer(spark, lake, "gold", PROGRESS).agg(F.max("bars"), F.max("posts")).first())


def _note_progress(spark: SparkSession, lake: str, batch_id: str, loads: list[int]) -> None:
    write_layer(spark.createDataFrame([loads], "bars int, posts int"), lake, "gold", PROGRESS, batch_id, append=True)


def compact(spark: SparkSession, lake: str, batch_id: str) -> DataFrame:
    """Rewrite every stored table that has several loads as one, without replaced rows.
    Run it between loads.

    Returns, per table and year, how many rows the loads had, how many of them a
    later load had replaced, and how many are stored now."""
    days = {("bronze", BARS): "date", ("bronze", HEADLINES): "date", ("bronze", POSTS): "fetched_day",
            ("silver", BARS): "date", ("silver", HEADLINES): "date", ("gold", GOLD): "date"}
    days = {name: day for name, day in days.items() if current_loads(spark, lake, *name)}
    refreshed = bool(current_loads(spark, lake, "gold", PROGRESS))
    if refreshed and _progress(spark, lake) != _last_loads(spark, lake):
        raise RuntimeError("refresh gold before compacting: it has not taken in all stored loads")
    counts = []
    for (layer, table), day in days.items():
        name = F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.year(day).alias("year")
        loaded = read_loads(spark, lake, layer, table).groupBy(*name).agg(F.count("*").alias("loaded_rows"))
        compact_layer(spark, lake, layer, table, day)
        rows = read_layer(spark, lake, layer, table).groupBy(*name).agg(F.count("*").alias("rows"))
        counts.append(loaded.join(rows, ["layer", "table_name", "year"], "left").fillna(0, ["rows"]))
    if refreshed:
        _note_progress(spark, lake, batch_id, _last_loads(spark, lake))
    return reduce(DataFrame.unionByName, counts).select(
        "layer", "table_name", "year", "loaded_rows", (F.col("loaded_rows") - F.col("rows")).alias("replaced_rows"), "rows")


def layer_lineage(spark: SparkSession, lake: str) -> DataFrame:
    """Per stored table and batch: present rows and the days that they span."""
    tables = [("bronze", BARS), ("bronze", HEADLINES), ("silver", BARS), ("silver", HEADLINES), ("gold", GOLD)]
    counts = [read_layer(spark, lake, layer, table, lineage=True)
              .groupBy(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.col("_batch_id").alias("batch_id"))
              .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
              for layer, table in tables]
    return reduce(DataFrame.unionByName, counts)


def held_back_bars(spark: SparkSession, root: str, statement: str = HELD_BACK_SQL,
                   aliases: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Store the layers of a landed folder and answer an SQL statement over them,
    by default how many bars of each symbol the quality rules kept out of gold."""
    lake = fresh_scratch(spark, "sql-lake")
    upsert_bars(layers.bronze_bars(spark, root), lake, "sql", "flat_files")
    append_headlines(spark, layers.bronze_news_full(spark, root), lake, "sql", "forum_posts")
    build_layers(spark, lake, "sql")
    return layer_sql(spark, lake, statement, aliases or HELD_BACK_TABLES)
