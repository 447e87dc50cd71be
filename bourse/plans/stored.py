"""Jobs that build one layer table from a landed folder, store it and return what was stored.

``lake`` names the folder of the stored layers; without it a new one is made in the
shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.plans import layers, updates
from bourse.session import fresh_scratch
from bourse.sources.lake import read_layer, write_layer
from bourse.sources.tables import read_landed

BARS_REST, DIGEST = "stock_prices_rest", "news_combined"


def _store(rows: DataFrame, lake: str | None, layer: str, table: str, source: str | None = None) -> DataFrame:
    """Replace a layer table and read it back."""
    lake = lake or fresh_scratch(rows.sparkSession, "lake")
    write_layer(rows, lake, layer, table, f"{layer}-{table}", source)
    return read_layer(rows.sparkSession, lake, layer, table)


def bronze_bars(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """One bar per symbol and trading day from the vendor's flat files."""
    bars = updates.storable_bars(updates.vendor_bars(read_landed(spark, root, "day_aggs")))
    return updates.as_bars(_store(bars, lake, "bronze", updates.BARS, "flat_files"))


def bronze_bars_rest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The same from paged REST responses, in a table of their own."""
    return _store(layers.bronze_bars_rest(spark, root), lake, "bronze", BARS_REST, "rest_pages")


def bronze_news(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Dated headlines of usable forum posts."""
    headlines = _store(layers.bronze_news_full(spark, root), lake, "bronze", updates.HEADLINES, "forum_posts")
    return headlines.select(*layers.NEWS_COLUMNS)


def bronze_digest(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The index's daily digest."""
    return _store(layers.bronze_digest(spark, root), lake, "bronze", DIGEST, "bronze")


def silver_bars(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Bars with their quality flags."""
    return _store(layers.silver_bars(spark, root), lake, "silver", updates.BARS)


def silver_news(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Cleaned headlines with their features."""
    return _store(layers.silver_news(spark, root), lake, "silver", updates.HEADLINES)


def silver_digests(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The cleaned legacy digest."""
    return _store(layers.silver_digests(spark, root), lake, "silver", DIGEST)


def gold_daily_kpis(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Daily market KPIs per symbol."""
    return _store(layers.gold_daily_kpis(spark, root), lake, "gold", updates.GOLD)
