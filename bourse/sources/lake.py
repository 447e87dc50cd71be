"""Layer tables of a lake folder: numbered loads, present rows, compaction, SQL and CSV.

A layer table lives at ``<lake>/<layer>/<table>`` and grows by numbered loads,
each in a folder of its own that is never touched again.  A load in
``_whole=0`` adds rows; one in ``_whole=1`` stands for the whole table, so that
readers pass over all before it.  A load counts from the moment its
``_SUCCESS`` file exists: one that stopped halfway changes nothing.  Replacing
or compacting a table may therefore read the very table it writes.  One job at a
time may write a table.

Rows are stored by the year of their day, those of some large tables by the day
itself, so readers of a date range open only what lies in it.  Each row carries four lineage columns that name the batch which
wrote it.  Folders that later loads made obsolete stay until the storage's own
retention rules remove them; :func:`obsolete_folders` lists them.
"""

from __future__ import annotations

import datetime as _dt
import os
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.flat_files import latest_per_key

# What a load replaces in the loads before it: the rows that share these columns with
# one of its own.  Loads of other tables only add rows.
REPLACES = {
    ("bronze", "stock_prices"): ["symbol", "date"], ("silver", "stock_prices"): ["symbol", "date"],
    ("bronze", "stock_prices_1m"): ["symbol", "bucket_start"], ("silver", "news_reddit"): ["date"],
    ("gold", "daily_market_kpis"): ["symbol", "date"],
}
# A row with this in its column `change` says that its key has no row any more.
REMOVED = "removed"
LINEAGE_COLUMNS = ["_batch_id", "_layer", "_processed_at", "_source"]
# Folder names that Spark reads back as columns.
WHOLE, LOAD, SPAN = "_whole", "_load", "_span"
# Tables whose rows are stored by day instead of by year.
DAILY_TABLES = {("bronze", "trades")}


class Load(NamedTuple):
    """One finished or unfinished load of a table."""

    number: int
    whole: bool
    folder: str


def layer_path(lake: str, layer: str, table: str) -> str:
    return os.path.join(lake, layer, table)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _loads(spark: SparkSession, path: str, finished: bool = True) -> list[Load]:
    """Loads of a table by number."""
    files, pattern = _file_system(spark, f"{path}/{WHOLE}=*/{LOAD}=*" + "/_SUCCESS" * finished)
    found = []
    for status in files.globStatus(pattern) or ():
        whole, number = re.search(rf"{WHOLE}=(\d)/{LOAD}=(\d+)", status.getPath().toString()).groups()
        found.append(Load(int(number), whole == "1", f"{path}/{WHOLE}={whole}/{LOAD}={number}"))
    return sorted(found)


def current_loads(spark: SparkSession, lake: str, layer: str, table: str) -> list[Load]:
    """The loads that hold the table's present rows; none if it was never written."""
    loads = _loads(spark, layer_path(lake, layer, table))
    start = max((load.number for load in loads if load.whole), default=0)
    return [load for load in loads if load.number >= start]


def obsolete_folders(spark: SparkSession, lake: str, layer: str, table: str) -> list[str]:
    """Folders that no reader opens any more."""
    used = {load.folder for load in current_loads(spark, lake, layer, table)}
    return [load.folder for load in _loads(spark, layer_path(lake, layer, table), finished=False) if load.folder not in used]


def stored_bytes(spark: SparkSession, folders: list[str]) -> int:
    """Total size of the files in some folders, from the file system's own figures."""
    return sum(int(files.getContentSummary(path).getLength()) for files, path in (_file_system(spark, f) for f in folders))


def _write(df: DataFrame, lake: str, layer: str, table: str, whole: bool, day: str) -> Load:
    spark, path = df.sparkSession, layer_path(lake, layer, table)
    number = 1 + max((load.number for load in _loads(spark, path, finished=False)), default=0)
    load = Load(number, whole, f"{path}/{WHOLE}={int(whole)}/{LOAD}={number}")
    span = F.year(day) if (layer, table) not in DAILY_TABLES else F.date_format(day, "yyyyMMdd").cast("int")
    # Rows of a span go to as few files as their size asks for.
    (df.withColumn(SPAN, span if day in df.columns else F.lit(0)).hint("rebalance", F.col(SPAN))
     .write.partitionBy(SPAN).parquet(load.folder))
    files, folder = _file_system(spark, load.folder)
    if not any(status.isDirectory() for status in files.listStatus(folder)):  # no rows: keep at least the columns
        spark.createDataFrame([], df.schema).write.parquet(f"{load.folder}/{SPAN}=0")
    return load


def write_layer(df: DataFrame, lake: str, layer: str, table: str, batch_id: str,
                source: str | None = None, append: bool = False, day: str = "date") -> Load:
    """Store rows stamped with batch, layer, time and source, by span of ``day``.

    Without ``append`` they replace the table, which ``df`` may read."""
    stamped = df.withColumns({
        "_batch_id": F.lit(batch_id), "_layer": F.lit(layer),
        "_processed_at": F.current_timestamp(), "_source": F.lit(source).cast("string")})
    return _write(stamped, lake, layer, table, not append, day)


def read_loads(spark: SparkSession, lake: str, layer: str, table: str, after: int = 0,
               since: _dt.date | None = None, until: _dt.date | None = None, day: str = "date") -> DataFrame:
    """All rows of the loads numbered above ``after``, with their load's number, from
    ``since`` to ``until`` where given; only the spans between them are opened."""
    loads = current_loads(spark, lake, layer, table)
    if not loads:
        raise FileNotFoundError(f"no finished load of {layer_path(lake, layer, table)}")
    later = [load for load in loads if load.number > after] or loads[-1:]
    rows = spark.read.option("basePath", layer_path(lake, layer, table)).parquet(*(load.folder for load in later))
    if after >= loads[-1].number:
        rows = rows.where(F.lit(False))
    for bound, is_in in ((since, lambda c, d: c >= d), (until, lambda c, d: c <= d)):
        if bound is not None:
            span = int(f"{bound:%Y%m%d}") if (layer, table) in DAILY_TABLES else bound.year
            rows = rows.where(is_in(F.col(SPAN), span) & is_in(F.col(day), F.lit(bound)))
    return rows.drop(WHOLE, SPAN)


def present_rows(rows: DataFrame, keys: list[str] | None) -> DataFrame:
    """Without the rows that a later load replaced or removed."""
    if keys == ["date"]:  # a load replaces whole days
        last = rows.groupBy("date").agg(F.max(LOAD).alias(LOAD))
        return rows.join(last, ["date", LOAD], "left_semi")
    if keys:
        rows = latest_per_key(rows, keys, [LOAD], [c for c in rows.columns if c not in keys])
    return rows.where(F.col("change") != REMOVED) if "change" in rows.columns else rows


def read_layer(spark: SparkSession, lake: str, layer: str, table: str, lineage: bool = False,
               since: _dt.date | None = None, until: _dt.date | None = None, day: str = "date") -> DataFrame:
    """The present rows of a stored table, from ``since`` to ``until`` where given."""
    rows = read_loads(spark, lake, layer, table, since=since, until=until, day=day)
    several = len(current_loads(spark, lake, layer, table)) > 1
    rows = present_rows(rows, REPLACES.get((layer, table)) if several else None)
    return rows.drop(LOAD) if lineage else rows.drop(LOAD, *LINEAGE_COLUMNS)


def compact_layer(spark: SparkSession, lake: str, layer: str, table: str, day: str = "date") -> bool:
    """Write the present rows, with the lineage they have, as one load; False if the
    table is one load already.

    Readers stay with the old loads until the new one is complete."""
    if len(current_loads(spark, lake, layer, table)) < 2:
        return False
    _write(read_layer(spark, lake, layer, table, lineage=True), lake, layer, table, True, day)
    return True


def layer_sql(spark: SparkSession, lake: str, statement: str, aliases: dict[str, tuple[str, str]],
              args: dict[str, object] | None = None) -> DataFrame:
    """Answer an SQL statement over stored tables, ``aliases`` naming each one's
    (layer, table).  Values go in as ``args``, by the names the statement gives them
    (``:name``), so no value is ever read as SQL.  The aliases are views of this
    session only while the statement is planned."""
    for alias, (layer, table) in aliases.items():
        read_layer(spark, lake, layer, table, lineage=True).createOrReplaceTempView(alias)
    try:
        return spark.sql(statement, args=args or {})
    finally:
        for alias in aliases:
            spark.catalog.dropTempView(alias)


def export_csv(df: DataFrame, path: str) -> str:
    """Write a table as CSV with a header, replacing earlier output."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path
