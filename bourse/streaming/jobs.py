"""Streaming jobs over a folder of landed trade messages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import schemas
from bourse.plans import updates
from bourse.session import fresh_scratch
from bourse.sources.lake import current_loads, read_layer
from bourse.sources.tables import read_landed, table_path
from bourse.streaming.candles import daily_candles, minute_candles
from bourse.streaming.minute_bars import CLOSE_AFTER_SEC, MinuteBars, late_repairs, run_minute_bars
from bourse.streaming.sinks import VersionedTableSink, read_latest
from bourse.streaming.trades import flatten_trades

MINUTE_KEYS = ["symbol", "bucket_start"]
DAILY_KEYS = ["symbol", "trade_date"]
LIVE_VALUES = ["open", "high", "low", "close", "volume", "adj_close"]


def read_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Messages landing as Parquet files in ``folder``, read as a stream with
    the declared schema; ``file_glob`` limits which file names count."""
    reader = spark.readStream.schema(schemas.TRADE_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_candle_stream(spark: SparkSession, source_folder: str, table_path_: str,
                      checkpoint: str, mode: str = "minute", bucket_sec: int = 60,
                      csv_path: str | None = None, file_glob: str | None = None, sink=None) -> None:
    """Fold the landed messages into candles and upsert them into the table.

    ``availableNow`` processes what has landed and stops; rerunning with the
    same checkpoint resumes where the last run ended.  Update mode emits every
    changed candle, including the still-open one at the end of a bounded run.
    ``sink`` takes each batch of candles and its number in place of the table.
    """
    trades = flatten_trades(read_message_stream(spark, source_folder, file_glob), dedupe=False)
    out = daily_candles(trades) if mode == "day" else minute_candles(trades, bucket_sec)
    query = (out.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(sink or VersionedTableSink(table_path_, csv_path))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def message_folder(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """The folder to stream messages from and, for a table of one file, its name."""
    source = table_path(root, "trade_messages")
    if [os.path.basename(f) for f in read_landed(spark, root, "trade_messages").inputFiles()] == [os.path.basename(source)]:
        return root, os.path.basename(source)
    return source, None


def _stream_to_table(spark: SparkSession, root: str, mode: str, keys: list[str],
                     bucket_sec: int = 60) -> DataFrame:
    run_dir = fresh_scratch(spark, f"candles-{mode}")
    table = os.path.join(run_dir, "table")
    source, name = message_folder(spark, root)
    run_candle_stream(spark, source, table, os.path.join(run_dir, "checkpoint"), mode, bucket_sec, file_glob=name)
    return read_latest(spark, table, keys)


def stream_minute_candles(spark: SparkSession, root: str, bucket_sec: int = 60) -> DataFrame:
    """Minute candles as the final table of a bounded streaming run."""
    df = _stream_to_table(spark, root, "minute", MINUTE_KEYS, bucket_sec)
    return df.select("symbol", "bucket_start", "label", "open", "high", "low", "close",
                     "volume", "trades", "adj_close")


def stream_daily_candles(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Daily candles (exchange calendar) as the final table of a bounded run, which also
    upserts them into the daily bronze bars of ``lake``."""
    lake = lake or fresh_scratch(spark, "candles-day")
    table = os.path.join(lake, "candles", "day")
    keep_versions = VersionedTableSink(table)

    def store(candles: DataFrame, batch: int) -> None:
        candles = candles.persist()
        try:
            keep_versions(candles, batch)
            upsert_day_bars(candles, lake, batch)
        finally:
            candles.unpersist()

    source, name = message_folder(spark, root)
    run_candle_stream(spark, source, table, os.path.join(lake, "checkpoints", "daily_candles"), "day", file_glob=name, sink=store)
    return read_latest(spark, table, DAILY_KEYS).select(
        "symbol", "trade_date", "label", "open", "high", "low", "close", "volume", "trades", "adj_close")


def upsert_day_bars(candles: DataFrame, lake: str, batch: int) -> None:
    """Exchange-day candles into the stored daily bars.  A candle replaces the whole bar of its
    day; a batch that is run again after a failure appends the same candles, which
    changes nothing."""
    updates.upsert_candles(candles.select("symbol", F.col("trade_date").alias("date"), *LIVE_VALUES), lake, f"stream-{batch}")


def daily_bars_live(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """The vendor's daily bars kept current by the trade stream.  A ``lake`` that
    holds them already only takes in the messages that landed since."""
    lake = lake or fresh_scratch(spark, "live-bars")
    if not current_loads(spark, lake, "bronze", updates.BARS):
        updates.store_vendor_bars(read_landed(spark, root, "day_aggs"), lake, "vendor")
    stream_daily_candles(spark, root, lake)
    bars = read_layer(spark, lake, "bronze", updates.BARS, lineage=True)
    return bars.select("symbol", "date", *LIVE_VALUES, F.col("_source").alias("source"))


def late_trade_repair(spark: SparkSession, root: str, wait_sec: int = CLOSE_AFTER_SEC) -> DataFrame:
    """Minute candles that late trades corrected, after all landed messages were streamed."""
    lake = fresh_scratch(spark, "minute-bars")
    source, name = message_folder(spark, root)
    run_minute_bars(spark, read_message_stream(spark, source, name), MinuteBars(spark, lake, wait_sec),
                    os.path.join(lake, "checkpoints", "minute_bars"), every=None)
    return late_repairs(spark, lake, wait_sec)


def trades_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of the landed messages, flattened to trades."""
    return flatten_trades(read_landed(spark, root, "trade_messages"))
