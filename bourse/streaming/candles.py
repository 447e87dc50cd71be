"""OHLCV candles from trades, for batch and streaming DataFrames.

Trade order inside a candle is event time, then landing offset, then
position in the message, so open and close do not depend on arrival order.
Candles are plain grouped aggregates (partial aggregation map-side), so a
busy symbol is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.streaming.trades import LATENESS, dedupe_stream

EXCHANGE_ZONE = "America/New_York"
DAY_MODES = ("day", "daily", "1d", "d")


def _ohlcv(order: Column) -> list[Column]:
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        # Exact decimal sum: the same volume whatever the order of trades.
        F.sum(F.col("size").cast("decimal(38,10)")).cast("double").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def _order() -> Column:
    return F.struct("ts", "msg_offset", "pos")


def minute_candles(trades: DataFrame, bucket_sec: int = 60,
                   lateness: str = LATENESS) -> DataFrame:
    """Epoch-aligned candles of ``bucket_sec`` seconds per symbol; empty
    buckets give no row.  label is the bucket start as New York wall-clock
    text."""
    src = dedupe_stream(trades, "ts", lateness) if trades.isStreaming else trades
    agg = (src.groupBy("symbol", F.window("ts", f"{int(bucket_sec)} seconds").alias("_w"))
           .agg(*_ohlcv(_order())))
    start = F.col("_w.start")
    return agg.select(
        "symbol", start.alias("bucket_start"),
        F.date_format(F.from_utc_timestamp(start, EXCHANGE_ZONE), "yyyy-MM-dd HH:mm:ss").alias("label"),
        "open", "high", "low", "close", "volume", "trades", F.col("close").alias("adj_close"))


def daily_candles(trades: DataFrame, zone: str = EXCHANGE_ZONE,
                  lateness: str = LATENESS) -> DataFrame:
    """One candle per symbol and exchange calendar day (daylight saving
    aware: days of 23 and 25 hours).  Time is shifted to the exchange's wall
    clock and bucketed by whole days there."""
    local = trades.withColumn("_local", F.from_utc_timestamp("ts", zone))
    src = dedupe_stream(local, "_local", lateness) if trades.isStreaming else local
    agg = (src.groupBy("symbol", F.window("_local", "1 day").alias("_w"))
           .agg(*_ohlcv(_order())))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("_w.start")) / 86_400_000_000).cast("int"))
    return agg.select(
        "symbol", day.alias("trade_date"),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00")).alias("label"),
        "open", "high", "low", "close", "volume", "trades", F.col("close").alias("adj_close"))


def candles(trades: DataFrame, bucket_mode: str | int = 60) -> DataFrame:
    """Dispatch on a bucket mode: seconds, or one of the day modes."""
    if isinstance(bucket_mode, str) and bucket_mode.lower() in DAY_MODES:
        return daily_candles(trades)
    return minute_candles(trades, int(bucket_mode))
