"""Minute bars kept by a running stream, corrected whenever late trades arrive.

Each batch of messages is stored as trades first.  A candle is written when it
closes, some time after its minute ends, and again whenever trades for it
arrive later, however late.  Either way it is computed from the stored trades,
so the stream holds no state, and a batch that runs again after a stop only
stores trades that readers count once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.sources.lake import current_loads, read_layer, write_layer
from bourse.streaming.candles import minute_candles
from bourse.streaming.trades import flatten_trades

TRADES, MINUTES = "trades", "stock_prices_1m"
BUCKET_SEC = 60
# A candle closes this long after its minute ends.
CLOSE_AFTER_SEC = 120
CANDLE_KEYS = ["symbol", "bucket_start"]


def bucket_start(ts: str = "ts") -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / BUCKET_SEC) * BUCKET_SEC)


def stored_trades(spark: SparkSession, lake: str, since: _dt.date | None = None) -> DataFrame:
    """All stored trades, each once, with the minute they belong to."""
    trades = read_layer(spark, lake, "bronze", TRADES, since=since, day="day")
    return trades.dropDuplicates(["msg_offset", "pos"]).withColumn("bucket_start", bucket_start())


class MinuteBars:
    """``foreachBatch`` callable that keeps the trades and minute candles of a lake.

    ``clock`` is the latest arrival seen; ``finished`` counts the candles that
    closed since this object was made."""

    def __init__(self, spark: SparkSession, lake: str, close_after_sec: int = CLOSE_AFTER_SEC):
        self.spark, self.lake = spark, lake
        self.open_for = _dt.timedelta(seconds=BUCKET_SEC + close_after_sec)
        self.finished, self.clock = 0, None

    def _closed_until(self) -> _dt.datetime | None:
        """Start of the first minute that has not been written as closed."""
        if not current_loads(self.spark, self.lake, "bronze", MINUTES):
            return None
        return read_layer(self.spark, self.lake, "bronze", MINUTES).agg(F.max("closed_until")).first()[0]

    def __call__(self, messages: DataFrame, batch: int) -> None:
        trades = flatten_trades(messages, keep=("received_at",)).withColumn("day", F.to_date("ts"))
        load = write_layer(trades, self.lake, "bronze", TRADES, f"stream-{batch}", "trade_stream", append=True, day="day")
        new = self.spark.read.parquet(load.folder)
        clock, first = new.agg(F.max("received_at"), F.min("ts")).first()
        if clock is None:
            return
        self.clock = max(clock, self.clock or clock)
        before, until = self._closed_until(), self.clock - self.open_for
        # Candles that close now, and closed ones that got trades.
        touched = new.select("symbol", bucket_start().alias("bucket_start")).distinct()
        closing = F.lit(True) if before is None else F.col("bucket_start") >= F.lit(before)
        closing &= F.col("bucket_start") <= F.lit(until)
        written = self._write(touched, closing, min(first, before or first), until, f"stream-{batch}")
        self.finished += written.where(closing).count()

    def _write(self, touched: DataFrame | None, closing: Column, first: _dt.datetime, until: _dt.datetime,
               batch: str) -> DataFrame:
        """Store the candles that are ``closing`` or, if closed, ``touched``, from trades since ``first``."""
        trades = stored_trades(self.spark, self.lake, since=first.date() - _dt.timedelta(days=1)).where(
            F.col("ts") >= F.lit(first - _dt.timedelta(seconds=BUCKET_SEC)))
        if touched is not None:
            late = touched.where(F.col("bucket_start") <= F.lit(until)).withColumn("_late", F.lit(True))
            trades = trades.join(late, CANDLE_KEYS, "left").where(closing | F.col("_late"))
        else:
            trades = trades.where(closing)
        rows = minute_candles(trades, BUCKET_SEC).withColumns({
            "closed_until": F.lit(until + _dt.timedelta(microseconds=1)), "date": F.to_date("bucket_start")})
        load = write_layer(rows, self.lake, "bronze", MINUTES, batch, "trade_stream", append=True)
        return self.spark.read.parquet(load.folder)

    def flush(self) -> None:
        """Write the candles that are still open, as they are now."""
        if self.clock is not None:
            until = self.clock - self.open_for
            self._write(None, F.col("bucket_start") > F.lit(until), until, until, "open-candles")


def run_minute_bars(spark: SparkSession, messages: DataFrame, bars: MinuteBars, checkpoint: str,
                    every: str | None = "30 seconds", max_candles: int | None = None,
                    stop: Callable[[], bool] = lambda: False) -> None:
    """Keep the minute bars from a stream of messages until ``stop()`` is true or
    ``max_candles`` have closed, looking for messages ``every`` so often; with None, only
    for those that have landed.  The open candles are written once at the end.  A
    later run with the same checkpoint goes on where this one ended."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = messages.writeStream.foreachBatch(bars).option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        while not query.awaitTermination(1):
            if stop() or (max_candles is not None and bars.finished >= max_candles):
                break
    finally:
        query.stop()
    bars.flush()


def late_repairs(spark: SparkSession, lake: str, close_after_sec: int = CLOSE_AFTER_SEC) -> DataFrame:
    """Stored candles that late trades corrected: how many, close and volume without
    them (null if there were no others), and the candle as it is now."""
    closes = F.col("bucket_start") + F.make_dt_interval(secs=F.lit(BUCKET_SEC + close_after_sec))
    on_time = F.col("received_at") <= closes
    order = F.when(on_time, F.struct("ts", "msg_offset", "pos"))
    late = (stored_trades(spark, lake).groupBy(*CANDLE_KEYS)
            .agg(F.count_if(~on_time).alias("late_trades"), F.max_by("price", order).alias("closed_close"),
                 F.sum(F.when(on_time, F.col("size").cast("decimal(38,10)"))).cast("double").alias("closed_volume"))
            .where(F.col("late_trades") > 0))
    candles = read_layer(spark, lake, "bronze", MINUTES)
    return late.join(candles, CANDLE_KEYS).select(
        *late.columns, "open", "high", "low", "close", "volume", "trades")
