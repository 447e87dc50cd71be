"""Landed trade-stream messages flattened to one row per trade.

The same function serves batch and streaming DataFrames, so the batch result
is the reference for the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse import schemas

# Trades (and replays of them) this far behind the latest event time seen
# still count; older ones are dropped by the stream.
LATENESS = "1 hour"


def flatten_trades(messages: DataFrame, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trades of ``type == "trade"`` messages: symbol (the subscription),
    msg_offset, pos (index in ``data``), ts (UTC, from epoch ms), price and size
    (0 when missing), and the message's columns named in ``keep``.

    A replayed msg_offset counts once; on a stream, if it comes within
    ``LATENESS`` of the first.  Turn that off before :mod:`bourse.streaming.candles`,
    which drops replays by the time column that its windows need."""
    msgs = messages.dropDuplicates(["msg_offset"]) if dedupe and not messages.isStreaming else messages
    parsed = (msgs.withColumn("_m", F.from_json("message", schemas.TRADE_MESSAGE_BODY))
              .where(F.col("_m.type") == "trade"))
    flat = parsed.select(F.col("subscription").alias("symbol"), "msg_offset", *keep,
                         F.posexplode("_m.data").alias("pos", "_t"))
    trades = flat.select(
        "symbol", "msg_offset", F.col("pos").cast("int").alias("pos"),
        F.timestamp_millis(F.col("_t.t")).alias("ts"),
        F.col("_t.p").cast("double").alias("price"),
        F.coalesce(F.col("_t.v"), F.lit(0.0)).cast("double").alias("size"), *keep,
    ).where(F.col("ts").isNotNull())
    return dedupe_stream(trades) if dedupe and messages.isStreaming else trades


def dedupe_stream(trades: DataFrame, time_col: str = "ts", lateness: str = LATENESS) -> DataFrame:
    """Streaming replay check: a (msg_offset, pos) seen before within the
    watermark on ``time_col`` is dropped; state older than it is evicted."""
    return (trades.withWatermark(time_col, lateness)
            .dropDuplicatesWithinWatermark(["msg_offset", "pos"]))
