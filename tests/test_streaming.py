"""Trade flattening and candles: built messages against a direct
computation, and the bounded streaming run against the batch result."""

from __future__ import annotations

import datetime as dt
import json

from helpers import same_rows

from bourse import schemas
from bourse.sources.lake import read_layer
from bourse.streaming import candles, jobs, minute_bars, trades

T0 = 1_704_205_800_000  # 2024-01-02 14:30:00 UTC in epoch milliseconds


def message(kind: str, data: list[tuple[float, float, int]] | None = None) -> str:
    body = {"type": kind}
    if data is not None:
        body["data"] = [{"p": p, "v": v, "t": t, "s": "X"} for p, v, t in data]
    return json.dumps(body)


def test_minute_candles_from_messages_match_direct_fold(spark):
    # Made-up trade messages: a ping, a replayed offset and two minutes of trades.
    received = dt.datetime(2024, 1, 2, 14, 31)
    rows = [
        (1, "X", received, message("ping")),
        (2, "X", received, message("trade", [(10.0, 1.0, T0 + 1_000), (11.0, 2.0, T0 + 5_000)])),
        (2, "X", received, message("trade", [(10.0, 1.0, T0 + 1_000), (11.0, 2.0, T0 + 5_000)])),
        (3, "X", received, message("trade", [(9.5, 3.0, T0 + 30_000), (10.5, 1.0, T0 + 61_000)])),
        (4, "Y", received, message("trade", [(100.0, 1.0, T0 + 2_000)])),
    ]
    msgs = spark.createDataFrame(rows, schemas.LANDED["trade_messages"])
    flat = trades.flatten_trades(msgs)
    assert flat.count() == 5
    got = [(r["symbol"], r["bucket_start"], r["open"], r["high"], r["low"], r["close"], r["volume"], r["trades"])
           for r in candles.minute_candles(flat).collect()]
    m0 = dt.datetime(2024, 1, 2, 14, 30)
    m1 = dt.datetime(2024, 1, 2, 14, 31)
    want = [("X", m0, 10.0, 11.0, 9.5, 9.5, 6.0, 3), ("X", m1, 10.5, 10.5, 10.5, 10.5, 1.0, 1),
            ("Y", m0, 100.0, 100.0, 100.0, 100.0, 1.0, 1)]
    assert same_rows(got, want)


def test_daily_candles_use_new_york_calendar_days(spark):
    # 03:00 UTC on Jan 3 is still Jan 2 in New York.
    late = int(dt.datetime(2024, 1, 3, 3, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    flat = spark.createDataFrame([("X", 1, 0, dt.datetime(2024, 1, 3, 3, 0), 5.0, 1.0)],
                                 "symbol string, msg_offset bigint, pos int, ts timestamp, "
                                 "price double, size double")
    assert late > 0
    got = candles.daily_candles(flat).collect()
    assert [r["trade_date"] for r in got] == [dt.date(2024, 1, 2)]


def test_streaming_candles_equal_batch_candles(spark, small):
    stream = jobs.stream_minute_candles(spark, small)
    batch = candles.minute_candles(jobs.trades_flatten(spark, small))
    cols = ["symbol", "bucket_start", "open", "high", "low", "close", "volume", "trades"]
    s_rows = [tuple(r) for r in stream.select(*cols).collect()]
    b_rows = [tuple(r) for r in batch.select(*cols).collect()]
    assert len(s_rows) > 0
    assert same_rows(s_rows, b_rows)


def test_stream_reads_every_file_of_a_table_folder(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/trade_messages.parquet")
    landed.repartition(5).write.parquet(str(tmp_path / "trade_messages.parquet"))
    columns = ["symbol", "bucket_start", "open", "high", "low", "close", "volume", "trades"]
    streamed = jobs.stream_minute_candles(spark, str(tmp_path)).select(columns)
    single = jobs.stream_minute_candles(spark, small).select(columns)
    assert streamed.count() > 0 and same_rows(streamed.collect(), single.collect())


def test_a_flattened_stream_drops_replays_like_a_batch(spark, tmp_path):
    # Made-up messages: one comes again in a later file.
    at = dt.datetime(2024, 1, 2, 14, 31)
    rows = [(n, "X", at, message("trade", [(10.0, 1.0, T0 + n)])) for n in (1, 2)]
    for part in (rows, rows[1:]):
        spark.createDataFrame(part, schemas.TRADE_MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = trades.flatten_trades(jobs.read_message_stream(spark, str(tmp_path / "in"), max_files=1))
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    query.awaitTermination()
    want = trades.flatten_trades(spark.read.parquet(str(tmp_path / "in"))).collect()
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == sorted(want) and len(want) == 2


def land(spark, folder, *rows):
    """Made-up messages of one trade each: offset, arrival and trade time in seconds after T0, price."""
    start = dt.datetime.fromtimestamp(T0 / 1000, dt.timezone.utc).replace(tzinfo=None)
    data = [(n, "X", start + dt.timedelta(seconds=came), message("trade", [(price, 1.0, T0 + traded * 1000)]))
            for n, came, traded, price in rows]
    spark.createDataFrame(data, schemas.TRADE_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_late_trades_correct_closed_candles_across_a_restart(spark, tmp_path):
    folder, lake, checkpoint = (str(tmp_path / name) for name in ("in", "lake", "check"))

    def run(**how):
        bars = minute_bars.MinuteBars(spark, lake)
        minute_bars.run_minute_bars(spark, jobs.read_message_stream(spark, folder), bars, checkpoint, **how)
        table = read_layer(spark, lake, "bronze", minute_bars.MINUTES).collect()
        return bars.finished, {int((r.bucket_start - start).total_seconds()): (r.open, r.close, r.trades) for r in table}

    start = dt.datetime(2024, 1, 2, 14, 30)
    land(spark, folder, (1, 0, 0, 1.0), (2, 30, 30, 2.0), (3, 70, 65, 3.0))
    assert run(every=None) == (0, {0: (1.0, 2.0, 2), 60: (3.0, 3.0, 1)})  # both are still open
    land(spark, folder, (4, 300, 290, 4.0), (2, 30, 30, 2.0))
    finished, table = run(every="1 second", max_candles=2)  # a running stream, ended by the closed candles
    assert table == {0: (1.0, 2.0, 2), 60: (3.0, 3.0, 1), 240: (4.0, 4.0, 1)} and finished == 2
    land(spark, folder, (5, 7200, 45, 5.0), (6, 7200, 90, 0.5))  # two hours late
    assert run(every=None)[1] == {0: (1.0, 5.0, 3), 60: (3.0, 0.5, 2), 240: (4.0, 4.0, 1)}
    late = {int((r.bucket_start - start).total_seconds()): (r.late_trades, r.closed_close, r.closed_volume, r.close)
            for r in minute_bars.late_repairs(spark, lake).collect()}
    assert late == {0: (1, 2.0, 2.0, 5.0), 60: (1, 3.0, 1.0, 0.5)}


def test_repaired_candles_equal_those_of_all_trades(spark, small):
    repaired = jobs.late_trade_repair(spark, small).collect()
    values = ["open", "high", "low", "close", "volume", "trades"]
    want = {(r.symbol, r.bucket_start): r for r in candles.minute_candles(jobs.trades_flatten(spark, small)).collect()}
    assert repaired and all([r[v] for v in values] == [want[r.symbol, r.bucket_start][v] for v in values] for r in repaired)
