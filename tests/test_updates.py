"""Stored layers that grow load by load: stamps, changes, repeats and SQL."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from helpers import same_rows

from bourse import schemas
from bourse.operators import bars as bar_ops
from bourse.operators import kpis
from bourse.plans import layers, updates
from bourse.sources.lake import (current_loads, layer_path, layer_sql, obsolete_folders, read_layer, read_loads,
                                 write_layer)
from bourse.sources.tables import read_landed
from bourse.streaming import jobs

KPIS = [c for c in schemas.GOLD_COLUMNS if c != "computed_at"]
BAR = schemas.BARS


def files_of(lake, layer, table):
    return {str(file) for file in Path(layer_path(lake, layer, table)).rglob("*.parquet")}


def test_refreshed_gold_equals_gold_over_everything(spark, small, tmp_path):
    lake = str(tmp_path)
    day_aggs, posts = read_landed(spark, small, "day_aggs"), read_landed(spark, small, "posts")
    late = "landed_at >= '2025-07-01' or source_file like '%-corrected%'"
    new = "fetched_day >= '2025-07-01'"
    first = updates.refresh(spark, lake, day_aggs.where(f"not ({late})"), posts.where(f"not ({new})"), "a")
    assert {r.change for r in first.select("change").distinct().collect()} == {"added"}
    before = updates.current_kpis(spark, lake).select(KPIS).collect()
    changes = updates.refresh(spark, lake, day_aggs.where(late), posts.where(new), "b").collect()
    want = layers.gold_daily_kpis(spark, small).select(KPIS).collect()
    assert same_rows(updates.current_kpis(spark, lake).select(KPIS).collect(), want)
    old, now = ({(r.symbol, r.date): tuple(r) for r in rows} for rows in (before, want))
    assert {(r.symbol, r.date): r.change for r in changes} == {
        key: "added" if key not in old else "removed" if key not in now else "changed"
        for key in old.keys() | now.keys() if old.get(key) != now.get(key)}
    assert updates.refresh(spark, lake, day_aggs.where(late), posts.where(new), "b").count() == 0
    assert same_rows(updates.current_kpis(spark, lake).select(KPIS).collect(), want)


def test_loads_keep_their_stamps_and_leave_stored_files_alone(spark, tmp_path):
    lake = str(tmp_path)
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]

    def bars(*rows):
        return spark.createDataFrame([("X", day, c, c, c, c, 1, c) for day, c in rows], BAR)

    def news(*on):
        return spark.createDataFrame([(day, f"Stocks on {day}", "f", i) for i, day in enumerate(on)],
                                     "date date, headline string, subreddit string, fetch_seq long")

    updates.upsert_bars(bars((days[0], 1.0), (days[1], 2.0)), lake, "one", "files")
    updates.append_headlines(spark, news(*days[:2]), lake, "one", "posts")
    stored = files_of(lake, "bronze", "stock_prices"), files_of(lake, "bronze", "news_reddit")
    updates.upsert_bars(bars((days[1], 5.0), (days[2], 3.0)), lake, "two", "files")
    updates.append_headlines(spark, news(*days), lake, "two", "posts")
    assert stored[0] < files_of(lake, "bronze", "stock_prices") and stored[1] < files_of(lake, "bronze", "news_reddit")
    got = read_layer(spark, lake, "bronze", "stock_prices", lineage=True).collect()
    assert {(r.date, r.close, r._batch_id, r._layer, r._source) for r in got} == {
        (days[0], 1.0, "one", "bronze", "files"), (days[1], 5.0, "two", "bronze", "files"),
        (days[2], 3.0, "two", "bronze", "files")}
    updates.build_layers(spark, lake, "two")
    assert {tuple(r) for r in updates.layer_lineage(spark, lake).collect()} == {
        ("bronze", "stock_prices", "one", 1, days[0], days[0]), ("bronze", "stock_prices", "two", 2, days[1], days[2]),
        ("bronze", "news_reddit", "one", 2, days[0], days[1]), ("bronze", "news_reddit", "two", 1, days[2], days[2]),
        ("silver", "stock_prices", "two", 3, days[0], days[2]), ("silver", "news_reddit", "two", 3, days[0], days[2]),
        ("gold", "daily_market_kpis", "two", 3, days[0], days[2])}
    total = layer_sql(spark, lake, "SELECT sum(close) AS total FROM prices", {"prices": ("silver", "stock_prices")})
    assert total.collect() == [(9.0,)] and not spark.catalog.tableExists("prices")


def test_held_back_bars_are_those_of_score_zero(spark, small):
    scored = layers.silver_bars(spark, small).groupBy("symbol").agg({"quality_score": "sum", "*": "count"}).collect()
    want = {(r.symbol, r["count(1)"], int(r["sum(quality_score)"])) for r in scored}
    got = updates.held_back_bars(spark, small).collect()
    assert {(r.symbol, r.silver_rows, r.gold_rows) for r in got} == want
    assert all(r.held_back == r.silver_rows - r.gold_rows for r in got)


def test_candles_replace_whole_bars_and_a_restart_counts_each_trade_once(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/trade_messages.parquet")
    spark.read.parquet(f"{small}/day_aggs.parquet").write.parquet(str(tmp_path / "in" / "day_aggs.parquet"))
    folder, lake = str(tmp_path / "in" / "trade_messages.parquet"), str(tmp_path / "lake")
    middle = landed.selectExpr("percentile(msg_offset, 0.5)").first()[0]
    landed.where(landed.msg_offset <= middle).repartition(2).write.parquet(folder)
    jobs.daily_bars_live(spark, str(tmp_path / "in"), lake)
    landed.where(landed.msg_offset > middle).coalesce(1).write.mode("append").parquet(folder)
    got = jobs.daily_bars_live(spark, str(tmp_path / "in"), lake).collect()
    want = {(r.symbol, r.date): (r.open, r.high, r.low, r.close, r.volume and float(r.volume), r.adj_close, "flat_files")
            for r in layers.bronze_bars(spark, small).collect()}
    for r in jobs.stream_daily_candles(spark, small).collect():
        want[r.symbol, r.trade_date] = (r.open, r.high, r.low, r.close, r.volume, r.adj_close, "trade_stream")
    assert same_rows(got, [(*key, *values) for key, values in want.items()])


def vendor_rows(spark, *rows):
    """Day-file rows of symbol, day in January 2024, close, landing day and maybe a low above it."""
    epoch = dt.date(1970, 1, 1)
    return spark.createDataFrame(
        [(f"file-{landed}", symbol, 10.0, close, close, close, low, (dt.date(2024, 1, day) - epoch).days * 86_400_000_000_000,
          1, dt.datetime(2024, 2, landed)) for symbol, day, close, landed, low in rows],
        "source_file string, ticker string, volume double, open double, close double, high double, low double, "
        "window_start long, transactions long, landed_at timestamp")


def gold_rows(spark, lake):
    return {(r.symbol, r.date.day): r for r in updates.current_kpis(spark, lake).collect()}


def test_a_late_bar_changes_its_own_and_the_next_sessions_only(spark, tmp_path):
    lake = str(tmp_path)
    no_posts = spark.createDataFrame([], schemas.POSTS)
    first = [("A", day, float(day), 1, 0.0) for day in range(1, 15) if day != 5] + [("B", 5, 1.0, 1, 0.0)]
    assert updates.refresh(spark, lake, vendor_rows(spark, *first), no_posts, "one").count() == 14
    changes = updates.refresh(spark, lake, vendor_rows(spark, ("A", 5, 9.0, 2, 0.0)), no_posts, "two").collect()
    # Day 5 is new, day 6 has another return, and days 7 to 9 another volatility.
    assert {(r.symbol, r.date.day, r.change) for r in changes} == {
        ("A", 5, "added"), *(("A", day, "changed") for day in (6, 7, 8, 9))}
    got = gold_rows(spark, lake)
    assert (got["A", 6].daily_return_pct, got["A", 10].daily_return_pct) == (-33.3333, 11.1111)
    # A low above the close makes the bar invalid again: as before it came.
    changes = updates.refresh(spark, lake, vendor_rows(spark, ("A", 5, 9.0, 3, 99.0)), no_posts, "three").collect()
    assert {(r.date.day, r.change) for r in changes} == {(5, "removed"), *((day, "changed") for day in (6, 7, 8, 9))}
    assert gold_rows(spark, lake)["A", 6].daily_return_pct == 50.0 and ("A", 5) not in gold_rows(spark, lake)


def test_new_posts_change_the_news_figures_of_their_day_only(spark, tmp_path):
    lake = str(tmp_path)
    bars = vendor_rows(spark, *[(symbol, day, float(day), 1, 0.0) for symbol in "AB" for day in (1, 2, 3)])
    stamp = int(dt.datetime(2024, 1, 2, 12, tzinfo=dt.timezone.utc).timestamp())
    post = spark.createDataFrame([("p", "f", stamp, "Stocks rise", dt.date(2024, 1, 2), 1)], schemas.POSTS)
    updates.refresh(spark, lake, bars, post.limit(0), "one")
    changes = updates.refresh(spark, lake, bars, post, "two").collect()
    assert {(r.symbol, r.date.day, r.change, r.news_count, r.daily_return_pct) for r in changes} == {
        ("A", 2, "changed", 1, 100.0), ("B", 2, "changed", 1, 100.0)}


def test_refresh_and_live_candles_share_one_lake(spark, small, tmp_path):
    lake = str(tmp_path)
    day_aggs, posts = read_landed(spark, small, "day_aggs"), read_landed(spark, small, "posts")
    updates.refresh(spark, lake, day_aggs, posts, "vendor")
    live = {(r.symbol, r.date): r for r in jobs.daily_bars_live(spark, small, lake).collect()}
    changes = updates.refresh(spark, lake, day_aggs, posts, "again").count()
    candles = {key for key, r in live.items() if r.source == "trade_stream"}
    assert changes > 0 and candles and len(live) > len(candles)
    stored = {(r.symbol, r.date): r.close for r in updates.stored_bars(spark, lake).collect()}
    assert stored == {key: r.close for key, r in live.items()}  # the vendor's old bars did not come back
    bars = updates.stored_bars(spark, lake)
    want = kpis.gold_daily_kpis(bar_ops.silver_bars(bars), layers.silver_news(spark, small)).select(KPIS).collect()
    assert same_rows(updates.current_kpis(spark, lake).select(KPIS).collect(), want)


def test_compaction_keeps_rows_and_stamps_and_survives_a_stop(spark, tmp_path):
    lake = str(tmp_path)
    for number, close in enumerate((1.0, 2.0, 3.0), 1):
        rows = [("X", dt.date(year, 1, 2), close, close, close, close, 1, close) for year in range(2020, 2020 + number)]
        updates.upsert_bars(spark.createDataFrame(rows, BAR), lake, f"load-{number}", "files")
    read = lambda: sorted(map(str, read_layer(spark, lake, "bronze", "stock_prices", lineage=True).collect()))
    before, path = read(), Path(layer_path(lake, "bronze", "stock_prices"))
    (path / "_whole=1" / "_load=4").mkdir(parents=True)  # a compaction that stopped before it was complete
    assert read() == before and len(before) == 3
    counts = {(r.year, r.loaded_rows, r.replaced_rows, r.rows) for r in updates.compact(spark, lake, "tidy").collect()}
    assert counts == {(2020, 3, 2, 1), (2021, 2, 1, 1), (2022, 1, 0, 1)}
    assert read() == before and len(current_loads(spark, lake, "bronze", "stock_prices")) == 1
    assert read_loads(spark, lake, "bronze", "stock_prices").count() == 3
    assert len(obsolete_folders(spark, lake, "bronze", "stock_prices")) == 4
    updates.compact(spark, lake, "tidy")
    assert current_loads(spark, lake, "bronze", "stock_prices")[0].number == 5
    updates.upsert_bars(spark.createDataFrame([("X", dt.date(2020, 1, 2), 9.0, 9.0, 9.0, 9.0, 1, 9.0)], BAR), lake, "new", "files")
    assert {r.close for r in updates.stored_bars(spark, lake).collect()} == {9.0, 3.0}


def test_a_date_range_opens_only_its_years(spark, tmp_path, capsys):
    days = [(dt.date(year, 6, 1), year) for year in range(2015, 2025)]
    write_layer(spark.createDataFrame(days, "date date, n int"), str(tmp_path), "gold", "t", "b")
    rows = read_layer(spark, str(tmp_path), "gold", "t", since=dt.date(2023, 7, 1), until=dt.date(2024, 12, 31))
    assert [r.n for r in rows.collect()] == [2024]
    rows.explain("formatted")
    assert "PartitionFilters: [isnotnull(_span" in capsys.readouterr().out


def test_sql_values_are_passed_as_values(spark, tmp_path):
    table = spark.createDataFrame([("O'Neil; DROP",), ("x",)], "name string")
    write_layer(table, str(tmp_path), "gold", "names", "b")
    found = layer_sql(spark, str(tmp_path), "SELECT name FROM t WHERE name = :who", {"t": ("gold", "names")},
                      {"who": "O'Neil; DROP"})
    assert [r.name for r in found.collect()] == ["O'Neil; DROP"]
