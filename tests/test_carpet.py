"""Carpet tiles, their sizes and coverage against values computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from bourse.operators import carpet, sentiment

START = dt.date(2025, 3, 3)


@pytest.fixture(scope="module")
def members(spark):
    rows = [("A", "Alpha", "Tech", 3.0, 0), ("B", "Beta", "Tech", 0.05, 1), ("C", "Gamma", "Energy", 2.0, 2)]
    return spark.createDataFrame(
        rows, "symbol string, name string, sector string, market_cap_b double, position int")


def panel(spark, **closes):
    rows = [(symbol, START + dt.timedelta(days=i), close, close, close, close, 1.0)
            for symbol, series in closes.items() for i, close in enumerate(series)]
    return spark.createDataFrame(
        rows, "symbol string, date date, open double, high double, low double, close double, volume double")


def tiles(df):
    return {r.symbol: (None if r.metric is None else round(r.metric, 6), r["size"], r.label, r.band) for r in df.collect()}


def test_each_measure_and_size_mode(spark, members):
    prices = panel(spark, A=[8.0, 10.0, 11.0], B=[20.0, 15.0], Z=[1.0, 2.0])
    assert tiles(carpet.market_carpet(members, prices, "performance", "1D")) == {
        "A": (10.0, 1.0, "+10.00%", "up"), "B": (-25.0, 1.0, "-25.00%", "down")}
    assert tiles(carpet.market_carpet(members, prices, "up_down_days", "5D", "price")) == {
        "A": (2.0, 11.0, "+2.00", "up"), "B": (-1.0, 15.0, "-1.00", "down")}
    rising = panel(spark, A=[float(i) for i in range(1, 16)], B=[float(i) for i in range(20, 5, -1)])
    assert tiles(carpet.market_carpet(members, rising, "rsi", "1D", "cap")) == {
        "A": (100.0, 3.0, "+100.00", "overbought"), "B": (0.0, 0.1, "+0.00", "oversold")}


def test_members_stay_when_none_has_bars(spark, members):
    assert tiles(carpet.market_carpet(members, panel(spark, Z=[1.0, 2.0]))) == {
        "A": (None, 3.0, "—", None), "B": (None, 0.05, "—", None), "C": (None, 2.0, "—", None)}


def test_coverage_counts_members_with_bars(spark, members):
    prices = panel(spark, A=[8.0, 10.0, 11.0], B=[20.0], Z=[1.0] * 9)
    assert carpet.carpet_coverage(members, prices, "core").collect() == [
        ("core", 3, 2, START, START + dt.timedelta(days=2))]
    assert carpet.carpet_coverage(members, prices.where("symbol = 'Z'"), "core").collect() == [
        ("core", 3, 0, None, None)]


def test_mentions_of_short_and_repeated_symbols(spark):
    symbols = spark.createDataFrame([("A",), ("AB",), ("LONGER",), (None,)], "symbol string")
    heads = [(START, "ab ab"), (START, "ab ab"), (None, "a"), (START, "xyz"), (START, " "), (START, None)]
    got = sentiment.symbol_mentions(symbols, spark.createDataFrame(heads, "date date, headline string"), None).collect()
    assert sorted(map(str, got)) == sorted(map(str, spark.createDataFrame(
        [("A", START, "ab ab"), ("AB", START, "ab ab"), ("A", None, "a")],
        "symbol string, date date, headline string").collect()))
