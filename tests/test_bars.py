"""Bronze and silver bars, upserts, split adjustment and indicators on
small hand-built rows, each checked against a direct computation."""

from __future__ import annotations

import datetime as dt
import math
import random

from helpers import same_rows

from bourse import schemas
from bourse.operators import bars as bar_ops
from bourse.operators import indicators, splits
from bourse.sources import flat_files

NS_PER_DAY = 86_400_000_000_000


def day_ns(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * NS_PER_DAY


def test_bronze_bars_pick_latest_landing_and_clean_values(spark):
    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    t0, t1 = dt.datetime(2024, 3, 6, 1), dt.datetime(2024, 3, 7, 1)
    rows = [
        # the same day landed twice: the later landing wins
        ("a.csv", "abc", 100.7, 10.0, 11.0, 12.0, 9.0, day_ns(d1), 5, t0),
        ("b.csv", "ABC", 200.2, 10.5, 11.5, 12.5, 9.5, day_ns(d1) + 3600 * 10**9, 6, t1),
        # padded lower-case ticker, NaN close
        ("a.csv", " abc ", 50.9, 11.0, float("nan"), 12.0, 10.0, day_ns(d2), 1, t0),
        # no window start: dropped
        ("a.csv", "XYZ", 1.0, 1.0, 1.0, 1.0, 1.0, None, 1, t0),
        # equal landing time: the greater file name wins
        ("c.csv", "XYZ", 3.0, 3.0, 3.0, 3.0, 3.0, day_ns(d2), 1, t0),
        ("d.csv", "XYZ", 4.0, 4.0, 4.0, 4.0, 4.0, day_ns(d2), 1, t0),
    ]
    day_aggs = spark.createDataFrame(rows, schemas.LANDED["day_aggs"])
    got = flat_files.bronze_bars_from_day_aggs(day_aggs).collect()
    want = [
        ("ABC", d1, 10.5, 12.5, 9.5, 11.5, 200, 11.5),
        ("ABC", d2, 11.0, 12.0, 10.0, None, 50, None),
        ("XYZ", d2, 4.0, 4.0, 4.0, 4.0, 4, 4.0),
    ]
    assert same_rows([tuple(r) for r in got], want)


def test_silver_bars_flag_but_keep_bad_rows(spark):
    d = dt.date(2024, 1, 2)
    bronze = spark.createDataFrame([
        ("A", d, 1.0, 2.0, 0.5, 1.5, 10, 1.5),     # fine
        ("B", d, 1.0, 2.0, 0.5, None, 10, None),   # null close
        ("C", d, 1.0, 1.0, 2.0, 1.5, 10, 1.5),     # high below low
        ("D", d, 1.0, 2.0, 0.5, 2.5, 10, 2.5),     # close above high
        ("E", d, None, None, None, 1.0, 10, 1.0),  # nulls compare as false
    ], "symbol string, date date, open double, high double, low double, close double, "
       "volume bigint, adj_close double")
    got = {r["symbol"]: (r["is_null_price"], r["is_invalid_ohlc"], r["quality_score"])
           for r in bar_ops.silver_bars(bronze).collect()}
    assert got == {"A": (False, False, 1.0), "B": (True, False, 0.0), "C": (False, True, 0.0),
                   "D": (False, True, 0.0), "E": (False, False, 1.0)}


def test_upsert_incoming_wins_per_key(spark):
    cols = "symbol string, date date, close double"
    d1, d2, d3 = dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4)
    existing = spark.createDataFrame([("A", d1, 1.0), ("A", d2, 2.0)], cols)
    incoming = spark.createDataFrame([("A", d2, 20.0), ("A", d3, 30.0)], cols)
    once = bar_ops.upsert_bars(existing, incoming)
    twice = bar_ops.upsert_bars(once, incoming)
    want = [("A", d1, 1.0), ("A", d2, 20.0), ("A", d3, 30.0)]
    assert same_rows([tuple(r) for r in once.collect()], want)
    assert same_rows([tuple(r) for r in twice.collect()], want)


def test_missing_bar_days_are_weekdays_without_bars(spark):
    bars = spark.createDataFrame([("A", dt.date(2024, 1, 1)), ("A", dt.date(2024, 1, 3))],
                                 "symbol string, date date")
    got = bar_ops.missing_bar_days(bars, dt.date(2024, 1, 1), dt.date(2024, 1, 7)).collect()
    assert sorted(r["date"] for r in got) == [dt.date(2024, 1, 2), dt.date(2024, 1, 4),
                                              dt.date(2024, 1, 5)]


def test_split_adjustment_divides_prices_before_each_split(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8)]
    bars = spark.createDataFrame(
        [("A", day, 100.0 + i, 110.0 + i, 90.0 + i, 100.0 + i, 1000, 100.0 + i) for i, day in enumerate(days)]
        + [("A", None, 1.0, 1.0, 1.0, 1.0, 1, 1.0), ("B", days[0], 5.0, 5.0, 5.0, 5.0, 7, 5.0)],
        "symbol string, date date, open double, high double, low double, close double, "
        "volume bigint, adj_close double")
    # 2-for-1 effective Jan 4, 3-for-1 effective Jan 8
    events = spark.createDataFrame([("A", days[2], 2.0, days[2]), ("A", days[4], 3.0, days[4])],
                                   "symbol string, ex_date date, ratio double, effective_date date")
    got = {(r["symbol"], r["date"]): r for r in splits.adjust_for_splits(bars, events).collect()}
    for i, day in enumerate(days):
        factor = 6.0 if day < days[2] else (3.0 if day < days[4] else 1.0)
        row = got[("A", day)]
        assert math.isclose(row["split_factor"], factor)
        assert math.isclose(row["close"], (100.0 + i) / factor)
        assert math.isclose(row["volume"], 1000 * factor)
        assert math.isclose(row["close"] * row["volume"], (100.0 + i) * 1000)
    assert got[("A", None)]["split_factor"] == 1.0
    assert got[("B", days[0])]["split_factor"] == 1.0


def brute_rsi(closes: list[float], n: int = 14) -> list[float | None]:
    out: list[float | None] = []
    for i in range(len(closes)):
        if i < n:
            out.append(None)
            continue
        changes = [closes[j] - closes[j - 1] for j in range(i - n + 1, i + 1)]
        gain = sum(max(c, 0.0) for c in changes) / n
        loss = sum(max(-c, 0.0) for c in changes) / n
        out.append(100.0 if loss == 0 else 100.0 - 100.0 / (1.0 + gain / loss))
    return out


def test_rsi_and_period_measures_match_direct_computation(spark):
    rng = random.Random(7)
    closes = [100.0]
    for _ in range(59):
        closes.append(round(closes[-1] * (1 + rng.uniform(-0.03, 0.03)), 2))
    start = dt.date(2024, 1, 1)
    panel = spark.createDataFrame(
        [("A", start + dt.timedelta(days=i), c, c, c, c, 1) for i, c in enumerate(closes)],
        "symbol string, date date, open double, high double, low double, close double, volume bigint")
    got = sorted(indicators.technical_indicators(panel, "5D").collect(), key=lambda r: r["date"])
    rsi = brute_rsi(closes)
    for i, row in enumerate(got):
        if rsi[i] is None:
            assert row["rsi"] is None
        else:
            assert math.isclose(row["rsi"], rsi[i], rel_tol=1e-9)
        if i >= 5:
            assert math.isclose(row["performance_pct"], (closes[i] / closes[i - 5] - 1) * 100, rel_tol=1e-9)
            if rsi[i - 5] is not None:
                assert math.isclose(row["rsi_change"], rsi[i] - rsi[i - 5], rel_tol=1e-9, abs_tol=1e-9)
        if i >= 1:
            lo = max(1, i - 4)
            moves = [closes[j] - closes[j - 1] for j in range(lo, i + 1)]
            assert row["up_minus_down"] == sum((m > 0) - (m < 0) for m in moves)
