"""Yearly summaries against a direct pandas computation over the
split-adjusted bars."""

from __future__ import annotations

import math
import os

import pytest

from bourse.plans import market


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_yearly_summary_matches_direct_computation(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bars = market.split_adjusted_bars(spark, root).toPandas()
    bars = bars[bars["date"].notna() & bars["close"].notna()].copy()
    bars["year"] = [d.year for d in bars["date"]]
    want = {}
    for (sym, year), g in bars.sort_values("date").groupby(["symbol", "year"]):
        first, last = g["close"].iloc[0], g["close"].iloc[-1]
        change = 0.0 if first == 0 else (last / first - 1.0) * 100.0
        want[(sym, year)] = (change, g["high"].max(), g["low"].min(), g["volume"].mean(), len(g))
    got = {(r["symbol"], r["year"]): (r["change_pct"], r["high_max"], r["low_min"], r["avg_volume"], r["sessions"])
           for r in market.yearly_summary(spark, root).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        for a, b in zip(got[key], w):
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (key, got[key], w)


def month_end(year: int, month: int):
    import calendar
    import datetime as dt
    return dt.date(year, month, calendar.monthrange(year, month)[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_bars_fill_interior_months(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bars = market.split_adjusted_bars(spark, root).toPandas()
    bars = bars[bars["date"].notna()]
    want = {}
    for sym, g in bars.groupby("symbol"):
        lo, hi = min(g["date"]), max(g["date"])
        y, m = lo.year, lo.month
        while (y, m) <= (hi.year, hi.month):
            rows = g[[d.year == y and d.month == m for d in g["date"]]]
            closes = rows[rows["close"].notna()].sort_values("date")
            close = float(closes["close"].iloc[-1]) if len(closes) else None
            volume = float(rows["volume"].fillna(0).sum())
            want[(sym, month_end(y, m))] = (close, volume)
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    got = {(r["symbol"], r["month_end"]): (r["close"], r["volume"])
           for r in market.monthly_bars(spark, root).collect()}
    assert set(got) == set(want)
    for key, (close, volume) in want.items():
        g_close, g_volume = got[key]
        assert (g_close is None) == (close is None), key
        if close is not None:
            assert math.isclose(g_close, close, rel_tol=1e-12)
        assert math.isclose(g_volume, volume, rel_tol=1e-12, abs_tol=1e-9)
