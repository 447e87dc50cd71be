"""The gold daily KPIs against a direct pandas computation from the silver
tables of the smallest folder and of the odd folder."""

from __future__ import annotations

import math
import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from bourse.plans import layers


def half_up(x, places):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def direct_gold(bars: pd.DataFrame, news: pd.DataFrame) -> dict:
    bars = bars[(bars["quality_score"] == 1.0) & bars["date"].notna()].sort_values(["symbol", "date"])
    per_day = news.groupby("date").agg(n=("headline", "size"), length=("headline_length", "mean"),
                                       fin=("has_finance_keyword", "mean"))
    out = {}
    for sym, g in bars.groupby("symbol"):
        closes = g["close"].tolist()
        for i, (_, row) in enumerate(g.iterrows()):
            prev = closes[i - 1] if i > 0 else None
            ret = (row["close"] - prev) / prev * 100 if prev not in (None, 0) else None
            window = closes[max(0, i - 4): i + 1]
            vol = pd.Series(window).std(ddof=1) if len(window) > 1 else None
            day = per_day.loc[row["date"]] if row["date"] in per_day.index else None
            direction = "FLAT" if ret is None else ("UP" if ret > 0.1 else ("DOWN" if ret < -0.1 else "FLAT"))
            out[(sym, row["date"])] = (
                half_up(ret, 4), half_up(vol, 4),
                int(day["n"]) if day is not None else 0,
                half_up(day["length"], 2) if day is not None else 0.0,
                half_up(float(day["fin"]), 4) if day is not None else 0.0,
                direction)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gold_kpis_match_direct_computation(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bars = layers.silver_bars(spark, root).toPandas()
    news = layers.silver_news(spark, root).toPandas()
    want = direct_gold(bars, news)
    got = {(r["symbol"], r["date"]): (r["daily_return_pct"], r["volatility_5d"], r["news_count"],
                                      r["avg_headline_length"], r["finance_news_ratio"], r["market_direction"])
           for r in layers.gold_daily_kpis(spark, root).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        for a, b in zip(g, w):
            if isinstance(b, float) and isinstance(a, float):
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9), (key, g, w)
            else:
                assert a == b, (key, g, w)
