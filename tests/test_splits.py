"""Split events and split-adjusted bars against a direct pandas
computation from the landed splits and the bronze bars."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from bourse import schemas
from bourse.operators.splits import DEFAULT_ALIASES, SNAP_TOLERANCE, adjust_for_splits, split_events
from bourse.plans import layers, market
from bourse.sources.tables import read_landed


def parse_day(text):
    try:
        return dt.datetime.strptime(str(text).strip(), "%Y-%m-%d").date()
    except (TypeError, ValueError):
        return None


def direct_events(bars: pd.DataFrame, splits: pd.DataFrame) -> dict:
    aliases = {}
    for group in DEFAULT_ALIASES:
        for a in group:
            aliases[a] = [b for b in group if b != a]
    symbols = set(bars["symbol"])
    found = {}
    for _, s in splits.iterrows():
        day = parse_day(s["ex_date"])
        if day is None or pd.isna(s["to_factor"]) or pd.isna(s["for_factor"]):
            continue
        ratio = 1.0 if s["for_factor"] == 0 else s["to_factor"] / s["for_factor"]
        if ratio == 1.0 or ratio <= 0:
            continue
        filed = str(s["act_symbol"]).strip().upper()
        for sym in [filed, *aliases.get(filed, [])]:
            if sym in symbols:
                key = (sym, ratio)
                found[key] = max(found.get(key, day), day)
    out = {}
    for (sym, ratio), ex in found.items():
        closes = (bars[(bars["symbol"] == sym) & bars["date"].notna() & bars["close"].notna()]
                  .sort_values("date")[["date", "close"]].values.tolist())
        later = [i for i, (d, _) in enumerate(closes) if d >= ex]
        eff = ex
        if later:
            i = later[0]
            eff = closes[i][0]
            c = closes[i][1]
            if i + 1 < len(closes):
                n = closes[i + 1][1]
                if c > 0 and n > 0 and abs(c / n - ratio) / ratio < SNAP_TOLERANCE:
                    eff = closes[i + 1][0]
        out[(sym, ratio)] = (ex, eff)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_split_events_and_adjustment_match_direct_computation(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    bars = layers.bronze_bars(spark, root).toPandas()
    splits = read_landed(spark, root, "splits").toPandas()
    want = direct_events(bars, splits)
    got = {(r["symbol"], r["ratio"]): (r["ex_date"], r["effective_date"])
           for r in market.split_events(spark, root).collect()}
    assert got == want
    assert want, "the folder should hold at least one split of a symbol with bars"
    adjusted = {(r["symbol"], r["date"]): r for r in market.split_adjusted_bars(spark, root).collect()}
    assert len(adjusted) == len(bars)
    for _, b in bars.iterrows():
        if b["date"] is None or pd.isna(b["date"]):
            continue
        factor = 1.0
        for (sym, ratio), (_, eff) in want.items():
            if sym == b["symbol"] and eff > b["date"]:
                factor *= ratio
        row = adjusted[(b["symbol"], b["date"])]
        assert math.isclose(row["split_factor"], factor, rel_tol=1e-12)
        if not pd.isna(b["close"]):
            assert math.isclose(row["close"], b["close"] / factor, rel_tol=1e-12)
        if not pd.isna(b["volume"]):
            assert math.isclose(row["volume"], float(b["volume"]) * factor, rel_tol=1e-12)


def test_equal_splits_years_apart_both_count_when_asked(spark):
    filed = [("A", day, 2.0, 1.0) for day in ("2010-01-04", "2010-01-20", "2020-06-01")]
    filings = spark.createDataFrame(filed, "act_symbol string, ex_date string, to_factor double, for_factor double")
    days = [dt.date(2009, 1, 5), dt.date(2010, 1, 19), dt.date(2010, 1, 20), dt.date(2020, 6, 1)]
    bars = spark.createDataFrame([("A", day, 8.0, 8.0, 8.0, 8.0, 10, 8.0) for day in days], schemas.BARS)
    for within, want in ((None, [2.0, 2.0, 2.0, 1.0]), (30, [4.0, 4.0, 2.0, 1.0])):
        events = split_events(bars, filings, within_days=within)
        assert [r.split_factor for r in adjust_for_splits(bars, events).orderBy("date").collect()] == want
