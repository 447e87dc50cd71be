"""Payouts, report reactions, held positions, rejected pages and saved models, by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from helpers import same_rows

from bourse import schemas
from bourse.ml import jobs as ml_jobs
from bourse.operators import returns
from bourse.plans import news
from bourse.sources.flat_files import bronze_bars_from_pages, rejected_pages

DAY = [dt.date(2024, 1, d) for d in range(1, 32)]
BARS = "symbol string, date date, open double, close double, split_factor double"


@pytest.fixture(scope="module")
def bars(spark):
    # Made-up sessions on days 2, 3, 5 and 8; day 4 has no close.
    return spark.createDataFrame([("X", DAY[1], 9.0, 10.0, 2.0), ("X", DAY[2], 11.0, 20.0, 2.0), ("X", DAY[3], 1.0, None, 1.0),
                                  ("X", DAY[4], 22.0, 25.0, 1.0), ("X", DAY[7], 30.0, 40.0, 1.0), ("Y", DAY[1], 1.0, 5.0, 1.0)], BARS)


def test_total_return_counts_valid_payouts_once(spark, bars):
    paid = [("X", DAY[2], 2.0), ("X", DAY[2], 2.0), ("X", DAY[3], 5.0), ("X", DAY[6], 100.0), ("X", DAY[0], 1.0),
            ("X", DAY[9], 1.0), ("X", DAY[4], None), ("X", DAY[7], float("nan")), ("Z", DAY[2], 1.0)]
    got = returns.total_return_bars(bars, spark.createDataFrame(paid, schemas.DIVIDENDS)).collect()
    # Day 3: 1 - (2 / 2) / 10.  Day 4 goes to the session of day 5: 1 - 5 / 20.
    assert same_rows(got, [("X", DAY[1], 10.0, 10 * 0.9 * 0.75), ("X", DAY[2], 20.0, 15.0), ("X", DAY[3], None, None),
                           ("X", DAY[4], 25.0, 25.0), ("X", DAY[7], 40.0, 40.0), ("Y", DAY[1], 5.0, 5.0)])


def test_reports_react_from_the_right_sessions(spark, bars):
    calendar = [("X", DAY[2], "After market close"), ("X", DAY[4], "Before market open"), ("X", DAY[5], None),
                ("X", DAY[1], None), ("X", DAY[20], None), ("X", DAY[2], "After market close")]
    got = returns.earnings_reaction(bars, spark.createDataFrame(calendar, schemas.EARNINGS_CALENDAR)).collect()
    assert same_rows(got, [("X", DAY[2], "After market close", DAY[2], DAY[4], 25.0),
                           ("X", DAY[4], "Before market open", DAY[2], DAY[4], 25.0),
                           ("X", DAY[5], None, DAY[4], DAY[7], 60.0)])


def test_backtest_holds_from_close_to_next_open(spark, bars):
    rows = [("X", DAY[1], 2024, 1), ("X", DAY[3], 2024, 1), ("X", DAY[4], 2024, 0), ("X", DAY[7], 2024, 1)]
    predicted = spark.createDataFrame(rows, "symbol string, date date, holdout_year int, predicted_label int")
    got = returns.signal_backtest(predicted, bars).collect()
    assert same_rows(got, [("X", 2024, 4, 3, 10.0, (11 / 10 * 30 / 25 - 1) * 100)])


def test_rejected_pages_name_the_days_to_fetch_again(spark):
    # Made-up pages: one accepted, one refused, one cut off and one that is a list.
    def page(status, *days):
        noon = [int(dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc).timestamp() * 1000) for d in days]
        return json.dumps({"status": status, "results": [{"t": t, "o": 1.0, "h": 1.0, "l": 1.0, "c": 1.0, "v": 1.0} for t in noon]})

    rows = [("r", "x", 1, page("OK", 2, 3)), ("r", "x", 2, page("ERROR", 3, 4, 4)), ("r", "x", 3, page("OK", 9)[:-2]),
            ("r", "x", 4, "[1]"), ("r", "x", 5, "{}"), ("r", "x", 6, page("ok"))]
    pages = spark.createDataFrame(rows, schemas.BAR_PAGES)
    assert same_rows(rejected_pages(pages).collect(), [
        ("r", 2, "X", "ERROR", 3, DAY[2], DAY[3], 1), ("r", 3, "X", None, 0, None, None, 0),
        ("r", 4, "X", None, 0, None, None, 0), ("r", 6, "X", "ok", 0, None, None, 0)])
    assert [r.date for r in bronze_bars_from_pages(pages).collect()] == [DAY[1], DAY[2]]


def test_sentiment_counts_add_up_to_the_headlines(spark, small):
    classified = news.headline_sentiment(spark, small).collect()
    got = {r.date: (r.positive, r.neutral, r.negative) for r in news.daily_sentiment_counts(spark, small).collect()}
    want = {}
    for r in classified:
        want.setdefault(r.date, [0, 0, 0])[("positive", "neutral", "negative").index(r.sentiment)] += 1
    assert got == {day: tuple(counts) for day, counts in want.items()}


def test_saved_models_give_the_forecast_again(spark, small, tmp_path):
    first = ml_jobs.direction_forecast(spark, small, str(tmp_path)).collect()
    tables = ml_jobs.ds.landed_tables(spark, small)
    latest = ml_jobs.forecast_rows(tables).where("role = 'test'")
    again = ml_jobs.score_with_saved(spark, str(tmp_path), latest, ["symbol"], ml_jobs.terms_of(tables)).collect()
    assert first and all(r.train_rows >= 50 for r in first)
    assert same_rows([(r.symbol, r.probability_up) for r in first], [(r.symbol, r.probability_up) for r in again])
