"""Training from stored layers, and a whole training run on small built tables."""

from __future__ import annotations

import datetime as dt
import random

from helpers import same_rows

from bourse import schemas
from bourse.ml import datasets as ds
from bourse.ml import jobs
from bourse.plans import medallion


def test_stored_layers_give_the_training_rows_of_the_landed_tables(spark, small, tmp_path):
    run = medallion.run_layers(spark, small, str(tmp_path), "b")
    stored = ds.stored_tables(spark, run.out_dir, ds.landed_tables(spark, small).splits)
    got, want = (ds.all_training_rows(tables).collect() for tables in (stored, ds.landed_tables(spark, small)))
    assert len(want) > 100 and same_rows(got, want)


def built_tables(spark) -> ds.TrainingTables:
    """Made-up bars of A and B, B too short to train, with a word that tells A's next move."""
    rng, days = random.Random(2), [dt.date(2023, 1, 2) + dt.timedelta(days=7 * i) for i in range(130)]
    price, bars, headlines = 100.0, [], []
    for day in days:
        bars.append(("A", day, price, price + 9, price - 9, price + rng.random(), 5, price))
        up = rng.random() < 0.5
        headlines.append((day, f"{'gain' if up else 'loss'} expected {rng.choice(['today', 'soon', 'maybe'])}", "f"))
        price += 3 if up else -3
    bars += [("B", *bar[1:]) for bar in bars[:20]]
    news = spark.createDataFrame(headlines, "date date, headline string, subreddit string")
    silver = news.selectExpr("*", "length(headline) headline_length", "false has_finance_keyword")
    none = [spark.createDataFrame([], s) for s in (
        schemas.SPLITS, "date date, label long, quality_score double, " + ", ".join(f"{c} string" for c in schemas.TOP_COLUMNS),
        "symbol string, date date, daily_return_pct double, volatility_5d double, news_count int, finance_news_ratio double")]
    return ds.TrainingTables(spark.createDataFrame(bars, schemas.BARS), none[0], news, silver, none[1], none[2])


def test_a_run_evaluates_then_refits_on_all_rows(spark, tmp_path):
    tables = built_tables(spark)
    run = jobs.TrainingRun(tables, tune=False, refit=True)
    summary = {r.symbol: r for r in run.summary().collect()}
    assert (summary["B"].status, summary["B"].reason, summary["B"].train_rows) == ("skipped", "too_few_rows", 0)
    a = summary["A"]
    assert (a.status, a.train_rows, a.test_rows, a.holdout_year) == ("trained", 105, 25, 2025) and a.test_accuracy > 0.9
    assert run.prep.rows.where("role = 'train'").count() == 130  # the saved model saw the holdout rows too
    paths = run.save(str(tmp_path), "batch-7")
    saved = spark.read.parquet(paths["predictions"]).collect()
    assert {(r.symbol, r.holdout_year, r._split, r._batch_id) for r in saved} == {
        ("A", 2024, "walk_forward", "batch-7"), ("A", 2025, "walk_forward", "batch-7")}
    assert sum(r.correct for r in saved) > 0.9 * len(saved)


def test_walk_forward_uses_each_symbols_settings(spark):
    tables = built_tables(spark)
    rows, terms = ds.training_rows(tables), jobs.terms_of(tables)
    weak = spark.createDataFrame([("A", 1, 3, 1e-9)], "symbol string, max_features int, min_df int, c double")
    found = jobs.walk_forward_predictions(rows, terms, weak).collect()
    assert found and all(abs(r.probability_up - 0.5) < 1e-3 for r in found)  # so strong a penalty leaves no coefficients
