"""Model steps store little per symbol and day, however long the texts are."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from bourse.ml import datasets as ds
from bourse.ml import features as fx
from bourse.ml import jobs
from bourse.session import ensure_checkpoint_dir


def wordy_rows(spark, symbols=6, days=150):
    """Made-up training rows of some symbols whose days share texts of 800 words."""
    rng = random.Random(4)
    start = dt.date(2023, 6, 1)
    texts = spark.createDataFrame([(start + dt.timedelta(days=3 * i), " ".join(f"word{rng.randrange(400)}" for _ in range(800)))
                                   for i in range(days)], "date date, text string")
    rows = texts.select("date", ds.text_key("text").alias("text_key")).crossJoin(spark.range(symbols).selectExpr("concat('S', id) symbol"))
    for name in ds.NUMERIC_FEATURES:
        rows = rows.withColumn(name, F.crc32(F.concat("symbol", F.lit(name), "date")) % 100 / 10)
    rows = rows.withColumn("label", (F.crc32(F.concat("date", "symbol")) % 2).cast("int"))
    return ds.with_row_key(rows).checkpoint(), fx.text_terms(texts, []).checkpoint()


def stored_bytes(spark) -> int:
    folder = os.path.dirname(ensure_checkpoint_dir(spark).removeprefix("file:"))
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


# Each step with the bytes that it may store for each training row; tuning has every row in several folds.
STEPS = {
    "walk_forward": (jobs.walk_forward_predictions, 1000),
    "fit": (lambda rows, terms: jobs.Prepared(rows.withColumn("role", F.lit("train")), jobs.KEYS, terms).vocab, 1000),
    "tuning": (lambda rows, terms: jobs.grid_search_scores(rows.withColumn("role", F.lit("train")), terms), 2000),
}


def test_every_text_has_its_own_short_key(spark):
    keys = spark.range(1000).select(ds.text_key(F.concat(F.lit("word "), "id")).alias("key"))
    assert keys.agg(F.max(F.length("key")), F.count_distinct("key")).first() == (16, 1000)


@pytest.mark.parametrize("step", STEPS)
def test_stored_rows_hold_no_terms(spark, step):
    rows, terms = wordy_rows(spark)
    before, (run, limit) = stored_bytes(spark), STEPS[step]
    assert run(rows, terms).count() > 0
    assert stored_bytes(spark) - before < limit * rows.count()


def test_texts_are_sent_as_their_words(spark):
    texts = spark.range(60).select(F.concat_ws(" ", F.transform(
        F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("word"), F.crc32((F.col("id") * 1000 + i).cast("string")) % 400))).alias("text"))
    before = stored_bytes(spark)
    assert fx.text_terms(texts, []).checkpoint().count() == 60
    assert stored_bytes(spark) - before < 1.5 * texts.agg(F.sum(F.length("text"))).first()[0]


def test_tuning_stores_a_row_once_and_not_for_every_fold(spark):
    rows, terms = wordy_rows(spark)
    before = stored_bytes(spark)
    assert jobs.grid_search_scores(rows.withColumn("role", F.lit("train")), terms).count() > 0
    assert stored_bytes(spark) - before < 450 * rows.count()
