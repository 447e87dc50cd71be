"""Model jobs over a folder of landed tables.

Row sets: ``training_rows`` of every symbol except the index, and
``all_training_rows`` (the index through its digest) for the full run.  Rows
name their text by a key; each text is tokenised and stored once.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bourse.ml import datasets as ds
from bourse.ml import features as fx
from bourse.ml import model as mdl
from bourse.ml.datasets import TEST, TRAIN
from bourse.ml.logistic import MIN_TRAIN_ROWS
from bourse.operators import returns
from bourse.plans import market
from bourse.session import ensure_checkpoint_dir, fresh_scratch

MAX_FEATURES = 300
MIN_DF = 3
TUNE_MIN_ROWS = 80
GRID_MAX_FEATURES = [200, 300, 500, 800]
GRID_MIN_DF = [2, 3, 5]
GRID_C = [0.01, 0.05, 0.1, 0.3, 0.5]
N_SPLITS = 5
WALK_FORWARD_MIN_ROWS = 50
KEYS = ["symbol"]


def roles(tables: ds.TrainingTables, holdout_year: int = ds.HOLDOUT_YEAR) -> DataFrame:
    """Training rows with their role, checkpointed to the shared checkpoint
    folder: every model step reads them several times, and recomputing the
    split adjustment for each read would multiply the work (and the plan) by
    the number of reads."""
    ensure_checkpoint_dir(tables.bars.sparkSession)
    return ds.temporal_roles(ds.training_rows(tables), holdout_year).checkpoint()


def terms_of(tables: ds.TrainingTables, with_index: bool = False) -> DataFrame:
    """Words of every text of the training rows, stored once; ``with_index`` those of the
    index too."""
    spark = tables.bars.sparkSession
    ensure_checkpoint_dir(spark)
    return fx.text_terms(ds.all_texts(tables, with_index), fx.english_stop_words(spark)).checkpoint()


class Prepared:
    """Models of a set of tasks with their vocabularies, scaling and predictions.

    The task rows and the models are checkpointed to the cluster's checkpoint
    folder: each is read by several later steps (save, score, naming), and
    cutting the lineage keeps those steps from fitting again and survives lost
    executors.  No stored or shuffled row holds the terms of its text.
    """

    def __init__(self, rows: DataFrame, keys: list[str], terms: DataFrame, min_df: int = MIN_DF,
                 max_features: int = MAX_FEATURES, spread: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        ensure_checkpoint_dir(rows.sparkSession)
        self.keys, self.rows = keys, rows.checkpoint()
        models = mdl.fit_tasks(self.rows, keys, terms, min_df, max_features, spread).checkpoint()
        self.coefs, self.vocab = mdl.coefficients_of(models, keys), mdl.vocabulary_of(models, keys)
        self.predictions = mdl.predictions_of(models, keys)


# ---- row sets -------------------------------------------------------------

def training_set_gold(spark: SparkSession, root: str) -> DataFrame:
    return ds.training_set_gold(ds.landed_tables(spark, root))


def training_set_symbol(spark: SparkSession, root: str) -> DataFrame:
    return ds.training_set_symbol(ds.landed_tables(spark, root))


def temporal_split(spark: SparkSession, root: str, holdout_year: int = ds.HOLDOUT_YEAR) -> DataFrame:
    return roles(ds.landed_tables(spark, root), holdout_year).select("symbol", "date", "role", "holdout_year")


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    scaled = fx.scale(roles(ds.landed_tables(spark, root)), KEYS)
    return scaled.select("symbol", "date", "role", *mdl.Z_COLUMNS)


def tfidf_features(spark: SparkSession, root: str, min_df: int = MIN_DF,
                   max_features: int = MAX_FEATURES) -> DataFrame:
    r, terms = _rows_and_terms(spark, root)
    return mdl.weighted_terms(r, terms, min_df, max_features)


def time_series_folds(spark: SparkSession, root: str, n_splits: int = N_SPLITS) -> DataFrame:
    train = roles(ds.landed_tables(spark, root)).where(F.col("role") == TRAIN).drop("role")
    return ds.time_series_folds(train, n_splits).select("symbol", "fold", "date", "role")


# ---- fits -----------------------------------------------------------------

def _rows_and_terms(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    tables = ds.landed_tables(spark, root)
    return roles(tables), terms_of(tables)


def direction_fit(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of one model per symbol (intercept included), saved with what a
    forecast needs besides."""
    r, terms = _rows_and_terms(spark, root)
    prep = Prepared(r, KEYS, terms)
    save_models(prep, prep.coefs, model_dir or fresh_scratch(spark, "models"))
    return mdl.coefficient_table(prep.coefs, prep.vocab, KEYS).select("symbol", "feature", "coefficient")


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    r, terms = _rows_and_terms(spark, root)
    return Prepared(r, KEYS, terms).predictions


PREDICTION_COLUMNS = ["symbol", "date", "label", "predicted_label", "probability_up", "correct",
                      "holdout_year"]


def save_predictions(predictions: DataFrame, path: str, batch_id: str, split: str | None = None) -> DataFrame:
    """Write predictions with their batch and the kind of rows they are for; returns what was written."""
    if split is not None:
        predictions = predictions.withColumn("_split", F.lit(split))
    predictions.withColumn("_batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(path)
    return predictions.sparkSession.read.parquet(path)


def direction_score(spark: SparkSession, root: str, path: str | None = None, batch_id: str = "holdout") -> DataFrame:
    """Predictions for the holdout rows, stored under ``path``."""
    pred = _predictions(spark, root).where(F.col("role") == TEST).select(*PREDICTION_COLUMNS)
    return save_predictions(pred, path or fresh_scratch(spark, "predictions"), batch_id, "holdout").select(*PREDICTION_COLUMNS)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mdl.classification_metrics(_predictions(spark, root), ["symbol", "role"])


def walk_forward_rows(r: DataFrame, min_rows: int = WALK_FORWARD_MIN_ROWS) -> DataFrame:
    """Rows with the years that their symbol is scored in: those with at least ``min_rows`` earlier rows."""
    by_symbol, yr = Window.partitionBy("symbol"), F.year("date")
    before = F.rank().over(by_symbol.orderBy(yr)) - 1
    return (r.drop("holdout_year", "role").withColumn("_before", before)
            .withColumn("_years", F.collect_set(F.when(F.col("_before") >= min_rows, yr)).over(by_symbol)).drop("_before"))


def in_scored_years(rows: DataFrame) -> DataFrame:
    """Rows per (symbol, year) task: earlier years train, that year tests."""
    yr = F.year("date")
    return (rows.select("*", F.explode("_years").alias("holdout_year")).drop("_years").where(yr <= F.col("holdout_year"))
            .withColumn("role", F.when(yr < F.col("holdout_year"), TRAIN).otherwise(TEST)))


def walk_forward(spark: SparkSession, root: str) -> DataFrame:
    tables = ds.landed_tables(spark, root)
    return walk_forward_predictions(ds.training_rows(tables), terms_of(tables))


def walk_forward_predictions(rows: DataFrame, terms: DataFrame, params: DataFrame | None = None) -> DataFrame:
    """Each qualifying year predicted from the rows before it.  ``params`` gives symbols
    their own vocabulary size, minimum document frequency and C; chosen on all
    train rows, they make the early years look somewhat better than they were."""
    keys, tasks = ["symbol", "holdout_year"], walk_forward_rows(rows)
    if params is not None:
        keys, tasks = [*keys, "max_features", "min_df"], tasks.join(params, "symbol")
    predictions = Prepared(tasks, keys, terms, spread=in_scored_years).predictions
    return predictions.where(F.col("role") == TEST).select(*PREDICTION_COLUMNS)


def walk_forward_metrics(spark: SparkSession, root: str) -> DataFrame:
    """How well the walk-forward predictions of each scored year did."""
    scores = mdl.classification_metrics(walk_forward(spark, root), ["symbol", "holdout_year"])
    return scores.select("symbol", "holdout_year", "rows", "accuracy", "f1")


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the walk-forward predictions would have returned."""
    return returns.signal_backtest(walk_forward(spark, root), market.split_adjusted_bars(spark, root))


def forecast_rows(tables: ds.TrainingTables) -> DataFrame:
    """Each symbol's latest bar as the row to forecast, with all earlier training
    rows; symbols with too few of these, or with one class in them, are left out."""
    by_symbol = Window.partitionBy("symbol")
    latest = F.col("date") == F.max("date").over(by_symbol)
    rows = (ds.symbol_features(tables).withColumn("role", F.when(latest, TEST).otherwise(TRAIN))
            .where((F.col("role") == TEST) | F.col("text_key").isNotNull()))
    past = F.when(F.col("role") == TRAIN, F.col("label"))
    fit = (rows.withColumn("train_rows", F.count(past).over(by_symbol)).withColumn("_ups", F.sum(past).over(by_symbol))
           .where((F.col("train_rows") >= MIN_TRAIN_ROWS) & (F.col("_ups") > 0) & (F.col("_ups") < F.col("train_rows"))))
    return ds.with_row_key(fit.drop("_ups")).checkpoint()


def save_models(prep: Prepared, coefs: DataFrame, model_dir: str) -> None:
    """Store what a forecast needs: coefficients, vocabulary and scaling."""
    for name, table in (("coefficients", coefs), ("vocabulary", prep.vocab),
                        ("scaling", fx.scaling_stats(prep.rows, prep.keys))):
        table.write.mode("overwrite").parquet(os.path.join(model_dir, name))


def score_with_saved(spark: SparkSession, model_dir: str, rows: DataFrame, keys: list[str], terms: DataFrame) -> DataFrame:
    """Score rows with the stored models of their tasks."""
    coefs, vocab, scaling = [spark.read.parquet(os.path.join(model_dir, name))
                             for name in ("coefficients", "vocabulary", "scaling")]
    weights = fx.tfidf_weights(fx.term_counts(rows, keys, terms), vocab, keys)
    return mdl.score(mdl.design_rows(fx.scale(rows, keys, scaling), weights, vocab, keys), coefs, keys)


def direction_forecast(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Refit every symbol on all its history, save the models and forecast with
    them whether the session after the latest bar opens higher."""
    model_dir = model_dir or fresh_scratch(spark, "models")
    tables = ds.landed_tables(spark, root)
    rows, terms = forecast_rows(tables), terms_of(tables)
    prep = Prepared(rows, KEYS, terms)
    save_models(prep, prep.coefs, model_dir)
    latest = rows.where(F.col("role") == TEST)
    return (score_with_saved(spark, model_dir, latest, KEYS, terms)
            .join(latest.select("symbol", "date", "train_rows"), "symbol")
            .select("symbol", "date", "train_rows", "probability_up", "predicted_label"))


def grid_search_scores(r: DataFrame, terms: DataFrame, min_rows: int = TUNE_MIN_ROWS) -> DataFrame:
    """Mean validation F1 of every grid setting per symbol with enough train
    rows; a fold without a fit (one class, empty vocabulary) scores 0."""
    train = r.where(F.col("role") == TRAIN).drop("role")
    n_train = train.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    placed = ds.with_places(train).where(F.col("_n") >= min_rows).checkpoint()
    keys = ["symbol", "fold"]
    f1 = mdl.validation_f1(placed, keys, terms, GRID_MIN_DF, GRID_MAX_FEATURES, GRID_C, lambda rows: ds.in_folds(rows, N_SPLITS))
    grid = (n_train.select("symbol")
            .select("symbol", F.explode(F.array(*[F.struct(F.lit(mf).alias("max_features"),
                                                           F.lit(md).alias("min_df"),
                                                           F.lit(float(c)).alias("c"))
                                                  for mf in GRID_MAX_FEATURES for md in GRID_MIN_DF
                                                  for c in GRID_C])).alias("_g"))
            .select("symbol", "_g.*")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(N_SPLITS - 1))).alias("fold")))
    scored = grid.join(f1, [*keys, "max_features", "min_df", "c"], "left")
    return (scored.groupBy("symbol", "max_features", "min_df", "c")
            .agg((F.sum(F.coalesce("f1", F.lit(0.0))) / N_SPLITS).alias("mean_f1")))


def best_settings(scores: DataFrame) -> DataFrame:
    """Highest mean F1 per symbol, first in grid order on ties."""
    order = [F.col("mean_f1").desc(), F.col("max_features"), F.col("min_df"), F.col("c")]
    w = Window.partitionBy("symbol").orderBy(*order)
    return (scores.withColumn("_r", F.row_number().over(w)).where("_r = 1")
            .select("symbol", F.col("max_features").cast("int"), F.col("min_df").cast("int"),
                    F.col("c").cast("double"), "mean_f1"))


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    return best_settings(grid_search_scores(*_rows_and_terms(spark, root)))


def feature_importance(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Five largest coefficient groups per symbol as shares of the largest;
    text terms are summed into one group."""
    coefs = direction_fit(spark, root).where(F.col("feature") != mdl.INTERCEPT)
    names = {"z_return": "return", "z_volatility": "volatility", "z_news_count": "news_count",
             "z_finance_ratio": "finance_ratio"}
    group = F.lit("text")
    for z, g in names.items():
        group = F.when(F.col("feature") == z, F.lit(g)).otherwise(group)
    agg = (coefs.groupBy("symbol", group.alias("group_name"))
           .agg(F.sum(F.abs("coefficient")).alias("importance"))
           .where(F.col("importance") != 0))
    w = Window.partitionBy("symbol").orderBy(F.col("importance").desc(), F.col("group_name"))
    ranked = (agg.withColumn("rank", F.row_number().over(w).cast("int"))
              .withColumn("_max", F.max("importance").over(Window.partitionBy("symbol"))))
    return (ranked.where(F.col("rank") <= top)
            .select("symbol", "group_name", "importance",
                    F.round(F.col("importance") / F.col("_max"), 2).alias("share"), "rank"))


def prediction_signals(spark: SparkSession, root: str, threshold: float = mdl.THRESHOLD,
                       year: int | None = None, start: _dt.date | None = None,
                       end: _dt.date | None = None) -> DataFrame:
    pred = walk_forward(spark, root)
    if year is not None:
        pred = pred.where(F.col("holdout_year") == year)
    if start is not None:
        pred = pred.where(F.col("date") >= F.lit(start))
    if end is not None:
        pred = pred.where(F.col("date") <= F.lit(end))
    sig = F.when(F.col("probability_up") >= threshold, "up").otherwise("down_or_flat")
    return (pred.groupBy("symbol", "holdout_year", sig.alias("signal"))
            .agg(F.count(F.lit(1)).alias("rows")))


SKIP_TOO_FEW, SKIP_NO_HOLDOUT, SKIP_ONE_CLASS = "too_few_rows", "no_holdout", "one_class"


class TrainingRun:
    """Train and evaluate one model per symbol; a short or missing symbol is
    recorded as skipped and does not stop the others.

    Symbols with enough train rows are tuned with the grid search, the others
    use the default vocabulary size, minimum document frequency and C.  With
    ``refit`` the saved models are fitted once more on all rows, those they were
    evaluated on too; the metrics stay those of the evaluation."""

    def __init__(self, tables: ds.TrainingTables, symbols: list[str] | None = None,
                 holdout_year: int = ds.HOLDOUT_YEAR, tune: bool = True, refit: bool = False):
        bars = tables.bars.select("symbol").distinct()
        if symbols is not None:
            bars = bars.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))
        self.terms = terms_of(tables, with_index=True)
        self.all_rows = ds.all_training_rows(tables, symbols).join(bars, "symbol", "left_semi").checkpoint()
        r = ds.temporal_roles(self.all_rows, holdout_year).checkpoint()
        stats = r.groupBy("symbol").agg(
            F.count_if(F.col("role") == TRAIN).alias("train_rows"),
            F.count_if(F.col("role") == TEST).alias("test_rows"),
            F.max("holdout_year").alias("holdout_year"),
            F.count_if((F.col("role") == TRAIN) & (F.col("label") == 1)).alias("_pos"))
        status = bars.join(stats, "symbol", "left").na.fill(0, ["train_rows", "test_rows", "_pos"])
        reason = (F.when(F.col("train_rows") < MIN_TRAIN_ROWS, SKIP_TOO_FEW)
                  .when(F.col("test_rows") == 0, SKIP_NO_HOLDOUT)
                  .when((F.col("_pos") == 0) | (F.col("_pos") == F.col("train_rows")), SKIP_ONE_CLASS))
        self.status = status.withColumn("reason", reason).checkpoint()
        eligible = self.status.where(F.col("reason").isNull()).select("symbol", "train_rows")
        r = r.join(eligible.select("symbol"), "symbol", "left_semi")
        defaults = eligible.select("symbol", F.lit(MAX_FEATURES).alias("_mf0"), F.lit(MIN_DF).alias("_md0"),
                                   F.lit(mdl.DEFAULT_C).alias("_c0"))
        if tune:
            best = best_settings(grid_search_scores(r, self.terms, TUNE_MIN_ROWS))
            params = defaults.join(best, "symbol", "left")
        else:
            params = defaults.select("*", F.lit(None).cast("int").alias("max_features"),
                                     F.lit(None).cast("int").alias("min_df"),
                                     F.lit(None).cast("double").alias("c"))
        self.params = params.select(
            "symbol", F.coalesce("max_features", "_mf0").cast("int").alias("max_features"),
            F.coalesce("min_df", "_md0").cast("int").alias("min_df"),
            F.coalesce("c", "_c0").cast("double").alias("c")).checkpoint()
        keys = ["symbol", "max_features", "min_df"]
        self.keys = keys
        self.prep = Prepared(r.join(self.params, "symbol"), keys, self.terms)
        self.predictions = self.prep.predictions
        if refit:
            everything = self.all_rows.withColumn("role", F.lit(TRAIN)).join(self.params, "symbol")
            self.prep = Prepared(everything, keys, self.terms)

    def summary(self) -> DataFrame:
        test = mdl.classification_metrics(self.predictions.where(F.col("role") == TEST), ["symbol"])
        out = self.status.join(test.select("symbol", F.col("accuracy").alias("test_accuracy"),
                                           F.col("f1").alias("test_f1")), "symbol", "left")
        return out.select(
            "symbol", F.when(F.col("reason").isNull(), "trained").otherwise("skipped").alias("status"),
            "reason", F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
            F.col("holdout_year").cast("int"),
            F.when(F.col("reason").isNull(), F.col("test_accuracy")).alias("test_accuracy"),
            F.when(F.col("reason").isNull(), F.col("test_f1")).alias("test_f1"))

    def coefficients(self) -> DataFrame:
        return mdl.coefficient_table(self.prep.coefs, self.prep.vocab, self.keys)

    def save(self, out_dir: str, batch_id: str) -> dict[str, str]:
        """Write model coefficients, vocabulary, scaling statistics, metrics
        and predictions (walk-forward where available, else holdout)."""
        paths = {name: os.path.join(out_dir, name) for name in ("coefficients", "vocabulary", "scaling")}
        save_models(self.prep, self.coefficients(), out_dir)
        tables = {
            "params": self.params,
            "metrics": self.summary().withColumn("_batch_id", F.lit(batch_id)),
        }
        for name, df in tables.items():
            path = os.path.join(out_dir, name)
            df.write.mode("overwrite").parquet(path)
            paths[name] = path
        trained = self.all_rows.join(self.params.select("symbol"), "symbol", "left_semi")
        walked = (walk_forward_predictions(trained, self.terms, self.params)
                  .withColumn("_split", F.lit("walk_forward")).checkpoint())
        holdout = (self.predictions.where(F.col("role") == TEST).select(*PREDICTION_COLUMNS)
                   .join(walked.select("symbol").distinct(), "symbol", "left_anti")
                   .withColumn("_split", F.lit("holdout")))
        paths["predictions"] = os.path.join(out_dir, "predictions")
        save_predictions(walked.unionByName(holdout), paths["predictions"], batch_id)
        return paths


def train_all_symbols(spark: SparkSession, root: str, out_dir: str | None = None,
                      batch_id: str = "training", refit: bool = False) -> DataFrame:
    """Train every symbol, save the run and return each symbol's outcome."""
    run = TrainingRun(ds.landed_tables(spark, root), refit=refit)
    run.save(out_dir or fresh_scratch(spark, "models"), batch_id)
    return run.summary()
