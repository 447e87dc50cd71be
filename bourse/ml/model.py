"""Fit, score and evaluate market-direction models per task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.ml import datasets as ds
from bourse.ml import features as fx
from bourse.ml import logistic, matrix
from bourse.ml.logistic import MIN_TRAIN_ROWS
from bourse.ml.matrix import Tasks, fitted, validated, weighted

# The grouped fit runs in Python workers; ship the small solver modules with
# the function itself so executors need no copy of this package.
cloudpickle.register_pickle_by_value(logistic)
cloudpickle.register_pickle_by_value(matrix)

Z_COLUMNS = list(fx.Z_NAMES.values())
INTERCEPT = "intercept"
DEFAULT_C = 0.1
THRESHOLD = 0.5
SYMBOLS_TOGETHER = 32
GROUPS_PER_CORE = 4
#: Columns of the rows that come back with their predictions.
CARRIED = ["row_key", "role", "label", "date", "holdout_year"]


def design_rows(scaled: DataFrame, weights: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (task, row): label, role, z features and the sparse TF-IDF
    vector as parallel arrays of term indices and weights."""
    sparse = (weights.join(vocab.select(*keys, "term", "term_index"), [*keys, "term"], "inner")
              .groupBy(*keys, "row_key")
              .agg(F.array_sort(F.collect_list(F.struct("term_index", "weight"))).alias("_v")))
    size = vocab.groupBy(*keys).agg(F.max("term_index").alias("vocab_size"))
    extra = [c for c in ("c",) if c in scaled.columns and c not in keys]
    return (scaled.select(*keys, "row_key", "role", "label", *Z_COLUMNS, *extra)
            .join(sparse, [*keys, "row_key"], "left")
            .join(size, keys, "left")
            .select(*keys, "row_key", "role", "label", *Z_COLUMNS, *extra,
                    F.coalesce(F.transform("_v", lambda s: s["term_index"]), F.array().cast("array<int>")).alias("idx"),
                    F.coalesce(F.transform("_v", lambda s: s["weight"]), F.array().cast("array<double>")).alias("wts"),
                    F.coalesce("vocab_size", F.lit(0)).cast("int").alias("vocab_size")))


def side_by_side(rows: DataFrame, columns: list[str], keys: list[str], terms: DataFrame, work: Callable[[Tasks], pa.Table],
                 schema: T.StructType, spread: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Run ``work`` on groups of whole symbols, each with the words of the texts that its rows name.

    A group has up to ``SYMBOLS_TOGETHER`` symbols, fewer where that leaves cores idle.  So
    each text is sent once a group, and a task holds the rows of a few symbols.  ``spread``
    puts a row into its tasks after rows were sent, so they are sent once and not once a task."""
    numeric = [name for name in ds.NUMERIC_FEATURES if name in columns]
    slots = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = min(slots, GROUPS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)
    symbols = rows.agg(F.approx_count_distinct("symbol")).first()[0]
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("symbol"), F.lit(max(busy, symbols // SYMBOLS_TOGETHER))))
    named = rows.select("_group", "text_key").distinct().join(terms, "text_key")
    texts = named.select(F.col("_group").alias("_to"), F.col("text_key").alias("text_key"), "words")

    def run(rows: pa.Table, texts: pa.Table) -> pa.Table:
        return work(Tasks(rows, texts, keys, numeric))

    # An explicit number of partitions spreads the groups over all task slots;
    # adaptive execution would merge small ones into one Python worker.
    left = spread(rows.repartition(slots, "_group")).select("_group", *columns)
    right = texts.repartition(slots, "_to")
    return left.groupBy("_group").cogroup(right.groupBy("_to")).applyInArrow(run, schema)


def fit_tasks(rows: DataFrame, keys: list[str], terms: DataFrame, min_df: int, max_features: int,
              spread: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """One row per task: c; terms, df and idf of its vocabulary; coefficients, slot 0 the
    intercept, 1..4 the scaled numerics and the terms after them; and its rows as lists,
    ``probability_up`` among them.

    Coefficients and probabilities are null for tasks with fewer than ``MIN_TRAIN_ROWS`` train rows or
    a single class.  Columns max_features, min_df and c give tasks their own settings."""
    fields = {f.name: f.dataType for f in spread(rows).schema}
    carried = [name for name in CARRIED if name in fields and name not in keys]
    settings = {"min_df": min_df, "max_features": max_features, "c": DEFAULT_C}
    schema = T.StructType([T.StructField(k, fields[k]) for k in keys] + [T.StructField("c", T.DoubleType())] + [
        T.StructField(name, T.ArrayType(kind)) for name, kind in (
            ("terms", T.StringType()), ("df", T.LongType()), ("idf", T.DoubleType()), ("coefficients", T.DoubleType()),
            ("probability_up", T.DoubleType()), *((name, fields[name]) for name in carried))])
    own = [name for name in settings if name in fields and name not in keys]
    return side_by_side(rows, [*keys, *carried, *own, "text_key", *ds.NUMERIC_FEATURES], keys, terms,
                        lambda tasks: fitted(tasks, keys, carried, settings, MIN_TRAIN_ROWS), schema, spread)


def coefficients_of(models: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, c, slot, coefficient) of the fitted tasks."""
    return models.select(*keys, "c", F.posexplode("coefficients").alias("slot", "coefficient"))


def vocabulary_of(models: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, term, df, idf, term_index), the index counted from 1."""
    return (models.select(*keys, F.posexplode(F.arrays_zip(F.col("terms").alias("term"), "df", "idf")).alias("_at", "_t"))
            .select(*keys, "_t.*", (F.col("_at") + 1).alias("term_index")))


def predictions_of(models: DataFrame, keys: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """Every row of the fitted tasks with its probability, predicted label and whether that is correct."""
    lists = ["probability_up", *(name for name in CARRIED if name in models.columns and name not in keys)]
    return (models.where(F.col("probability_up").isNotNull()).select(*keys, F.inline(F.arrays_zip(*lists)))
            .withColumn("predicted_label", (F.col("probability_up") >= threshold).cast("int"))
            .withColumn("correct", F.col("predicted_label") == F.col("label")))


def weighted_terms(rows: DataFrame, terms: DataFrame, min_df: int, max_features: int) -> DataFrame:
    """(symbol, date, term, weight): TF-IDF of every row over its symbol's vocabulary."""
    schema = T.StructType([rows.schema["symbol"], rows.schema["date"], T.StructField("term", T.ArrayType(T.StringType())),
                           T.StructField("weight", T.ArrayType(T.DoubleType()))])
    lists = side_by_side(rows, ["symbol", "date", "row_key", "role", "label", "text_key"], ["symbol"], terms,
                         lambda tasks: weighted(tasks, ["symbol", "date"], min_df, max_features), schema)
    return lists.select("symbol", "date", F.inline(F.arrays_zip("term", "weight")))


def validation_f1(rows: DataFrame, keys: list[str], terms: DataFrame, min_dfs: list[int], max_features: list[int],
                  cs: list[float], spread: Callable[[DataFrame], DataFrame], threshold: float = THRESHOLD) -> DataFrame:
    """(keys, max_features, min_df, c, f1) of class 1 over each task's validate rows,
    rounded to 4 places; no rows for a task with one class or without any vocabulary."""
    fields = spread(rows).schema
    schema = T.StructType([fields[k] for k in keys] + [
        T.StructField("max_features", T.IntegerType()), T.StructField("min_df", T.IntegerType()),
        T.StructField("c", T.DoubleType()), T.StructField("f1", T.DoubleType())])
    return side_by_side(rows, [*keys, "row_key", "role", "label", "text_key", *ds.NUMERIC_FEATURES], keys, terms,
                        lambda tasks: validated(tasks, keys, min_dfs, max_features, cs, threshold), schema, spread)


def coefficient_table(coefs: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    """Name the slots: intercept, z_* and the vocabulary terms."""
    names = [INTERCEPT] + Z_COLUMNS
    fixed = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("slot") + 1)
    terms = vocab.select(*keys, (F.col("term_index") + len(Z_COLUMNS)).alias("slot"), "term")
    return (coefs.join(terms, [*keys, "slot"], "left")
            .select(*keys, "c", "slot",
                    F.when(F.col("slot") <= len(Z_COLUMNS), fixed).otherwise(F.col("term")).alias("feature"),
                    "coefficient"))


def score(design: DataFrame, coefs: DataFrame, keys: list[str],
          threshold: float = THRESHOLD) -> DataFrame:
    """probability_up = logistic(intercept + z.beta + tfidf.beta) for every row
    of every fitted task; predicted_label = probability >= threshold."""
    numeric = (coefs.where(F.col("slot") <= len(Z_COLUMNS))
               .groupBy(*keys, "c").pivot("slot", list(range(len(Z_COLUMNS) + 1))).agg(F.first("coefficient")))
    numeric = numeric.select(*keys, "c", *[F.col(str(i)).alias(f"_b{i}") for i in range(len(Z_COLUMNS) + 1)])
    text = (design.select(*keys, "row_key", F.arrays_zip("idx", "wts").alias("_v"))
            .select(*keys, "row_key", F.explode("_v").alias("_e"))
            .select(*keys, "row_key", (F.col("_e.idx") + len(Z_COLUMNS)).alias("slot"), F.col("_e.wts").alias("_x"))
            .join(coefs.where(F.col("slot") > len(Z_COLUMNS)), [*keys, "slot"], "inner")
            .groupBy(*keys, "c", "row_key").agg(F.sum(F.col("_x") * F.col("coefficient")).alias("_text")))
    s = F.col("_b0") + F.coalesce(F.col("_text"), F.lit(0.0))
    for i, z in enumerate(Z_COLUMNS, start=1):
        s = s + F.col(z) * F.col(f"_b{i}")
    scored = (design.join(numeric, keys, "inner")
              .join(text, [*keys, "c", "row_key"], "left")
              .withColumn("probability_up", 1.0 / (1.0 + F.exp(-s)))
              .withColumn("predicted_label", (F.col("probability_up") >= threshold).cast("int")))
    return scored.withColumn("correct", F.col("predicted_label") == F.col("label")).drop(
        *[f"_b{i}" for i in range(len(Z_COLUMNS) + 1)], "_text")


def classification_metrics(pred: DataFrame, group: list[str]) -> DataFrame:
    """rows, accuracy, and precision, recall and F1 of class 1 (0 on a zero
    denominator), rounded to 4 places."""
    tp = F.count_if((F.col("predicted_label") == 1) & (F.col("label") == 1))
    pp = F.count_if(F.col("predicted_label") == 1)
    ap = F.count_if(F.col("label") == 1)
    agg = pred.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"), F.count_if("correct").alias("_ok"),
                                   tp.alias("_tp"), pp.alias("_pp"), ap.alias("_ap"))
    prec = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).otherwise(0.0)
    rec = F.when(F.col("_ap") > 0, F.col("_tp") / F.col("_ap")).otherwise(0.0)
    out = agg.withColumn("_p", prec).withColumn("_r", rec)
    f1 = F.when(F.col("_p") + F.col("_r") > 0, 2 * F.col("_p") * F.col("_r") / (F.col("_p") + F.col("_r"))).otherwise(0.0)
    return out.select(*group, "rows",
                      F.round(F.col("_ok") / F.col("rows"), 4).alias("accuracy"),
                      F.round("_p", 4).alias("precision"), F.round("_r", 4).alias("recall"),
                      F.round(f1, 4).alias("f1"))
