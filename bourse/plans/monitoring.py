"""Per-run layer monitoring: row counts, quality, storage, latency and cost
of every bronze, silver and gold table, a per-layer gate and an append-only
history keyed by batch id.

Rows and quality are observed while a table is written, and its size is what the
file system says of the written files, so no table is read to be measured.
"""

from __future__ import annotations

import datetime as _dt
import os
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from bourse.sources.lake import current_loads, read_layer, stored_bytes, write_layer

LAYERS = ("bronze", "silver", "gold")
# Kind of data each table holds, as shown in the report.
DATA_TYPES = {"stock_prices": "structured", "news_reddit": "unstructured",
              "news_combined": "hybrid"}
# Storage cost per GiB and month, used to price the stored layers.
COST_USD_PER_GIB = 0.023
PASS_SCORE = 0.8

METRIC_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("quality_score", T.DoubleType()), T.StructField("storage_mb", T.DoubleType()),
    T.StructField("latency_ms", T.DoubleType()), T.StructField("cost_usd", T.DoubleType()),
])
REPORT_COLUMNS = ["layer", "table_name", "data_type", "row_count", "quality_score"]


def quality_of(layer: str) -> list[Column]:
    """Aggregates for a layer's rows and score: bronze 1.0 when it has rows, silver
    the mean row ``quality_score``, gold the share of rows with a close."""
    rows = F.count(F.lit(1))
    if layer == "silver":
        score = F.avg("quality_score")
    elif layer == "gold":
        score = F.avg(F.col("close").isNotNull().cast("double"))
    else:
        score = (rows > 0).cast("double")
    return [rows.alias("rows"), F.coalesce(score, F.lit(0.0)).alias("score")]


def write_and_measure(spark: SparkSession, df: DataFrame, lake: str, layer: str,
                      table_name: str, batch_id: str, source: str | None = None) -> dict:
    """Replace a layer table with ``df``, stamped, and measure it: write
    latency, stored size, cost, rows and quality."""
    seen = Observation()
    start = time.perf_counter()
    load = write_layer(df.observe(seen, *quality_of(layer)), lake, layer, table_name, batch_id, source)
    latency_ms = round((time.perf_counter() - start) * 1000.0, 2)
    return _metrics(layer, table_name, seen.get, stored_bytes(spark, [load.folder]), latency_ms)


def measure_stored(spark: SparkSession, lake: str, layer: str, table_name: str) -> dict:
    """Metrics of a table that an earlier run wrote; a missing table scores 0."""
    loads = current_loads(spark, lake, layer, table_name)
    found = {"rows": 0, "score": 0.0}
    if loads:
        found = read_layer(spark, lake, layer, table_name).agg(*quality_of(layer)).first().asDict()
    return _metrics(layer, table_name, found, stored_bytes(spark, [load.folder for load in loads]), 0.0)


def _metrics(layer: str, table_name: str, found: dict, size: int, latency_ms: float) -> dict:
    return {"layer": layer, "table_name": table_name,
            "data_type": DATA_TYPES.get(table_name, "aggregated"),
            "row_count": found["rows"], "quality_score": found["score"],
            "storage_mb": round(size / (1024 * 1024), 4), "latency_ms": latency_ms,
            "cost_usd": round(size / (1024 ** 3) * COST_USD_PER_GIB, 6)}


def metrics_frame(spark: SparkSession, metrics: list[dict]) -> DataFrame:
    """The per-table figures of one run (a few rows) as a DataFrame."""
    rows = [tuple(m[f.name] for f in METRIC_SCHEMA.fields) for m in metrics]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def report(metrics: DataFrame) -> DataFrame:
    """Row count and quality score per layer table."""
    return metrics.select(*REPORT_COLUMNS)


def layer_summary(metrics: DataFrame) -> DataFrame:
    """Per layer: tables, mean quality, total rows, storage, latency, cost."""
    return (metrics.groupBy("layer")
            .agg(F.count(F.lit(1)).alias("tables"), F.avg("quality_score").alias("mean_quality"),
                 F.sum("row_count").cast("bigint").alias("total_rows"),
                 F.sum("storage_mb").alias("storage_mb"), F.sum("latency_ms").alias("latency_ms"))
            .withColumn("cost_usd", F.round(F.col("storage_mb") / 1024.0 * COST_USD_PER_GIB, 6)))


def layer_gate(metrics: DataFrame, gold_exists: bool) -> DataFrame:
    """Per layer: every table scores at least 0.8.  A layer without report
    rows fails, except gold, which then passes when its table exists."""
    spark = metrics.sparkSession
    layers = spark.createDataFrame([(name,) for name in LAYERS], "layer string")
    per = metrics.groupBy("layer").agg(F.min("quality_score").alias("_min"))
    passed = (F.when(F.col("_min").isNotNull(), F.col("_min") >= PASS_SCORE)
              .when(F.col("layer") == "gold", F.lit(gold_exists))
              .otherwise(F.lit(False)))
    return layers.join(per, "layer", "left").select("layer", passed.alias("passed"))


def report_path(out_dir: str, batch_id: str) -> str:
    """Folder of one batch's report; runs without a batch id share one of their own."""
    return os.path.join(out_dir, "reports", f"batch_id={batch_id}")


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All stored reports of an output folder, one row per table and batch."""
    return spark.read.option("recursiveFileLookup", "true").json(os.path.join(out_dir, "reports"))


def write_report(spark: SparkSession, metrics: DataFrame, path: str, batch_id: str) -> None:
    """Write the run's report as JSON: one record per table plus the batch id."""
    (metrics.withColumn("batch_id", F.lit(batch_id))
     .withColumn("generated_at", F.current_timestamp())
     .coalesce(1).write.mode("overwrite").json(path))


def append_history(spark: SparkSession, metrics: DataFrame, history_path: str,
                   batch_id: str, recorded_at: _dt.datetime | None = None) -> None:
    """Add one run to the history, a Parquet table partitioned by batch id.

    Only the partition of ``batch_id`` is written (dynamic partition
    overwrite): earlier batches are never rewritten, and rerunning a batch id
    replaces that batch's rows only."""
    stamp = F.lit(recorded_at) if recorded_at else F.current_timestamp()
    rows = (metrics.withColumn("recorded_at", stamp.cast("timestamp"))
            .withColumn("batch_id", F.lit(batch_id)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(history_path))


HISTORY_COLUMNS = ["batch_id", "layer", "table_name", "row_count", "quality_score", "storage_mb",
                   "latency_ms", "cost_usd", "recorded_at"]


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history as stored; an empty batch id reads back as ''."""
    hist = spark.read.option("basePath", history_path).parquet(history_path)
    return hist.select(F.coalesce(F.col("batch_id").cast("string"), F.lit("")).alias("batch_id"),
                       *HISTORY_COLUMNS[1:])


def latest_reports(history: DataFrame, layer: str = "silver",
                   table_name: str = "stock_prices") -> DataFrame:
    """One row per non-empty batch id: its latest report time, the row count
    of one table in that report, and its rank by recency (1 = newest)."""
    batches = history.where(F.col("batch_id").isNotNull() & (F.col("batch_id") != ""))
    target = (F.col("layer") == layer) & (F.col("table_name") == table_name)
    per_report = (batches.groupBy("batch_id", "recorded_at")
                  .agg(F.max(F.when(target, F.col("row_count"))).alias("_rows")))
    latest = (per_report.groupBy("batch_id")
              .agg(F.max("recorded_at").alias("recorded_at"),
                   F.max_by("_rows", "recorded_at").alias("silver_bar_rows")))
    w = Window.orderBy(F.col("recorded_at").desc(), F.col("batch_id"))
    return latest.select("batch_id", "recorded_at",
                         F.coalesce(F.col("silver_bar_rows"), F.lit(0)).cast("bigint")
                         .alias("silver_bar_rows"),
                         F.row_number().over(w).cast("int").alias("position"))
