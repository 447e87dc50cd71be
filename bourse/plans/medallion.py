"""One batch run of the medallion pipeline under a single batch id.

Stages, in order: land bronze (bars, headlines, the index digest), clean
silver, build gold, train the per-symbol direction models, publish to the
warehouse, write the quality report and append the history.

Every stage reads the tables the previous stage wrote, so each can be rerun
alone on them with the same result, and every written table cuts the lineage
of the next stage (no plan reaches back to the landed files).  A rerun with
the same batch id overwrites the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import bars as bar_ops
from bourse.operators import kpis
from bourse.operators import news as news_ops
from bourse.plans import layers, updates
from bourse.plans import monitoring as mon
from bourse.plans.warehouse import publish_tables
from bourse.session import fresh_scratch
from bourse.sources.lake import current_loads, export_csv, read_layer
from bourse.sources.tables import read_landed

# Written table name per stage; bronze and silver share the names.
BARS, HEADLINES, DIGEST, GOLD = "stock_prices", "news_reddit", "news_combined", "daily_market_kpis"
RUN_COLUMNS = ["layer", "table_name", "row_count", "batch_id"]


class MedallionRun:
    """Runs and measures the stages of one batch into ``out_dir``."""

    def __init__(self, spark: SparkSession, root: str, out_dir: str, batch_id: str):
        self.spark = spark
        self.root = root
        self.out_dir = out_dir
        self.batch_id = batch_id
        self.metrics: list[dict] = []

    def exists(self, layer: str, table_name: str) -> bool:
        return bool(current_loads(self.spark, self.out_dir, layer, table_name))

    def stored(self, layer: str, table_name: str) -> DataFrame:
        """A written table without its lineage stamps."""
        table = read_layer(self.spark, self.out_dir, layer, table_name)
        return updates.as_bars(table) if (layer, table_name) == ("bronze", BARS) else table

    def _write(self, layer: str, table_name: str, df: DataFrame, source: str | None = None) -> None:
        self.metrics.append(mon.write_and_measure(self.spark, df, self.out_dir, layer, table_name,
                                                  self.batch_id, source))

    def bronze(self, refresh: bool = False) -> None:
        """Land bronze bars, headlines (with their fetch position, which
        silver uses to pick the surviving forum) and the index digest.
        Without ``refresh`` existing bronze tables are reused as they are."""
        have = all(self.exists("bronze", t) for t in (BARS, HEADLINES, DIGEST))
        if have and not refresh:
            for t in (BARS, HEADLINES, DIGEST):
                self.metrics.append(mon.measure_stored(self.spark, self.out_dir, "bronze", t))
            return
        day_aggs = read_landed(self.spark, self.root, "day_aggs")
        self._write("bronze", BARS, updates.storable_bars(updates.vendor_bars(day_aggs)), "flat_files")
        self._write("bronze", HEADLINES, layers.bronze_news_full(self.spark, self.root), "forum_posts")
        export_csv(self.stored("bronze", HEADLINES).select(*layers.NEWS_COLUMNS),
                   os.path.join(self.out_dir, "exports", HEADLINES))
        self._write("bronze", DIGEST, layers.digest_from(self.stored("bronze", BARS),
                                                         self.stored("bronze", HEADLINES)), "bronze")

    def silver(self) -> None:
        self._write("silver", BARS, bar_ops.silver_bars(self.stored("bronze", BARS)))
        self._write("silver", HEADLINES, news_ops.silver_headlines(self.stored("bronze", HEADLINES))
                    .select(*layers.SILVER_NEWS_COLUMNS))
        self._write("silver", DIGEST, news_ops.silver_digests(read_landed(self.spark, self.root, "news_digests")))

    def gold(self) -> None:
        self._write("gold", GOLD, kpis.gold_daily_kpis(self.stored("silver", BARS),
                                                       self.stored("silver", HEADLINES)))

    def train(self, **how) -> dict[str, str]:
        """Train and evaluate every symbol on the stored layers; save models, metrics and
        predictions.  ``how`` goes to the training run."""
        from bourse.ml.datasets import stored_tables
        from bourse.ml.jobs import TrainingRun
        run = TrainingRun(stored_tables(self.spark, self.out_dir, read_landed(self.spark, self.root, "splits")), **how)
        return run.save(os.path.join(self.out_dir, "models"), self.batch_id)

    def publish(self, warehouse=None) -> DataFrame:
        tables = {f"{layer}_{name}": self.stored(layer, name)
                  for layer, name in (("silver", BARS), ("silver", HEADLINES), ("silver", DIGEST), ("gold", GOLD))}
        return publish_tables(self.spark, tables, warehouse)

    def metrics_frame(self) -> DataFrame:
        return mon.metrics_frame(self.spark, self.metrics)

    def report(self, history_path: str | None = None) -> DataFrame:
        """Write the JSON report and append the history; returns the metrics."""
        metrics = self.metrics_frame()
        mon.write_report(self.spark, metrics, mon.report_path(self.out_dir, self.batch_id),
                         self.batch_id)
        mon.append_history(self.spark, metrics, history_path or os.path.join(self.out_dir, "history"),
                           self.batch_id)
        return metrics

    def written(self) -> DataFrame:
        return self.metrics_frame().select("layer", "table_name", "row_count",
                                           F.lit(self.batch_id).alias("batch_id"))


def run_layers(spark: SparkSession, root: str, out_dir: str, batch_id: str,
               refresh_bronze: bool = True) -> MedallionRun:
    """Bronze, silver and gold of one batch, measured."""
    run = MedallionRun(spark, root, out_dir, batch_id)
    run.bronze(refresh=refresh_bronze)
    run.silver()
    run.gold()
    return run


def medallion_run(spark: SparkSession, root: str, out_dir: str | None = None,
                  batch_id: str = "batch", refresh_bronze: bool = False,
                  train: bool = True, warehouse=None) -> DataFrame:
    """The whole batch: layers, models, warehouse, report and history.
    Returns one row per written layer table with its row count."""
    out_dir = out_dir or fresh_scratch(spark, "lake")
    run = MedallionRun(spark, root, out_dir, batch_id)
    run.bronze(refresh=refresh_bronze)
    run.silver()
    run.gold()
    if train:
        run.train()
    run.publish(warehouse).collect()
    run.report()
    return run.written()


def quality_report(spark: SparkSession, root: str, out_dir: str | None = None,
                   batch_id: str = "report") -> DataFrame:
    """Row count and quality score of every layer table of a fresh run."""
    out_dir = out_dir or fresh_scratch(spark, "lake")
    run = run_layers(spark, root, out_dir, batch_id)
    return mon.report(run.report())


def layer_summary(spark: SparkSession, root: str) -> DataFrame:
    run = run_layers(spark, root, fresh_scratch(spark, "lake"), "summary")
    return mon.layer_summary(run.metrics_frame())


def layer_gate(spark: SparkSession, root: str) -> DataFrame:
    out_dir = fresh_scratch(spark, "lake")
    run = run_layers(spark, root, out_dir, "gate")
    return mon.layer_gate(run.metrics_frame(), run.exists("gold", GOLD))
