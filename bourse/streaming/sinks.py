"""Candle table sinks for ``foreachBatch`` and the latest-version reader.

Plain Parquet has no MERGE, so every micro-batch writes its rows to its own
folder ``epoch=<id>``, overwriting that folder on replay (idempotent).  The
table is read as the latest version per key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTableSink:
    """``foreachBatch`` callable that lands each micro-batch as one version."""

    def __init__(self, path: str, csv_path: str | None = None, source_label: str = "stream"):
        self.path = path
        self.csv_path = csv_path
        self.source_label = source_label

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        rows = batch.withColumn("_source", F.lit(self.source_label)).withColumn(
            "_processed_at", F.current_timestamp())
        if not self.csv_path:
            rows.write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={int(epoch_id)}"))
            return
        rows = rows.persist()
        try:
            rows.write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={int(epoch_id)}"))
            (rows.drop("_source", "_processed_at").write.mode("overwrite")
             .option("header", True).csv(os.path.join(self.csv_path, f"epoch={int(epoch_id)}")))
        finally:
            rows.unpersist()


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The table as the last written version per key."""
    versions = spark.read.parquet(path)
    value_cols = [c for c in versions.columns if c not in keys and c != "epoch"]
    latest = (versions.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v"))
              .select(*keys, "_v.*"))
    return latest
