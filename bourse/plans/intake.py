"""Load CSV day files and reference-data exports into typed landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import schemas
from bourse.session import ensure_checkpoint_dir
from bourse.sources.csv_files import csv_files, read_csv
from bourse.sources.lake import write_layer

# Tables that come as CSV: their files, and the column whose sum is reported to compare with the sender's.
EXPORTS = {
    "day_aggs": ("*.csv.gz", "volume"), "splits": ("splits.csv", "to_factor"), "dividends": ("dividends.csv", "amount"),
    "earnings_calendar": ("earnings_calendar.csv", None), "option_chain": ("option_chain.csv", "strike"),
    "securities": ("securities.csv", None),
}
# Columns that hold the path of the file and are not in it.
FILE_COLUMNS = {"day_aggs": "source_file"}


def load_csv(spark: SparkSession, folder: str, table: str, lake: str, batch_id: str) -> DataFrame:
    """Replace the landed ``table`` of the lake with the records of its CSV files, and
    ``<table>_broken`` with those that don't fit, as text with their file.

    Returns a row per file: how many records it had, how many were loaded or
    broken, and the sum of the table's reported column."""
    ensure_checkpoint_dir(spark)
    name, summed = EXPORTS[table]
    whole, path = schemas.LANDED[table], FILE_COLUMNS.get(table)
    records = read_csv(spark, folder, T.StructType([f for f in whole if f.name != path]), name).checkpoint()
    good = F.col("broken").isNull()
    loaded = records.where(good)
    write_layer((loaded.withColumn(path, F.col("file")) if path else loaded).select(*whole.names), lake, "landed", table, batch_id, "csv")
    write_layer(records.where(~good).select("file", F.col("broken").alias("record")), lake, "landed", f"{table}_broken", batch_id, "csv")
    total = F.sum(F.when(good & ~F.isnan(summed), F.col(summed))) if summed else F.lit(None)
    counts = records.groupBy("file").agg(F.count("*").alias("records"), F.count_if(good).alias("loaded"),
                                         F.count_if(~good).alias("broken"), total.cast("double").alias("total"))
    return (csv_files(spark, folder, name).join(counts, "file", "left").fillna(0, ["records", "loaded", "broken"])
            .select(F.lit(table).alias("table_name"), "file", "records", "loaded", "broken", "total"))


def load_exports(spark: SparkSession, folder: str, lake: str, batch_id: str) -> DataFrame:
    """:func:`load_csv` for every table that comes as CSV."""
    return reduce(DataFrame.unionByName, [load_csv(spark, folder, table, lake, batch_id) for table in EXPORTS])
