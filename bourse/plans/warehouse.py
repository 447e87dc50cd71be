"""Load reference-data exports into the warehouse and publish layer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.plans import layers
from bourse.session import fresh_scratch
from bourse.sources.tables import read_landed
from bourse.sources.warehouse import ParquetWarehouse, configured_warehouse

# Reference-data exports and the warehouse schema each lands in.
IMPORT_SCHEMAS = {
    "splits": "stocks", "dividends": "stocks", "securities": "stocks",
    "earnings_calendar": "earnings", "option_chain": "options",
}
SWITCHED_OFF = "off"
# Layer tables published to the warehouse: table name -> layer job.
PUBLISHED = {
    "silver_stock_prices": layers.silver_bars,
    "silver_news_reddit": layers.silver_news,
    "silver_news_combined": layers.silver_digests,
    "gold_daily_market_kpis": layers.gold_daily_kpis,
}


def import_exports(spark: SparkSession, root: str, warehouse=None) -> DataFrame:
    """Write each export as a warehouse table of the same name (every row
    and column, act_symbol renamed symbol), replacing earlier copies; an
    empty export is skipped.  Returns rows loaded per table.

    Without a configured warehouse the tables land in a Parquet warehouse
    under the session's shared scratch folder."""
    wh = warehouse or configured_warehouse(spark) or ParquetWarehouse(fresh_scratch(spark, "warehouse"))
    results = []
    for table, schema in IMPORT_SCHEMAS.items():
        df = read_landed(spark, root, table).withColumnRenamed("act_symbol", "symbol")
        if df.isEmpty():
            loaded = df.limit(0).agg(F.count(F.lit(1)).alias("rows_loaded"))
        else:
            wh.write(df, schema, table)
            loaded = wh.row_count(spark, schema, table).withColumnRenamed("rows_written", "rows_loaded")
        results.append(loaded.select(F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                                     F.col("rows_loaded").cast("bigint")))
    return reduce(lambda a, b: a.unionByName(b), results)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse=None) -> DataFrame:
    """Replace each warehouse table with the given DataFrame and count what it
    then holds.  ``warehouse`` defaults to the configured database, else to a new
    folder of Parquet tables; with ``SWITCHED_OFF`` nothing is written and every
    table is reported as skipped with 0 rows."""
    wh = warehouse or configured_warehouse(spark) or ParquetWarehouse(fresh_scratch(spark, "warehouse"))
    rows = []
    for name, df in tables.items():
        if wh == SWITCHED_OFF:
            rows.append(spark.range(1).select(F.lit(name).alias("table_name"),
                                              F.lit(0).cast("bigint").alias("rows_written"),
                                              F.lit("skipped").alias("status")))
            continue
        wh.write(df, None, name)
        written = wh.row_count(spark, None, name)
        rows.append(written.select(F.lit(name).alias("table_name"), F.col("rows_written").cast("bigint"),
                                   F.lit("written").alias("status")))
    return reduce(lambda a, b: a.unionByName(b), rows)


def warehouse_publish(spark: SparkSession, root: str, warehouse=None) -> DataFrame:
    """Publish silver bars, headlines and digests and the gold KPIs."""
    tables = {name: job(spark, root) for name, job in PUBLISHED.items()}
    return publish_tables(spark, tables, warehouse)


def warehouse_import(spark: SparkSession, root: str) -> DataFrame:
    return import_exports(spark, root)
