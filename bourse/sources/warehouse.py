"""Relational warehouse targets: JDBC when configured, else a Parquet folder.

A warehouse table is replaced as a whole on every write (overwrite), so a
second run leaves the same contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session settings naming a JDBC warehouse; when the URL is unset, no
# warehouse is configured.
URL_CONF = "spark.bourse.warehouse.url"
USER_CONF = "spark.bourse.warehouse.user"
PASSWORD_CONF = "spark.bourse.warehouse.password"
WRITE_BATCH_ROWS = 5000


class JdbcWarehouse:
    def __init__(self, url: str, properties: dict | None = None):
        self.url = url
        self.properties = dict(properties or {})

    def write(self, df: DataFrame, schema: str | None, table: str) -> None:
        name = f"{schema}.{table}" if schema else table
        (df.write.mode("overwrite").option("batchsize", WRITE_BATCH_ROWS)
         .option("truncate", "false").jdbc(self.url, name, properties=self.properties))

    def read(self, spark: SparkSession, schema: str | None, table: str,
             partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, partitions: int | None = None) -> DataFrame:
        name = f"{schema}.{table}" if schema else table
        if partition_column:
            return spark.read.jdbc(self.url, name, column=partition_column, lowerBound=lower,
                                   upperBound=upper, numPartitions=partitions,
                                   properties=self.properties)
        return spark.read.jdbc(self.url, name, properties=self.properties)

    def row_count(self, spark: SparkSession, schema: str | None, table: str) -> DataFrame:
        """Counted by the database, so that no row travels for it."""
        name = f"{schema}.{table}" if schema else table
        return spark.read.jdbc(self.url, f"(SELECT count(*) AS rows_written FROM {name}) AS counted",
                               properties=self.properties)


class ParquetWarehouse:
    """Warehouse tables as Parquet folders ``<root>/<schema>/<table>``."""

    def __init__(self, root: str):
        self.root = root

    def path(self, schema: str | None, table: str) -> str:
        return os.path.join(self.root, schema or "public", table)

    def write(self, df: DataFrame, schema: str | None, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(schema, table))

    def read(self, spark: SparkSession, schema: str | None, table: str, **_) -> DataFrame:
        return spark.read.parquet(self.path(schema, table))

    def row_count(self, spark: SparkSession, schema: str | None, table: str) -> DataFrame:
        return self.read(spark, schema, table).agg(F.count(F.lit(1)).alias("rows_written"))


def configured_warehouse(spark: SparkSession):
    """The JDBC warehouse named in the session settings, or None."""
    url = spark.conf.get(URL_CONF, None)
    if not url:
        return None
    props = {}
    user = spark.conf.get(USER_CONF, None)
    if user:
        props["user"] = user
        props["password"] = spark.conf.get(PASSWORD_CONF, "")
    return JdbcWarehouse(url, props)
