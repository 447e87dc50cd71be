"""Read the landed tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bourse import schemas


def table_path(root: str, name: str) -> str:
    """Location of a landed table: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    schema = schemas.LANDED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
