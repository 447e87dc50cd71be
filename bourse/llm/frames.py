"""Columns that an operator adds, kept apart from those of its input."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def plain_names(df: DataFrame, *used: str) -> DataFrame:
    """`df` with its columns in place and only those in `used` under their own names,
    so that nothing added later can clash with the others."""
    return df.toDF(*(name if name in used else f"_column_{i}" for i, name in enumerate(df.columns)))


def with_values(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with some of its columns replaced."""
    return pa.RecordBatch.from_arrays(
        [columns.get(field.name, old).cast(field.type) for field, old in zip(batch.schema, batch.columns)], schema=batch.schema)
