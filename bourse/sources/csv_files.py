"""CSV exports read with declared types, records that don't fit set apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty text while a file is read, which is otherwise taken for null.
_EMPTY = "\u0001"


def relative_path(path: Column, folder: str) -> Column:
    """A file's path below the folder that was read."""
    plain = F.regexp_replace(path, "^file:/+", "/")
    return F.ltrim(F.replace(plain, F.lit(folder.removeprefix("file:").rstrip("/"))), F.lit("/"))


def read_csv(spark: SparkSession, folder: str, schema: T.StructType, name: str = "*") -> DataFrame:
    """Records of all CSV files below ``folder`` whose name matches: the columns of
    ``schema``, then ``file``, the path below the folder, and ``broken``.

    ``broken`` is the text of a record that has another number of fields than the
    header or a field that doesn't fit its type, and null for all others.  Files
    start with a header that names the schema's columns in their order; one that
    doesn't ends the job.  Texts may hold quotes (doubled), commas and line
    breaks; null (nothing), empty text (``""``) and NaN stay apart.  A file is read by
    one task, so large exports should come in several files.
    """
    lines = (spark.read.schema(T.StructType([*schema.fields, T.StructField("broken", T.StringType())]))
             .options(header=True, enforceSchema=False, multiLine=True, escape='"', emptyValue=_EMPTY,
                      columnNameOfCorruptRecord="broken", recursiveFileLookup=True, pathGlobFilter=name).csv(folder))
    texts = {field.name: F.when(F.col(field.name) != _EMPTY, F.col(field.name)).when(F.col(field.name) == _EMPTY, "")
             for field in schema.fields if isinstance(field.dataType, T.StringType)}
    return lines.withColumns(texts | {"file": relative_path(F.col("_metadata.file_path"), folder)}).select(
        *schema.names, "file", "broken")


def csv_files(spark: SparkSession, folder: str, name: str = "*") -> DataFrame:
    """The files that :func:`read_csv` reads, also those without a record."""
    listed = spark.read.format("binaryFile").options(recursiveFileLookup=True, pathGlobFilter=name).load(folder)
    return listed.select(relative_path(F.col("path"), folder).alias("file"))
