"""Tables and files in the folder that driver and executors share."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from bourse.session import fresh_scratch


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared folder and read it back, so that later
    steps neither repeat its work nor depend on executors that may be lost."""
    path = fresh_scratch(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(location: str) -> tuple[pafs.FileSystem, str]:
    """The file system and the path in it of a location as Spark writes them."""
    local = re.fullmatch(r"file:/+(.*)", location)
    if local:
        return pafs.LocalFileSystem(), "/" + local[1]
    if location.startswith("/"):
        return pafs.LocalFileSystem(), location
    return pafs.FileSystem.from_uri(location)


def new_file(folder: str, suffix: str) -> str:
    """A file name that no other task or attempt uses.  Files of failed
    attempts stay unlisted: readers follow the table their writer returned."""
    files, path = file_system(folder)
    files.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"
