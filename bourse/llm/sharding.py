"""Contiguous shards of near equal size, by global prefix sums.

Documents keep the order of their ids.  Each range of that order reports its
total bytes; running totals over the ranges turn every document's place in
its range into a place among all bytes, and cuts at equal distances make the
shards.  Only ids and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.storage import stored
from bourse.sources.tables import read_landed


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard (0 to shards - 1) and slot (from 0, no gaps).

    `size` is the text's UTF-8 bytes plus `overhead`; a null text has no bytes.
    A shard's size differs from the mean by a document at most.  Documents with a
    null id come first.  Rows that share an id are neighbours, in the order of
    size and checksum.  Other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    order = ["doc_id", "size", "text_crc32"]
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"))
    # The ranges are sampled anew by each run of the plan, so their rows are stored first.
    ranges = stored(sized.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "shard-ranges")

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    before = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (ranges.withColumn("range_bytes", F.sum("size").over(within))
              .withColumn("row", F.row_number().over(Window.partitionBy("range").orderBy(*order)))
              .join(before, "range")
              # A document goes where its middle byte falls.
              .select(*order, (F.col("rows_before") + F.col("row")).alias("row"),
                      F.expr(f"cast({shards} * cast(2 * (bytes_before + range_bytes) - size as decimal(38, 0)) "
                             "div (2 * all_bytes) as int)").alias("shard")))
    placed = stored(placed, "shard-places")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(first, "shard").select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 contiguous shards of near equal bytes."""
    return balanced_shards(read_landed(spark, root, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
