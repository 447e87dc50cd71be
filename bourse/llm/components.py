"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """id and component, the smallest id that can be reached, for every id in
    `links` (a, b).  Each round takes the neighbours' labels and then the labels'
    own labels, so the number of rounds grows with the logarithm of a chain's length."""
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component")), "labels")
    while True:
        near = links.join(labels, links.b == labels.id).select(F.col("a").alias("id"), "component")
        spread = labels.union(near).groupBy("id").agg(F.min("component").alias("component"))
        further = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        old = labels.withColumnRenamed("component", "old")
        labels = stored(spread.join(further, "component").join(old, "id").select(
            "id", F.least("component", "further").alias("component"), "old"), "labels")
        if labels.filter("component != old").isEmpty():
            return labels.drop("old")
        labels = labels.drop("old")
