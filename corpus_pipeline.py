"""From raw documents to token files: every stage reads what the one before kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bourse.llm.decontamination import decontaminated
from bourse.llm.mixing import training_order
from bourse.llm.shingle_join import one_of_each
from bourse.llm.storage import stored
from bourse.llm.token_files import token_digests
from bourse.llm.toxicity import without_toxic
from bourse.sources.tables import read_landed

#: Column that carries the training order from the mix to the token files.
MOMENT = "_moment"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    return without_toxic(docs, read_landed(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminated(docs, read_landed(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, repeated or left out as their source's weight asks,
    and the moment of training at which each is due."""
    return training_order(docs, moment=MOMENT)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the documents in training order, and each document's place in them."""
    return token_digests(docs, order=(MOMENT, "doc_id"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored for the next."""
    docs = read_landed(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
