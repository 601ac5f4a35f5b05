"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns a
DataFrame; ``folder`` holds the tables besides the documents.  Every result is
written as Parquet and read again as the next stage's documents, so a lost
executor or a restart never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import line_dedup, mixing, packing, quality_rules, simhash
from starmart.llm.corpus import staged, table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, table(spark, folder, "labels"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove boilerplate lines that spread over many sources."""
    return line_dedup.remove_widespread_lines(docs).drop("lines_removed")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and cut documents so that each source reaches its target weight."""
    return mixing.take(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 2048 tokens."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicate removal", near_duplicates),
    ("source mixing", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of ``documents`` in ``folder`` after all stages."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
