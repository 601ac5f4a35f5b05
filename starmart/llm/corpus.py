"""Helpers shared by the corpus operators: tables, staged results, word patterns and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.sources.tables import source_path, staged

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(source_path(folder, name))


def matched_once(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` with the row of ``keys`` for the same ``__id`` and ``__text``; equal documents give one row.

    ``keys`` has a row per document to find, ``__text`` being the 64-bit hash
    of its text, and ``__rows``, how many rows of ``docs`` are that document.
    Only those with several are grouped, so other texts are shuffled once at most.
    """
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__text"))
    repeated = docs.join(bounded_broadcast(keys.where("__rows > 1")), same).dropDuplicates(["__id", "__text"])
    return docs.join(keys.where("__rows = 1"), same).unionByName(repeated)


def labelled(docs: DataFrame, labels: DataFrame, label: str, limit: int, folds: int = 5) -> DataFrame:
    """Up to ``limit`` documents with a non-NULL ``label``, outside the held-out fold.

    A row is held out when crc32 of its ``doc_id`` as text leaves no remainder
    modulo ``folds``.  The sample is the same on every run: the documents with
    the smallest hash of ``doc_id``.  Of rows that share an id, the one with the
    smallest hash of its ``text`` stands for all.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out("doc_id", folds)) \
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    # The picked ids are few enough to broadcast, so a repeated id is reduced where its rows are read.
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    first = F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("first")
    return rows.groupBy("doc_id", "label").agg(first).select("doc_id", "first.text", "label")


def held_out(doc_id: str, folds: int = 5):
    """Whether a document belongs to the fold kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
