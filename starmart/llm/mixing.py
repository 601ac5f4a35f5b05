"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import WORD, matched_once, staged, table
from starmart.operators.scans import exclusive_prefix


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its total ``source_size`` and its ``target`` size.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the size of the whole corpus.  A target stops at ``max_repeats`` times its
    source's size; the excess goes to the other sources by weight.  That is the
    water level at which the weighted shares, so capped, add up to the total:
    with sources ordered by cap over weight, the capped ones come first.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy("source_key")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn("weight", F.element_at(
        cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * float(max_repeats)
    by_cap = Window.orderBy(cap / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    capped_before = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - capped_before) / weight_left
    found = weighted.withColumns({"cap": cap, "level": level})
    # The first source that its cap doesn't stop sets the level for all after it.
    free = F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                  F.struct(F.col("cap") / F.col("weight"), "source_key", "level"))
    water = F.min(free).over(everything)["level"]
    return found.select("source_key", "source_size",
                        F.least("cap", F.coalesce(water * F.col("weight"), F.col("cap"))).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
        rows_per_block: int = 2000) -> DataFrame:
    """How much of each document the mix takes, and when.

    Every source is a queue of shuffled documents, passed over up to
    ``max_repeats`` times.  A document's virtual finish time is its queue's
    cumulative size divided by the source's target weight; sorted by it, the
    queues interleave in target proportion.  The budget, the size of the
    corpus, is spent at time 1: a document served then is taken in part, so
    each source gives its target size to the word.

    Returns the columns of ``docs`` but ``text`` and clashing names, with
    ``size`` (words; 0 for NULL text), ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``finish_time`` (of the first pass).  NULL is
    a source like any other.  Rows with equal ids are separate documents.  An
    empty document takes no words; an empty table gives no rows.
    """
    new = ("size", "source_size", "target", "taken", "finish_time", "source_key", "place", "before")
    kept = [c for c in docs.columns if c.lower() not in (*new, "text")]
    # Code points order "0" < "1", so a prefix puts NULL last and keeps the key non-NULL.
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))
    sizes = staged(docs.select(
        *kept, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        key.alias("source_key"),
        F.xxhash64(F.lit("mix"), "doc_id").alias("place")), "mix-sizes")
    blocks = max(64, sizes.count() // rows_per_block)
    queued = exclusive_prefix(
        sizes, "source_key", ["place", "doc_id", "size"], {"before": ("sum", F.col("size"))},
        F.floor((F.col("place") / F.lit(2.0 ** 63) + 1) / 2 * blocks))
    joined = queued.join(source_targets(sizes, weights, max_repeats), "source_key")
    budget = F.round("target").cast("long")
    served = [F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("source_size") * n - F.col("before")))
              for n in range(max_repeats)]
    return joined.select(
        *kept, "size", "source_size", "target", sum(served[1:], served[0]).cast("long").alias("taken"),
        F.coalesce((F.col("before") + F.col("size")) / F.nullif("target", F.lit(0.0)), F.lit(0.0)).alias("finish_time"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of ``documents`` with source weights 5, 2, 1, in the order of service."""
    return (mix(table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "finish_time")
            .orderBy("finish_time", "doc_id"))


def take(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus itself: ``docs`` repeated and cut as the mix takes them.

    A document taken n times over is n rows; a part taken is a row with the
    first words of its text.  Rows with equal id and text are one document, of
    which the words taken of them all are taken.  Documents of which nothing is
    taken are left out, but for those without words, which cost nothing and
    stay as one row.  ``n_chars``, where there is such a column, follows the
    text.  Rows come range-sorted by virtual finish time, pass by pass.
    """
    plan = staged(mix(docs.select("doc_id", "source", "text", F.xxhash64("text").alias("__text")), weights, max_repeats)
                  .groupBy(F.col("doc_id").alias("__id"), "__text").agg(
                      F.count("*").alias("__rows"), F.max("size").alias("__size"), F.sum("taken").alias("__taken"),
                      F.min("finish_time").alias("__finish"),
                      F.max(F.col("source_size") / F.greatest("target", F.lit(1.0))).alias("__pass"))
                  .where((F.col("__taken") > 0) | (F.col("__size") == 0)), "mix-plan")
    whole = F.when(F.col("__size") == 0, 1).otherwise(F.floor(F.col("__taken") / F.greatest("__size", F.lit(1))))
    rest = F.when(F.col("__size") == 0, 0).otherwise(F.col("__taken") % F.greatest("__size", F.lit(1)))
    copies = F.sequence(F.lit(1), (whole + F.when(rest > 0, 1).otherwise(0)).cast("int"))
    served = matched_once(docs, plan).withColumn("__copy", F.explode(copies))
    part = F.col("__copy") > whole
    # The first `rest` words with the white space before each.
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                F.lit(1), F.greatest(rest, F.lit(1)).cast("int")), "")
    text = F.when(part, head).otherwise(F.col("text"))
    out = served.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return (out.orderBy(F.col("__finish") + (F.col("__copy") - 1) * F.col("__pass"), "doc_id")
            .select(*docs.columns))
