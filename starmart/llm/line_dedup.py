"""Remove boilerplate lines that spread over many sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import staged, table

#: Relative standard deviation asked of the sketches (32 registers) and how many of them an estimate may be off.
SKETCH_ERROR, SURE = 0.2, 4
#: Scripts written without spaces between words.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
#: A line too long to recur by chance: five words, or ten characters of an unspaced script.
LONG = rf"^(?:\S++\s++){{4}}\S|^(?:[^{UNSPACED}]*+[{UNSPACED}]){{10}}"


def widespread_lines(lines: DataFrame, min_sites: int, min_sites_long: int) -> DataFrame:
    """Lines (``line``, ``line2``) seen on enough distinct ``site`` values: ``min_sites_long`` if ``long``, else ``min_sites``.

    One HyperLogLog sketch per line, merged over all tasks, settles lines far
    above their threshold; a line with fewer rows than that can't reach it.
    The lines between get an exact distinct count.  ``first_id`` is the
    smallest ``doc_id`` that holds the line.
    """
    asked = F.when(F.col("long"), min_sites_long).otherwise(min_sites)
    spread = staged(lines.groupBy("line", "line2").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"),
        F.min("doc_id").alias("first_id"), F.max("long").alias("long")).where(F.col("rows") >= asked), "line-spread")
    sure = F.col("sites") >= asked * (1 + SURE * SKETCH_ERROR)
    near = spread.where(~sure)
    exact = (lines.join(near.select("line", "line2"), ["line", "line2"]).select("line", "line2", "site").distinct()
             .groupBy("line", "line2").count())
    columns = ["line", "line2", "first_id"]
    return spread.where(sure).select(columns).unionByName(
        near.join(exact, ["line", "line2"]).where(F.col("count") >= asked).select(columns))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, min_sites_long: int = 5) -> DataFrame:
    """``docs`` without the lines that recur on many sites.

    A long line (five words or more) goes from ``min_sites_long`` sites on; a
    shorter one can recur by chance and goes from ``min_sites`` on, so it
    stays in a corpus of fewer sites.  Lines are split at line feeds and
    compared without outer white space; blank lines stay.  A widespread line
    stays in the document with the smallest ``doc_id`` that holds it, so that
    no passage is lost to the corpus, and goes from all others.  ``n_chars``, where there is such a
    column, follows the text, and ``lines_removed`` is added (replacing a
    column of that name).  A NULL site counts as one site; a NULL text stays
    NULL; a document may end up empty but no row is dropped.
    """
    row_key = [F.xxhash64("doc_id", "text").alias("__k1"), F.hash("doc_id", "text").alias("__k2")]
    cut = docs.select(*row_key, "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                      F.posexplode(F.split("text", "\n", -1)).alias("pos", "raw"))
    trimmed = F.regexp_replace("raw", r"^\s+|\s+$", "")
    lines = staged(cut.withColumn("raw", trimmed).where("raw <> ''").select(
        "__k1", "__k2", "doc_id", "site", "pos", F.xxhash64("raw").alias("line"), F.hash("raw").alias("line2"),
        F.col("raw").rlike(LONG).alias("long")), "lines")
    wide = staged(widespread_lines(lines, min_sites, min_sites_long), "widespread-lines")
    gone = (lines.join(wide, ["line", "line2"]).where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
            .groupBy("__k1", "__k2").agg(F.collect_set("pos").alias("__gone")))
    # The lines are an array before the join, so that picking one by its number is a lookup.
    split = docs.select(*row_key, *[c for c in docs.columns if c.lower() not in ("text", "lines_removed")],
                        F.split("text", "\n", -1).alias("__lines")).join(gone, ["__k1", "__k2"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__gone")
    text = F.when(F.col("__gone").isNull(), F.array_join("__lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n"))
    out = split.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    removed = F.when(F.col("__gone").isNull(), 0).otherwise(F.size("__gone"))
    return out.select(*[c for c in docs.columns if c != "lines_removed"], removed.alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without the lines that recur in many sources."""
    return remove_widespread_lines(table(spark, folder, "documents"))
