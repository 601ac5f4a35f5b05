"""Profile of the source tables: completeness, distinct values, range, skew and candidate keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import read_source


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column of ``tables`` (name to rows).

    * ``row_count``, ``null_count``; ``distinct_count``, exact, without NULL;
    * ``top_count``: rows with the most frequent value, 0 when all are NULL;
    * ``could_be_key``: no NULL and no value twice, so true for an empty table;
    * ``min_value``, ``max_value``: compared in the column's type, written as text.

    Ranges and NULLs are counted where the rows are read.  For the values, all
    columns of all tables go through one aggregation by (table, column, value),
    whose map side shrinks frequent values first.
    """
    ranges, values = [], []
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(F.count("*").alias("row_count"), *[
            F.struct(F.lit(c).alias("column_name"), F.count(F.col(c)).alias("filled"),
                     F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value")).alias(f"c{i}")
            for i, c in enumerate(cols)])
        ranges.append(stats.select(F.lit(name).alias("table_name"), "row_count",
                                   F.inline(F.array(*[f"c{i}" for i in range(len(cols))]))))
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        values.append(df.select(F.lit(name).alias("table_name"), F.inline(entries)))
    counts = (reduce(DataFrame.unionByName, values).where(F.col("value").isNotNull())
              .groupBy("table_name", "column_name", "value").agg(F.count("*").alias("n"))
              .groupBy("table_name", "column_name").agg(F.count("*").alias("distinct_count"), F.max("n").alias("top_count")))
    top = F.coalesce("top_count", F.lit(0))
    return reduce(DataFrame.unionByName, ranges).join(counts, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "row_count", (F.col("row_count") - F.col("filled")).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), top.alias("top_count"),
        ((F.col("row_count") == F.col("filled")) & (top <= 1)).alias("could_be_key"), "min_value", "max_value")


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`profile` of all of the shop's source tables."""
    return profile({name: read_source(spark, source_dir, name) for name in SCHEMAS})


PROFILE_SOURCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER ({c} IS NULL), 0) AS BIGINT) AS null_count, count({c}) AS distinct_count,
       coalesce(max(n) FILTER ({c} IS NOT NULL), 0) AS top_count,
       count(*) FILTER ({c} IS NULL OR n > 1) = 0 AS could_be_key,
       CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value
FROM (SELECT {c}, count(*) AS n FROM {table} GROUP BY {c})""" for table, schema in SCHEMAS.items() for c in schema.names)
