"""Two-level running aggregates equal the plain window, also for one huge key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.history import scd2_from_changes
from starmart.operators.quality import check_history
from starmart.operators.scans import exclusive_prefix


@pytest.mark.parametrize("width", [400_000, 40_000, 5_000])
def test_matches_window_on_a_hot_key(spark, width):
    """300,000 rows, two thirds of them under one key, cut into 1, 8 and 60 blocks."""
    df = spark.range(300_000).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 97).alias("k"), F.col("id").alias("o"),
        F.when(F.hash("id") % 5 != 0, F.hash("id") % 1000).alias("v"))
    got = exclusive_prefix(df, "k", ["o"], {"mx": ("max", F.col("v")), "mn": ("min", F.col("v")),
                                            "s": ("sum", F.coalesce("v", F.lit(0)))},
                           F.floor(F.col("o") / width))
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("k", "o", "v", F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"),
                     F.coalesce(F.sum(F.coalesce("v", F.lit(0))).over(w), F.lit(0)).alias("s"))
    assert got.count() == 300_000
    assert got.exceptAll(want).count() == 0


def _changes(spark):
    """300,000 dated changes, a third of them of one customer."""
    return spark.range(300_000).select(
        F.col("id").alias("row_id"), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("k"),
        F.expr("timestamp_seconds(1500000000 + id * 600)").cast("timestamp_ntz").alias("valid_from"),
        (F.abs(F.hash("id")) % 3).alias("city"))


def test_history_from_changes_on_a_hot_key(spark):
    changes = _changes(spark)
    got = scd2_from_changes(changes, "k", "valid_from", ["city"], "row_id")
    w = Window.partitionBy("k").orderBy("valid_from")
    kept = changes.withColumn("p", F.lag("city").over(w)).where("p is null or p <> city")
    want = kept.select("k", "city", "valid_from", F.lead("valid_from").over(w).alias("valid_to"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_history_check_on_a_hot_key(spark):
    w = Window.partitionBy("k").orderBy("valid_from")
    clean = _changes(spark).withColumn("valid_to", F.lead("valid_from").over(w))
    assert check_history(clean, "k", "row_id").count() == 0
    late = clean.withColumn("valid_to", F.when(F.col("row_id") % 30_000 == 0, F.col("valid_to") + F.expr("interval 1 minute"))
                            .otherwise(F.col("valid_to")))
    assert {r.issue for r in check_history(late, "k", "row_id").collect()} == {"overlap"}
    assert check_history(late, "k", "row_id").count() == 10
