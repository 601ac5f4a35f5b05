"""Generic relational primitives on small hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.history import scd1_overwrite
from starmart.operators.joins import (anti_join, correlated_total, first_per_group, lateral_expand,
                                      scalar_subquery_filter, star_join)
from starmart.operators.synth import random_pick
from starmart.sources.tables import append_rows, load_lookup, publish_view, update_where
from pyspark.sql import types as T


def test_star_join_and_lookups(spark):
    fact = spark.createDataFrame([(1, "p1", "c1", 5), (2, "p2", None, 7)], "id int, pk string, ck string, q int")
    prod = spark.createDataFrame([("p1", "Tools"), ("p2", "Toys")], "product_key string, category string")
    cust = spark.createDataFrame([("c1", "EMEA")], "customer_key string, region string")
    out = star_join(fact, [(prod, "pk", "product_key"), (cust, "ck", "customer_key")], how="left")
    assert sorted((r.id, r.category, r.region) for r in out.collect()) == [(1, "Tools", "EMEA"), (2, "Toys", None)]


def test_first_per_group_and_scalar_filter(spark):
    df = spark.createDataFrame([(1, 3, "a"), (1, 1, "b"), (2, 5, "c"), (2, 5, "d")], "k int, o int, v string")
    first = first_per_group(df, ["k"], [F.col("o"), F.col("v")])
    assert sorted((r.k, r.v) for r in first.collect()) == [(1, "b"), (2, "c")]
    assert [r.v for r in scalar_subquery_filter(df, "k", "min").orderBy("v").collect()] == ["a", "b"]


def test_lateral_expand_and_correlated_total(spark):
    parents = spark.createDataFrame([(1, 2), (2, 0), (3, None), (4, -1)], "id int, n int")
    kids = lateral_expand(parents, "n", "i")
    assert sorted((r.id, r.i) for r in kids.collect()) == [(1, 1), (1, 2)]
    child = spark.createDataFrame([(1, Decimal("2.50")), (1, Decimal("1.25"))], "id int, amt decimal(10,2)")
    tot = correlated_total(parents, child, "id", F.col("amt"), "total", F.lit(0).cast("decimal(18,2)"))
    assert {r.id: r.total for r in tot.collect()} == {1: Decimal("3.75"), 2: 0, 3: 0, 4: 0}


def test_anti_join_keeps_null_keys_out(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None)], "id int, fk int")
    parent = spark.createDataFrame([(10,)], "pk int")
    assert [r.id for r in anti_join(child, parent, "fk", "pk").collect()] == [2]


def test_random_pick_is_stable(spark):
    df = spark.range(1, 500).withColumnRenamed("id", "order_id")
    a = [r.order_id for r in random_pick(df, "order_id", 10, 42).collect()]
    b = [r.order_id for r in random_pick(df.repartition(7), "order_id", 10, 42).collect()]
    assert a == b and len(set(a)) == 10


def test_scd1_overwrite(spark):
    dim = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, u int")
    ext = spark.createDataFrame([(2, "b2", 2), (2, "b3", 3), (3, "c", 1)], "k int, v string, u int")
    out = scd1_overwrite(dim, ext, "k", "u")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", 1), (2, "b3", 3), (3, "c", 1)]


def test_writers_and_lookup(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "id int, name string")
    append_rows(df, f"{scratch}/t", ["id", "name", "active"], {"active": F.lit(True)})
    append_rows(df.select("id"), f"{scratch}/t", ["id", "name", "active"],
                {"name": F.lit("n/a"), "active": F.lit(False)})
    stored = spark.read.parquet(f"{scratch}/t")
    assert sorted(tuple(r) for r in stored.collect()) == [(1, "n/a", False), (1, "x", True)]
    upd = update_where(stored, F.col("name") == "x", {"active": F.lit(False)})
    assert sorted(r.active for r in upd.collect()) == [False, False]
    with open(f"{scratch}/regions.csv", "w") as fh:
        fh.write("country,region\nFrance,EMEA\nJapan,APAC\n")
    schema = T.StructType([T.StructField("country", T.StringType()), T.StructField("region", T.StringType())])
    lookup = publish_view(load_lookup(spark, f"{scratch}/regions.csv", schema), "regions_lookup")
    assert spark.sql("SELECT region FROM regions_lookup WHERE country = 'Japan'").first()[0] == "APAC"
    assert lookup.count() == 2
