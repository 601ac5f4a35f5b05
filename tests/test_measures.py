"""Measure operators: weighted averages, top-k per group, sums at an order grain."""

from pyspark.sql import functions as F

from starmart.operators.measures import average_at_grain, sum_at_grain, top_k_per_group, weighted_average


def test_weighted_average_edges(spark):
    df = spark.createDataFrame([("a", 10.0, 2.0), ("a", 20.0, 6.0), ("b", 5.0, 0.0), ("c", None, 3.0)],
                               "g string, v double, w double")
    out = {r.g: (r.avg, r.wt) for r in weighted_average(df, F.col("v"), F.col("w"), ["g"], "avg", "wt").collect()}
    assert out["a"] == (17.5, 8.0)            # (10*2 + 20*6) / 8
    assert out["b"] == (None, 0.0)            # zero weight: no average
    assert out["c"] == (None, None)           # NULL values are left out of both sums


def test_top_k_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 2, 5), ("x", 3, 4), ("y", 4, 1)], "g string, id int, m int")
    out = top_k_per_group(df, ["g"], [F.col("m").desc(), F.col("id")], 2)
    assert sorted((r.g, r.rank, r.id) for r in out.collect()) == [("x", 1, 1), ("x", 2, 2), ("y", 1, 4)]


def test_order_level_measures_count_once(spark):
    lines = spark.createDataFrame([(1, "web", 10, 3), (1, "web", 10, 3), (2, "web", 4, None), (3, "app", 7, 1)],
                                  "order_id int, channel string, paid int, days int")
    paid = {r.channel: (r.orders, r.total) for r in
            sum_at_grain(lines, ["order_id"], "paid", ["channel"], "total", "orders").collect()}
    assert paid == {"web": (2, 14), "app": (1, 7)}
    avg = {r.channel: (r.n, r.a) for r in average_at_grain(lines, ["order_id"], "days", ["channel"], "a", "n").collect()}
    assert avg == {"web": (1, 3.0), "app": (1, 1.0)}
