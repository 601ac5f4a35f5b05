"""Laws of the identity, profile, forecast and vault jobs on small made-up rows and the samples."""

import random
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.plans import identities, planning, profiling, vault_mart


def test_components_against_plain_search(spark):
    rnd = random.Random(5)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    least = {n: n for e in edges for n in e}
    for _ in least:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    frame = spark.createDataFrame([*edges, (None, 3), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(frame).collect()}
    assert {n: got.get(n, n) for n in least} == least


def test_accounts_of_one_person(spark):
    # Made-up addresses: a chain of accounts, blanks, and one address that many accounts share.
    rows = [(i, f"A{i}@x.test") for i in range(10, 20)] + [(i + 1, f"a{i}@X.test") for i in range(10, 20)]
    rows += [(1, None), (2, ""), (3, "  "), (4, "  "), (None, "a10@x.test"), (5, " a10@x.test")]
    rows += [(i, "desk@x.test") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, "customer_id long, email string")
    got = {r.customer_id: (r.person_id, r.accounts) for r in identities.same_person(docs).collect()}
    want = {i: (i, 1) for i in range(1, 6)} | {i: (10, 11) for i in range(10, 21)} | {i: (100, 300) for i in range(100, 400)}
    assert got == want
    more = docs.unionByName(docs).unionByName(spark.createDataFrame([(5, "desk@x.test")], docs.schema))
    joined = {r.customer_id: r.person_id for r in identities.same_person(more).collect()}
    assert joined[399] == 5 and joined[20] == 10
    assert identities.same_person(docs.limit(0)).count() == 0


def test_profile_of_odd_columns(spark):
    rows = [(1, "b", Decimal("10.50"), datetime(2024, 1, 2, 3, 4, 5, 120000), None),
            (2, "", Decimal("9.00"), datetime(2024, 1, 2), None), (10, "b", None, None, None), (10, "É", None, None, None)]
    cols = "id long, name string, price decimal(10,2), at timestamp_ntz, gone boolean"
    tables = {"odd": spark.createDataFrame(rows, cols), "empty": spark.createDataFrame([], "id long")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in profiling.profile(tables).collect()}
    assert got == {
        ("odd", "id"): (4, 0, 3, 2, False, "1", "10"), ("odd", "name"): (4, 0, 3, 2, False, "", "É"),
        ("odd", "price"): (4, 2, 2, 1, False, "9.00", "10.50"),
        ("odd", "at"): (4, 2, 2, 1, False, "2024-01-02 00:00:00", "2024-01-02 03:04:05.12"),
        ("odd", "gone"): (4, 4, 0, 0, False, None, None), ("empty", "id"): (0, 0, 0, 0, True, None, None)}


def test_forecast_beats_repeating_the_last_month(spark, sf001):
    out = planning.forecast_product_demand(spark, sf001).where("actual_units IS NOT NULL")
    error = out.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units")))).first()[0]
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    september = planning.monthly_units(lines, orders, date(2024, 9, 1), 1).select("product_id", F.col("units")[0].alias("last"))
    repeated = out.join(september, "product_id", "left").agg(
        F.sum(F.abs(F.coalesce("last", F.lit(0)) - F.col("actual_units")))).first()[0]
    assert error < 0.8 * repeated


def test_forecast_reads_only_earlier_months(spark):
    series = spark.createDataFrame([(1, [2, 4, 8, 999]), (2, [1, 2, 4, 0]), (3, [0, 0, 0, 5])], "product_id long, units array<long>")
    changed = series.withColumn("units", F.transform("units", lambda n, i: F.when(i < 3, n).otherwise(7)))
    for rows in (series, changed):
        got = {(r.product_id, r.at): r.forecast_units for r in planning.forecast(rows, 3, 3, 2).collect()}
        assert got == {(1, 3): 16, (1, 4): 32, (2, 3): 8, (2, 4): 16, (3, 3): 0, (3, 4): 0}


def test_vault_takes_each_load_once(spark, sf0001, scratch):
    def sizes():
        return {t: spark.read.parquet(f"{scratch}/{t}").count() for t in (
            "hub_customer", "hub_product", "hub_order", "link_order_customer", "link_order_product", "sat_customer",
            "sat_product", "sat_order", "sat_order_line")}
    first = vault_mart.vault_sales_mart(spark, sf0001, scratch).collect()
    loaded = sizes()
    again = vault_mart.vault_sales_mart(spark, sf0001, scratch).collect()
    assert sizes() == loaded and all(loaded.values())
    assert sorted(first) == sorted(again)
    for thing in ("customer", "product"):
        links = spark.read.parquet(f"{scratch}/link_order_{thing}")
        for end in (thing, "order"):
            assert links.join(spark.read.parquet(f"{scratch}/hub_{end}"), f"hub_{end}_key", "left_anti").count() == 0
