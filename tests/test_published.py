"""The published star: reports on one build, late extracts, grouping by order without a shuffle."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import build, reports
from starmart.plans.build import LateExtract, buckets_for, build_warehouse
from starmart.plans.published import (dashboard_reports, publish_sales_summary, publish_star, refresh_star_reports, sales_cells,
                                      sales_summary, stored_star)
from starmart.plans.sample import COUNTRIES, generate_shop
from starmart.plans.warehouse import Warehouse


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    generate_shop(spark, folder, customers=50, products=15, employees=5, orders=300, seed=11)
    spark.createDataFrame([(c, "EMEA") for c in COUNTRIES], "country string, region string") \
        .write.parquet(f"{folder}/country_regions.parquet")
    return folder


def test_reports_read_the_last_complete_build(spark, shop, scratch):
    out = f"{scratch}/wh"
    assert stored_star(spark, out) is None
    for _ in range(2):
        build_warehouse(spark, shop, out)
    fresh = bag(publish_sales_summary(spark, shop, f"{scratch}/fresh"))
    assert bag(publish_sales_summary(spark, shop, out)) == fresh       # two builds don't count twice
    first = stored_star(spark, out).build_id
    # A build whose fact isn't published leaves the reports on the build before.
    bad = spark.read.parquet(f"{shop}/products.parquet")
    broken = f"{scratch}/broken"
    for table in ("customer_extracts", "employees", "country_regions", "shop_orders", "order_lines", "payments"):
        spark.read.parquet(f"{shop}/{table}.parquet").write.parquet(f"{broken}/{table}.parquet")
    bad.unionByName(bad.limit(1)).write.parquet(f"{broken}/products.parquet")
    build_warehouse(spark, broken, out)
    assert stored_star(spark, out).build_id == first


def test_dashboard_reports_equal_those_of_the_raw_tables(spark, shop, scratch):
    once = bag(refresh_star_reports(spark, shop, scratch))
    assert len(once) == 9 and bag(refresh_star_reports(spark, "no raw tables are read", scratch)) == once
    for name, df in dashboard_reports(spark, scratch).items():
        assert bag(df) == bag(getattr(reports, name)(spark, shop)), name


def test_grouping_the_stored_fact_by_order_needs_no_shuffle(spark, shop, scratch):
    star = publish_star(spark, shop, scratch)
    per_order = reports.amount_paid_by_channel(spark, star)
    plan = per_order._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "hashpartitioning(order_id" not in plan
    assert bag(per_order) == bag(reports.amount_paid_by_channel(spark, shop))


def test_merged_order_sets_equal_distinct_counts(spark, sf0001):
    star = Warehouse(spark, sf0001)
    lines = star.fact_orders(product_attrs=("category",))
    got = {r["category"]: r["order_count"] for r in sales_summary(sales_cells(star)).where("month IS NULL AND region IS NULL").collect()}
    want = {r[0]: r[1] for r in lines.groupBy(F.coalesce("category", F.lit("Unknown"))).agg(F.count_distinct("order_id")).collect()}
    assert got == want | {None: lines.select("order_id").distinct().count()}


def test_an_extract_older_than_the_applied_one_fails_the_build(spark, shop, scratch):
    src, out = f"{scratch}/src", f"{scratch}/wh"
    extracts = spark.read.parquet(f"{shop}/customer_extracts.parquet")
    for table in ("products", "employees", "country_regions", "shop_orders", "order_lines", "payments"):
        spark.read.parquet(f"{shop}/{table}.parquet").write.parquet(f"{src}/{table}.parquet")
    extracts.write.parquet(f"{src}/customer_extracts.parquet")
    build_warehouse(spark, src, out)
    build_warehouse(spark, src, out)                                    # the same extracts again are fine
    older = extracts.withColumn("extracted_at", F.expr("extracted_at - INTERVAL 9 DAYS"))
    older.write.mode("append").parquet(f"{src}/customer_extracts.parquet")
    with pytest.raises(LateExtract, match="older than the applied"):
        build_warehouse(spark, src, out)


def test_buckets_of_the_fact_grow_with_its_lines(spark):
    assert [buckets_for(spark.range(n)) for n in (0, 8_000_000, 24_500_000)] == [8, 8, 25]


def test_refreshed_reports_read_a_fact_whose_buckets_hold_a_set_number_of_lines(spark, shop, scratch, monkeypatch):
    lines = spark.read.parquet(f"{shop}/order_lines.parquet").count()
    monkeypatch.setattr(build, "BUCKET_LINES", lines // 10)
    refresh_star_reports(spark, shop, scratch)
    star = stored_star(spark, scratch)
    described = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED fact_orders_{star.build_id}").collect()}
    assert int(described["Num Buckets"]) >= 10
    # Keys are stored as the dimensions have them, whatever form they take on the way to their bucket.
    assert star.fact.join(star.dim_products, "product_key", "left_anti").where("product_key IS NOT NULL").isEmpty()
    assert not star.fact.join(star.dim_products, "product_key").isEmpty()
