"""The warehouse build: clean data publishes everything; a planted fault blocks its dependants."""

import os
import shutil

from pyspark.sql import functions as F

from starmart.plans.build import build_warehouse, published
from starmart.plans.sample import COUNTRIES, generate_shop


def _clean_source(spark, folder):
    generate_shop(spark, folder, customers=60, products=20, employees=6, orders=400, seed=7)
    regions = spark.createDataFrame([(c, "EMEA") for c in COUNTRIES], "country string, region string")
    regions.write.mode("overwrite").parquet(f"{folder}/country_regions.parquet")


def _status(df):
    return {r.model: (r.status, r.row_count, r.failed_checks) for r in df.collect()}


def test_clean_build_publishes_and_fault_blocks(spark, scratch):
    src, out = f"{scratch}/src", f"{scratch}/warehouse"
    _clean_source(spark, src)
    first = _status(build_warehouse(spark, src, out))
    assert all(s == "published" for s, _, _ in first.values()), first
    assert first["fact_orders"][1] == spark.read.parquet(f"{src}/order_lines.parquet").count()

    # Plant a fault: one product row repeated (its id and SKU are no longer unique).
    bad = f"{scratch}/src_bad"
    shutil.copytree(src, bad)
    products = spark.read.parquet(f"{src}/products.parquet")
    shutil.rmtree(f"{bad}/products.parquet")
    products.unionByName(products.limit(1)).write.parquet(f"{bad}/products.parquet")
    second = _status(build_warehouse(spark, bad, out))
    assert second["stg_products"][0] == "failed" and second["stg_products"][2] == 2
    assert second["dim_products"][0] == "skipped" and second["fact_orders"][0] == "skipped"
    assert second["dim_customers"][0] == "published"
    # The previous published versions stay in place.
    assert published(spark, out, "dim_products").count() == 20
    assert published(spark, out, "fact_orders").count() == first["fact_orders"][1]


def test_generated_shop_is_reproducible(spark, scratch):
    generate_shop(spark, f"{scratch}/a", customers=30, products=10, employees=4, orders=100, seed=3)
    generate_shop(spark, f"{scratch}/b", customers=30, products=10, employees=4, orders=100, seed=3)
    for t in ("shop_orders", "order_lines", "payments"):
        a = spark.read.parquet(f"{scratch}/a/{t}.parquet")
        b = spark.read.parquet(f"{scratch}/b/{t}.parquet")
        assert a.exceptAll(b).count() == 0 and a.count() == b.count() > 0
    lines = spark.read.parquet(f"{scratch}/a/order_lines.parquet")
    assert lines.groupBy("order_id").count().where("count < 1 OR count > 3").count() == 0
    assert lines.where(F.col("quantity") <= 0).count() == 0
    assert os.path.isdir(f"{scratch}/a/address_history.parquet")


def test_sample_source_is_sized_like_the_shop(spark, sf0001, scratch):
    from starmart.plans.sample import generate_sample_source
    out = {r.table_name: r.row_count for r in generate_sample_source(spark, sf0001, f"{scratch}/shop").collect()}
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet").count()
    assert out["shop_orders"] == orders and out["order_lines"] >= orders
    lines = spark.read.parquet(f"{scratch}/shop/order_lines.parquet")
    assert lines.select("order_item_id").distinct().count() == lines.count()


def test_build_applies_every_pending_extract(spark, sf0001, scratch):
    """A build after two new extracts equals the history of all runs."""
    from pyspark.sql import functions as F
    from starmart.plans.warehouse import SNAPSHOT_COLUMNS, customer_history
    extracts = spark.read.parquet(f"{sf0001}/customer_extracts.parquet")
    prior = customer_history(extracts.where(F.col("extracted_at") < "2024-06-01"))
    build_warehouse(spark, sf0001, f"{scratch}/wh", prior_snapshot=prior)
    built = published(spark, f"{scratch}/wh", "customer_snapshot")
    if built is None:                       # the sample's own faults keep it from being published
        built = spark.read.parquet(f"{scratch}/wh/customer_snapshot/*")
    want = customer_history(extracts).select(*SNAPSHOT_COLUMNS)
    assert built.select(*SNAPSHOT_COLUMNS).exceptAll(want).count() == 0 and built.count() == want.count()


def test_gates_stop_planted_faults(spark, sf0001, scratch):
    import pytest
    from datetime import timedelta
    from pyspark.sql import functions as F
    from starmart.operators.history import run_snapshots
    from starmart.plans.models import SeedCheckFailed, dim_customers
    src = f"{scratch}/src"
    _clean_source(spark, src)
    regions = spark.read.parquet(f"{src}/country_regions.parquet")
    regions.limit(1).write.mode("append").parquet(f"{src}/country_regions.parquet")
    with pytest.raises(SeedCheckFailed, match="unique"):
        dim_customers(spark, src)
    runs = spark.read.parquet(f"{sf0001}/customer_extracts.parquet")
    first, *_, last = sorted(r[0] for r in runs.select("extracted_at").distinct().collect())
    run_snapshots(spark, runs.where(F.col("extracted_at") == F.lit(last)), f"{scratch}/s", "customer_id", "extracted_at", ["city"])
    with pytest.raises(ValueError, match="older"):
        run_snapshots(spark, runs.where(F.col("extracted_at") <= F.lit(first + timedelta(days=1))), f"{scratch}/s",
                      "customer_id", "extracted_at", ["city"])
