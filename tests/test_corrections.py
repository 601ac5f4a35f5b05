"""Jobs that keep stored state or correct stored data: repeated, resumed and checked against their laws."""

from pyspark.sql import functions as F

from starmart.plans import checks, published
from starmart.plans.warehouse import stg_customers
from starmart.sources.schemas import DATABASE_TABLES, NOT_NULL
from starmart.sources.tables import read_table_or_none


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_summary_is_offered_as_a_view(spark, sf0001):
    summary = published.publish_sales_summary(spark, sf0001)
    total = spark.sql("SELECT line_count FROM sales_summary WHERE month IS NULL AND category IS NULL AND region IS NULL")
    assert total.first()[0] == summary.where("month IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL").agg(
        F.sum("line_count")).first()[0]


def test_one_contract_breach_fails_the_whole_load(spark, sf0001, scratch):
    src = f"{scratch}/src"
    for t in DATABASE_TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").dropna(subset=NOT_NULL[t]).write.parquet(f"{src}/{t}.parquet")
    assert checks.enforce_schema_contract(spark, src, f"{scratch}/good").where("NOT ok").count() == 0
    assert all(read_table_or_none(spark, f"{scratch}/good/{t}") is not None for t in DATABASE_TABLES)
    # The planted fault: one product without a name.
    products = spark.read.parquet(f"{src}/products.parquet").limit(1).withColumn("product_name", F.lit(None).cast("string"))
    products.write.mode("append").parquet(f"{src}/products.parquet")
    report = checks.enforce_schema_contract(spark, src, f"{scratch}/bad")
    assert [r.column_name for r in report.where("NOT ok").collect()] == ["product_name"]
    assert all(read_table_or_none(spark, f"{scratch}/bad/{t}") is None for t in DATABASE_TABLES)
