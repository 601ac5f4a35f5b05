"""Source reading: declared schemas, contract report and ingestion that rejects bad files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from starmart.plans.checks import enforce_schema_contract
from starmart.plans.models import ingest_sources
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import SchemaMismatch, read_source


def test_declared_schemas_match_sample(spark, sf001):
    for name, schema in SCHEMAS.items():
        found = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in found.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_contract_report_on_sample(spark, sf001):
    rows = enforce_schema_contract(spark, sf001).collect()
    assert len(rows) == sum(len(SCHEMAS[t].fields) for t in {r.table_name for r in rows})
    assert all(r.actual_type == r.expected_type for r in rows)
    # the sample's lines carry some NULL discounts, which the declared NOT NULL forbids
    broken = {(r.table_name, r.column_name) for r in rows if not r.ok}
    assert broken == {("order_lines", "discount_pct")}


def test_ingest_rejects_mistyped_column(spark, sf0001, scratch):
    src = f"{scratch}/src"
    os.mkdir(src)
    for f in os.listdir(sf0001):
        if f.endswith(".parquet") and f != "payments.parquet":
            shutil.copyfile(f"{sf0001}/{f}", f"{src}/{f}")
    bad = read_source(spark, sf0001, "payments").withColumn("amount", F.col("amount").cast("double"))
    bad.write.parquet(f"{src}/payments.parquet")
    with pytest.raises(SchemaMismatch, match="amount"):
        ingest_sources(spark, src, f"{scratch}/landing")
    report = {r.column_name: r for r in enforce_schema_contract(spark, src).where("table_name = 'payments'").collect()}
    assert not report["amount"].ok and report["amount"].actual_type == "double"


def test_ingest_counts_every_row(spark, sf0001, scratch):
    out = {r.table_name: (r.row_count, r.column_count) for r in ingest_sources(spark, sf0001, scratch).collect()}
    assert out["page_views"][0] == spark.read.parquet(f"{sf0001}/page_views.parquet").count()
    assert out["order_changes"][1] == 12 and len(out) == len(SCHEMAS)
