"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from starmart.plans.build import publish_model
from starmart.streaming.jobs import (stream_hourly_product_views, stream_order_cdc, stream_page_view_fact,
                                     stream_view_customer_version)
from starmart.plans.process_facts import page_view_factless
from starmart.plans.warehouse import Warehouse, resolve_customer_versions
from starmart.streaming import jobs
from starmart.streaming.streams import  unseen_events, write_events


def _split_source(src_dir, dst_dir, table, parts):
    """Copy the sample folder and cut ``table`` into ``parts`` files in stored order."""
    os.makedirs(dst_dir, exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet") and f != f"{table}.parquet":
            shutil.copy(os.path.join(src_dir, f), dst_dir)
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = (t.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"{table}-{i:03d}.parquet")
        files.append((path, t.slice(i * step, step)))
    return files


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_page_view_fact_survives_restart(spark, sf0001, scratch):
    src = f"{scratch}/src"
    files = _split_source(sf0001, src, "page_views", 3)
    for path, part in files[:2]:
        pq.write_table(part, path)
    state = f"{scratch}/state"
    stream_page_view_fact(spark, src, state)
    pq.write_table(files[2][1], files[2][0])
    out = stream_page_view_fact(spark, src, state)       # restart on the same checkpoint
    batch = spark.read.parquet(os.path.join(sf0001, "page_views.parquet")).dropDuplicates(["view_id"])
    cols = ["view_id", "viewed_at", "customer_id", "product_id", "session_id", "channel"]
    assert _rows(out, cols) == _rows(batch, cols)
    assert out.count() == out.select("view_id").distinct().count()


def test_page_views_in_any_landing_order(spark, sf0001, scratch):
    """Six files that land out of arrival order, with a restart, lose and repeat nothing."""
    src = f"{scratch}/src"
    files = _split_source(sf0001, src, "page_views", 6)
    for order in ((5, 0), (3, 1), (4, 2)):
        for i in order:
            pq.write_table(files[i][1], files[i][0])
        out = stream_page_view_fact(spark, src, f"{scratch}/state", files_per_batch=1)
    batch = spark.read.parquet(os.path.join(sf0001, "page_views.parquet")).dropDuplicates(["view_id"])
    assert _rows(out, ["view_id", "viewed_at"]) == _rows(batch, ["view_id", "viewed_at"])


def test_view_versions_equal_batch(spark, sf0001, scratch):
    src = f"{scratch}/src"
    for path, part in _split_source(sf0001, src, "page_views", 2):
        pq.write_table(part, path)
    streamed = stream_view_customer_version(spark, src, f"{scratch}/state")
    batch = page_view_factless(spark, sf0001)
    assert _rows(streamed, ["view_id", "customer_key"]) == _rows(batch, ["view_id", "customer_key"])


def test_a_version_published_during_the_stream_is_used_in_the_next_batch(spark, sf0001, scratch, monkeypatch):
    src, star = f"{scratch}/src", f"{scratch}/star"
    for k, (path, part) in enumerate(_split_source(sf0001, src, "page_views", 3)):
        pq.write_table(part, path)
        os.utime(path, (k + 1, k + 1))                   # the stream takes older files first
    customers = Warehouse(spark, sf0001).dim_customers
    batches = []

    def publish_after_lookup(rows, dimension, at):
        found = resolve_customer_versions(rows, dimension, at).checkpoint()
        batches.append({r[0] for r in found.select("customer_key").distinct().collect()} - {None})
        publish_model(customers.withColumn("customer_key", F.concat(F.lit(f"{len(batches)}-"), "customer_key")), "dim_customers", star)
        return found

    monkeypatch.setattr(jobs, "resolve_customer_versions", publish_after_lookup)
    stream_view_customer_version(spark, src, f"{scratch}/state", files_per_batch=1, star_dir=star)
    assert [{k[:2] for k in keys if k[1] == "-"} for keys in batches] == [set(), {"1-"}, {"2-"}]


def test_late_events_read_only_their_months(spark, scratch):
    """Copies of a few old events are found among stored months by id; other months aren't read."""
    days = [f"{y}-{m:02d}-05 10:00:00" for y in (2020, 2021) for m in (1, 2, 3)]
    rows = [(i, days[i % 6]) for i in range(600)]

    def events(part):
        return spark.createDataFrame(part, "id long, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))

    write_events(events(rows), "at", f"{scratch}/sink/batch=0", "id")
    batch = events([(6, days[0]), (5000, days[0]), (1, days[1])] + [(i, days[5]) for i in range(5, 600, 6)] + [(9001, days[5])] * 2)
    new = unseen_events(batch, 1, f"{scratch}/sink", "id", "at")
    assert sorted(r["id"] for r in new.collect()) == [5000, 9001]
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "202103" in plan and "202102" not in plan


def test_hourly_views_survive_any_landing_order_and_restart(spark, sf0001, scratch):
    views = spark.read.parquet(f"{sf0001}/page_views.parquet")
    want = sorted(stream_hourly_product_views(spark, sf0001, f"{scratch}/whole").collect())
    src = f"{scratch}/src"
    # Newest events land first; a whole part is delivered again at the end.
    parts = [views.where("month(viewed_at) > 8"), views.where("month(viewed_at) <= 8"), views.where("month(viewed_at) = 3")]
    for i, part in enumerate(parts):
        part.write.parquet(f"{src}/page_views_{i}.parquet")
        got = stream_hourly_product_views(spark, src, f"{scratch}/state")
    assert sorted(got.collect()) == want
