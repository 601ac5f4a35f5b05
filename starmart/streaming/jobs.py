"""Streaming jobs of the warehouse.

Each job reads a source table as a stream of Parquet files (the table's
files in the source folder, ``<table>*.parquet``; new files are picked up as
they land), runs until the available data is consumed (``availableNow``),
and keeps its checkpoint and output in a state folder, so calling it again
on the same folder resumes without loss or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import date_key
from starmart.operators.loading import cdc_current
from starmart.plans.build import publish_model, published
from starmart.plans.order_loads import APPLY_ORDER_CDC_SQL, ORDERS_OUT, apply_order_changes, cdc_state, order_image
from starmart.plans.warehouse import Warehouse, resolve_customer_versions, version_lookup_sql
from starmart.session import run_dir
from starmart.sources.keyed import KeyedTable
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import read_source
from starmart.streaming.streams import read_batches, read_stream, stream_events_once, stream_into_table, stream_totals_once


def stream_path(location: str, table: str) -> str:
    """Glob of a table's files in a source folder, for a file stream."""
    return f"{location.rstrip('/')}/{table}*.parquet"


PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()), T.StructField("viewed_at", T.TimestampNTZType()),
    T.StructField("view_date_key", T.IntegerType()), T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()), T.StructField("session_id", T.StringType()),
    T.StructField("channel", T.StringType())])


def stream_page_view_fact(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                          files_per_batch: int = 1000) -> DataFrame:
    """Append page views to a fact as they arrive: replays once, late events kept.

    Files may land in any order; returns the stored fact.
    """
    state_dir = state_dir or run_dir(spark, "page_view_stream")
    views = read_stream(spark, stream_path(source_dir, "page_views"), SCHEMAS["page_views"], files_per_batch)

    def fact(batch: DataFrame) -> DataFrame:
        return batch.withColumn("view_date_key", date_key("viewed_at")).select(*PAGE_VIEW_SCHEMA.fieldNames())

    stream_events_once(views, "view_id", "viewed_at", fact, f"{state_dir}/fact", f"{state_dir}/checkpoint")
    return read_batches(spark, f"{state_dir}/fact", PAGE_VIEW_SCHEMA)


VIEW_VERSION_SCHEMA = T.StructType([
    T.StructField("view_id", T.LongType()), T.StructField("viewed_at", T.TimestampNTZType()),
    T.StructField("customer_id", T.LongType()), T.StructField("customer_key", T.StringType())])


def stream_view_customer_version(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                 files_per_batch: int = 1000, star_dir: str | None = None) -> DataFrame:
    """Attach to each streamed page view the customer version valid on its view date.

    Every micro-batch reads the customer dimension last published in
    ``star_dir`` and is resolved with the batch effective-dated lookup; so a
    version published while the stream runs is used from the next batch on.
    Where none is published yet, the dimension is first built from ``source_dir``.
    """
    state_dir = state_dir or run_dir(spark, "view_version_stream")
    star_dir = star_dir or f"{state_dir}/star"
    if published(spark, star_dir, "dim_customers") is None:
        publish_model(Warehouse(spark, source_dir).dim_customers, "dim_customers", star_dir)
    views = read_stream(spark, stream_path(source_dir, "page_views"), SCHEMAS["page_views"], files_per_batch)

    def lookup(batch: DataFrame) -> DataFrame:
        rows = batch.select("view_id", "viewed_at", "customer_id")
        customers = published(batch.sparkSession, star_dir, "dim_customers")
        return resolve_customer_versions(rows, customers, "viewed_at").select(*VIEW_VERSION_SCHEMA.fieldNames())

    sink = f"{state_dir}/sink"
    stream_events_once(views, "view_id", "viewed_at", lookup, sink, f"{state_dir}/checkpoint")
    return read_batches(spark, sink, VIEW_VERSION_SCHEMA)


HOURLY_VIEWS_SCHEMA = T.StructType([
    T.StructField("view_hour", T.TimestampNTZType()), T.StructField("product_id", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("signed_in_views", T.LongType())])


def stream_hourly_product_views(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                files_per_batch: int = 1000) -> DataFrame:
    """Views per clock hour and product, kept current from the stream of page views.

    Each micro-batch stores its new views and what they add to the hours, so
    the table is current after every batch: the sum of the stored additions.
    Repeated deliveries count once and late views count in their own hour.
    """
    state_dir = state_dir or run_dir(spark, "hourly_views_stream")
    views = read_stream(spark, stream_path(source_dir, "page_views"), SCHEMAS["page_views"], files_per_batch)
    views = views.where(F.col("product_id").isNotNull()).select("view_id", "viewed_at", "product_id", "customer_id")

    def hourly(new: DataFrame) -> DataFrame:
        return (new.groupBy(F.date_trunc("hour", "viewed_at").cast("timestamp_ntz").alias("view_hour"), "product_id")
                .agg(F.count(F.lit(1)).alias("views"), F.count("customer_id").alias("signed_in_views")))

    stream_totals_once(views, "view_id", "viewed_at", hourly, f"{state_dir}/views", f"{state_dir}/hourly",
                       f"{state_dir}/checkpoint")
    added = read_batches(spark, f"{state_dir}/hourly", HOURLY_VIEWS_SCHEMA)
    return added.groupBy("view_hour", "product_id").agg(F.sum("views").alias("views"),
                                                        F.sum("signed_in_views").alias("signed_in_views"))


STREAM_HOURLY_PRODUCT_VIEWS_SQL = """
SELECT date_trunc('hour', viewed_at) AS view_hour, product_id, count(DISTINCT view_id) AS views,
       count(DISTINCT view_id) FILTER (customer_id IS NOT NULL) AS signed_in_views
FROM page_views WHERE product_id IS NOT NULL GROUP BY 1, 2
"""


def stream_order_cdc(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                     files_per_batch: int = 1000) -> DataFrame:
    """Keep the orders table current from the change log read as a stream.

    Each micro-batch is applied to the stored orders when it arrives and
    rewrites the buckets of the orders it names; so the table is current after
    every batch.  The newest event of an order decides by its sequence number,
    which the table keeps with delete markers: batch boundaries, replays and
    restarts cannot change it, and a late older event never revives a deleted order.
    """
    state_dir = state_dir or run_dir(spark, "order_cdc_stream")
    orders = KeyedTable(spark, f"{state_dir}/orders", "order_id")
    changes = read_stream(spark, stream_path(source_dir, "order_changes"), SCHEMAS["order_changes"], files_per_batch)
    extract = cdc_state(read_source(spark, source_dir, "shop_orders"))
    stream_into_table(changes, orders, apply_order_changes, f"{state_dir}/checkpoint", extract)
    if orders.last is None:  # no change has arrived yet
        return extract.select(*ORDERS_OUT)
    return cdc_current(orders.read()).select(*ORDERS_OUT)


#: Statuses whose first day an order's lifecycle keeps.
MILESTONES = ("delivered", "returned")


def order_milestones(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with their milestones, after ``changes`` in any order and repetition.

    A milestone is the change with the smallest sequence number that has its
    status.  An order that was extracted with the status has no known day,
    which sequence 0 stands for.
    """
    reached = {m: F.when((F.col("op") != "D") & (F.col("order_status") == m),
                         F.struct("seq", F.to_date("updated_at").alias("day"))).alias(m) for m in MILESTONES}
    news = changes.select("order_id", order_image().alias("image"), *reached.values())
    return rows.unionByName(news).groupBy("order_id").agg(F.max("image").alias("image"), *[F.min(m).alias(m) for m in MILESTONES])


def stream_order_lifecycle(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                           files_per_batch: int = 1000) -> DataFrame:
    """One row per order with the days it was placed, shipped, delivered and returned, kept current from the stream.

    The stored rows are updated by every micro-batch.  A milestone once
    reached stays when the status moves on; days before the orders extract are unknown.
    """
    state_dir = state_dir or run_dir(spark, "order_lifecycle")
    orders = KeyedTable(spark, f"{state_dir}/orders", "order_id")
    changes = read_stream(spark, stream_path(source_dir, "order_changes"), SCHEMAS["order_changes"], files_per_batch)
    extract = cdc_state(read_source(spark, source_dir, "shop_orders"))
    unknown = F.struct(F.lit(0).cast("long").alias("seq"), F.lit(None).cast("date").alias("day"))
    first = extract.select("order_id", order_image().alias("image"),
                           *[F.when(F.col("order_status") == m, unknown).alias(m) for m in MILESTONES])
    stream_into_table(changes, orders, order_milestones, f"{state_dir}/checkpoint", first)
    now = (first if orders.last is None else orders.read()).where("image.op IS NULL OR image.op <> 'D'")
    return now.select(
        "order_id", "image.order_status", date_key("image.order_date").alias("placed_date_key"),
        date_key("image.ship_date").alias("shipped_date_key"),
        *[date_key(f"{m}.day").alias(f"{m}_date_key") for m in MILESTONES],
        F.date_diff("image.ship_date", "image.order_date").alias("days_to_ship"))


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables): each stream equals a batch
# ---------------------------------------------------------------------------

STREAM_PAGE_VIEW_FACT_SQL = """
SELECT DISTINCT view_id, viewed_at, CAST(strftime(viewed_at, '%Y%m%d') AS INTEGER) AS view_date_key,
       customer_id, product_id, session_id, channel
FROM page_views
"""

STREAM_VIEW_CUSTOMER_VERSION_SQL = f"""
WITH pv AS (SELECT DISTINCT view_id, viewed_at, customer_id FROM page_views),
v AS ({version_lookup_sql("SELECT * FROM pv", "view_id", "CAST(e.viewed_at AS DATE)")})
SELECT pv.view_id, pv.viewed_at, pv.customer_id, v.customer_key FROM pv LEFT JOIN v ON v.view_id = pv.view_id
"""

STREAM_ORDER_LIFECYCLE_SQL = f"""
WITH day AS (
  SELECT order_id, min_by(updated_at, seq) FILTER (order_status = 'delivered') AS delivered,
         min_by(updated_at, seq) FILTER (order_status = 'returned') AS returned
  FROM order_changes WHERE op <> 'D' GROUP BY order_id)
SELECT o.order_id, o.order_status, CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS placed_date_key,
       CAST(strftime(o.ship_date, '%Y%m%d') AS INTEGER) AS shipped_date_key,
       CASE WHEN x.order_status IS DISTINCT FROM 'delivered' THEN CAST(strftime(day.delivered, '%Y%m%d') AS INTEGER) END
         AS delivered_date_key,
       CASE WHEN x.order_status IS DISTINCT FROM 'returned' THEN CAST(strftime(day.returned, '%Y%m%d') AS INTEGER) END
         AS returned_date_key,
       o.ship_date - o.order_date AS days_to_ship
FROM ({APPLY_ORDER_CDC_SQL}) o LEFT JOIN shop_orders x USING (order_id) LEFT JOIN day USING (order_id)
"""
