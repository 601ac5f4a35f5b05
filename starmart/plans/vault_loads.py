"""Data Vault loads of customers and orders.

Hubs, links and satellites are append-only tables below ``out_dir``.  Each
job computes only the rows that are new relative to what is stored and
appends them, so re-running a load adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import ntz_literal
from starmart.operators.vault import hub_rows, link_rows, satellite_rows
from starmart.session import run_dir
from starmart.sources.tables import read_source, read_table_or_none

#: Descriptive customer attributes tracked by the satellite.
CUSTOMER_ATTRS = ["first_name", "last_name", "email", "city", "country", "segment"]
#: Load time of the orders extract.
ORDERS_EXTRACT_LOADED = datetime(2025, 1, 1)


def _append(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def vault_hub_customer(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new customer business keys, with first load time and source, to the hub."""
    path = f"{out_dir or run_dir(spark, 'vault')}/hub_customer"
    existing = read_table_or_none(spark, path)
    ex = read_source(spark, source_dir, "customer_extracts")
    rows = hub_rows(ex, existing, "customer_id", "extracted_at", "customer_extracts", "hub_customer_key")
    return _append(spark, rows, path)


def vault_link_order_customer(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append new (order, customer) links from the orders extract and the change log."""
    path = f"{out_dir or run_dir(spark, 'vault')}/link_order_customer"
    existing = read_table_or_none(spark, path)
    extract = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "customer_id", ntz_literal(ORDERS_EXTRACT_LOADED).alias("load_date"),
        F.lit("shop_orders").alias("record_source"), F.lit(0).alias("priority"))
    changes = (read_source(spark, source_dir, "order_changes").where(F.col("op").isin("I", "U"))
               .select("order_id", "customer_id", F.col("captured_at").alias("load_date"),
                       F.lit("order_changes").alias("record_source"), F.lit(1).alias("priority")))
    rows = link_rows(extract.unionByName(changes), existing, ["order_id", "customer_id"], "load_date",
                     "record_source", "link_key", ["hub_order_key", "hub_customer_key"], "priority")
    return _append(spark, rows, path)


def vault_sat_customer(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append a satellite row whenever a customer's descriptive values change between extracts."""
    path = f"{out_dir or run_dir(spark, 'vault')}/sat_customer"
    existing = read_table_or_none(spark, path)
    ex = read_source(spark, source_dir, "customer_extracts")
    rows = satellite_rows(ex, existing, "customer_id", "extracted_at", CUSTOMER_ATTRS, "hub_customer_key")
    return _append(spark, rows, path)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables) for tests of the vault loads
# ---------------------------------------------------------------------------

VAULT_HUB_CUSTOMER_SQL = """
SELECT md5(CAST(customer_id AS VARCHAR)) AS hub_customer_key, customer_id, min(extracted_at) AS load_date,
       'customer_extracts' AS record_source
FROM customer_extracts GROUP BY customer_id
"""

VAULT_LINK_ORDER_CUSTOMER_SQL = """
WITH pairs AS (
  SELECT order_id, customer_id, TIMESTAMP '2025-01-01 00:00:00' AS load_date, 'shop_orders' AS record_source,
         0 AS prio FROM shop_orders
  UNION ALL
  SELECT order_id, customer_id, captured_at, 'order_changes', 1 FROM order_changes WHERE op IN ('I', 'U')
), firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY prio, load_date) AS rn
                 FROM pairs) WHERE rn = 1
)
SELECT md5(CAST(order_id AS VARCHAR) || '|' || CAST(customer_id AS VARCHAR)) AS link_key, order_id, customer_id,
       md5(CAST(order_id AS VARCHAR)) AS hub_order_key, md5(CAST(customer_id AS VARCHAR)) AS hub_customer_key,
       load_date, record_source
FROM firsts
"""

VAULT_SAT_CUSTOMER_SQL = """
WITH r AS (
  SELECT DISTINCT customer_id, extracted_at, first_name, last_name, email, city, country, segment,
         md5(concat_ws('|', coalesce(first_name, ''), coalesce(last_name, ''), coalesce(email, ''),
                       coalesce(city, ''), coalesce(country, ''), coalesce(segment, ''))) AS hash_diff
  FROM customer_extracts
), m AS (
  SELECT *, lag(hash_diff) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS prev FROM r
)
SELECT md5(CAST(customer_id AS VARCHAR)) AS hub_customer_key, customer_id, extracted_at AS load_date, hash_diff,
       first_name, last_name, email, city, country, segment
FROM m WHERE prev IS NULL OR prev <> hash_diff
"""
