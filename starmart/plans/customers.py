"""Customer history jobs: the Type 2 snapshot and the views derived from it.

The snapshot compares each extract run with the open versions
(:func:`customer_snapshot`, persisted run by run).  The dimension built from
it feeds the point-in-time reads (as of a moment, one customer's timeline),
the Type 0/3/4/6/7 views, the factless fact of moves, and the re-keying of
fact lines after a new run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.history import (as_of, run_snapshots, scd0_first_seen, scd2_from_changes,
                                        scd3_previous, scd4_split, scd6_with_current, timeline,
                                        version_changes)
from starmart.functions.dates import ntz_literal
from starmart.functions.keys import packed_keys, unpacked_keys
from starmart.operators.loading import changed_keys, rekey_facts
from starmart.plans.warehouse import (CUSTOMER_CARRIED, CUSTOMER_HISTORY_SQL, CUSTOMER_TRACKED,
                                      DIM_CUSTOMERS_SQL, FACT_COLUMNS, FACT_KEYS, FACT_ORDERS_SQL,
                                      SNAPSHOT_COLUMNS, Warehouse, customer_history_sql,
                                      dim_customers, resolve_customer_versions, store_fact_by_month)
from starmart.session import run_dir
from starmart.sources.tables import full_refresh, overwrite_months, read_source


def customer_snapshot(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Type 2 customer history built run by run from the extracts.

    Each extract run is applied to the stored history and the result is
    persisted before the next run; a restart on the same ``state_dir``
    resumes after the last stored run.
    """
    state_dir = state_dir or run_dir(spark, "customer_snapshot")
    extracts = read_source(spark, source_dir, "customer_extracts")
    hist = run_snapshots(spark, extracts, state_dir, "customer_id", "extracted_at",
                         CUSTOMER_TRACKED, CUSTOMER_CARRIED)
    return hist.select(*SNAPSHOT_COLUMNS)


def customers_as_of(spark: SparkSession, source_dir: str,
                    ts: datetime = datetime(2024, 3, 15)) -> DataFrame:
    """Customer versions valid at ``ts``."""
    return as_of(Warehouse(spark, source_dir).dim_customers, ts)


def customer_timeline(spark: SparkSession, source_dir: str, customer_id: int = 3) -> DataFrame:
    """Every version of one customer in ``valid_from`` order."""
    return timeline(Warehouse(spark, source_dir).dim_customers, "customer_id", customer_id)


def scd2_from_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, gap-free Type 2 address versions from the application's dated change rows."""
    hist = read_source(spark, source_dir, "address_history")
    return scd2_from_changes(hist, "customer_id", "valid_from", ["city", "country", "segment"], "history_id")


def customer_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 0: each customer's values as first captured."""
    ex = read_source(spark, source_dir, "customer_extracts")
    first = scd0_first_seen(ex, "customer_id", "extracted_at",
                            ["email", "segment", "city", "country", "created_at"])
    return first.select("customer_id", F.col("extracted_at").alias("first_extracted_at"),
                        "email", "segment", "city", "country", "created_at")


CUSTOMER_FIRST_SEEN_SQL = """
SELECT customer_id, extracted_at AS first_extracted_at, email, segment, city, country, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS rn
      FROM customer_extracts)
WHERE rn = 1
"""


def customer_current_and_history(spark: SparkSession, source_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Type 4: write a current-customer table and a full history table; return the current one."""
    out_dir = out_dir or run_dir(spark, "customer_type4")
    dim = Warehouse(spark, source_dir).dim_customers.checkpoint()
    current, history = scd4_split(dim)
    full_refresh(history, f"{out_dir}/customer_history")
    full_refresh(current, f"{out_dir}/customer_current")
    return spark.read.parquet(f"{out_dir}/customer_current")


def customer_previous_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 3: current city, the city before the last move and when it changed."""
    dim = Warehouse(spark, source_dir).dim_customers
    return scd3_previous(dim.select("customer_id", "city", "valid_from", "valid_to"), "customer_id", "city")


def customer_versions_with_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 6: every version with the customer's current city, country and segment."""
    dim = Warehouse(spark, source_dir).dim_customers.select(
        "customer_key", "customer_id", "city", "country", "segment", "valid_from", "valid_to")
    return scd6_with_current(dim, "customer_id", ["city", "country", "segment"])


def customer_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factless fact of moves: a row each time a customer's city or country changes."""
    dim = Warehouse(spark, source_dir).dim_customers.select(
        "customer_id", "city", "country", "valid_from")
    moves = version_changes(dim, "customer_id", ["city", "country"])
    return moves.select("customer_id", F.col("changed_at").alias("moved_at"), "from_city", "to_city",
                        "from_country", "to_country")


def fact_orders_dual_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 7: fact lines with the durable customer id, the as-was key and the current key."""
    wh = Warehouse(spark, source_dir)
    dim = wh.dim_customers
    fact = wh.fact_orders(employees=False, payments=False, extra_cols=("customer_id",),
                          dim_customers=dim)
    current = dim.where(F.col("valid_to").isNull()).select(
        "customer_id", F.col("customer_key").alias("current_customer_key"))
    return fact.join(current, "customer_id", "left").select(
        "order_item_id", "customer_id", "customer_key", "current_customer_key", "net_amount")


def rekey_fact_after_snapshot(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-resolve stored fact lines whose customer version changes after a new snapshot run.

    The fact is first stored as built on the history of all runs but the last
    (partitioned by order month).  After the last run, only the orders of
    customers who gained a version in that run are resolved again (a semi
    join on those customers), the changed orders' lines are listed, and only
    the months holding them are rewritten, with the new keys.  Returns the
    changed lines with their old and new keys.
    """
    out_dir = out_dir or run_dir(spark, "rekey_fact")
    wh = Warehouse(spark, source_dir)
    # One row per extract run: the run list is tiny.
    runs = sorted(r[0] for r in wh.source("customer_extracts").select("extracted_at").distinct().collect())
    regions = wh.country_regions
    old_dim = dim_customers(wh.customer_history_until(runs[-2]), regions) if len(runs) > 1 else None
    fact_path = f"{out_dir}/fact_orders"
    if old_dim is not None:
        stored = wh.fact_orders(dim_customers=old_dim)
    else:
        stored = wh.fact_orders(customers=False)
    store_fact_by_month(stored, fact_path)

    # Only customers with a version opened by the last run can change key.
    touched = (wh.dim_customers.where(F.col("valid_from") == ntz_literal(runs[-1]))
               .select("customer_id").distinct())
    orders = (wh.source("shop_orders").select("order_id", "customer_id", "order_date")
              .join(touched, "customer_id", "left_semi"))
    new_keys = resolve_customer_versions(orders, wh.dim_customers, "order_date")
    if old_dim is not None:
        old_keys = resolve_customer_versions(orders, old_dim, "order_date")
    else:
        old_keys = orders.withColumn("customer_key", F.lit(None).cast("string"))
    changed_orders = changed_keys(old_keys, new_keys, "order_id", "customer_key")

    fact = spark.read.parquet(fact_path)
    lines = fact.select("order_item_id", "order_id", "order_month").join(changed_orders, "order_id")
    lines = lines.checkpoint()
    # At most one number per calendar month.
    if months := [r[0] for r in lines.select("order_month").distinct().collect()]:
        affected = packed_keys(fact.where(F.col("order_month").isin(months)), FACT_KEYS)
        new_keys = packed_keys(lines.select("order_item_id", "new_customer_key"), ["new_customer_key"])
        overwrite_months(unpacked_keys(rekey_facts(affected, new_keys, "order_item_id", "customer_key"), FACT_KEYS), fact_path)
    return lines.select("order_item_id", "order_id", "old_customer_key", "new_customer_key")


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """A fact stored partitioned by month, with the fact columns only."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables) for tests of the history jobs
# ---------------------------------------------------------------------------

CUSTOMERS_AS_OF_SQL = f"""
SELECT * FROM ({DIM_CUSTOMERS_SQL})
WHERE valid_from <= TIMESTAMP '2024-03-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-03-15 00:00:00' < valid_to)
"""

CUSTOMER_TIMELINE_SQL = f"SELECT * FROM ({DIM_CUSTOMERS_SQL}) WHERE customer_id = 3 ORDER BY valid_from"

CUSTOMER_CURRENT_AND_HISTORY_SQL = f"SELECT * FROM ({DIM_CUSTOMERS_SQL}) WHERE valid_to IS NULL"

SCD2_FROM_ADDRESS_HISTORY_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY history_id DESC) AS rn
                 FROM address_history) WHERE rn = 1
), m AS (
  SELECT *, lag(history_id) OVER w AS ph, lag(city) OVER w AS pc, lag(country) OVER w AS pco,
         lag(segment) OVER w AS ps
  FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), k AS (
  SELECT * FROM m WHERE ph IS NULL OR pc IS DISTINCT FROM city OR pco IS DISTINCT FROM country
                        OR ps IS DISTINCT FROM segment
)
SELECT customer_id, city, country, segment, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM k
"""

CUSTOMER_PREVIOUS_CITY_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL}),
m AS (SELECT customer_id, city, valid_from, lag(city) OVER w AS pc, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
ch AS (SELECT customer_id, pc AS previous_city, valid_from AS city_changed_at,
              row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC) AS r
       FROM m WHERE rn > 1 AND pc IS DISTINCT FROM city)
SELECT c.customer_id, c.city AS current_city, ch.previous_city, ch.city_changed_at
FROM d c LEFT JOIN ch ON ch.customer_id = c.customer_id AND ch.r = 1
WHERE c.valid_to IS NULL
"""

CUSTOMER_VERSIONS_WITH_CURRENT_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL})
SELECT v.customer_key, v.customer_id, v.city, v.country, v.segment, v.valid_from, v.valid_to,
       c.city AS current_city, c.country AS current_country, c.segment AS current_segment
FROM d v JOIN d c ON c.customer_id = v.customer_id AND c.valid_to IS NULL
"""

CUSTOMER_MOVES_SQL = f"""
WITH m AS (
  SELECT customer_id, city, country, valid_from, lag(city) OVER w AS pc, lag(country) OVER w AS pco,
         row_number() OVER w AS rn
  FROM ({DIM_CUSTOMERS_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
)
SELECT customer_id, valid_from AS moved_at, pc AS from_city, city AS to_city, pco AS from_country,
       country AS to_country
FROM m WHERE rn > 1 AND (pc IS DISTINCT FROM city OR pco IS DISTINCT FROM country)
"""

FACT_ORDERS_DUAL_KEYS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), d AS ({DIM_CUSTOMERS_SQL})
SELECT f.order_item_id, o.customer_id, f.customer_key, c.customer_key AS current_customer_key, f.net_amount
FROM f JOIN shop_orders o ON o.order_id = f.order_id
LEFT JOIN d c ON c.customer_id = o.customer_id AND c.valid_to IS NULL
"""

_OLD_DIM = DIM_CUSTOMERS_SQL.replace(
    CUSTOMER_HISTORY_SQL,
    customer_history_sql("extracted_at < (SELECT max(extracted_at) FROM customer_extracts)"))


def _order_versions_sql(dim: str) -> str:
    return f"""
SELECT o.order_id,
       arg_min(d.customer_key,
               (NOT (CAST(d.valid_from AS DATE) <= o.order_date
                     AND (d.valid_to IS NULL OR o.order_date < CAST(d.valid_to AS DATE))),
                d.valid_from)) AS customer_key
FROM shop_orders o JOIN ({dim}) d ON d.customer_id = o.customer_id
GROUP BY o.order_id
"""


REKEY_FACT_AFTER_SNAPSHOT_SQL = f"""
WITH old AS ({_order_versions_sql(_OLD_DIM)}), new AS ({_order_versions_sql(DIM_CUSTOMERS_SQL)}),
ch AS (SELECT coalesce(n.order_id, o.order_id) AS order_id, o.customer_key AS old_customer_key,
              n.customer_key AS new_customer_key
       FROM old o FULL OUTER JOIN new n ON n.order_id = o.order_id
       WHERE o.customer_key IS DISTINCT FROM n.customer_key)
SELECT l.order_item_id, l.order_id, ch.old_customer_key, ch.new_customer_key
FROM order_lines l JOIN ch ON ch.order_id = l.order_id
"""
