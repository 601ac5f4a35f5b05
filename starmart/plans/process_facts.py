"""Facts beyond the order line: snapshots, payments, page views and a snowflaked product.

* :func:`order_fulfilment_snapshot` - accumulating snapshot per order.
* :func:`monthly_customer_spend_snapshot` - periodic snapshot per customer and month.
* :func:`customer_balance_snapshot` - ordered, paid and owed per customer and month end.
* :func:`fact_payments` - a second fact at payment grain, keyed to the customer
  version valid on the payment date.
* :func:`page_view_factless` - key-only page view rows.
* :func:`fact_inventory_snapshot` - stock per product and day, also between counts.
* :func:`snowflake_product_category` - category sub-dimension of the products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_literal, month_start
from starmart.functions.money import MONEY
from starmart.operators.facts import (accumulating_snapshot, factless_fact, periodic_snapshot,
                                      snowflake_dimension)
from starmart.operators.joins import correlated_total, join_aggregated
from starmart.plans.warehouse import (FACT_ORDERS_SQL, STG_ORDER_ITEMS_SQL, Warehouse, resolve_customer_versions,
                                      version_lookup_sql)
from starmart.session import run_dir
from starmart.sources.tables import full_refresh, read_source

AGG_MONEY = "decimal(28,2)"


def order_fulfilment_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with order, ship and payment milestone keys and the lags between them."""
    orders = read_source(spark, source_dir, "shop_orders").select(
        "order_id", "order_status", "order_date", "ship_date")
    pays = read_source(spark, source_dir, "payments")
    with_pay = join_aggregated(orders, pays, "order_id", {
        "first_paid_at": F.min("paid_at"), "last_paid_at": F.max("paid_at"),
        "amount_paid": F.sum("amount").cast(MONEY)}, {"amount_paid": F.lit(0).cast(MONEY)})
    snap = accumulating_snapshot(
        with_pay, "order_id",
        {"order_date": F.col("order_date"), "ship_date": F.col("ship_date"),
         "first_paid_date": F.to_date("first_paid_at"), "last_paid_date": F.to_date("last_paid_at")},
        {"days_to_ship": ("order_date", "ship_date"),
         "days_to_first_payment": ("order_date", "first_paid_date")})
    return snap.select("order_id", "order_status", "order_date_key", "ship_date_key",
                       "first_paid_date_key", "last_paid_date_key", "days_to_ship",
                       "days_to_first_payment", "amount_paid")


ORDER_FULFILMENT_SNAPSHOT_SQL = """
WITH p AS (
  SELECT order_id, min(paid_at) AS first_paid, max(paid_at) AS last_paid, sum(amount) AS amount
  FROM payments GROUP BY order_id
)
SELECT o.order_id, o.order_status,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(o.ship_date, '%Y%m%d') AS INTEGER) AS ship_date_key,
       CAST(strftime(CAST(p.first_paid AS DATE), '%Y%m%d') AS INTEGER) AS first_paid_date_key,
       CAST(strftime(CAST(p.last_paid AS DATE), '%Y%m%d') AS INTEGER) AS last_paid_date_key,
       CAST(o.ship_date - o.order_date AS INTEGER) AS days_to_ship,
       CAST(CAST(p.first_paid AS DATE) - o.order_date AS INTEGER) AS days_to_first_payment,
       CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS amount_paid
FROM shop_orders o LEFT JOIN p ON p.order_id = o.order_id
"""


def monthly_customer_spend_snapshot(spark: SparkSession, source_dir: str,
                                    last_month: date = date(2024, 12, 1)) -> DataFrame:
    """One row per customer and month from the first order with lines to ``last_month``.

    Idle months are included with 0.00 and ``running_net`` accumulates the
    monthly net amounts.  Customers are the order's ``customer_id``, known or not.
    """
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False,
                                                    extra_cols=("customer_id", "order_date"))
    snap = periodic_snapshot(fact, "customer_id", "order_date", "net_amount", last_month,
                             "month_net", "running_net", F.lit(0).cast(MONEY))
    return snap.select("customer_id", "month", F.col("month_net").cast(AGG_MONEY).alias("month_net"),
                       F.col("running_net").cast(AGG_MONEY).alias("running_net"))


def customer_balance_snapshot(spark: SparkSession, source_dir: str, last_month: date = date(2024, 12, 1)) -> DataFrame:
    """What each customer had ordered, paid and still owed at every month end, from the first order's month on.

    Cancelled orders and their payments don't count.  A payment made before
    the month of the customer's first order counts from that month on.
    """
    wh = Warehouse(spark, source_dir)
    zero = F.lit(0).cast(MONEY)
    orders = correlated_total(wh.source("shop_orders").where(F.col("order_status") != "cancelled"), wh.stg_order_items, "order_id",
                              F.col("net_amount"), "total", zero)
    ordered = orders.select("customer_id", month_start("order_date").alias("month"), F.col("total").alias("ordered"), zero.alias("paid"))
    paid = wh.source("payments").join(orders.select("order_id", "customer_id"), "order_id").select(
        "customer_id", month_start("paid_at").alias("month"), zero.alias("ordered"), F.col("amount").alias("paid"))
    flows = ordered.unionByName(paid).groupBy("customer_id", "month").agg(F.sum("ordered").alias("ordered"), F.sum("paid").alias("paid"))
    end = date_literal(last_month)
    first = orders.groupBy("customer_id").agg(F.min(month_start("order_date")).alias("first")).where(F.col("first") <= end)
    ends = first.select("customer_id", F.explode(F.sequence("first", end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        F.lit(True).alias("month_end"))
    # A customer has at most two rows a month here.
    so_far = Window.partitionBy("customer_id").orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ends.unionByName(flows, allowMissingColumns=True).withColumns({
        c: F.coalesce(F.sum(c).over(so_far), zero).cast(AGG_MONEY) for c in ("ordered", "paid")}).where("month_end")
    return totals.select("customer_id", "month", F.col("ordered").alias("ordered_total"), F.col("paid").alias("paid_total"),
                         (F.col("ordered") - F.col("paid")).cast(AGG_MONEY).alias("balance"))


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-grain fact keyed to the customer version valid on the payment date.

    Payments of unknown orders are absent.  The version lookup runs once per
    distinct (customer, day).
    """
    wh = Warehouse(spark, source_dir)
    pays = wh.source("payments")
    orders = wh.source("shop_orders").select("order_id", "customer_id")
    joined = pays.join(orders, "order_id", "inner")
    keyed = resolve_customer_versions(joined, wh.dim_customers, "paid_at")
    return keyed.select("payment_id", "order_id", "customer_key",
                        date_key("paid_at").alias("payment_date_key"), "payment_method", "amount")


def page_view_factless(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key-only page view rows: date key, customer version, product key, session and channel."""
    wh = Warehouse(spark, source_dir)
    views = factless_fact(wh.source("page_views"), "view_id", [
        F.col(c) for c in ("viewed_at", "customer_id", "product_id", "session_id", "channel")])
    keyed = resolve_customer_versions(views, wh.dim_customers, "viewed_at")
    keyed = keyed.join(wh.dim_products.select("product_id", "product_key"), "product_id", "left")
    return keyed.select("view_id", date_key("viewed_at").alias("view_date_key"), "customer_key",
                        "product_key", "session_id", "channel")


def daily_stock(counts: DataFrame) -> DataFrame:
    """Stock per product and day from the first count to the last day of all counts, levels held between counts.

    A recount replaces the day's earlier count.  Each count adds its change of
    the warehouse's level to the product's total, which then holds until the
    product's next count; only those spans are expanded into days.
    """
    daily = counts.groupBy("product_id", "warehouse", "counted_on").agg(
        F.max_by("on_hand", F.struct("counted_at", "count_id")).cast("bigint").alias("level"))
    by_place = Window.partitionBy("product_id", "warehouse").orderBy("counted_on")
    before = F.lag("level").over(by_place)
    steps = daily.withColumns({"step": F.col("level") - F.coalesce(before, F.lit(0)),
                               "opened": before.isNull().cast("int")})
    days = steps.groupBy("product_id", "counted_on").agg(F.sum("step").alias("step"), F.sum("opened").alias("opened"))
    by_product = Window.partitionBy("product_id").orderBy("counted_on")
    last_day = counts.select(F.max("counted_on")).scalar()
    until = F.coalesce(F.date_sub(F.lead("counted_on").over(by_product), 1), last_day)
    held = days.select("product_id", "counted_on", F.sum("step").over(by_product).alias("on_hand"),
                       F.sum("opened").over(by_product).cast("int").alias("warehouses"), until.alias("until"))
    spread = held.withColumn("day", F.explode(F.sequence("counted_on", "until")))
    return spread.select("product_id", date_key("day").alias("date_key"), "on_hand", "warehouses",
                         F.datediff("day", "counted_on").alias("days_since_count"))


def fact_inventory_snapshot(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the daily stock snapshot in folders by month; returns the stored table."""
    path = f"{out_dir or run_dir(spark, 'inventory')}/fact_inventory"
    snap = daily_stock(read_source(spark, source_dir, "stock_counts"))
    full_refresh(snap.withColumn("month_key", (F.col("date_key") / 100).cast("int")), path, ["month_key"])
    return spark.read.parquet(path).select(*snap.columns)


FACT_INVENTORY_SNAPSHOT_SQL = """
WITH lvl AS (SELECT product_id, warehouse, counted_on, on_hand FROM stock_counts
             QUALIFY row_number() OVER (PARTITION BY product_id, warehouse, counted_on
                                        ORDER BY counted_at DESC, count_id DESC) = 1),
grid AS (SELECT product_id, CAST(d AS DATE) AS day FROM (SELECT product_id, min(counted_on) AS f FROM lvl GROUP BY 1),
         generate_series(f, (SELECT max(counted_on) FROM lvl), INTERVAL 1 DAY) t(d)),
places AS (SELECT DISTINCT product_id, warehouse FROM lvl),
seen AS (SELECT g.product_id, g.day, l.on_hand, l.counted_on
         FROM grid g JOIN places p ON p.product_id = g.product_id
         ASOF JOIN lvl l ON l.product_id = p.product_id AND l.warehouse = p.warehouse AND l.counted_on <= g.day)
SELECT product_id, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, CAST(sum(on_hand) AS BIGINT) AS on_hand,
       CAST(count(*) AS INTEGER) AS warehouses, CAST(day - max(counted_on) AS INTEGER) AS days_since_count
FROM seen GROUP BY product_id, day
"""


def snowflake_product_category(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category sub-dimension with a hashed key; the product dimension is written keyed to it."""
    out_dir = out_dir or run_dir(spark, "snowflake")
    dim = Warehouse(spark, source_dir).dim_products
    sub, slim = snowflake_dimension(dim, ["category", "subcategory"], "category_key", "products")
    full_refresh(slim, f"{out_dir}/dim_products")
    return sub.select("category_key", "category", "subcategory", "products")


SNOWFLAKE_PRODUCT_CATEGORY_SQL = """
SELECT md5(category || '|' || coalesce(subcategory, 'Uncategorized')) AS category_key, category,
       coalesce(subcategory, 'Uncategorized') AS subcategory, count(*) AS products
FROM products GROUP BY ALL
"""

MONTHLY_CUSTOMER_SPEND_SNAPSHOT_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
lines AS (SELECT o.customer_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, f.net_amount
          FROM f JOIN shop_orders o ON o.order_id = f.order_id),
monthly AS (SELECT customer_id, month, sum(net_amount) AS net FROM lines GROUP BY ALL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM monthly GROUP BY customer_id),
grid AS (SELECT customer_id, CAST(m AS DATE) AS month FROM firsts,
         generate_series(first_month, DATE '2024-12-01', INTERVAL 1 MONTH) t(m))
SELECT g.customer_id, g.month, CAST(coalesce(m.net, 0) AS DECIMAL(28,2)) AS month_net,
       CAST(sum(coalesce(m.net, 0)) OVER (PARTITION BY g.customer_id ORDER BY g.month) AS DECIMAL(28,2)) AS running_net
FROM grid g LEFT JOIN monthly m USING (customer_id, month)
"""

FACT_PAYMENTS_SQL = f"""
WITH p AS (SELECT p.*, o.customer_id FROM payments p JOIN shop_orders o ON o.order_id = p.order_id),
v AS ({version_lookup_sql("SELECT * FROM p", "payment_id", "CAST(e.paid_at AS DATE)")})
SELECT p.payment_id, p.order_id, v.customer_key, CAST(strftime(p.paid_at, '%Y%m%d') AS INTEGER) AS payment_date_key,
       p.payment_method, p.amount
FROM p LEFT JOIN v ON v.payment_id = p.payment_id
"""

PAGE_VIEW_FACTLESS_SQL = f"""
WITH pv AS (SELECT DISTINCT * FROM page_views),
v AS ({version_lookup_sql("SELECT * FROM pv", "view_id", "CAST(e.viewed_at AS DATE)")})
SELECT pv.view_id, CAST(strftime(pv.viewed_at, '%Y%m%d') AS INTEGER) AS view_date_key, v.customer_key,
       CASE WHEN pr.product_id IS NOT NULL THEN md5(CAST(pr.product_id AS VARCHAR)) END AS product_key,
       pv.session_id, pv.channel
FROM pv LEFT JOIN v ON v.view_id = pv.view_id LEFT JOIN products pr ON pr.product_id = pv.product_id
"""

CUSTOMER_BALANCE_SNAPSHOT_SQL = f"""
WITH o AS (SELECT * FROM shop_orders WHERE order_status <> 'cancelled'),
months AS (SELECT customer_id, CAST(m AS DATE) AS month FROM (
             SELECT customer_id, date_trunc('month', min(order_date)) AS first FROM o GROUP BY 1),
           generate_series(first, DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
ordered AS (SELECT customer_id, order_date AS at, net_amount AS amount FROM o JOIN ({STG_ORDER_ITEMS_SQL}) USING (order_id)),
paid AS (SELECT customer_id, paid_at AS at, amount FROM o JOIN payments USING (order_id))
SELECT customer_id, month, CAST(a AS DECIMAL(28,2)) AS ordered_total, CAST(b AS DECIMAL(28,2)) AS paid_total,
       CAST(a - b AS DECIMAL(28,2)) AS balance
FROM (SELECT customer_id, month,
             coalesce((SELECT sum(amount) FROM ordered x WHERE x.customer_id = m.customer_id AND x.at < m.month + INTERVAL 1 MONTH), 0) AS a,
             coalesce((SELECT sum(amount) FROM paid x WHERE x.customer_id = m.customer_id AND x.at < m.month + INTERVAL 1 MONTH), 0) AS b
      FROM months m)
"""
