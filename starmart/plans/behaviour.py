"""Shopping behaviour: baskets, the checkout funnel and the referrer behind each order.

* :func:`products_bought_together` - pairs of products in common orders, with lift.
* :func:`checkout_funnel` - sessions that view a product, then the cart, then the checkout.
* :func:`revenue_by_last_referrer` - orders credited to the customer's last page view before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.joins import join_aggregated
from starmart.operators.scans import exclusive_prefix, time_block
from starmart.plans.warehouse import stg_order_items
from starmart.sources.tables import read_source

AGG_MONEY = "decimal(28,2)"


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products that share an order: how many orders, and the lift over chance.

    A product counts once per order.  Lift is the pair's orders times all
    orders, over the product of each side's own orders.
    """
    baskets = read_source(spark, source_dir, "order_lines").select("order_id", "product_id").distinct()
    orders = baskets.select(F.count_distinct("order_id")).scalar().cast("double")
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = baskets.groupBy("product_id").agg(F.count("order_id").cast("double").alias("orders"))
    rated = (pairs.join(sold.toDF("product_a", "orders_a"), "product_a")
             .join(sold.toDF("product_b", "orders_b"), "product_b"))
    lift = F.col("orders_together") * orders / (F.col("orders_a") * F.col("orders_b"))
    return rated.select("product_a", "product_b", "orders_together", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
n AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_lines) / (any_value(nx.c) * any_value(ny.c)) AS lift
FROM b x JOIN b y ON y.order_id = x.order_id AND y.product_id > x.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY ALL
"""


def checkout_funnel(spark: SparkSession, source_dir: str, cart_path: str = "/cart",
                    checkout_path: str = "/checkout") -> DataFrame:
    """Sessions per start month, and how many went on to a product, the cart and the checkout, in that order.

    Only first and last times per session matter, so repeated deliveries
    change nothing and a session of any length shrinks before the shuffle.  A
    session reaches the checkout when one of its cart views lies between its
    first product view and its last checkout view.
    """
    views = read_source(spark, source_dir, "page_views").select("session_id", "viewed_at", "product_id", "page_path")
    at = F.col("viewed_at")
    sessions = views.groupBy("session_id").agg(
        F.min(at).alias("started"),
        F.min(F.when(F.col("product_id").isNotNull(), at)).alias("first_product"),
        F.max(F.when(F.col("page_path") == cart_path, at)).alias("last_cart"),
        F.max(F.when(F.col("page_path") == checkout_path, at)).alias("last_checkout"))
    carts = views.where(F.col("page_path") == cart_path).select("session_id", "viewed_at").distinct()
    bought = (carts.join(sessions.select("session_id", "first_product", "last_checkout"), "session_id")
              .where((at > F.col("first_product")) & (at < F.col("last_checkout")))
              .select("session_id").distinct().withColumn("checked_out", F.lit(True)))
    return (sessions.join(bought, "session_id", "left").groupBy(month_start("started").alias("month"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count("first_product").alias("viewed_product"),
                 F.count_if(F.col("last_cart") > F.col("first_product")).alias("reached_cart"),
                 F.count("checked_out").alias("reached_checkout")))


CHECKOUT_FUNNEL_SQL = """
WITH s AS (SELECT session_id, min(viewed_at) AS started, min(viewed_at) FILTER (product_id IS NOT NULL) AS p
           FROM page_views GROUP BY session_id),
c AS (SELECT s.session_id, min(v.viewed_at) AS c FROM s JOIN page_views v ON v.session_id = s.session_id
      WHERE v.page_path = '/cart' AND v.viewed_at > s.p GROUP BY s.session_id),
k AS (SELECT DISTINCT c.session_id FROM c JOIN page_views v ON v.session_id = c.session_id
      WHERE v.page_path = '/checkout' AND v.viewed_at > c.c)
SELECT CAST(date_trunc('month', s.started) AS DATE) AS month, count(*) AS sessions, count(s.p) AS viewed_product,
       count(c.session_id) AS reached_cart, count(k.session_id) AS reached_checkout
FROM s LEFT JOIN c ON c.session_id = s.session_id LEFT JOIN k ON k.session_id = s.session_id
GROUP BY 1
"""


def revenue_by_last_referrer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly orders and revenue by the referrer of the customer's last page view up to each order.

    ``direct`` stands for a view without a referrer, ``no view`` for an order
    without an earlier view.  Views and orders of a customer are put on one
    time line, whose running last view is found in blocks of a week, so a
    customer with very many views is spread over several tasks.
    """
    orders = read_source(spark, source_dir, "shop_orders").select("order_id", "customer_id", "order_date", "created_at")
    items = stg_order_items(read_source(spark, source_dir, "order_lines"))
    zero = F.lit(0).cast(AGG_MONEY)
    orders = join_aggregated(orders, items, "order_id", {"net": F.sum("net_amount").cast(AGG_MONEY)}, {"net": zero})
    views = read_source(spark, source_dir, "page_views").where(F.col("customer_id").isNotNull())
    # At equal times a view comes before an order, as it may explain it.
    line = orders.select("customer_id", F.col("created_at").alias("at"), F.lit(1).alias("is_order"),
                         F.col("order_id").alias("id"), "order_date", "net").unionByName(
        views.select("customer_id", F.col("viewed_at").alias("at"), F.lit(0).alias("is_order"),
                     F.col("view_id").alias("id"), "referrer"), allowMissingColumns=True)
    view = F.when(F.col("is_order") == 0, F.struct("at", "id", "referrer"))
    credited = exclusive_prefix(line, "customer_id", ["at", "is_order", "id"], {"last_view": ("max", view)},
                                time_block("at", 7)).where(F.col("is_order") == 1)
    referrer = F.when(F.col("last_view").isNull(), "no view").otherwise(F.coalesce("last_view.referrer", F.lit("direct")))
    return (credited.groupBy(month_start("order_date").alias("month"), referrer.alias("last_referrer"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").cast(AGG_MONEY).alias("net_revenue")))


REVENUE_BY_LAST_REFERRER_SQL = """
WITH net AS (SELECT order_id, sum(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct)
                                        * CAST(0.01 AS DECIMAL(2,2)), 2)) AS net
             FROM order_lines GROUP BY order_id),
last AS (SELECT o.order_id, v.view_id, v.referrer,
                row_number() OVER (PARTITION BY o.order_id ORDER BY v.viewed_at DESC, v.view_id DESC) AS rn
         FROM shop_orders o JOIN page_views v ON v.customer_id = o.customer_id AND v.viewed_at <= o.created_at)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CASE WHEN l.view_id IS NULL THEN 'no view' ELSE coalesce(l.referrer, 'direct') END AS last_referrer,
       count(*) AS orders, CAST(sum(coalesce(n.net, 0)) AS DECIMAL(28,2)) AS net_revenue
FROM shop_orders o LEFT JOIN last l ON l.order_id = o.order_id AND l.rn = 1
LEFT JOIN net n ON n.order_id = o.order_id
GROUP BY 1, 2
"""
