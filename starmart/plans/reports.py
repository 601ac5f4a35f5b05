"""Analytical queries over the star.

Each public function takes ``(spark, source_dir)``, builds the models it needs
from the raw source tables in ``source_dir`` and returns a lazy DataFrame.
Reports read the fact at its line grain and never double count: order-level
columns that repeat on every line (``amount_paid``, ``days_to_ship``) are taken
once per order before they are summed or averaged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.draws import seeded_draw
from starmart.functions.money import line_amount_exact
from starmart.operators.history import scd6_with_current
from starmart.operators.joins import scalar_subquery_filter
from starmart.operators.measures import (average_at_grain, closing_balance, drill_across,
                                         sum_at_grain, top_k_per_group, weighted_average)
from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import read_source

AGG_MONEY = "decimal(28,2)"
#: Last month of the shop's reporting window for cohort and spend series.
REPORT_END_MONTH = date(2024, 12, 1)


def _month_from_key(col: str):
    """First day of the month of a ``yyyyMMdd`` integer key."""
    return F.make_date((F.col(col) / 10000).cast("int"), ((F.col(col) / 100) % 100).cast("int"), F.lit(1))


def star_of(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    """The star a report reads: a given one, or the one that the raw tables in a folder define."""
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def revenue_by_month_category(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Revenue by calendar year, month name and product category.

    Fact lines join the calendar on the date key and the product dimension;
    lines outside the calendar or without a product drop out.  Rows are
    ordered by year, then month name alphabetically.  The category comes from
    the fact's own product join, and the calendar is broadcast (its size is
    fixed by its parameters).
    """
    wh = star_of(spark, source)
    fact = wh.fact_orders(customers=False, employees=False, payments=False,
                          product_attrs=("category",))
    cal = F.broadcast(wh.dim_date.select("date_key", "year", "month_name"))
    joined = (fact.where(F.col("product_key").isNotNull())
              .join(cal, fact["order_date_key"] == cal["date_key"], "inner"))
    return (joined.groupBy("year", "month_name", "category")
            .agg(F.sum("net_amount").alias("revenue"))
            .orderBy("year", "month_name", "category"))


REVENUE_BY_MONTH_CATEGORY_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS year, monthname(o.order_date) AS month_name,
       p.category,
       CAST(sum(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price
                      * (100 - l.discount_pct) * 0.01, 2)) AS DECIMAL(28,2)) AS revenue
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
WHERE o.order_date BETWEEN DATE '2023-01-01' AND DATE '2025-04-01'
GROUP BY ALL
ORDER BY year, month_name, category
"""


def monthly_revenue_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue straight from raw orders and lines, exact and never rounded per line.

    Lines without an order and orders without lines drop out; lines with a
    NULL discount are ignored.  It can differ by cents from the fact-based
    figure, which rounds every line.
    """
    orders = read_source(spark, source_dir, "shop_orders").select("order_id", "order_date")
    lines = read_source(spark, source_dir, "order_lines").where(F.col("discount_pct").isNotNull())
    joined = lines.join(orders, "order_id", "inner")
    return (joined.groupBy(month_start("order_date").alias("month"))
            .agg(F.sum(line_amount_exact("quantity", "unit_price", "discount_pct"))
                 .cast("decimal(38,6)").alias("revenue")))


MONTHLY_REVENUE_SOURCE_SQL = """
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (100 - l.discount_pct) * 0.01)
            AS DECIMAL(38,6)) AS revenue
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE l.discount_pct IS NOT NULL
GROUP BY 1
"""


def monthly_revenue_mart(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Monthly revenue from the fact joined to the calendar (lines outside it drop out)."""
    wh = star_of(spark, source)
    fact = wh.fact_orders(customers=False, employees=False, payments=False)
    cal = F.broadcast(wh.dim_date.select("date_key", F.trunc("date_day", "MM").alias("month")))
    joined = fact.join(cal, fact["order_date_key"] == cal["date_key"], "inner")
    return joined.groupBy("month").agg(F.sum("net_amount").cast(AGG_MONEY).alias("revenue"))


def top_orders_by_lines(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` orders with the most fact lines; ties go to the smaller order id."""
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False)
    counts = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_items"))
    return counts.orderBy(F.col("line_items").desc(), "order_id").limit(k)


def amount_paid_by_channel(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Total paid per channel, each order's ``amount_paid`` counted once, not once per line."""
    fact = star_of(spark, source).fact_orders(customers=False, employees=False)
    out = sum_at_grain(fact, ["order_id"], "amount_paid", ["channel"], "amount_paid_total", "orders")
    return out.select("channel", "orders", F.col("amount_paid_total").cast(AGG_MONEY).alias("amount_paid_total"))


def order_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts per order with its status and channel, ordered by order id."""
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False)
    return (fact.groupBy("order_id", "order_status", "channel")
            .agg(F.count(F.lit(1)).alias("line_items")).orderBy("order_id"))


def orders_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with the current customer's full name and city; unknown customers drop out."""
    wh = Warehouse(spark, source_dir)
    orders = wh.source("shop_orders").select("order_id", "order_date", "customer_id")
    cust = wh.stg_customers.select("customer_id", "full_name", "city")
    return orders.join(cust, "customer_id", "inner").select(
        "order_id", "order_date", "customer_id", "full_name", "city")


def avg_days_to_ship(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Mean days to ship per channel, each order counted once however many lines it has."""
    fact = star_of(spark, source).fact_orders(customers=False, employees=False, payments=False)
    return average_at_grain(fact, ["order_id"], "days_to_ship", ["channel"],
                            "avg_days_to_ship", "shipped_orders")


def weighted_discount(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Discount per category weighted by each line's gross amount (quantity x price)."""
    fact = star_of(spark, source).fact_orders(customers=False, employees=False,
                                                    payments=False, product_attrs=("category",))
    lines = fact.where(F.col("product_key").isNotNull())
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    out = weighted_average(lines, F.col("discount_pct"), gross, ["category"], "avg_discount_pct", "gross")
    return out.select("category", F.col("gross").cast(AGG_MONEY).alias("gross"), "avg_discount_pct")


def closing_stock_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end closing stock per warehouse: last count per product and month, summed over products.

    The latest ``counted_on`` of the month wins, a same-day recount (later
    ``counted_at``) replaces the first count, and nothing is carried into
    months without a count.
    """
    counts = read_source(spark, source_dir, "stock_counts")
    out = closing_balance(counts, ["product_id", "warehouse"], month_start("counted_on"),
                          ["counted_on", "counted_at"], "on_hand", ["warehouse"],
                          "closing_on_hand", "products_counted")
    return out.select("warehouse", F.col("__period").alias("month"), "closing_on_hand", "products_counted")


CLOSING_STOCK_BALANCE_SQL = """
WITH closing AS (
  SELECT warehouse, CAST(date_trunc('month', counted_on) AS DATE) AS month, product_id,
         arg_max(on_hand, (counted_on, counted_at)) AS on_hand
  FROM stock_counts GROUP BY ALL
)
SELECT warehouse, month, CAST(sum(on_hand) AS BIGINT) AS closing_on_hand,
       count(*) AS products_counted
FROM closing GROUP BY ALL
"""


def employee_region_sales(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Revenue and distinct orders by the employee's region and the channel.

    Lines without an employee fall under ``Unassigned``.  Lines are first
    rolled up per order (partial aggregation), then counted per region.
    """
    fact = star_of(spark, source).fact_orders(customers=False, payments=False,
                                                    employee_attrs=("region",))
    region = F.when(F.col("employee_key").isNull(), F.lit("Unassigned")).otherwise(F.col("employee_region"))
    per_order = (fact.groupBy(region.alias("region"), "channel", "order_id")
                 .agg(F.sum("net_amount").alias("net")))
    return (per_order.groupBy("region", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").cast(AGG_MONEY).alias("revenue")))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment count and amount per method, with the method's share of the month."""
    pay = read_source(spark, source_dir, "payments")
    per = (pay.groupBy(month_start("paid_at").alias("month"), "payment_method")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(AGG_MONEY).alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("month"))
    share = F.when(total != 0, F.col("amount").cast("double") / total.cast("double"))
    return per.select("month", "payment_method", "payments", "amount", share.alias("share"))


PAYMENT_METHOD_MIX_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, payment_method,
         count(*) AS payments, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
  FROM payments GROUP BY ALL
)
SELECT month, payment_method, payments, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM per
"""


def customer_cohort_retention(spark: SparkSession, source_dir: str,
                              end_month: date = REPORT_END_MONTH) -> DataFrame:
    """Share of each first-order cohort active in each later month up to ``end_month``.

    Every order status counts.  The grid of (cohort, offset) is generated per
    cohort, so months without activity appear with ``active`` 0.  Customers
    are reduced to their distinct active months before any join.
    """
    orders = read_source(spark, source_dir, "shop_orders")
    active_months = orders.select("customer_id", month_start("order_date").alias("month")).distinct()
    cohorts = active_months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (active_months.join(cohorts, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = F.months_between(F.lit(end_month), F.col("cohort_month")).cast("int")
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("month_offset"))
    out = grid.join(active, ["cohort_month", "month_offset"], "left")
    return out.select("cohort_month", "month_offset", "cohort_size",
                      F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).cast("double").alias("retention"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers with two or more non-cancelled orders, by year of first order."""
    orders = read_source(spark, source_dir, "shop_orders").where(F.col("order_status") != "cancelled")
    per_customer = orders.groupBy("customer_id").agg(
        F.year(F.min("order_date")).alias("first_year"), F.count(F.lit(1)).alias("n"))
    out = per_customer.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers"))
    return out.select(F.col("first_year").cast("int").alias("first_year"), "customers", "repeat_customers",
                      (F.col("repeat_customers") / F.col("customers")).cast("double").alias("repeat_rate"))


REPEAT_PURCHASE_RATE_SQL = """
WITH c AS (
  SELECT customer_id, year(min(order_date)) AS first_year, count(*) AS n
  FROM shop_orders WHERE order_status <> 'cancelled' GROUP BY customer_id
)
SELECT CAST(first_year AS INTEGER) AS first_year, count(*) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM c GROUP BY first_year
"""


def views_vs_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views, viewing sessions, units sold and orders per product, each side aggregated alone.

    The click stream and the order fact are rolled up to ``product_id``
    separately and then combined (drill across), so neither side multiplies
    the other; a missing side counts 0.
    """
    views = (read_source(spark, source_dir, "page_views").where(F.col("product_id").isNotNull())
             .groupBy("product_id")
             .agg(F.count_distinct("view_id").alias("views"),
                  F.count_distinct("session_id").alias("sessions")))
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False,
                                                    extra_cols=("product_id",))
    per_order = (fact.where(F.col("product_key").isNotNull())
                 .groupBy("product_id", "order_id").agg(F.sum("quantity").alias("q")))
    sales = per_order.groupBy("product_id").agg(F.sum("q").cast("bigint").alias("units_sold"),
                                                F.count(F.lit(1)).alias("orders"))
    zero = F.lit(0).cast("bigint")
    out = drill_across(views, sales, ["product_id"],
                       {"views": zero, "sessions": zero, "units_sold": zero, "orders": zero})
    return out.select("product_id", "views", "sessions", "units_sold", "orders")


def approx_distinct_viewers_by_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Daily views (exact distinct) and estimated distinct signed-in viewers and sessions.

    The estimates are HyperLogLog++ sketches merged across partitions
    (relative standard deviation ``rsd``), so a day's state stays a few
    kilobytes however many events it has.
    """
    pv = read_source(spark, source_dir, "page_views").withColumn("view_date", F.to_date("viewed_at"))
    # Counted apart: an exact count groups by view first, which would build both sketches for every view.
    exact = pv.select("view_date", "view_id").distinct().groupBy("view_date").agg(F.count("*").alias("views"))
    estimates = pv.groupBy("view_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("viewers"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"))
    return exact.join(estimates, "view_date").select("view_date", "views", "viewers", "sessions")


def approx_order_value_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order value per channel.

    Order value is the sum of the order's line amounts (orders whose amounts
    are all NULL drop out).  Quantiles come from mergeable sketches with rank
    error about ``1 / accuracy``.
    """
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False)
    per_order = (fact.groupBy("order_id").agg(F.first("channel").alias("channel"),
                                              F.sum("net_amount").alias("value"))
                 .where(F.col("value").isNotNull()))
    v = F.col("value").cast("double")
    return per_order.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"))


def revenue_as_was_vs_as_is(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Revenue by customer segment at order time beside the customer's segment today.

    Each version key is mapped once to its own segment and to the open
    version's segment (a window per customer), then fact lines are summed
    under both in one pass.
    """
    wh = star_of(spark, source)
    fact = wh.fact_orders(employees=False, payments=False)
    versions = scd6_with_current(wh.dim_customers.select("customer_key", "customer_id", "segment",
                                                         "valid_from", "valid_to"),
                                 "customer_id", ["segment"])
    mapping = versions.select("customer_key", F.col("segment").alias("was"),
                              F.col("current_segment").alias("now"))
    lines = (fact.where(F.col("customer_key").isNotNull() & F.col("net_amount").isNotNull())
             .groupBy("customer_key").agg(F.sum("net_amount").alias("net")))
    joined = lines.join(mapping, "customer_key", "inner")
    sides = joined.select(F.explode(F.array(
        F.struct(F.col("was").alias("segment"), F.col("net").alias("as_was"), F.lit(None).cast("decimal(28,2)").alias("as_is")),
        F.struct(F.col("now").alias("segment"), F.lit(None).cast("decimal(28,2)").alias("as_was"), F.col("net").alias("as_is")),
    )).alias("s")).select("s.*")
    zero = F.lit(0).cast(AGG_MONEY)
    return sides.groupBy("segment").agg(
        F.coalesce(F.sum("as_was"), zero).cast(AGG_MONEY).alias("revenue_as_was"),
        F.coalesce(F.sum("as_is"), zero).cast(AGG_MONEY).alias("revenue_as_is"))


def drill_across_sales_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales from the fact beside monthly payments received, by calendar month."""
    wh = Warehouse(spark, source_dir)
    fact = wh.fact_orders(customers=False, employees=False, payments=False)
    sales = (fact.groupBy(_month_from_key("order_date_key").alias("month"))
             .agg(F.sum("net_amount").cast(AGG_MONEY).alias("net_revenue")))
    pays = (read_source(spark, source_dir, "payments")
            .groupBy(month_start("paid_at").alias("month"))
            .agg(F.sum("amount").cast(AGG_MONEY).alias("payments_received")))
    zero = F.lit(0).cast(AGG_MONEY)
    return drill_across(sales, pays, ["month"], {"net_revenue": zero, "payments_received": zero}).select(
        "month", "net_revenue", "payments_received")


def top_products_by_margin(spark: SparkSession, source: str | Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` products with the greatest total margin in each category."""
    fact = star_of(spark, source).fact_orders(
        customers=False, employees=False, payments=False,
        product_attrs=("category", "product_name"), extra_cols=("product_id",))
    per = (fact.where(F.col("product_key").isNotNull())
           .groupBy("category", "product_id", "product_name")
           .agg(F.sum("margin_amount").cast(AGG_MONEY).alias("margin_total")))
    ranked = top_k_per_group(per, ["category"],
                             [F.col("margin_total").desc_nulls_last(), F.col("product_id")], k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                         "product_name", "margin_total")


def returns_rate_by_category(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """Share of each category's net revenue that came from returned orders."""
    fact = star_of(spark, source).fact_orders(customers=False, employees=False, payments=False,
                                                    product_attrs=("category",))
    per = (fact.where(F.col("product_key").isNotNull()).groupBy("category")
           .agg(F.sum("net_amount").cast(AGG_MONEY).alias("net_total"),
                F.coalesce(F.sum(F.when(F.col("order_status") == "returned", F.col("net_amount"))),
                           F.lit(0)).cast(AGG_MONEY).alias("returned_net")))
    rate = F.when(F.col("net_total") != 0,
                  F.col("returned_net").cast("double") / F.col("net_total").cast("double"))
    return per.select("category", "net_total", "returned_net", rate.alias("return_rate"))


def distinct_order_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (channel, status) pairs of the orders table with their order counts."""
    orders = read_source(spark, source_dir, "shop_orders")
    return orders.groupBy("channel", "order_status").agg(F.count(F.lit(1)).alias("orders"))


DISTINCT_ORDER_CHANNELS_SQL = """
SELECT channel, order_status, count(*) AS orders FROM shop_orders GROUP BY ALL
"""


def preview_fact_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` fact rows for a quick look (no order implied)."""
    fact = Warehouse(spark, source_dir).fact_orders(customers=False, employees=False, payments=False)
    return fact.select("order_item_id", "order_id", "net_amount").limit(n)


def order_point_lookup(spark: SparkSession, source_dir: str, order_id: int = 42) -> DataFrame:
    """One order by key; the filter is pushed into the Parquet scan."""
    orders = read_source(spark, source_dir, "shop_orders")
    return orders.where(F.col("order_id") == F.lit(order_id).cast("bigint"))


ORDER_POINT_LOOKUP_SQL = "SELECT * FROM shop_orders WHERE order_id = 42"


def first_customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address history rows of the customer with the smallest id, in ``valid_from`` order."""
    hist = read_source(spark, source_dir, "address_history")
    return scalar_subquery_filter(hist, "customer_id", "min").orderBy("valid_from", "history_id")


FIRST_CUSTOMER_ADDRESS_HISTORY_SQL = """
SELECT * FROM address_history
WHERE customer_id = (SELECT min(customer_id) FROM address_history)
ORDER BY valid_from
"""


def random_order_sample(spark: SparkSession, source_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible sample of ``n`` orders: the smallest seeded draws of the order id.

    The draw depends only on the seed and the key, so the sample is the same
    on any partitioning; ``orderBy().limit()`` runs as a per-partition top-n.
    """
    orders = read_source(spark, source_dir, "shop_orders").select("order_id", "order_date")
    drawn = orders.withColumn("draw", seeded_draw(seed, "order_id", "order_id"))
    return drawn.orderBy("draw", "order_id").limit(n).select("order_id", "draw", "order_date")


RANDOM_ORDER_SAMPLE_SQL = """
SELECT order_id,
       CAST(('0x' || substr(md5('42|order_id|' || CAST(order_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT) AS draw,
       order_date
FROM shop_orders ORDER BY draw, order_id LIMIT 100
"""


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables) for tests of the reports
# ---------------------------------------------------------------------------

def _with_fact(select: str, ctes: str = "") -> str:
    """``select`` over the SQL fact (``fact``), calendar (``cal``) and ``ctes``."""
    from starmart.plans.warehouse import DIM_CUSTOMERS_SQL, DIM_DATE_SQL, FACT_ORDERS_SQL
    extra = f", {ctes}" if ctes else ""
    return (f"WITH fact AS ({FACT_ORDERS_SQL}), cal AS ({DIM_DATE_SQL}), "
            f"dim AS ({DIM_CUSTOMERS_SQL}){extra}\n{select}")


MONTHLY_REVENUE_MART_SQL = _with_fact("""
SELECT CAST(date_trunc('month', c.date_day) AS DATE) AS month, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS revenue
FROM fact f JOIN cal c ON c.date_key = f.order_date_key GROUP BY 1
""")

TOP_ORDERS_BY_LINES_SQL = _with_fact("""
SELECT order_id, count(*) AS line_items FROM fact GROUP BY order_id ORDER BY line_items DESC, order_id LIMIT 5
""")

AMOUNT_PAID_BY_CHANNEL_SQL = _with_fact("""
SELECT channel, count(*) AS orders, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS amount_paid_total
FROM (SELECT DISTINCT order_id, channel, amount_paid FROM fact) GROUP BY channel
""")

ORDER_DRILLDOWN_SQL = _with_fact("""
SELECT order_id, order_status, channel, count(*) AS line_items FROM fact GROUP BY ALL
""")

ORDERS_WITH_CUSTOMER_SQL = """
WITH cur AS (SELECT DISTINCT * FROM customer_extracts
             WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts))
SELECT o.order_id, o.order_date, o.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.city
FROM shop_orders o JOIN cur c ON c.customer_id = o.customer_id
"""

AVG_DAYS_TO_SHIP_SQL = _with_fact("""
SELECT channel, count(days_to_ship) AS shipped_orders, avg(days_to_ship) AS avg_days_to_ship
FROM (SELECT DISTINCT order_id, channel, days_to_ship FROM fact) GROUP BY channel
""")

WEIGHTED_DISCOUNT_SQL = _with_fact("""
SELECT p.category,
       CAST(sum(CASE WHEN f.discount_pct IS NOT NULL THEN f.quantity * f.unit_price END) AS DECIMAL(28,2)) AS gross,
       CASE WHEN sum(CASE WHEN f.discount_pct IS NOT NULL THEN f.quantity * f.unit_price END) <> 0
            THEN CAST(sum(f.discount_pct * f.quantity * f.unit_price) AS DOUBLE)
                 / CAST(sum(CASE WHEN f.discount_pct IS NOT NULL THEN f.quantity * f.unit_price END) AS DOUBLE)
       END AS avg_discount_pct
FROM fact f JOIN products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key GROUP BY p.category
""")

EMPLOYEE_REGION_SALES_SQL = _with_fact("""
SELECT coalesce(e.region, 'Unassigned') AS region, f.channel, count(DISTINCT f.order_id) AS orders,
       CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS revenue
FROM fact f LEFT JOIN employees e ON md5(CAST(e.employee_id AS VARCHAR)) = f.employee_key
GROUP BY ALL
""")

RETURNS_RATE_BY_CATEGORY_SQL = _with_fact("""
SELECT p.category, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_total,
       CAST(coalesce(sum(f.net_amount) FILTER (WHERE f.order_status = 'returned'), 0) AS DECIMAL(28,2)) AS returned_net,
       CASE WHEN sum(f.net_amount) <> 0 THEN
            CAST(coalesce(sum(f.net_amount) FILTER (WHERE f.order_status = 'returned'), 0) AS DOUBLE)
            / CAST(sum(f.net_amount) AS DOUBLE) END AS return_rate
FROM fact f JOIN products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key GROUP BY p.category
""")

TOP_PRODUCTS_BY_MARGIN_SQL = _with_fact("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, product_name, margin_total FROM (
  SELECT p.category, p.product_id, p.product_name, CAST(sum(f.margin_amount) AS DECIMAL(28,2)) AS margin_total,
         row_number() OVER (PARTITION BY p.category ORDER BY sum(f.margin_amount) DESC NULLS LAST, p.product_id) AS rank
  FROM fact f JOIN products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key
  GROUP BY p.category, p.product_id, p.product_name
) WHERE rank <= 3
""")

DRILL_ACROSS_SALES_PAYMENTS_SQL = _with_fact("""
SELECT coalesce(s.month, p.month) AS month, CAST(coalesce(s.net, 0) AS DECIMAL(28,2)) AS net_revenue,
       CAST(coalesce(p.amt, 0) AS DECIMAL(28,2)) AS payments_received
FROM sales s FULL OUTER JOIN pays p ON s.month = p.month
""", """sales AS (SELECT make_date(order_date_key // 10000, (order_date_key // 100) % 100, 1) AS month,
                  sum(net_amount) AS net FROM fact GROUP BY 1),
pays AS (SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, sum(amount) AS amt FROM payments GROUP BY 1)""")

REVENUE_AS_WAS_VS_AS_IS_SQL = _with_fact("""
SELECT segment, CAST(coalesce(sum(a), 0) AS DECIMAL(28,2)) AS revenue_as_was,
       CAST(coalesce(sum(b), 0) AS DECIMAL(28,2)) AS revenue_as_is
FROM (SELECT was AS segment, net_amount AS a, NULL AS b FROM lines
      UNION ALL SELECT now AS segment, NULL AS a, net_amount AS b FROM lines)
GROUP BY segment
""", """m AS (SELECT d.customer_key, d.segment AS was, c.segment AS now
         FROM dim d JOIN dim c ON c.customer_id = d.customer_id AND c.valid_to IS NULL),
lines AS (SELECT m.was, m.now, f.net_amount FROM fact f JOIN m ON m.customer_key = f.customer_key
          WHERE f.net_amount IS NOT NULL)""")

CUSTOMER_COHORT_RETENTION_SQL = """
WITH am AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders),
co AS (SELECT customer_id, min(month) AS cohort_month FROM am GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month),
act AS (SELECT co.cohort_month, CAST(datediff('month', co.cohort_month, am.month) AS INTEGER) AS month_offset,
               count(*) AS active
        FROM am JOIN co USING (customer_id) GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_size, CAST(g AS INTEGER) AS month_offset
         FROM sizes, generate_series(0, datediff('month', cohort_month, DATE '2024-12-01')) t(g))
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(a.active, 0) AS active,
       CAST(coalesce(a.active, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, month_offset)
"""

VIEWS_VS_SALES_BY_PRODUCT_SQL = _with_fact("""
SELECT coalesce(v.product_id, s.product_id) AS product_id, coalesce(v.views, 0) AS views,
       coalesce(v.sessions, 0) AS sessions, CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       coalesce(s.orders, 0) AS orders
FROM v FULL OUTER JOIN s ON v.product_id = s.product_id
""", """v AS (SELECT product_id, count(DISTINCT view_id) AS views, count(DISTINCT session_id) AS sessions
         FROM page_views WHERE product_id IS NOT NULL GROUP BY product_id),
s AS (SELECT p.product_id, sum(f.quantity) AS units_sold, count(DISTINCT f.order_id) AS orders
      FROM fact f JOIN products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key GROUP BY p.product_id)""")


def change_capture_lag(spark: SparkSession, source_dir: str, late_after_hours: float = 1.0) -> DataFrame:
    """Daily health of the order change feed, by capture day.

    ``events`` counts delivered rows and ``distinct_events`` distinct
    sequence numbers, so ``repeated_events`` are redeliveries; ``late_events``
    counts distinct events captured more than ``late_after_hours`` after their
    commit (``updated_at``), and ``max_lag_hours`` is the longest such delay.
    A jump in late or repeated events points to trouble in the capture.
    """
    from starmart.functions.dates import hours_between
    ch = read_source(spark, source_dir, "order_changes")
    lag = hours_between("updated_at", "captured_at")
    per_event = (ch.groupBy(F.to_date("captured_at").alias("capture_date"), "seq")
                 .agg(F.count(F.lit(1)).alias("n"), F.max(lag).alias("lag")))
    return per_event.groupBy("capture_date").agg(
        F.sum("n").cast("bigint").alias("events"), F.count(F.lit(1)).alias("distinct_events"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_events"),
        F.count_if(F.col("lag") > late_after_hours).alias("late_events"),
        F.max("lag").alias("max_lag_hours"))


CHANGE_CAPTURE_LAG_SQL = """
WITH e AS (
  SELECT CAST(captured_at AS DATE) AS capture_date, seq, count(*) AS n,
         max((epoch_us(captured_at) - epoch_us(updated_at)) / 3600000000.0) AS lag
  FROM order_changes GROUP BY ALL
)
SELECT capture_date, CAST(sum(n) AS BIGINT) AS events, count(*) AS distinct_events,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_events, count(*) FILTER (WHERE lag > 1.0) AS late_events,
       max(lag) AS max_lag_hours
FROM e GROUP BY capture_date
"""


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per durable customer id: first and last order, orders and net revenue, with today's segment and region.

    Fact lines are rolled up per order, then per customer (both partial
    aggregations); the customer's open dimension version supplies the current
    segment and region (NULL for customers without versions).
    """
    wh = Warehouse(spark, source_dir)
    fact = wh.fact_orders(customers=False, employees=False, payments=False,
                          extra_cols=("customer_id", "order_date"))
    per_order = fact.groupBy("customer_id", "order_id").agg(F.first("order_date").alias("d"),
                                                            F.sum("net_amount").alias("net"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.min("d").alias("first_order_date"), F.max("d").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"), F.sum("net").cast(AGG_MONEY).alias("net_revenue"))
    current = wh.dim_customers.where(F.col("valid_to").isNull()).select(
        "customer_id", F.col("segment").alias("current_segment"), F.col("region").alias("current_region"))
    return per_customer.join(current, "customer_id", "left").select(
        "customer_id", "first_order_date", "last_order_date", "orders", "net_revenue",
        "current_segment", "current_region")


CUSTOMER_LIFETIME_VALUE_SQL = _with_fact("""
SELECT c.customer_id, c.first_order_date, c.last_order_date, c.orders, c.net_revenue,
       d.segment AS current_segment, d.region AS current_region
FROM (SELECT o.customer_id, min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
             count(DISTINCT f.order_id) AS orders, CAST(sum(f.net_amount) AS DECIMAL(28,2)) AS net_revenue
      FROM fact f JOIN shop_orders o ON o.order_id = f.order_id GROUP BY o.customer_id) c
LEFT JOIN dim d ON d.customer_id = c.customer_id AND d.valid_to IS NULL
""")
