"""The retail warehouse: staging models, dimensions and the order fact.

Each model is a plain function of DataFrames, so it can be tested on small
hand-made frames and composed into larger plans.  :class:`Warehouse` wires the
functions to the source tables in one folder and memoises the (lazy) model
DataFrames, so one query plan reuses the same model definitions.

Conventions that hold throughout:

* Money is exact decimal; derived money is ``decimal(18,2)``.
* The fact keeps every line whose order exists, of every status.
* The customer version on a fact line is the one valid on the order date
  (see :func:`starmart.operators.joins.effective_dated_lookup`).
* Price comes from the line (historical); cost from the product dimension
  (current), so a rebuild restates margins.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import (date_key, date_literal, day_name, iso_day_of_week,
                                      month_name, ntz_literal)
from starmart.functions.keys import key_text, packed_keys, surrogate_key, unpacked_keys
from starmart.functions.money import MONEY, line_amount, round_cents, times_cost
from starmart.operators.history import scd2_from_extracts
from starmart.operators.joins import (effective_dated_lookup, join_aggregated,
                                      lookup_with_default)
from starmart.sources.tables import full_refresh, read_source

#: Attributes whose change opens a new customer version; names are carried only.
CUSTOMER_TRACKED = ["email", "city", "country", "segment"]
CUSTOMER_CARRIED = ["first_name", "last_name"]
SNAPSHOT_COLUMNS = ["customer_id", "first_name", "last_name", "email", "city", "country",
                    "segment", "valid_from", "valid_to"]

#: Calendar defaults: first day, the as-of day and the days after it.
CALENDAR_START = date(2023, 1, 1)
AS_OF = date(2025, 1, 1)
HORIZON_DAYS = 90


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------

def full_name(first: str = "first_name", last: str = "last_name"):
    """First name, one space, last name; untrimmed, NULL if either is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def latest_extract(extracts: DataFrame, run_col: str = "extracted_at") -> DataFrame:
    """Rows of the most recent extract run, exact repeats once."""
    latest = extracts.select(F.max(run_col)).scalar()
    return extracts.where(F.col(run_col) == latest).dropDuplicates()


def stg_customers(extracts: DataFrame) -> DataFrame:
    """Current customers (latest extract) with ``full_name`` and a lower-cased email."""
    cur = latest_extract(extracts)
    return cur.select("customer_id", "first_name", "last_name", full_name().alias("full_name"),
                      F.lower("email").alias("email"), "city", "country", "segment",
                      "created_at", "updated_at")


def stg_products(products: DataFrame) -> DataFrame:
    """Products with ``subcategory`` defaulted to Uncategorized and ``unit_margin``."""
    return products.select(
        "product_id", "sku", "product_name", "category",
        F.coalesce("subcategory", F.lit("Uncategorized")).alias("subcategory"),
        "unit_cost", "unit_price",
        (F.col("unit_price") - F.col("unit_cost")).cast(MONEY).alias("unit_margin"),
        "is_active", "created_at", "updated_at")


def stg_employees(employees: DataFrame) -> DataFrame:
    """Employees with ``full_name``; region kept as stored."""
    return employees.select("employee_id", "first_name", "last_name",
                            full_name().alias("full_name"), "role", "region")


def days_to_ship():
    """Whole days from order to shipment; NULL without a ship date."""
    return F.datediff("ship_date", "order_date").cast("int")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``days_to_ship``."""
    return orders.select("order_id", "customer_id", "employee_id", "order_status", "channel",
                         "order_date", "ship_date", days_to_ship().alias("days_to_ship"),
                         "created_at", "updated_at")


def stg_order_items(lines: DataFrame) -> DataFrame:
    """Order lines with the discounted amount rounded to cents (``net_amount``)."""
    return lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                        "discount_pct",
                        line_amount("quantity", "unit_price", "discount_pct").alias("net_amount"))


def stg_payments(payments: DataFrame) -> DataFrame:
    """Payments, five columns passed through."""
    return payments.select("payment_id", "order_id", "payment_method", "amount", "paid_at")


def orders_enriched(orders: DataFrame, employees: DataFrame, payments: DataFrame,
                    with_region: bool = True, with_payments: bool = True) -> DataFrame:
    """One row per order with the employee's region, total paid and last payment time.

    Payments are rolled up per order before the join, so orders never
    multiply; ``amount_paid`` is 0.00 without payments.  The flags leave out a
    side a caller does not need.
    """
    out = orders.select("order_id", "customer_id", "employee_id", "order_status", "channel",
                        "order_date", "ship_date", days_to_ship().alias("days_to_ship"),
                        "updated_at")
    if with_region:
        emp = employees.select("employee_id", F.col("region").alias("employee_region"))
        out = out.join(emp, "employee_id", "left")
    else:
        out = out.withColumn("employee_region", F.lit(None).cast("string"))
    if with_payments:
        out = join_aggregated(
            out, payments, "order_id",
            {"amount_paid": F.sum("amount").cast(MONEY), "last_paid_at": F.max("paid_at")},
            {"amount_paid": F.lit(0).cast(MONEY)})
    else:
        out = out.withColumns({"amount_paid": F.lit(None).cast(MONEY),
                               "last_paid_at": F.lit(None).cast("timestamp_ntz")})
    return out.select("order_id", "customer_id", "employee_id", "employee_region", "order_status",
                      "channel", "order_date", "ship_date", "days_to_ship", "amount_paid",
                      "last_paid_at", "updated_at")


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def customer_history(extracts: DataFrame) -> DataFrame:
    """Type 2 customer history rebuilt from every extract run (full refresh)."""
    return scd2_from_extracts(extracts, "customer_id", "extracted_at", CUSTOMER_TRACKED,
                              CUSTOMER_CARRIED).select(*SNAPSHOT_COLUMNS)


def customer_key(customer_id: str = "customer_id", valid_from: str = "valid_from"):
    """md5 of the customer id and the version start (``yyyy-MM-dd HH:mm:ss``)."""
    return surrogate_key(customer_id, key_text(valid_from, T.TimestampNTZType()))


def dim_customers(snapshot: DataFrame, regions: DataFrame) -> DataFrame:
    """Type 2 customer dimension: a key per version, region, validity and current flag.

    The email is as captured (not lower-cased), and region matches the
    version's country exactly, else ``Unknown``.
    """
    with_region = lookup_with_default(snapshot, regions, "country", "region", "Unknown")
    return with_region.select(
        customer_key().alias("customer_key"), "customer_id", "first_name", "last_name",
        full_name().alias("full_name"), "email", "city", "country", "region", "segment",
        "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def dim_products(stg: DataFrame) -> DataFrame:
    """Type 1 product dimension keyed by md5 of the product id; inactive products kept."""
    return stg.select(surrogate_key("product_id").alias("product_key"), "product_id", "sku",
                      "product_name", "category", "subcategory", "unit_cost", "unit_price",
                      "unit_margin", "is_active")


def dim_employees(stg: DataFrame) -> DataFrame:
    """Current-state employee dimension keyed by md5 of the employee id."""
    return stg.select(surrogate_key("employee_id").alias("employee_key"), "employee_id",
                      "full_name", "role", "region")


def date_spine(spark: SparkSession, first: date, last: date, col: str = "date_day") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive, generated in parallel."""
    n = max((last - first).days + 1, 0)
    return spark.range(n).select(F.date_add(date_literal(first), F.col("id").cast("int")).alias(col))


def calendar_bounds(start: date = CALENDAR_START, as_of: date = AS_OF,
                    horizon_days: int = HORIZON_DAYS) -> tuple[date, date]:
    """First and last day (inclusive) of the calendar."""
    return start, as_of + timedelta(days=horizon_days)


def dim_date(spark: SparkSession, start: date = CALENDAR_START, as_of: date = AS_OF,
             horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per day from ``start`` to ``as_of + horizon_days`` inclusive.

    ``year`` is the calendar year and ``iso_week`` the ISO week (so 2023-01-01
    is in week 52); ``day_of_week`` is ISO (Monday 1).  The row count is fixed
    by the parameters, so the calendar is safe to broadcast.
    """
    first, last = calendar_bounds(start, as_of, horizon_days)
    days = date_spine(spark, first, last)
    d = F.col("date_day")
    return days.select(
        "date_day", date_key(d).alias("date_key"), F.year(d).alias("year"),
        F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        month_name(d).alias("month_name"), F.weekofyear(d).alias("iso_week"),
        iso_day_of_week(d).alias("day_of_week"), day_name(d).alias("day_name"),
        (iso_day_of_week(d) >= 6).alias("is_weekend"))


# ---------------------------------------------------------------------------
# The order fact
# ---------------------------------------------------------------------------

FACT_COLUMNS = ["order_item_id", "order_id", "order_status", "channel", "order_date_key",
                "customer_key", "product_key", "employee_key", "quantity", "unit_price",
                "discount_pct", "net_amount", "cost_amount", "margin_amount", "days_to_ship",
                "amount_paid"]
#: The fact's hashed keys.
FACT_KEYS = ["customer_key", "product_key", "employee_key"]


def resolve_customer_versions(df: DataFrame, customers: DataFrame, at: str,
                              out_col: str = "customer_key", split_hot_keys: bool = False) -> DataFrame:
    """Attach the key of the customer version valid on the date of ``at``.

    The earliest version valid that day wins; without one, the customer's
    earliest version; without versions, NULL.  Rows are never dropped.
    ``split_hot_keys`` spreads a customer with very many versions over
    several tasks (see :func:`starmart.operators.joins.effective_dated_lookup`).
    """
    versions = customers.select("customer_id", "customer_key", "valid_from", "valid_to")
    return effective_dated_lookup(df, versions, "customer_id", at, "customer_key", out_col,
                                  split_hot_keys=split_hot_keys)


def fact_orders(items: DataFrame, enriched: DataFrame, customers: DataFrame | None,
                products: DataFrame, employees: DataFrame | None,
                product_attrs: tuple[str, ...] = (), employee_attrs: tuple[str, ...] = (),
                extra_cols: tuple[str, ...] = (), split_hot_keys: bool = False) -> DataFrame:
    """Line-grain order fact.

    ``items`` is ``stg_order_items``, ``enriched`` is ``orders_enriched``, and
    the other inputs are the three dimensions.  Lines whose order is unknown
    are absent; order columns repeat on every line (never sum them by line).
    The customer version is resolved once per distinct (customer, day) before
    the lines are joined.  ``customers`` or ``employees`` may be ``None`` when
    a caller does not need that key (it is then NULL), and ``product_attrs``
    carries extra product columns (for example ``category``) from the same
    product join, ``employee_attrs`` likewise from the employee join, and
    ``extra_cols`` keeps source columns such as ``product_id``,
    ``customer_id`` or ``order_date`` beside the fact columns.
    """
    orders = enriched.select("order_id", "customer_id", "employee_id", "order_status", "channel",
                             "order_date", "days_to_ship", "amount_paid")
    if customers is not None:
        orders = resolve_customer_versions(orders, customers, "order_date", split_hot_keys=split_hot_keys)
    else:
        orders = orders.withColumn("customer_key", F.lit(None).cast("string"))
    if employees is not None:
        emp = employees.select("employee_id", "employee_key",
                               *[F.col(a).alias(f"employee_{a}") for a in employee_attrs])
        orders = orders.join(emp, "employee_id", "left")
    else:
        orders = orders.withColumn("employee_key", F.lit(None).cast("string"))
    prod = products.select("product_id", "product_key", "unit_cost",
                           *[a for a in product_attrs if a != "product_id"])
    lines = items.join(orders, "order_id", "inner")
    lines = lines.join(prod, "product_id", "left")
    cost = times_cost("quantity", "unit_cost")
    return lines.select(
        "order_item_id", "order_id", "order_status", "channel",
        date_key("order_date").alias("order_date_key"), "customer_key", "product_key",
        "employee_key", "quantity", "unit_price", "discount_pct", "net_amount",
        round_cents(cost).alias("cost_amount"),
        round_cents(F.col("net_amount") - cost).alias("margin_amount"),
        "days_to_ship", "amount_paid",
        *[a for a in product_attrs if a != "product_id"],
        *[f"employee_{a}" for a in employee_attrs], *extra_cols)


def store_fact_by_month(fact: DataFrame, path: str) -> None:
    """Replace the order fact at ``path``, in folders by ``order_month``."""
    rows = packed_keys(fact, FACT_KEYS).withColumn("order_month", (F.col("order_date_key") / 100).cast("int"))
    full_refresh(rows, path, ["order_month"], last=lambda df: unpacked_keys(df, FACT_KEYS), compression="zstd")


# ---------------------------------------------------------------------------
# Wiring to a source folder
# ---------------------------------------------------------------------------

class Warehouse:
    """The warehouse models over the source tables in ``location``.

    Every property is a lazy DataFrame; nothing runs until an action.  The
    calendar runs from ``calendar_start`` to ``as_of + horizon_days``.
    ``split_hot_keys`` makes the fact's customer-version lookup spread a
    customer with very many versions over several tasks.
    """

    def __init__(self, spark: SparkSession, location: str,
                 calendar_start: date = CALENDAR_START, as_of: date = AS_OF,
                 horizon_days: int = HORIZON_DAYS, split_hot_keys: bool = False):
        self.spark = spark
        self.location = location
        self.split_hot_keys = split_hot_keys
        self.calendar_start = calendar_start
        self.as_of = as_of
        self.horizon_days = horizon_days

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return stg_customers(self.source("customer_extracts"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return stg_products(self.source("products"))

    @cached_property
    def stg_employees(self) -> DataFrame:
        return stg_employees(self.source("employees"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return stg_orders(self.source("shop_orders"))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return stg_order_items(self.source("order_lines"))

    @cached_property
    def stg_payments(self) -> DataFrame:
        return stg_payments(self.source("payments"))

    @cached_property
    def country_regions(self) -> DataFrame:
        return self.source("country_regions")

    def orders_enriched(self, with_region: bool = True, with_payments: bool = True) -> DataFrame:
        return orders_enriched(self.source("shop_orders"), self.source("employees"),
                               self.source("payments"), with_region, with_payments)

    # dimensions
    @cached_property
    def customer_history(self) -> DataFrame:
        return customer_history(self.source("customer_extracts"))

    def customer_history_until(self, last_run: datetime) -> DataFrame:
        """History from the extract runs up to and including ``last_run``."""
        ex = self.source("customer_extracts").where(F.col("extracted_at") <= ntz_literal(last_run))
        return customer_history(ex)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self.customer_history, self.country_regions)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.stg_products)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return dim_employees(self.stg_employees)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, self.calendar_start, self.as_of, self.horizon_days)

    # fact
    def fact_orders(self, customers: bool = True, employees: bool = True,
                    payments: bool = True, product_attrs: tuple[str, ...] = (),
                    employee_attrs: tuple[str, ...] = (), extra_cols: tuple[str, ...] = (),
                    dim_customers: DataFrame | None = None) -> DataFrame:
        """The order fact; flags leave out keys or measures a query does not use."""
        enriched = self.orders_enriched(with_region=False, with_payments=payments)
        cust = (dim_customers if dim_customers is not None else self.dim_customers) if customers else None
        emp = self.dim_employees if employees else None
        return fact_orders(self.stg_order_items, enriched, cust, self.dim_products, emp,
                           product_attrs, employee_attrs, extra_cols, self.split_hot_keys)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables) for tests of the models
# ---------------------------------------------------------------------------

def customer_history_sql(runs_filter: str = "TRUE") -> str:
    """Type 2 customer history SQL from the extract runs passing ``runs_filter``."""
    return CUSTOMER_HISTORY_SQL.replace("FROM (SELECT DISTINCT * FROM customer_extracts)",
                                        f"FROM (SELECT DISTINCT * FROM customer_extracts WHERE {runs_filter})")


#: Type 2 customer history from all extract runs: a version opens whenever the
#: tracked values differ from the customer's previous present row.
CUSTOMER_HISTORY_SQL = """
SELECT customer_id, first_name, last_name, email, city, country, segment, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM (
  SELECT customer_id, first_name, last_name, email, city, country, segment,
         extracted_at AS valid_from
  FROM (
    SELECT *,
           lag(extracted_at) OVER w AS p_run, lag(email) OVER w AS p_email, lag(city) OVER w AS p_city,
           lag(country) OVER w AS p_country, lag(segment) OVER w AS p_segment
    FROM (SELECT DISTINCT * FROM customer_extracts)
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
  )
  WHERE p_run IS NULL OR p_email IS DISTINCT FROM email OR p_city IS DISTINCT FROM city
     OR p_country IS DISTINCT FROM country OR p_segment IS DISTINCT FROM segment
)
"""

#: The Type 2 customer dimension over :data:`CUSTOMER_HISTORY_SQL`.
DIM_CUSTOMERS_SQL = f"""
SELECT md5(CAST(h.customer_id AS VARCHAR) || '|' || strftime(h.valid_from, '%Y-%m-%d %H:%M:%S')) AS customer_key,
       h.customer_id, h.first_name, h.last_name, h.first_name || ' ' || h.last_name AS full_name,
       h.email, h.city, h.country, coalesce(r.region, 'Unknown') AS region, h.segment,
       h.valid_from, h.valid_to, h.valid_to IS NULL AS is_current
FROM ({CUSTOMER_HISTORY_SQL}) h LEFT JOIN country_regions r ON r.country = h.country
"""

#: The line-grain order fact.  The customer version is chosen the plain way:
#: among the customer's versions, those in range on the order date first,
#: then the earliest start.
FACT_ORDERS_SQL = f"""
WITH dim AS ({DIM_CUSTOMERS_SQL}),
ord AS (
  SELECT o.*, CAST(o.ship_date - o.order_date AS INTEGER) AS days_to_ship,
         CAST(coalesce((SELECT sum(p.amount) FROM payments p WHERE p.order_id = o.order_id), 0)
              AS DECIMAL(18,2)) AS amount_paid
  FROM shop_orders o
),
version AS (
  SELECT o.order_id,
         arg_min(d.customer_key,
                 (NOT (CAST(d.valid_from AS DATE) <= o.order_date
                       AND (d.valid_to IS NULL OR o.order_date < CAST(d.valid_to AS DATE))),
                  d.valid_from)) AS customer_key
  FROM ord o JOIN dim d ON d.customer_id = o.customer_id
  GROUP BY o.order_id
)
SELECT l.order_item_id, l.order_id, o.order_status, o.channel,
       CAST(strftime(o.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       v.customer_key,
       CASE WHEN p.product_id IS NOT NULL THEN md5(CAST(p.product_id AS VARCHAR)) END AS product_key,
       CASE WHEN e.employee_id IS NOT NULL THEN md5(CAST(e.employee_id AS VARCHAR)) END AS employee_key,
       l.quantity, l.unit_price, l.discount_pct,
       CAST(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (100 - l.discount_pct) * 0.01, 2)
            AS DECIMAL(18,2)) AS net_amount,
       CAST(round(CAST(l.quantity AS DECIMAL(10,0)) * p.unit_cost, 2) AS DECIMAL(18,2)) AS cost_amount,
       CAST(round(round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (100 - l.discount_pct) * 0.01, 2)
                  - CAST(l.quantity AS DECIMAL(10,0)) * p.unit_cost, 2) AS DECIMAL(18,2)) AS margin_amount,
       o.days_to_ship, o.amount_paid
FROM order_lines l
JOIN ord o ON o.order_id = l.order_id
LEFT JOIN version v ON v.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN employees e ON e.employee_id = o.employee_id
"""

#: The calendar from 2023-01-01 to 2025-04-01.
DIM_DATE_SQL = """
SELECT CAST(d AS DATE) AS date_day, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM range(DATE '2023-01-01', DATE '2025-04-02', INTERVAL 1 DAY) t(d)
"""


def version_lookup_sql(events: str, event_id: str, day_expr: str) -> str:
    """SQL giving ``event_id`` and ``customer_key`` for each event of ``events``.

    Among the customer's versions those in range on ``day_expr`` come first,
    then the earliest start; events without versions get no row.
    """
    return f"""
SELECT e.{event_id},
       arg_min(d.customer_key,
               (NOT (CAST(d.valid_from AS DATE) <= {day_expr}
                     AND (d.valid_to IS NULL OR {day_expr} < CAST(d.valid_to AS DATE))),
                d.valid_from)) AS customer_key
FROM ({events}) e JOIN ({DIM_CUSTOMERS_SQL}) d ON d.customer_id = e.customer_id
GROUP BY e.{event_id}
"""


_LATEST_EXTRACT = """(SELECT DISTINCT * FROM customer_extracts
  WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts))"""

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name, lower(email) AS email,
       city, country, segment, created_at, updated_at
FROM {_LATEST_EXTRACT}
"""

STG_PRODUCTS_SQL = """
SELECT product_id, sku, product_name, category, coalesce(subcategory, 'Uncategorized') AS subcategory,
       unit_cost, unit_price, CAST(unit_price - unit_cost AS DECIMAL(18,2)) AS unit_margin, is_active,
       created_at, updated_at
FROM products
"""

STG_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name, role, region FROM employees
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, employee_id, order_status, channel, order_date, ship_date,
       CAST(ship_date - order_date AS INTEGER) AS days_to_ship, created_at, updated_at
FROM shop_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct,
       CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) * 0.01, 2) AS DECIMAL(18,2))
         AS net_amount
FROM order_lines
"""

STG_PAYMENTS_SQL = "SELECT payment_id, order_id, payment_method, amount, paid_at FROM payments"

ORDERS_ENRICHED_SQL = """
SELECT o.order_id, o.customer_id, o.employee_id, e.region AS employee_region, o.order_status, o.channel,
       o.order_date, o.ship_date, CAST(o.ship_date - o.order_date AS INTEGER) AS days_to_ship,
       CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS amount_paid, p.last_paid_at, o.updated_at
FROM shop_orders o
LEFT JOIN employees e ON e.employee_id = o.employee_id
LEFT JOIN (SELECT order_id, sum(amount) AS paid, max(paid_at) AS last_paid_at FROM payments GROUP BY order_id) p
       ON p.order_id = o.order_id
"""

DIM_PRODUCTS_SQL = """
SELECT md5(CAST(product_id AS VARCHAR)) AS product_key, product_id, sku, product_name, category,
       coalesce(subcategory, 'Uncategorized') AS subcategory, unit_cost, unit_price,
       CAST(unit_price - unit_cost AS DECIMAL(18,2)) AS unit_margin, is_active
FROM products
"""

DIM_EMPLOYEES_SQL = """
SELECT md5(CAST(employee_id AS VARCHAR)) AS employee_key, employee_id, first_name || ' ' || last_name AS full_name,
       role, region
FROM employees
"""

COUNTRY_REGIONS_SQL = "SELECT country, region FROM country_regions"
