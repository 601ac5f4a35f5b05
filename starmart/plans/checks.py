"""The warehouse's data checks and the data-quality jobs.

:func:`warehouse_checks` lists the 60 checks on staged, seed and mart models
(named ``model.test.column``).  The jobs below run them, reconcile the fact
with payments, split bad source rows into a quarantine, rate feed freshness,
mask personal data and check schema contracts and histories.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import MONEY
from starmart.operators.quality import (Check, ContractBroken, check_dependency, check_freshness, check_history,
                                        check_not_negative, check_suite, custom_check, enforce_contract,
                                        mask_pii, schema_contract_report)
from starmart.plans.warehouse import FACT_ORDERS_SQL, STG_CUSTOMERS_SQL, Warehouse
from starmart.session import run_dir
from starmart.sources.schemas import (CUSTOMER_SEGMENTS, DATABASE_TABLES, NOT_NULL, ORDER_CHANNELS,
                                      ORDER_STATUSES, PAYMENT_METHODS, SCHEMAS)
from starmart.sources.tables import full_refresh, read_source, source_path


# ---------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------

def reconcile(fact: DataFrame, payments: DataFrame, orders: DataFrame, tolerance: float = 0.01,
              complete: bool = False) -> DataFrame:
    """Non-cancelled orders whose fact line total and payments differ by more than ``tolerance``.

    Default mode compares each payment on its own with the order's line total
    and only for orders that have both lines and payments (split payments
    fail, unpaid orders are not seen).  ``complete=True`` sums an order's
    payments, treats a missing side as 0 and reports every non-cancelled
    order that differs.  The comparison is strict (``> tolerance``).
    """
    live = orders.where(F.col("order_status") != "cancelled").select("order_id")
    totals = fact.groupBy("order_id").agg(F.sum("net_amount").cast(MONEY).alias("net_amount_total"))
    tol = F.lit(tolerance).cast("decimal(10,2)")
    if not complete:
        pays = payments.select("order_id", "payment_id", F.col("amount").alias("amount_paid"))
        j = totals.join(live, "order_id").join(pays, "order_id")
        return (j.where(F.abs(F.col("net_amount_total") - F.col("amount_paid")) > tol)
                .select("order_id", "payment_id", "net_amount_total", "amount_paid"))
    paid = payments.groupBy("order_id").agg(F.sum("amount").cast(MONEY).alias("amount_paid_total"))
    j = live.join(totals, "order_id", "left").join(paid, "order_id", "left")
    diff = F.abs(F.coalesce("net_amount_total", F.lit(0)) - F.coalesce("amount_paid_total", F.lit(0)))
    return j.where(diff > tol).select("order_id", "net_amount_total", "amount_paid_total")


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments of non-cancelled orders that differ from the order's fact line total by over a cent."""
    wh = Warehouse(spark, source_dir)
    fact = wh.fact_orders(customers=False, employees=False, payments=False)
    return reconcile(fact, wh.source("payments"), wh.source("shop_orders"))


def reconcile_payments_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-cancelled orders whose line total and summed payments differ, missing sides as 0."""
    wh = Warehouse(spark, source_dir)
    fact = wh.fact_orders(customers=False, employees=False, payments=False)
    return reconcile(fact, wh.source("payments"), wh.source("shop_orders"), complete=True)


_NET = "round(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price * (100 - l.discount_pct) * 0.01, 2)"

RECONCILE_PAYMENTS_SQL = f"""
WITH totals AS (
  SELECT l.order_id, CAST(sum({_NET}) AS DECIMAL(18,2)) AS net_amount_total
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY l.order_id
)
SELECT t.order_id, p.payment_id, t.net_amount_total, p.amount AS amount_paid
FROM totals t JOIN shop_orders o ON t.order_id = o.order_id
JOIN payments p ON p.order_id = t.order_id
WHERE o.order_status <> 'cancelled' AND abs(t.net_amount_total - p.amount) > 0.01
"""

RECONCILE_PAYMENTS_COMPLETE_SQL = f"""
WITH totals AS (
  SELECT l.order_id, CAST(sum({_NET}) AS DECIMAL(18,2)) AS net_amount_total
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id GROUP BY l.order_id
), paid AS (
  SELECT order_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_paid_total FROM payments GROUP BY order_id
)
SELECT o.order_id, t.net_amount_total, p.amount_paid_total
FROM shop_orders o LEFT JOIN totals t ON t.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id
WHERE o.order_status <> 'cancelled'
  AND abs(coalesce(t.net_amount_total, 0) - coalesce(p.amount_paid_total, 0)) > 0.01
"""


# ---------------------------------------------------------------------------
# The 60 checks
# ---------------------------------------------------------------------------

def _u(model: str, col: str) -> list[Check]:
    return [Check(f"{model}.unique.{col}", model, "unique", col),
            Check(f"{model}.not_null.{col}", model, "not_null", col)]


def _n(model: str, col: str) -> Check:
    return Check(f"{model}.not_null.{col}", model, "not_null", col)


def _a(model: str, col: str, values) -> Check:
    return Check(f"{model}.accepted_values.{col}", model, "accepted_values", col, tuple(values))


def _r(model: str, col: str, parent: str, field: str) -> Check:
    return Check(f"{model}.relationships.{col}", model, "relationships", col, parent=(parent, field))


def _p(model: str, col: str) -> Check:
    return Check(f"{model}.not_negative.{col}", model, "not_negative", col)


def _reconcile_check(models: Mapping[str, DataFrame]) -> DataFrame:
    return reconcile(models["fact_orders"], models["payments"], models["shop_orders"])


def warehouse_checks() -> list[Check]:
    """The 60 checks, in model order."""
    return [
        *_u("stg_customers", "customer_id"), *_u("stg_customers", "email"),
        _a("stg_customers", "segment", CUSTOMER_SEGMENTS),
        *_u("stg_products", "product_id"), *_u("stg_products", "sku"),
        _p("stg_products", "unit_cost"), _p("stg_products", "unit_price"),
        *_u("stg_employees", "employee_id"),
        *_u("stg_orders", "order_id"), _n("stg_orders", "customer_id"),
        _r("stg_orders", "customer_id", "stg_customers", "customer_id"),
        _a("stg_orders", "order_status", ORDER_STATUSES), _a("stg_orders", "channel", ORDER_CHANNELS),
        *_u("stg_order_items", "order_item_id"), _n("stg_order_items", "order_id"),
        _r("stg_order_items", "order_id", "stg_orders", "order_id"),
        _n("stg_order_items", "product_id"),
        _r("stg_order_items", "product_id", "stg_products", "product_id"),
        _p("stg_order_items", "quantity"), _p("stg_order_items", "net_amount"),
        *_u("stg_payments", "payment_id"), _n("stg_payments", "order_id"),
        _r("stg_payments", "order_id", "stg_orders", "order_id"), _p("stg_payments", "amount"),
        *_u("country_regions", "country"), _n("country_regions", "region"),
        *_u("dim_customers", "customer_key"), _n("dim_customers", "customer_id"),
        *_u("dim_products", "product_key"), *_u("dim_products", "product_id"),
        *_u("dim_employees", "employee_key"), *_u("dim_employees", "employee_id"),
        *_u("dim_date", "date_key"), *_u("dim_date", "date_day"),
        *_u("fact_orders", "order_item_id"), _n("fact_orders", "order_date_key"),
        _r("fact_orders", "order_date_key", "dim_date", "date_key"),
        _n("fact_orders", "customer_key"),
        _r("fact_orders", "customer_key", "dim_customers", "customer_key"),
        _r("fact_orders", "product_key", "dim_products", "product_key"),
        _p("fact_orders", "net_amount"), _p("fact_orders", "quantity"),
        custom_check("fact_orders.reconcile_payments", "fact_orders", _reconcile_check),
    ]


def check_models(wh: Warehouse, dim_customers: DataFrame | None = None,
                 fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """The models the checks read, as lazy DataFrames of ``wh`` (or the ones given)."""
    dim = dim_customers if dim_customers is not None else wh.dim_customers
    return {
        "stg_customers": wh.stg_customers, "stg_products": wh.stg_products,
        "stg_employees": wh.stg_employees, "stg_orders": wh.stg_orders,
        "stg_order_items": wh.stg_order_items, "stg_payments": wh.stg_payments,
        "country_regions": wh.country_regions, "dim_customers": dim,
        "dim_products": wh.dim_products, "dim_employees": wh.dim_employees,
        "dim_date": wh.dim_date,
        "fact_orders": fact if fact is not None else wh.fact_orders(dim_customers=dim),
        "payments": wh.source("payments"), "shop_orders": wh.source("shop_orders"),
    }


def run_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the 60 checks and count failures per check.

    The mart models the checks read several times (customer dimension and
    fact) are stored first, so each is computed once and every check reads
    only its columns; staging models are cheap projections of the sources and
    stay lazy.
    """
    wh = Warehouse(spark, source_dir)
    folder = run_dir(spark, "data_tests")

    def stored(df: DataFrame, name: str) -> DataFrame:
        full_refresh(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    dim = stored(wh.dim_customers, "dim_customers")
    fact = stored(wh.fact_orders(dim_customers=dim), "fact_orders")
    return check_suite(spark, check_models(wh, dim, fact), warehouse_checks())


# ---------------------------------------------------------------------------
# Custom reusable check: not negative
# ---------------------------------------------------------------------------

#: The seven guarded measures: (model, column).
GUARDED_MEASURES = [("stg_products", "unit_cost"), ("stg_products", "unit_price"),
                    ("stg_order_items", "quantity"), ("stg_order_items", "net_amount"),
                    ("stg_payments", "amount"), ("fact_orders", "net_amount"),
                    ("fact_orders", "quantity")]


def not_negative_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows below zero in each guarded measure, with the model's row id and the value."""
    wh = Warehouse(spark, source_dir)
    models = {"stg_products": wh.stg_products, "stg_order_items": wh.stg_order_items,
              "stg_payments": wh.stg_payments,
              "fact_orders": wh.fact_orders(customers=False, employees=False, payments=False)}
    parts = []
    for model, col in GUARDED_MEASURES:
        df = models[model]
        bad = check_not_negative(df, col)
        parts.append(bad.select(F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                                F.col(df.columns[0]).cast("bigint").alias("row_id"),
                                F.col(col).cast(MONEY).alias("value")))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Other quality jobs
# ---------------------------------------------------------------------------

def check_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlaps, gaps, multiple open versions and inverted ranges in the address history."""
    hist = read_source(spark, source_dir, "address_history")
    return check_history(hist, "customer_id", "history_id")


def check_functional_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """SKUs that map to more than one product id."""
    products = read_source(spark, source_dir, "products")
    bad = check_dependency(products, "sku", "product_id")
    return bad.select("sku", F.col("distinct_values").alias("products"),
                      F.col("min_value").alias("min_product_id"), F.col("max_value").alias("max_product_id"))


CHECK_FUNCTIONAL_DEPENDENCY_SQL = """
SELECT sku, count(DISTINCT product_id) AS products, min(product_id) AS min_product_id,
       max(product_id) AS max_product_id
FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(DISTINCT product_id) > 1
"""

#: Feeds rated by :func:`source_freshness`: table and its arrival column.
FRESHNESS_FEEDS = [("shop_orders", "updated_at"), ("payments", "paid_at"),
                   ("page_views", "received_at"), ("order_changes", "captured_at"),
                   ("customer_extracts", "extracted_at")]


def source_freshness(spark: SparkSession, source_dir: str,
                     as_of: datetime = datetime(2025, 2, 1), warn_hours: float = 12,
                     error_hours: float = 48) -> DataFrame:
    """Pass, warn or error per feed by the age of its newest row at ``as_of``."""
    parts = [check_freshness(read_source(spark, source_dir, t).select(c), c, as_of, warn_hours,
                             error_hours, t) for t, c in FRESHNESS_FEEDS]
    return reduce(DataFrame.unionByName, parts)


def mask_customer_pii(spark: SparkSession, source_dir: str, salt: str = "pii-salt:") -> DataFrame:
    """Current customers without names and with a salted SHA-256 of the cleaned email."""
    cur = Warehouse(spark, source_dir).stg_customers
    masked = mask_pii(cur, ["first_name", "last_name", "full_name"], {"email": "email_hash"}, salt)
    return masked.select("customer_id", "email_hash", "city", "country", "segment")


def load_under_contract(spark: SparkSession, source_dir: str, report: DataFrame, out_dir: str) -> None:
    """Land the shop's tables in ``out_dir``; raises ContractBroken before any write if ``report`` has a breach."""
    enforce_contract(report)
    for t in DATABASE_TABLES:
        full_refresh(read_source(spark, source_dir, t), f"{out_dir}/{t}")


def enforce_schema_contract(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the shop's tables only if all keep their schema contract; returns the contract report.

    The report has one row per table and declared column: expected and actual
    type, NULL rows and ok.  It is stored in ``out_dir`` as ``contract_report``
    whatever the outcome.  One breach fails the whole load: no table is
    written, and those of an earlier load stay as they are.
    """
    out_dir = out_dir or run_dir(spark, "contract_load")
    full_refresh(contract_report(spark, source_dir), f"{out_dir}/contract_report")
    report = spark.read.parquet(f"{out_dir}/contract_report")
    try:
        load_under_contract(spark, source_dir, report, out_dir)
    except ContractBroken as breach:
        logging.getLogger(__name__).warning("load of %s failed, contract broken by %s", source_dir, breach)
    return report


def contract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract report of the shop's tables, each read with its own file schema and scanned once for NULL counts."""
    parts = []
    for t in DATABASE_TABLES:
        df = spark.read.parquet(source_path(source_dir, t))
        parts.append(schema_contract_report(spark, t, df, SCHEMAS[t], NOT_NULL[t]))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Quarantine of source rows
# ---------------------------------------------------------------------------

def _rules(df: DataFrame, rules: Mapping[str, F.Column]) -> DataFrame:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return df.withColumn("failed_rules", F.array_sort(F.array_distinct(F.filter(flags, lambda x: x.isNotNull()))))


def _flag_known(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias("__pk")).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, df[col] == keys["__pk"], "left").drop("__pk")


def source_rule_violations(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Orders, lines and payments with ``failed_rules`` (empty when valid).

    Foreign keys are checked with one left join per parent key set (the
    distinct keys of the parent), so no row is multiplied or dropped.
    """
    def src(name: str) -> DataFrame:
        return read_source(spark, source_dir, name)

    orders = src("shop_orders")
    o = _flag_known(orders, "customer_id", src("customer_extracts"), "customer_id", "__cust")
    o = _flag_known(o, "employee_id", src("employees"), "employee_id", "__emp")
    o = _rules(o, {
        "fk_customer": F.col("customer_id").isNotNull() & F.col("__cust").isNull(),
        "fk_employee": F.col("employee_id").isNotNull() & F.col("__emp").isNull(),
        "check_status": F.col("order_status").isNotNull() & ~F.col("order_status").isin(ORDER_STATUSES),
        "check_channel": F.col("channel").isNotNull() & ~F.col("channel").isin(ORDER_CHANNELS),
        "check_ship": F.col("ship_date") < F.col("order_date"),
    }).drop("__cust", "__emp")
    lines = _flag_known(src("order_lines"), "order_id", orders, "order_id", "__ord")
    lines = _flag_known(lines, "product_id", src("products"), "product_id", "__prod")
    lines = _rules(lines, {
        "fk_order": F.col("order_id").isNotNull() & F.col("__ord").isNull(),
        "fk_product": F.col("product_id").isNotNull() & F.col("__prod").isNull(),
        "check_quantity": F.col("quantity") <= 0,
        "check_price": F.col("unit_price") < 0,
        "not_null_discount": F.col("discount_pct").isNull(),
        "check_discount": (F.col("discount_pct") < 0) | (F.col("discount_pct") > 100),
    }).drop("__ord", "__prod")
    pays = _flag_known(src("payments"), "order_id", orders, "order_id", "__ord")
    pays = _rules(pays, {
        "fk_order": F.col("order_id").isNotNull() & F.col("__ord").isNull(),
        "check_method": F.col("payment_method").isNotNull() & ~F.col("payment_method").isin(PAYMENT_METHODS),
        "check_amount": F.col("amount") < 0,
    }).drop("__ord")
    return {"shop_orders": o, "order_lines": lines, "payments": pays}


def quarantine_source_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split orders, lines and payments into clean tables and a quarantine with reasons.

    Each table is flagged once and written once, partitioned by ``status``
    (``valid`` / ``rejected``): the valid partition is the clean table and
    the rejected one the quarantine, so valid plus rejected is the input.
    Returns the quarantined rows: ``table_name``, ``row_id``, ``failed_rules``.
    """
    out_dir = out_dir or run_dir(spark, "quarantine")
    parts = []
    for table, flagged in source_rule_violations(spark, source_dir).items():
        status = F.when(F.size("failed_rules") > 0, "rejected").otherwise("valid")
        path = f"{out_dir}/{table}"
        (flagged.withColumn("status", status).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("status").parquet(path))
        stored = spark.read.parquet(path).where(F.col("status") == "rejected")
        parts.append(stored.select(F.lit(table).alias("table_name"),
                                   F.col(SCHEMAS[table].fields[0].name).alias("row_id"), "failed_rules"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Independent SQL (DuckDB over the source tables) for tests of the checks
# ---------------------------------------------------------------------------

NOT_NEGATIVE_CHECK_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}),
items AS (SELECT order_item_id, quantity,
                 round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) * 0.01, 2) AS net_amount
          FROM order_lines)
SELECT 'stg_products' AS model, 'unit_cost' AS column_name, product_id AS row_id,
       CAST(unit_cost AS DECIMAL(18,2)) AS value FROM products WHERE unit_cost < 0
UNION ALL SELECT 'stg_products', 'unit_price', product_id, unit_price FROM products WHERE unit_price < 0
UNION ALL SELECT 'stg_order_items', 'quantity', order_item_id, quantity FROM items WHERE quantity < 0
UNION ALL SELECT 'stg_order_items', 'net_amount', order_item_id, net_amount FROM items WHERE net_amount < 0
UNION ALL SELECT 'stg_payments', 'amount', payment_id, amount FROM payments WHERE amount < 0
UNION ALL SELECT 'fact_orders', 'net_amount', order_item_id, net_amount FROM f WHERE net_amount < 0
UNION ALL SELECT 'fact_orders', 'quantity', order_item_id, quantity FROM f WHERE quantity < 0
"""

CHECK_CUSTOMER_HISTORY_SQL = """
WITH m AS (
  SELECT history_id, customer_id, valid_from, valid_to,
         max(valid_to) OVER w AS e,
         coalesce(sum(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) OVER w, 0) AS eo,
         count(*) OVER w AS n,
         sum(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id) AS opens
  FROM address_history
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, history_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT history_id, customer_id, 'overlap' AS issue FROM m WHERE n > 0 AND (eo > 0 OR valid_from < e)
UNION ALL SELECT history_id, customer_id, 'gap' FROM m WHERE n > 0 AND eo = 0 AND valid_from > e
UNION ALL SELECT history_id, customer_id, 'multiple_open' FROM m WHERE valid_to IS NULL AND opens >= 2
UNION ALL SELECT history_id, customer_id, 'inverted' FROM m WHERE valid_to <= valid_from
"""

SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, max({c}) AS newest_at,
       (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(max({c}))) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(max({c}))) / 3600000000.0 > 48 THEN 'error'
            WHEN (epoch_us(TIMESTAMP '2025-02-01 00:00:00') - epoch_us(max({c}))) / 3600000000.0 > 12 THEN 'warn'
            ELSE 'pass' END AS status
FROM {t}""" for t, c in FRESHNESS_FEEDS)

MASK_CUSTOMER_PII_SQL = f"""
SELECT customer_id,
       sha256('pii-salt:' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS email_hash,
       city, country, segment
FROM ({STG_CUSTOMERS_SQL})
"""

_RULES_SQL = "list_sort(list_distinct(list_filter([{}], lambda x: x IS NOT NULL)))"

QUARANTINE_SOURCE_ROWS_SQL = f"""
WITH o AS (
  SELECT 'shop_orders' AS table_name, o.order_id AS row_id, {_RULES_SQL.format(", ".join([
      "CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM customer_extracts) THEN 'fk_customer' END",
      "CASE WHEN o.employee_id IS NOT NULL AND o.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'fk_employee' END",
      "CASE WHEN o.order_status NOT IN ('delivered', 'shipped', 'pending', 'cancelled', 'returned') THEN 'check_status' END",
      "CASE WHEN o.channel NOT IN ('web', 'mobile', 'store', 'phone') THEN 'check_channel' END",
      "CASE WHEN o.ship_date < o.order_date THEN 'check_ship' END"]))} AS failed_rules
  FROM shop_orders o
), l AS (
  SELECT 'order_lines', l.order_item_id, {_RULES_SQL.format(", ".join([
      "CASE WHEN l.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'fk_order' END",
      "CASE WHEN l.product_id NOT IN (SELECT product_id FROM products) THEN 'fk_product' END",
      "CASE WHEN l.quantity <= 0 THEN 'check_quantity' END",
      "CASE WHEN l.unit_price < 0 THEN 'check_price' END",
      "CASE WHEN l.discount_pct IS NULL THEN 'not_null_discount' END",
      "CASE WHEN l.discount_pct < 0 OR l.discount_pct > 100 THEN 'check_discount' END"]))}
  FROM order_lines l
), p AS (
  SELECT 'payments', p.payment_id, {_RULES_SQL.format(", ".join([
      "CASE WHEN p.order_id NOT IN (SELECT order_id FROM shop_orders) THEN 'fk_order' END",
      "CASE WHEN p.payment_method NOT IN ('credit_card', 'paypal', 'gift_card', 'bank_transfer') THEN 'check_method' END",
      "CASE WHEN p.amount < 0 THEN 'check_amount' END"]))}
  FROM payments p
)
SELECT * FROM (SELECT * FROM o UNION ALL SELECT * FROM l UNION ALL SELECT * FROM p) WHERE len(failed_rules) > 0
"""


def _check_sql(c: Check) -> str:
    """A plain SQL count of one check's failures over the model views."""
    m, col = c.model, c.column
    if c.kind == "unique":
        return (f"SELECT count(*) FROM (SELECT {col} FROM {m} WHERE {col} IS NOT NULL "
                f"GROUP BY {col} HAVING count(*) > 1)")
    if c.kind == "not_null":
        return f"SELECT count(*) FROM {m} WHERE {col} IS NULL"
    if c.kind == "accepted_values":
        values = ", ".join(f"'{v}'" for v in c.values)
        return f"SELECT count(*) FROM {m} WHERE {col} IS NOT NULL AND {col} NOT IN ({values})"
    if c.kind == "relationships":
        pm, pc = c.parent
        return (f"SELECT count(*) FROM {m} c WHERE c.{col} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {pm} p WHERE p.{pc} = c.{col})")
    if c.kind == "not_negative":
        return f"SELECT count(*) FROM {m} WHERE {col} < 0"
    return f"SELECT count(*) FROM ({RECONCILE_PAYMENTS_SQL})"


def model_ctes_sql() -> str:
    """``WITH`` entries defining every checked model as SQL over the source tables."""
    from starmart.plans import warehouse as w
    models = {"stg_customers": w.STG_CUSTOMERS_SQL, "stg_products": w.STG_PRODUCTS_SQL,
              "stg_employees": w.STG_EMPLOYEES_SQL, "stg_orders": w.STG_ORDERS_SQL,
              "stg_order_items": w.STG_ORDER_ITEMS_SQL, "stg_payments": w.STG_PAYMENTS_SQL,
              "customer_snapshot": w.CUSTOMER_HISTORY_SQL, "orders_enriched": w.ORDERS_ENRICHED_SQL,
              "dim_customers": w.DIM_CUSTOMERS_SQL, "dim_products": w.DIM_PRODUCTS_SQL,
              "dim_employees": w.DIM_EMPLOYEES_SQL, "dim_date": w.DIM_DATE_SQL,
              "fact_orders": w.FACT_ORDERS_SQL}
    return ",\n".join(f"{name} AS ({sql})" for name, sql in models.items())


def check_counts_sql() -> str:
    """One row per check (``check_name``, ``failures``), over the model CTEs."""
    return "\nUNION ALL\n".join(f"SELECT '{c.name}' AS check_name, ({_check_sql(c)}) AS failures"
                                  for c in warehouse_checks())


def _run_data_tests_sql() -> str:
    return f"WITH {model_ctes_sql()}\n{check_counts_sql()}"


#: The 60 checks as plain SQL, one count per check over SQL versions of the models.
RUN_DATA_TESTS_SQL = _run_data_tests_sql()


def _schema_contract_sql() -> str:
    actual = ("CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' "
              "WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END")
    parts = []
    for t in DATABASE_TABLES:
        for f in SCHEMAS[t].fields:
            nn = "TRUE" if f.name in NOT_NULL[t] else "FALSE"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS expected_type, "
                f"(SELECT {actual} FROM information_schema.columns "
                f"WHERE table_name = '{t}' AND column_name = '{f.name}') AS actual_type, "
                f"(SELECT count(*) FILTER (WHERE {f.name} IS NULL) FROM {t}) AS null_rows, {nn} AS nn")
    rows = "\nUNION ALL\n".join(parts)
    return (f"SELECT table_name, column_name, expected_type, actual_type, null_rows, "
            f"coalesce(actual_type = expected_type AND (NOT nn OR null_rows = 0), FALSE) AS ok FROM ({rows})")


#: The schema contract report as plain SQL over the catalog and the tables.
ENFORCE_SCHEMA_CONTRACT_SQL = _schema_contract_sql()
