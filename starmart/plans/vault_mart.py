"""A Data Vault of the shop's sales, and the sales mart built from it.

:func:`load_sales_vault` appends to the vault what a load brings that is new;
:func:`sales_mart` reads vault tables only.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import ntz_literal
from starmart.functions.keys import surrogate_key
from starmart.functions.money import line_amount
from starmart.operators.vault import changed_rows, hub_rows, link_rows, satellite_rows
from starmart.plans.vault_loads import CUSTOMER_ATTRS, ORDERS_EXTRACT_LOADED
from starmart.session import run_dir
from starmart.sources.tables import read_source, read_table_or_none

PRODUCT_ATTRS = ["sku", "product_name", "category", "subcategory", "unit_cost", "unit_price", "is_active"]
#: ``customer_link`` is the key of the order's link to its customer, so that a corrected customer ends the old link.
ORDER_ATTRS = ["customer_link", "order_status", "channel", "order_date", "ship_date"]
LINE_ATTRS = ["order_id", "product_id", "quantity", "unit_price", "discount_pct"]
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def load_sales_vault(spark: SparkSession, source_dir: str, vault: str,
                     loaded_at: datetime = ORDERS_EXTRACT_LOADED) -> None:
    """Append the new keys, links and values of the sources to the vault at ``vault``.

    Customer extracts carry their own load times; the other tables are current
    states, read at ``loaded_at``.  A load that brings nothing new appends no
    row, and one that was cut off is completed by running it again.
    """
    customers = read_source(spark, source_dir, "customer_extracts")
    products, orders, lines = (
        read_source(spark, source_dir, t).withColumns({"load_date": ntz_literal(loaded_at), "record_source": F.lit(t)})
        for t in ("products", "shop_orders", "order_lines"))
    orders = orders.withColumn("customer_link", surrogate_key("order_id", "customer_id"))

    def stored(name: str) -> DataFrame | None:
        return read_table_or_none(spark, f"{vault}/{name}")

    def append(name: str, rows: DataFrame) -> None:
        # Most of a vault are hashes in hex, which this codec halves.
        rows.write.mode("append").option("compression", "zstd").parquet(f"{vault}/{name}")

    seen = customers.select("customer_id", F.col("extracted_at").alias("load_date"),
                            F.lit("customer_extracts").alias("record_source"))
    for thing, main, other in (("customer", seen, orders), ("product", products, lines), ("order", orders, lines)):
        cols = [f"{thing}_id", "load_date", "record_source"]
        batch = main.select(*cols).unionByName(other.select(*cols))
        append(f"hub_{thing}", hub_rows(batch, stored(f"hub_{thing}"), cols[0], "load_date", F.col("record_source"),
                                        f"hub_{thing}_key"))
    for thing, batch in (("customer", orders), ("product", lines)):
        append(f"link_order_{thing}", link_rows(
            batch, stored(f"link_order_{thing}"), ["order_id", f"{thing}_id"], "load_date", "record_source", "link_key",
            ["hub_order_key", f"hub_{thing}_key"]))
    append("sat_customer", satellite_rows(customers, stored("sat_customer"), "customer_id", "extracted_at",
                                          CUSTOMER_ATTRS, "hub_customer_key"))
    append("sat_product", changed_rows(products, stored("sat_product"), "product_id", PRODUCT_ATTRS, "hub_product_key"))
    append("sat_order", changed_rows(orders, stored("sat_order"), "order_id", ORDER_ATTRS, "hub_order_key"))
    append("sat_order_line", changed_rows(lines, stored("sat_order_line"), "order_item_id", LINE_ATTRS, "line_key"))


def _latest(satellite: DataFrame, key: str, *columns: str) -> DataFrame:
    """The last loaded values per ``key``."""
    return satellite.groupBy(key).agg(F.max_by(F.struct(*columns), "load_date").alias("now")).select(key, "now.*")


def sales_mart(spark: SparkSession, vault: str) -> DataFrame:
    """One row per line of a known order, with the customer as of the order date.

    That is the customer's row with the latest load day up to the order date,
    or the earliest row when all are later or the order has no date.  Every
    customer row gets the days for which it is that row, so an order meets
    exactly one and lines are never multiplied.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{vault}/{name}")

    by_load = Window.partitionBy("customer_id").orderBy("load_date")
    versions = table("sat_customer").select(
        "customer_id", F.col("load_date").alias("customer_load_date"), "country", "segment",
        F.when(F.lag("load_date").over(by_load).isNull(), F.to_date(F.lit(FIRST_DAY)))
        .otherwise(F.to_date("load_date")).alias("first_day"),
        F.coalesce(F.to_date(F.lead("load_date").over(by_load)), F.to_date(F.lit(LAST_DAY))).alias("end_day"))
    day = F.coalesce("order_date", F.to_date(F.lit(FIRST_DAY)))
    # The few customers that an order was ever linked to; rows are joined by ids, which are a quarter as long as hub keys.
    links = table("link_order_customer").groupBy("order_id").agg(
        F.map_from_entries(F.collect_set(F.struct("link_key", "customer_id"))).alias("customers"))
    orders = (_latest(table("sat_order"), "order_id", "order_date", "customer_link").join(links, "order_id", "left")
              .select("order_id", F.col("customers")[F.col("customer_link")].alias("customer_id"), day.alias("day")).alias("o")
              .join(versions.alias("v"), (F.col("o.customer_id") == F.col("v.customer_id"))
                    & (F.col("day") >= F.col("first_day")) & (F.col("day") < F.col("end_day")), "left")
              .select("order_id", "o.customer_id", "customer_load_date", "country", "segment"))
    lines = _latest(table("sat_order_line"), "order_item_id", *LINE_ATTRS)
    categories = _latest(table("sat_product"), "product_id", "category")
    return (lines.join(orders, "order_id").join(categories, "product_id", "left")
            .select("order_item_id", surrogate_key("order_id").alias("hub_order_key"),
                    surrogate_key("customer_id").alias("hub_customer_key"),
                    surrogate_key("product_id").alias("hub_product_key"), "customer_load_date", "country", "segment", "category",
                    line_amount("quantity", "unit_price", "discount_pct").alias("net_amount")))


def vault_sales_mart(spark: SparkSession, source_dir: str, vault: str | None = None) -> DataFrame:
    """Load the sources into the vault (a new one unless ``vault`` names it) and build the sales mart from it."""
    vault = vault or run_dir(spark, "sales-vault")
    load_sales_vault(spark, source_dir, vault)
    return sales_mart(spark, vault)


VAULT_SALES_MART_SQL = """
WITH r AS (
  SELECT DISTINCT customer_id, extracted_at, country, segment,
         concat_ws('|', coalesce(first_name, ''), coalesce(last_name, ''), coalesce(email, ''), coalesce(city, ''),
                   coalesce(country, ''), coalesce(segment, '')) AS everything
  FROM customer_extracts
), sat AS (
  SELECT * FROM (SELECT *, lag(everything) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS prev FROM r)
  WHERE prev IS NULL OR prev <> everything
), pick AS (
  SELECT o.order_id, o.customer_id, s.extracted_at, s.country, s.segment,
         row_number() OVER (PARTITION BY o.order_id ORDER BY
           CASE WHEN CAST(s.extracted_at AS DATE) <= o.order_date THEN 0 ELSE 1 END,
           CASE WHEN CAST(s.extracted_at AS DATE) <= o.order_date THEN -epoch(s.extracted_at)
                ELSE epoch(s.extracted_at) END) AS n
  FROM shop_orders o LEFT JOIN sat s ON s.customer_id = o.customer_id
)
SELECT l.order_item_id, md5(CAST(l.order_id AS VARCHAR)) AS hub_order_key,
       md5(CAST(k.customer_id AS VARCHAR)) AS hub_customer_key, md5(CAST(l.product_id AS VARCHAR)) AS hub_product_key,
       k.extracted_at AS customer_load_date, k.country, k.segment, p.category,
       CAST(round(CAST(quantity AS DECIMAL(10,0)) * l.unit_price * (100 - discount_pct) * CAST(0.01 AS DECIMAL(2,2)), 2)
            AS DECIMAL(18,2)) AS net_amount
FROM order_lines l JOIN pick k ON k.order_id = l.order_id AND k.n = 1
LEFT JOIN products p ON p.product_id = l.product_id
"""
