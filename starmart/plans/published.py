"""Reports that read the stored star instead of the raw sources."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans import reports
from starmart.plans.build import buckets_for, log_published, write_model
from starmart.plans.warehouse import DIM_CUSTOMERS_SQL, FACT_ORDERS_SQL, Warehouse
from starmart.session import run_dir
from starmart.sources.tables import full_refresh, publish_view, read_table_or_none

AGG_MONEY = "decimal(28,2)"
#: The tables that make up a star.
STAR = ("dim_customers", "dim_products", "dim_employees", "dim_date", "fact_orders")


class StoredStar(Warehouse):
    """A published star: reports that take a :class:`Warehouse` read its stored tables.

    All tables come from one build.  The fact is read through the catalog
    where that knows its buckets, so grouping by order needs no shuffle.
    """

    def __init__(self, spark: SparkSession, build_id: str, paths: dict[str, str]):
        super().__init__(spark, "")
        self.build_id = build_id
        tables = {name: spark.read.parquet(path) for name, path in paths.items()}
        listed = f"fact_orders_{build_id}"
        self.fact = spark.table(listed) if spark.catalog.tableExists(listed) else tables["fact_orders"]
        self.dim_customers, self.dim_products = tables["dim_customers"], tables["dim_products"]
        self.dim_employees, self.dim_date = tables["dim_employees"], tables["dim_date"]

    def source(self, name: str) -> DataFrame:
        raise LookupError(f"a stored star has no source table {name}")

    def fact_orders(self, customers: bool = True, employees: bool = True, payments: bool = True,
                    product_attrs: tuple[str, ...] = (), employee_attrs: tuple[str, ...] = (),
                    extra_cols: tuple[str, ...] = (), dim_customers: DataFrame | None = None) -> DataFrame:
        """The stored fact, with the asked attributes of its products and employees (``extra_cols``: ``product_id`` only)."""
        out = self.fact
        if wanted := [*product_attrs, *extra_cols]:
            out = out.join(self.dim_products.select("product_key", *wanted), "product_key", "left")
        if employee_attrs:
            named = [F.col(a).alias(f"employee_{a}") for a in employee_attrs]
            out = out.join(self.dim_employees.select("employee_key", *named), "employee_key", "left")
        return out


def publish_star(spark: SparkSession, source_dir: str, star_dir: str, fact_buckets: int | None = None) -> StoredStar:
    """Build the star from the raw tables and publish it in ``star_dir`` as a whole, without the build's checks.

    The number of ``fact_buckets`` grows with the order lines unless it is given.
    """
    wh, build_id = Warehouse(spark, source_dir), uuid.uuid4().hex[:12]
    fact_buckets = fact_buckets or buckets_for(wh.source("order_lines"))
    models = {name: getattr(wh, name) for name in STAR if name != "fact_orders"} | {"fact_orders": wh.fact_orders()}
    paths = {name: write_model(df, name, star_dir, build_id, fact_buckets) for name, df in models.items()}
    log_published(spark, star_dir, build_id, paths)
    return StoredStar(spark, build_id, paths)


def stored_star(spark: SparkSession, star_dir: str) -> StoredStar | None:
    """The star of the last build that published all its tables in ``star_dir``; None if none did."""
    log = read_table_or_none(spark, f"{star_dir}/_published")
    if log is None:
        return None
    whole = log.where(F.col("model").isin(list(STAR))).groupBy("build_id").agg(
        F.count_distinct("model").alias("n"), F.max("published_at").alias("at"),
        F.map_from_entries(F.collect_set(F.struct("model", "path"))).alias("paths"))
    last = whole.where(F.col("n") == len(STAR)).orderBy(F.desc("at"), "build_id").first()
    return StoredStar(spark, last["build_id"], last["paths"]) if last else None


def sales_cells(star: Warehouse) -> DataFrame:
    """Lines, units, revenue, margin and the set of orders by month, category and region.

    ``orders`` is a bitmap of the order ids within ``block``, a range of 32,768
    ids.  Bitmaps of any cells can be merged, which distinct counts can't.
    """
    key = F.col("order_date_key")
    month = F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), F.lit(1))
    lines = star.fact_orders(product_attrs=("category",)).join(star.dim_customers.select("customer_key", "region"), "customer_key", "left")
    return lines.groupBy(
        month.alias("month"), F.coalesce("category", F.lit("Unknown")).alias("category"),
        F.coalesce("region", F.lit("Unknown")).alias("region"), F.bitmap_bucket_number("order_id").alias("block")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"),
        F.sum("margin_amount").alias("margin"), F.bitmap_construct_agg(F.bitmap_bit_position("order_id")).alias("orders"))


def sales_summary(cells: DataFrame) -> DataFrame:
    """Lines, orders, units, revenue and margin of :func:`sales_cells`, with every subtotal.

    NULL marks a totalled column; ``Unknown`` stands for a line without a
    product or customer.  An order counts once in each subtotal, however many cells it is in.
    """
    by = ["month", "category", "region"]
    sets = [[*kept, "block"] for n in range(len(by) + 1) for kept in combinations(by, n)]
    per_block = cells.groupingSets([[F.col(c) for c in s] for s in sets], *by, "block").agg(
        F.grouping_id().alias("level"), F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("net").alias("net"),
        F.sum("margin").alias("margin"), F.bitmap_count(F.bitmap_or_agg("orders")).alias("orders"))
    return per_block.groupBy(*by, "level").agg(
        F.sum("lines").alias("line_count"), F.sum("orders").alias("order_count"), F.sum("units").alias("quantity"),
        F.sum("net").cast(AGG_MONEY).alias("net_revenue"), F.sum("margin").cast(AGG_MONEY).alias("margin")).drop("level")


def publish_sales_summary(spark: SparkSession, source_dir: str, star_dir: str | None = None) -> DataFrame:
    """Write the sales summary of the star published in ``star_dir`` and offer it as the view ``sales_summary``.

    The cells it is made of are stored too.  Without a published star one is built from ``source_dir`` first.
    """
    star_dir = star_dir or run_dir(spark, "star")
    star = stored_star(spark, star_dir) or publish_star(spark, source_dir, star_dir)
    full_refresh(sales_cells(star), f"{star_dir}/sales_cells")
    path = f"{star_dir}/sales_summary"
    full_refresh(sales_summary(spark.read.parquet(f"{star_dir}/sales_cells")), path)
    return publish_view(spark.read.parquet(path), "sales_summary")


#: The reports that dashboards show.
DASHBOARD = (reports.monthly_revenue_mart, reports.revenue_by_month_category, reports.employee_region_sales,
             reports.amount_paid_by_channel, reports.weighted_discount, reports.avg_days_to_ship,
             reports.returns_rate_by_category, reports.top_products_by_margin, reports.revenue_as_was_vs_as_is)


def dashboard_reports(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The stored dashboard reports, all of the last build for which every one was finished."""
    log = read_table_or_none(spark, f"{star_dir}/reports/_finished")
    last = None if log is None else log.orderBy(F.desc("finished_at")).first()
    return {} if last is None else {r.__name__: spark.read.parquet(f"{star_dir}/reports/{last['build_id']}/{r.__name__}")
                                    for r in DASHBOARD}


def refresh_star_reports(spark: SparkSession, source_dir: str, star_dir: str | None = None, max_parallel: int = 4) -> DataFrame:
    """Refresh all dashboard reports from the published star; returns rows and the first money total of each.

    The reports of a build appear together once all are stored: after a failed
    run, :func:`dashboard_reports` still gives those of the build before.
    Without a published star one is built from ``source_dir`` first.
    """
    star_dir = star_dir or run_dir(spark, "star")
    star = stored_star(spark, star_dir) or publish_star(spark, source_dir, star_dir)
    with ThreadPoolExecutor(max_parallel) as pool:
        list(pool.map(lambda r: r(spark, star).write.mode("overwrite").parquet(f"{star_dir}/reports/{star.build_id}/{r.__name__}"),
                      DASHBOARD))
    spark.range(1).select(F.lit(star.build_id).alias("build_id"), F.current_timestamp().alias("finished_at")) \
        .write.mode("append").parquet(f"{star_dir}/reports/_finished")
    out = None
    for name, df in dashboard_reports(spark, star_dir).items():
        money = next((f.name for f in df.schema if isinstance(f.dataType, T.DecimalType)), None)
        total = F.sum(money) if money else F.lit(None)
        row = df.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,2)").alias("total")) \
            .select(F.lit(name).alias("report"), "row_count", "total")
        out = row if out is None else out.unionByName(row)
    return out


PUBLISH_SALES_SUMMARY_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), c AS ({DIM_CUSTOMERS_SQL}),
l AS (SELECT CAST(date_trunc('month', strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
             coalesce(p.category, 'Unknown') AS category, coalesce(c.region, 'Unknown') AS region, f.*
      FROM f LEFT JOIN products p ON md5(CAST(p.product_id AS VARCHAR)) = f.product_key
      LEFT JOIN c ON c.customer_key = f.customer_key)
SELECT month, category, region, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_revenue,
       CAST(sum(margin_amount) AS DECIMAL(28,2)) AS margin
FROM l GROUP BY CUBE (month, category, region)
"""

#: Each dashboard report's first money column.
_MONEY_COLUMNS = {
    "monthly_revenue_mart": "revenue", "revenue_by_month_category": "revenue", "employee_region_sales": "revenue",
    "amount_paid_by_channel": "amount_paid_total", "weighted_discount": "gross", "avg_days_to_ship": "NULL",
    "returns_rate_by_category": "net_total", "top_products_by_margin": "margin_total", "revenue_as_was_vs_as_is": "revenue_as_was"}

#: The reports made from the raw tables.
REFRESH_STAR_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, CAST(sum({money}) AS DECIMAL(38,2)) AS total "
    f"FROM ({getattr(reports, name.upper() + '_SQL')})" for name, money in _MONEY_COLUMNS.items())
