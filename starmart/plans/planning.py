"""Demand forecast for planning stock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.sources.tables import read_source


def _month(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def monthly_units(lines: DataFrame, orders: DataFrame, first: date, months: int) -> DataFrame:
    """``units`` sold per product, an array with an entry for each of ``months`` months from ``first`` on."""
    start = date_literal(first)
    dated = orders.where((F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, months)))
    sold = lines.join(dated.select("order_id", (_month(F.col("order_date")) - _month(start)).alias("at")), "order_id")
    of_month = [F.coalesce(F.sum(F.when(F.col("at") == i, F.col("quantity"))), F.lit(0)) for i in range(months)]
    return sold.groupBy("product_id").agg(F.array(*of_month).alias("units"))


def forecast(series: DataFrame, start: int, history: int, horizon: int) -> DataFrame:
    """Units that each product will sell in the ``horizon`` months from entry ``start`` of ``units`` on.

    Only the ``history`` entries before ``start`` are read.  The shop's growth
    is the slope of the logarithm of its monthly total.  Each past month of a
    product, grown to the month to forecast, is one guess, and the forecast is
    their median, never below 0: single bulk orders don't move it.  Returns the
    columns of ``series`` with ``at``, the entry of the month, and
    ``forecast_units``, rounded to hundredths.
    """
    past = range(start - history, start)
    totals = series.select(F.posexplode("units").alias("at", "n")).where(F.col("at").between(past[0], past[-1])) \
        .groupBy("at").agg(F.sum("n").alias("total")).where("total > 0")
    growth = F.coalesce(totals.select(F.regr_slope(F.ln("total"), F.col("at"))).scalar(), F.lit(0.0))
    ahead = series.withColumn("growth", growth).withColumn("at", F.explode(F.sequence(F.lit(start), F.lit(start + horizon - 1))))
    guesses = F.sort_array(F.array(*[F.col("units")[i] * F.exp(F.col("growth") * (F.col("at") - i)) for i in past]))
    median = (guesses[(history - 1) // 2] + guesses[history // 2]) / 2
    return ahead.select(*series.columns, "at", F.round(F.greatest(median, F.lit(0.0)), 2).alias("forecast_units"))


def forecast_product_demand(spark: SparkSession, source_dir: str, quarter: date = date(2025, 1, 1),
                            history: int = 12) -> DataFrame:
    """Monthly units per product: a forecast of the coming ``quarter``, and one of the last quarter beside what was sold.

    Each quarter is forecast from the ``history`` months before it alone, so
    the last one tells how good such forecasts are.
    """
    year, month = divmod(quarter.year * 12 + quarter.month - 1 - 3 - history, 12)
    first = date(year, month + 1, 1)
    products = read_source(spark, source_dir, "products").where(F.col("product_id").isNotNull()).select("product_id").distinct()
    sold = monthly_units(read_source(spark, source_dir, "order_lines"), read_source(spark, source_dir, "shop_orders"),
                         first, history + 3)
    nothing = F.array_repeat(F.lit(0).cast("long"), history + 3)
    series = products.join(sold, "product_id", "left").withColumn("units", F.coalesce("units", nothing))
    months = forecast(series, history, history, 3).unionByName(forecast(series, history + 3, history, 3))
    return months.select("product_id", F.add_months(date_literal(first), F.col("at")).alias("month"), "forecast_units",
                         F.get("units", F.col("at")).alias("actual_units"))


FORECAST_PRODUCT_DEMAND_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2023-10-01', DATE '2025-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(quantity) AS q
      FROM order_lines JOIN shop_orders USING (order_id) GROUP BY ALL),
u AS (SELECT p.product_id, m.month, year(m.month) * 12 + month(m.month) AS i, CAST(coalesce(s.q, 0) AS BIGINT) AS q
      FROM (SELECT DISTINCT product_id FROM products) p CROSS JOIN m
      LEFT JOIN s ON s.product_id = p.product_id AND s.month = m.month),
starts AS (SELECT unnest([DATE '2024-10-01', DATE '2025-01-01']) AS start),
growth AS (SELECT start, regr_slope(ln(q), i) AS g
           FROM (SELECT start, i, sum(q) AS q FROM u JOIN starts ON month < start AND month >= start - INTERVAL 12 MONTH
                 GROUP BY ALL) WHERE q > 0 GROUP BY start)
SELECT t.product_id, t.month, round(greatest(median(h.q * exp(g * (t.i - h.i))), 0), 2) AS forecast_units,
       CASE WHEN t.month < DATE '2025-01-01' THEN t.q END AS actual_units
FROM growth JOIN u t ON t.month >= start AND t.month < start + INTERVAL 3 MONTH
JOIN u h ON h.product_id = t.product_id AND h.month < start AND h.month >= start - INTERVAL 12 MONTH
GROUP BY t.product_id, t.month, t.q
"""
