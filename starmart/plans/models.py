"""Jobs that produce the warehouse's models from a source folder.

Staging models and ``orders_enriched`` are returned lazily (views).  The
dimensions and the fact are written as tables, replacing the previous build,
and the stored table is returned.  :func:`ingest_sources` lands the raw
files after checking their schemas and :func:`load_region_seed` loads the
country lookup behind its checks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import check_unique
from starmart.plans import warehouse as wm
from starmart.plans.warehouse import FACT_COLUMNS, Warehouse
from starmart.session import run_dir
from starmart.sources.schemas import SCHEMAS
from starmart.sources.tables import full_refresh, read_checked, read_source


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers with full name and lower-cased email."""
    return Warehouse(spark, source_dir).stg_customers


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a default subcategory and unit margin."""
    return Warehouse(spark, source_dir).stg_products


def stg_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with a full name."""
    return Warehouse(spark, source_dir).stg_employees


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with days to ship."""
    return Warehouse(spark, source_dir).stg_orders


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the rounded discounted amount."""
    return Warehouse(spark, source_dir).stg_order_items


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, five columns."""
    return Warehouse(spark, source_dir).stg_payments


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with employee region, total paid and last payment time."""
    return Warehouse(spark, source_dir).orders_enriched()


def _store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None,
           partition_by: list[str] | None = None) -> DataFrame:
    out_dir = out_dir or run_dir(spark, "mart")
    path = f"{out_dir}/{name}"
    full_refresh(df, path, partition_by)
    return spark.read.parquet(path)


def dim_customers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the Type 2 customer dimension; returns the stored table.

    The region lookup must pass its checks first: a repeated country would
    multiply customer versions.
    """
    checked_regions(spark, source_dir)
    return _store(spark, Warehouse(spark, source_dir).dim_customers, "dim_customers", out_dir)


def dim_products(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the Type 1 product dimension; returns the stored table."""
    return _store(spark, Warehouse(spark, source_dir).dim_products, "dim_products", out_dir)


def dim_employees(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the employee dimension; returns the stored table."""
    return _store(spark, Warehouse(spark, source_dir).dim_employees, "dim_employees", out_dir)


def fact_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the line-grain order fact and write it partitioned by order month.

    The previous build is replaced as a whole.  Each task sorts its rows by
    month before writing, so it writes one file per month it holds.
    """
    fact = Warehouse(spark, source_dir).fact_orders()
    stored = _store(spark, fact.withColumn("order_month", (F.col("order_date_key") / 100).cast("int")),
                    "fact_orders", out_dir, ["order_month"])
    return stored.select(*FACT_COLUMNS)


class SeedCheckFailed(ValueError):
    """The country lookup failed one of its checks."""


def dim_date(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the calendar, from 2023 to 90 days after the latest customer extract."""
    latest = read_source(spark, source_dir, "customer_extracts").agg(F.max("extracted_at")).first()[0]
    as_of = max(latest.date(), wm.CALENDAR_START - timedelta(days=wm.HORIZON_DAYS)) if latest else wm.AS_OF
    return _store(spark, wm.dim_date(spark, as_of=as_of), "dim_date", out_dir)


def checked_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country-to-region lookup; raises :class:`SeedCheckFailed` when one of its checks fails.

    Checks: country unique, country not null, region not null.
    """
    seed = read_source(spark, source_dir, "country_regions")
    counts = seed.agg(F.count_if(F.col("country").isNull()).alias("null_country"),
                      F.count_if(F.col("region").isNull()).alias("null_region")).first()
    repeated = check_unique(seed, "country").limit(1).count()
    failed = [n for n, bad in (("country_regions.unique.country", repeated),
                               ("country_regions.not_null.country", counts["null_country"]),
                               ("country_regions.not_null.region", counts["null_region"])) if bad]
    if failed:
        raise SeedCheckFailed(", ".join(failed))
    return seed


def load_region_seed(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the country-to-region lookup as a table after :func:`checked_regions`; values are kept as stored."""
    return _store(spark, checked_regions(spark, source_dir), "country_regions", out_dir)


def ingest_sources(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every raw source table unchanged after checking its columns against the declaration.

    A file with a missing, extra or mistyped column fails the whole load
    before anything is written.  Landed tables are overwritten, so a re-run
    on the same files leaves the same rows.  Returns one row per table with
    its row count and number of declared columns.
    """
    out_dir = out_dir or run_dir(spark, "landing")
    frames = {name: read_checked(spark, source_dir, name) for name in SCHEMAS}
    counts = []
    for name, df in frames.items():
        full_refresh(df, f"{out_dir}/{name}")
        landed = spark.read.parquet(f"{out_dir}/{name}")
        counts.append(landed.select(F.lit(name).alias("table_name"),
                                    F.lit(len(SCHEMAS[name].fields)).alias("column_count"))
                      .groupBy("table_name", "column_count").agg(F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "row_count", "column_count")


#: Independent SQL (DuckDB) for the landing job: every table's rows and declared columns.
INGEST_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(schema.fields)} AS INTEGER) AS column_count "
    f"FROM {name}" for name, schema in SCHEMAS.items())
