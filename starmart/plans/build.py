"""One-entry-point warehouse build: sources to a checked, published star.

Models are built in dependency order.  Each built model is written once as a
candidate version, its checks run over the stored candidate, and it is
*published* only when every check passes; a model whose inputs were skipped
or failed is skipped.  Publishing appends the candidate's version to a small
log, so readers (:func:`published`) always see the last published version of
every model and a failed build never replaces it.

The customer snapshot is the one stateful model: the build applies every
extract run since the last build, in order, to the prior stored history.  An
extract older than one that was applied can't be fitted in afterwards, so it
fails the build.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import ntz_literal
from starmart.functions.keys import packed_keys, unpacked_keys
from starmart.operators.history import scd2_snapshot
from starmart.operators.quality import ROW_KINDS, check_suite
from starmart.plans import warehouse as wm
from starmart.plans.checks import warehouse_checks
from starmart.plans.warehouse import (CUSTOMER_CARRIED, CUSTOMER_TRACKED, SNAPSHOT_COLUMNS,
                                      Warehouse)
from starmart.session import run_dir
from starmart.sources.tables import read_table_or_none, store_bucketed


@dataclass(frozen=True)
class Model:
    name: str
    deps: tuple[str, ...]
    build: Callable[[dict[str, DataFrame]], DataFrame]


#: The warehouse models in build order, each with the models it reads.
MODEL_DEPS: dict[str, tuple[str, ...]] = {
    "country_regions": (),
    "stg_customers": (),
    "stg_products": (),
    "stg_employees": (),
    "stg_orders": (),
    "stg_order_items": (),
    "stg_payments": (),
    "customer_snapshot": (),
    "orders_enriched": ("stg_orders", "stg_employees", "stg_payments"),
    "dim_customers": ("customer_snapshot", "country_regions"),
    "dim_products": ("stg_products",),
    "dim_employees": ("stg_employees",),
    "dim_date": (),
    "fact_orders": ("stg_order_items", "orders_enriched", "dim_customers", "dim_products", "dim_employees"),
}


def mart_models(wh: Warehouse, snapshot: Callable[[], DataFrame]) -> list[Model]:
    """The warehouse models in dependency order; each builds from its built inputs."""
    src = wh.source
    builders = {
        "country_regions": lambda m: src("country_regions"),
        "stg_customers": lambda m: wm.stg_customers(src("customer_extracts")),
        "stg_products": lambda m: wm.stg_products(src("products")),
        "stg_employees": lambda m: wm.stg_employees(src("employees")),
        "stg_orders": lambda m: wm.stg_orders(src("shop_orders")),
        "stg_order_items": lambda m: wm.stg_order_items(src("order_lines")),
        "stg_payments": lambda m: wm.stg_payments(src("payments")),
        "customer_snapshot": lambda m: snapshot(),
        "orders_enriched": lambda m: wm.orders_enriched(m["stg_orders"], m["stg_employees"],
                                                        m["stg_payments"]),
        "dim_customers": lambda m: wm.dim_customers(m["customer_snapshot"], m["country_regions"]),
        "dim_products": lambda m: wm.dim_products(m["stg_products"]),
        "dim_employees": lambda m: wm.dim_employees(m["stg_employees"]),
        "dim_date": lambda m: wh.dim_date,
        "fact_orders": lambda m: wm.fact_orders(m["stg_order_items"], m["orders_enriched"],
                                                m["dim_customers"], m["dim_products"], m["dim_employees"]),
    }
    return [Model(name, deps, builders[name]) for name, deps in MODEL_DEPS.items()]


#: Order lines in a bucket of the stored fact: about 100 MB for the task that writes or reads it.
BUCKET_LINES = 1_000_000


def buckets_for(lines: DataFrame) -> int:
    """Number of buckets for the fact of the order ``lines``: it grows with them, so that a bucket always fits a task."""
    return max(8, math.ceil(lines.count() / BUCKET_LINES))


def write_model(df: DataFrame, name: str, out_dir: str, build_id: str, fact_buckets: int,
                last: Callable[[DataFrame], DataFrame] = lambda df: df) -> str:
    """Store one build's version of a model; returns its path.

    The order fact lies in folders by month and in buckets by order; its
    hashed keys are bytes while it is dealt to them.  ``last`` is applied
    right before the write.
    """
    path = f"{out_dir}/{name}/build={build_id}"
    if name == "fact_orders":
        df = packed_keys(df, wm.FACT_KEYS).withColumn("order_month", (F.col("order_date_key") / 100).cast("int"))
        store_bucketed(df, path, f"fact_orders_{build_id}", "order_id", fact_buckets, "order_month",
                       lambda rows: last(unpacked_keys(rows, wm.FACT_KEYS)))
    else:
        last(df).write.mode("overwrite").parquet(path)
    return path


def log_published(spark: SparkSession, out_dir: str, build_id: str, paths: Mapping[str, str]) -> None:
    """Make a build's stored models the published ones."""
    (spark.createDataFrame(list(paths.items()), "model string, path string")
     .withColumn("published_at", F.current_timestamp()).withColumn("build_id", F.lit(build_id))
     .write.mode("append").parquet(f"{out_dir}/_published"))


def published(spark: SparkSession, out_dir: str, model: str) -> DataFrame | None:
    """The last published version of ``model`` below ``out_dir``, or ``None``."""
    log = read_table_or_none(spark, f"{out_dir}/_published")
    if log is None:
        return None
    last = log.where(F.col("model") == model).orderBy(F.col("published_at").desc()).limit(1).collect()
    return spark.read.parquet(last[0]["path"]) if last else None


def publish_model(df: DataFrame, name: str, out_dir: str) -> None:
    """Store ``df`` as the published version of one model."""
    build_id = uuid.uuid4().hex[:12]
    log_published(df.sparkSession, out_dir, build_id, {name: write_model(df, name, out_dir, build_id, 1)})


class LateExtract(ValueError):
    """A customer extract arrived after a newer one was applied to the stored history."""


def dependency_waves(models: Sequence[Model]) -> list[list[Model]]:
    """Models grouped by depth: a wave only reads models of earlier waves."""
    depth: dict[str, int] = {}
    for m in models:
        depth[m.name] = 1 + max((depth[d] for d in m.deps), default=-1)
    return [[m for m in models if depth[m.name] == k] for k in range(max(depth.values()) + 1)]


def build_warehouse(spark: SparkSession, source_dir: str, out_dir: str, as_of: date = wm.AS_OF,
                    prior_snapshot: DataFrame | None = None, max_parallel: int = 4,
                    fact_buckets: int | None = None) -> DataFrame:
    """Build, check and publish every model; returns one status row per model.

    Row counts and checks of single rows are gathered while a model is
    written; only checks across rows read it again.  The number of
    ``fact_buckets`` grows with the order lines unless it is given.

    ``prior_snapshot`` is the stored customer history before the latest
    extract run; by default the last published snapshot, else the history of
    all earlier runs.  Status is ``published``, ``failed`` or ``skipped``;
    ``row_count`` and ``failed_checks`` are NULL when skipped.  Raises
    :class:`LateExtract` for an extract run that is older than one applied before.
    """
    wh = Warehouse(spark, source_dir, as_of=as_of)
    extracts = wh.source("customer_extracts")
    fact_buckets = fact_buckets or buckets_for(wh.source("order_lines"))
    build_id = uuid.uuid4().hex[:12]

    def snapshot() -> DataFrame:
        # One row per extract run: the run list is tiny.
        runs = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
        prior = prior_snapshot
        if prior is None:
            prior = published(spark, out_dir, "customer_snapshot")
            log = None if prior is None else read_table_or_none(spark, f"{out_dir}/_extracts")
            applied = {r[0] for r in log.select("extracted_at").distinct().collect()} if log is not None else set()
            if late := [str(run) for run in runs if applied and run not in applied and run < max(applied)]:
                raise LateExtract(f"extracts {', '.join(late)} are older than the applied one of {max(applied)}")
        if prior is None:
            return wm.customer_history(extracts).select(*SNAPSHOT_COLUMNS)
        history = prior.select(*SNAPSHOT_COLUMNS)
        newest = history.agg(F.max("valid_from")).first()[0]
        # Every extract since the last build, in order: each may have versions of its own.
        for run in runs:
            if newest is None or run > newest:
                extract = extracts.where(F.col("extracted_at") == ntz_literal(run))
                history = scd2_snapshot(history, extract, "customer_id", CUSTOMER_TRACKED, run, CUSTOMER_CARRIED,
                                        latest_valid_from=newest or datetime.min).select(*SNAPSHOT_COLUMNS).checkpoint()
                newest = run
        return history

    checks = warehouse_checks()
    models = mart_models(wh, snapshot)
    built: dict[str, DataFrame] = {}
    status: dict[str, str] = {}
    result: dict[str, tuple] = {}
    to_publish: dict[str, str] = {}

    tallies: dict[str, int] = {}

    def write(model: Model) -> tuple[str, str]:
        own = [c for c in checks if c.model == model.name and c.kind in ROW_KINDS]
        seen = Observation()
        counts = [F.count_if(c.violation()).alias(f"n{i}") for i, c in enumerate(own)]
        path = write_model(model.build(built), model.name, out_dir, build_id, fact_buckets,
                           lambda df: df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts))
        tallies.update({c.name: seen.get[f"n{i}"] for i, c in enumerate(own)} | {model.name: seen.get["rows"]})
        return model.name, path

    for wave in dependency_waves(models):
        ready = []
        for model in wave:
            if any(status.get(d) != "published" for d in model.deps):
                status[model.name] = "skipped"
                result[model.name] = (model.name, "skipped", None, None)
            else:
                ready.append(model)
        if not ready:
            continue
        # Models of one wave are independent: their writes run as concurrent jobs.
        with ThreadPoolExecutor(max_workers=max_parallel) as pool:
            paths = dict(pool.map(write, ready))
        for name, path in paths.items():
            built[name] = spark.read.parquet(path)
        names = [m.name for m in ready]
        inputs = dict(built)
        inputs.setdefault("payments", wh.source("payments"))
        inputs.setdefault("shop_orders", wh.source("shop_orders"))
        # The wave's checks across rows run as one job over the stored candidates.
        across = [c for c in checks if c.model in names and c.kind not in ROW_KINDS]
        counts = tallies | {r["check_name"]: r["failures"] for r in check_suite(spark, inputs, across).collect()}
        for name in names:
            failed = sum(1 for c in checks if c.model == name and counts[c.name] > 0)
            state = "published" if failed == 0 else "failed"
            status[name] = state
            result[name] = (name, state, tallies[name], failed)
            if state == "published":
                to_publish[name] = paths[name]
    rows = [result[m.name] for m in models]
    if "customer_snapshot" in to_publish:
        extracts.select("extracted_at").distinct().write.mode("append").parquet(f"{out_dir}/_extracts")
    if to_publish:
        log_published(spark, out_dir, build_id, to_publish)
    return spark.createDataFrame(rows, "model string, status string, row_count bigint, failed_checks int")


def build_mart(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole warehouse build from the raw sources with an explicit as-of date (2025-01-01)."""
    return build_warehouse(spark, source_dir, out_dir or run_dir(spark, "warehouse"), wm.AS_OF)


def _build_mart_sql() -> str:
    from starmart.plans.checks import check_counts_sql, model_ctes_sql

    def published(m: str) -> str:
        own = f"(SELECT own FROM st WHERE model = '{m}') = 'published'"
        return "(" + " AND ".join([own] + [published(d) for d in MODEL_DEPS[m]]) + ")"

    rows = "\nUNION ALL\n".join(f"SELECT '{m}' AS model, (SELECT count(*) FROM {m}) AS row_count"
                                  for m in MODEL_DEPS)
    out = []
    for m, deps in MODEL_DEPS.items():
        skipped = "NOT (" + " AND ".join(published(d) for d in deps) + ")" if deps else "FALSE"
        out.append(f"SELECT model, CASE WHEN {skipped} THEN 'skipped' ELSE own END AS status, "
                   f"CASE WHEN {skipped} THEN NULL ELSE row_count END AS row_count, "
                   f"CASE WHEN {skipped} THEN NULL ELSE CAST(failed AS INTEGER) END AS failed_checks "
                   f"FROM st WHERE model = '{m}'")
    return f"""WITH {model_ctes_sql()},
checks AS ({check_counts_sql()}),
per_model AS (SELECT split_part(check_name, '.', 1) AS model, count(*) FILTER (WHERE failures > 0) AS failed
              FROM checks GROUP BY 1),
counts AS ({rows}),
st AS (SELECT c.model, c.row_count, coalesce(p.failed, 0) AS failed,
              CASE WHEN coalesce(p.failed, 0) = 0 THEN 'published' ELSE 'failed' END AS own
       FROM counts c LEFT JOIN per_model p ON p.model = c.model)
""" + "\nUNION ALL\n".join(out)


#: The whole build's status per model as plain SQL: the checks of each model,
#: its row count, and skipped when any model it reads is not published.
BUILD_MART_SQL = _build_mart_sql()
