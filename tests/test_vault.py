"""Data Vault loads: run-by-run loading equals one batch, and reloads add nothing."""

from datetime import datetime

from starmart.operators.vault import hub_rows, link_rows, satellite_rows

R1, R2, R3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
SCHEMA = "customer_id bigint, name string, city string, run timestamp_ntz"
ROWS = [(1, "A", "X", R1), (1, "A", "X", R1), (2, "B", None, R1), (1, "A", "Y", R2), (3, "C", "Z", R2),
        (1, "A", "Y", R3), (2, "B", None, R3), (3, "C", "W", R3)]


def _load_by_runs(spark, fn, path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for run in (R1, R2, R3, R3):                    # the last run is loaded twice
        existing = spark.read.parquet(path) if run != R1 else None
        fn(df.where(df.run == run), existing).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def test_hub(spark, scratch):
    def fn(batch, existing):
        return hub_rows(batch, existing, "customer_id", "run", "extracts", "hub_key")
    staged = _load_by_runs(spark, fn, f"{scratch}/hub")
    once = fn(spark.createDataFrame(ROWS, SCHEMA), None)
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in once.collect())
    assert {r.customer_id: r.load_date for r in once.collect()} == {1: R1, 2: R1, 3: R2}


def test_satellite(spark, scratch):
    def fn(batch, existing):
        return satellite_rows(batch, existing, "customer_id", "run", ["name", "city"], "hub_key")
    staged = _load_by_runs(spark, fn, f"{scratch}/sat")
    once = fn(spark.createDataFrame(ROWS, SCHEMA), None)
    assert sorted(tuple(r) for r in staged.collect()) == sorted(tuple(r) for r in once.collect())
    # customer 2 returns unchanged after being absent: nothing new
    assert sorted((r.customer_id, r.load_date) for r in once.collect()) == \
        [(1, R1), (1, R2), (2, R1), (3, R2), (3, R3)]


def test_link(spark, scratch):
    rows = [(1, 10, R2, "changes", 1), (1, 10, R1, "extract", 0), (2, 10, R3, "changes", 1)]
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, t timestamp_ntz, src string, prio int")
    out = link_rows(df, None, ["order_id", "customer_id"], "t", "src", "lk", ["ho", "hc"], "prio").collect()
    assert sorted((r.order_id, r.load_date, r.record_source) for r in out) == [(1, R1, "extract"), (2, R3, "changes")]
    again = link_rows(df, spark.createDataFrame(out), ["order_id", "customer_id"], "t", "src", "lk", ["ho", "hc"])
    assert again.count() == 0


def test_mart_moves_ids_instead_of_hashes(spark, sf0001, scratch):
    from starmart.plans.vault_mart import vault_sales_mart
    plan = vault_sales_mart(spark, sf0001, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" in plan and "hashpartitioning(hub_" not in plan
