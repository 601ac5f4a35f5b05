"""Plan shape: no Python UDFs, no cartesian products or single-partition windows, pushdown and pruning."""

import contextlib
import io

import pytest

from starmart.plans import checks, customers, process_facts, reports
from starmart.plans.warehouse import Warehouse


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


JOBS = [reports.revenue_by_month_category, reports.revenue_as_was_vs_as_is, reports.employee_region_sales,
        reports.views_vs_sales_by_product, reports.customer_cohort_retention, reports.top_products_by_margin,
        customers.fact_orders_dual_keys, customers.customer_previous_city, checks.reconcile_payments_complete,
        process_facts.monthly_customer_spend_snapshot, process_facts.fact_payments]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_udf_no_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "SinglePartition" not in plan or "Window" not in plan


def test_fact_plan_has_no_single_partition_window(spark, sf0001):
    plan = _plan(Warehouse(spark, sf0001).fact_orders())
    assert "Window" in plan and "SinglePartition" not in plan


def test_point_lookup_pushes_filter(spark, sf0001):
    text = _plan(reports.order_point_lookup(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,42)]" in text


def test_flagship_reads_only_needed_columns(spark, sf0001):
    text = _plan(reports.revenue_by_month_category(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int,unit_price:decimal(10,2)," \
           "discount_pct:decimal(5,2)>" in text
    assert "ReadSchema: struct<product_id:bigint,category:string>" in text


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from starmart.plans import reports
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = {}
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fact = Warehouse(spark, sf0001).fact_orders()
            out[n] = (sorted(fact.collect()), sorted(reports.customer_cohort_retention(spark, sf0001).collect()))
        assert out["1"] == out["7"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
