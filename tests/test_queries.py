"""Jobs against independent SQL over the sample tables, and on the odd sample."""

from decimal import Decimal

import pytest

from starmart.plans import behaviour, build, checks, customers, identities, models
from starmart.plans import planning, process_facts, profiling, published, reports, vault_loads, vault_mart
from starmart.plans import warehouse as wm
from starmart.streaming import jobs as stream_jobs

W, R, C, M, P, K = wm, reports, customers, models, process_facts, checks

ORACLES = {
    "revenue_by_month_category": (R.revenue_by_month_category, R.REVENUE_BY_MONTH_CATEGORY_SQL),
    "monthly_revenue_source": (R.monthly_revenue_source, R.MONTHLY_REVENUE_SOURCE_SQL),
    "monthly_revenue_mart": (R.monthly_revenue_mart, R.MONTHLY_REVENUE_MART_SQL),
    "top_orders_by_lines": (R.top_orders_by_lines, R.TOP_ORDERS_BY_LINES_SQL),
    "amount_paid_by_channel": (R.amount_paid_by_channel, R.AMOUNT_PAID_BY_CHANNEL_SQL),
    "order_drilldown": (R.order_drilldown, R.ORDER_DRILLDOWN_SQL),
    "orders_with_customer": (R.orders_with_customer, R.ORDERS_WITH_CUSTOMER_SQL),
    "avg_days_to_ship": (R.avg_days_to_ship, R.AVG_DAYS_TO_SHIP_SQL),
    "weighted_discount": (R.weighted_discount, R.WEIGHTED_DISCOUNT_SQL),
    "closing_stock_balance": (R.closing_stock_balance, R.CLOSING_STOCK_BALANCE_SQL),
    "employee_region_sales": (R.employee_region_sales, R.EMPLOYEE_REGION_SALES_SQL),
    "payment_method_mix": (R.payment_method_mix, R.PAYMENT_METHOD_MIX_SQL),
    "customer_cohort_retention": (R.customer_cohort_retention, R.CUSTOMER_COHORT_RETENTION_SQL),
    "repeat_purchase_rate": (R.repeat_purchase_rate, R.REPEAT_PURCHASE_RATE_SQL),
    "views_vs_sales_by_product": (R.views_vs_sales_by_product, R.VIEWS_VS_SALES_BY_PRODUCT_SQL),
    "revenue_as_was_vs_as_is": (R.revenue_as_was_vs_as_is, R.REVENUE_AS_WAS_VS_AS_IS_SQL),
    "drill_across_sales_payments": (R.drill_across_sales_payments, R.DRILL_ACROSS_SALES_PAYMENTS_SQL),
    "top_products_by_margin": (R.top_products_by_margin, R.TOP_PRODUCTS_BY_MARGIN_SQL),
    "returns_rate_by_category": (R.returns_rate_by_category, R.RETURNS_RATE_BY_CATEGORY_SQL),
    "distinct_order_channels": (R.distinct_order_channels, R.DISTINCT_ORDER_CHANNELS_SQL),
    "order_point_lookup": (R.order_point_lookup, R.ORDER_POINT_LOOKUP_SQL),
    "first_customer_address_history": (R.first_customer_address_history, R.FIRST_CUSTOMER_ADDRESS_HISTORY_SQL),
    "random_order_sample": (R.random_order_sample, R.RANDOM_ORDER_SAMPLE_SQL),
    "stg_customers": (M.stg_customers, W.STG_CUSTOMERS_SQL),
    "stg_products": (M.stg_products, W.STG_PRODUCTS_SQL),
    "stg_employees": (M.stg_employees, W.STG_EMPLOYEES_SQL),
    "stg_orders": (M.stg_orders, W.STG_ORDERS_SQL),
    "stg_order_items": (M.stg_order_items, W.STG_ORDER_ITEMS_SQL),
    "stg_payments": (M.stg_payments, W.STG_PAYMENTS_SQL),
    "orders_enriched": (M.orders_enriched, W.ORDERS_ENRICHED_SQL),
    "dim_customers": (M.dim_customers, W.DIM_CUSTOMERS_SQL),
    "dim_products": (M.dim_products, W.DIM_PRODUCTS_SQL),
    "dim_employees": (M.dim_employees, W.DIM_EMPLOYEES_SQL),
    "fact_orders": (M.fact_orders, W.FACT_ORDERS_SQL),
    "load_region_seed": (M.load_region_seed, W.COUNTRY_REGIONS_SQL),
    "ingest_sources": (M.ingest_sources, M.INGEST_SOURCES_SQL),
    "customer_snapshot": (C.customer_snapshot, W.CUSTOMER_HISTORY_SQL),
    "customers_as_of": (C.customers_as_of, C.CUSTOMERS_AS_OF_SQL),
    "customer_timeline": (C.customer_timeline, C.CUSTOMER_TIMELINE_SQL),
    "scd2_from_address_history": (C.scd2_from_address_history, C.SCD2_FROM_ADDRESS_HISTORY_SQL),
    "customer_first_seen": (C.customer_first_seen, C.CUSTOMER_FIRST_SEEN_SQL),
    "customer_current_and_history": (C.customer_current_and_history, C.CUSTOMER_CURRENT_AND_HISTORY_SQL),
    "customer_previous_city": (C.customer_previous_city, C.CUSTOMER_PREVIOUS_CITY_SQL),
    "customer_versions_with_current": (C.customer_versions_with_current, C.CUSTOMER_VERSIONS_WITH_CURRENT_SQL),
    "customer_moves": (C.customer_moves, C.CUSTOMER_MOVES_SQL),
    "fact_orders_dual_keys": (C.fact_orders_dual_keys, C.FACT_ORDERS_DUAL_KEYS_SQL),
    "products_bought_together": (behaviour.products_bought_together, behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "checkout_funnel": (behaviour.checkout_funnel, behaviour.CHECKOUT_FUNNEL_SQL),
    "revenue_by_last_referrer": (behaviour.revenue_by_last_referrer, behaviour.REVENUE_BY_LAST_REFERRER_SQL),
    "stream_order_lifecycle": (stream_jobs.stream_order_lifecycle, stream_jobs.STREAM_ORDER_LIFECYCLE_SQL),
    "fact_inventory_snapshot": (process_facts.fact_inventory_snapshot, process_facts.FACT_INVENTORY_SNAPSHOT_SQL),
    "publish_sales_summary": (published.publish_sales_summary, published.PUBLISH_SALES_SUMMARY_SQL),
    "refresh_star_reports": (published.refresh_star_reports, published.REFRESH_STAR_REPORTS_SQL),
    "customer_balance_snapshot": (P.customer_balance_snapshot, P.CUSTOMER_BALANCE_SNAPSHOT_SQL),
    "stream_hourly_product_views": (stream_jobs.stream_hourly_product_views, stream_jobs.STREAM_HOURLY_PRODUCT_VIEWS_SQL),
    "rekey_fact_after_snapshot": (C.rekey_fact_after_snapshot, C.REKEY_FACT_AFTER_SNAPSHOT_SQL),
    "run_data_tests": (K.run_data_tests, K.RUN_DATA_TESTS_SQL),
    "enforce_schema_contract": (K.enforce_schema_contract, K.ENFORCE_SCHEMA_CONTRACT_SQL),
    "build_mart": (build.build_mart, build.BUILD_MART_SQL),
    "reconcile_payments": (K.reconcile_payments, K.RECONCILE_PAYMENTS_SQL),
    "reconcile_payments_complete": (K.reconcile_payments_complete, K.RECONCILE_PAYMENTS_COMPLETE_SQL),
    "not_negative_check": (K.not_negative_check, K.NOT_NEGATIVE_CHECK_SQL),
    "check_customer_history": (K.check_customer_history, K.CHECK_CUSTOMER_HISTORY_SQL),
    "check_functional_dependency": (K.check_functional_dependency, K.CHECK_FUNCTIONAL_DEPENDENCY_SQL),
    "source_freshness": (K.source_freshness, K.SOURCE_FRESHNESS_SQL),
    "mask_customer_pii": (K.mask_customer_pii, K.MASK_CUSTOMER_PII_SQL),
    "quarantine_source_rows": (K.quarantine_source_rows, K.QUARANTINE_SOURCE_ROWS_SQL),
    "order_fulfilment_snapshot": (P.order_fulfilment_snapshot, P.ORDER_FULFILMENT_SNAPSHOT_SQL),
    "monthly_customer_spend_snapshot": (P.monthly_customer_spend_snapshot, P.MONTHLY_CUSTOMER_SPEND_SNAPSHOT_SQL),
    "fact_payments": (P.fact_payments, P.FACT_PAYMENTS_SQL),
    "page_view_factless": (P.page_view_factless, P.PAGE_VIEW_FACTLESS_SQL),
    "snowflake_product_category": (P.snowflake_product_category, P.SNOWFLAKE_PRODUCT_CATEGORY_SQL),
    "vault_hub_customer": (vault_loads.vault_hub_customer, vault_loads.VAULT_HUB_CUSTOMER_SQL),
    "vault_link_order_customer": (vault_loads.vault_link_order_customer, vault_loads.VAULT_LINK_ORDER_CUSTOMER_SQL),
    "vault_sat_customer": (vault_loads.vault_sat_customer, vault_loads.VAULT_SAT_CUSTOMER_SQL),
    "stream_page_view_fact": (stream_jobs.stream_page_view_fact, stream_jobs.STREAM_PAGE_VIEW_FACT_SQL),
    "stream_view_customer_version": (stream_jobs.stream_view_customer_version,
                                     stream_jobs.STREAM_VIEW_CUSTOMER_VERSION_SQL),
    "change_capture_lag": (R.change_capture_lag, R.CHANGE_CAPTURE_LAG_SQL),
    "forecast_product_demand": (planning.forecast_product_demand, planning.FORECAST_PRODUCT_DEMAND_SQL),
    "profile_sources": (profiling.profile_sources, profiling.PROFILE_SOURCES_SQL),
    "resolve_customer_identities": (identities.resolve_customer_identities, identities.RESOLVE_CUSTOMER_IDENTITIES_SQL),
    "vault_sales_mart": (vault_mart.vault_sales_mart, vault_mart.VAULT_SALES_MART_SQL),
    "customer_lifetime_value": (R.customer_lifetime_value, R.CUSTOMER_LIFETIME_VALUE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_independent_sql(spark, sf001, duck001, name):
    job, sql = ORACLES[name]
    got = _bag(job(spark, sf001).collect())
    want = _bag(duck001.sql(sql).fetchall())
    assert got == want


def test_calendar_matches_sql(spark, duck001):
    assert _bag(wm.dim_date(spark).collect()) == _bag(duck001.sql(wm.DIM_DATE_SQL).fetchall())


ODD_JOBS = [reports.revenue_by_month_category, reports.amount_paid_by_channel, reports.revenue_as_was_vs_as_is,
            reports.views_vs_sales_by_product, reports.customer_cohort_retention, customers.customer_previous_city,
            customers.scd2_from_address_history, checks.run_data_tests, checks.quarantine_source_rows,
            process_facts.monthly_customer_spend_snapshot, process_facts.page_view_factless,
            planning.forecast_product_demand, profiling.profile_sources, identities.resolve_customer_identities,
            vault_mart.vault_sales_mart]


@pytest.mark.parametrize("job", ODD_JOBS, ids=lambda j: j.__name__)
def test_runs_on_odd_rows(spark, odd_dir, job):
    rows = _bag(job(spark, odd_dir).collect())
    assert rows
    # The same tables give the same rows again.
    assert rows == _bag(job(spark, odd_dir).collect())


def test_preview_shows_ten_fact_lines(spark, sf0001):
    preview = reports.preview_fact_rows(spark, sf0001)
    assert preview.count() == 10
    assert preview.exceptAll(models.fact_orders(spark, sf0001).select(*preview.columns)).count() == 0


def test_fact_laws(spark, sf001):
    fact = models.fact_orders(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet")
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert fact.count() == lines.join(orders.select("order_id"), "order_id", "left_semi").count()
    assert fact.select("order_item_id").distinct().count() == fact.count()


def test_paid_by_channel_counts_orders_once(spark, sf001):
    out = reports.amount_paid_by_channel(spark, sf001).collect()
    fact = wm.Warehouse(spark, sf001).fact_orders(customers=False, employees=False)
    once = fact.select("order_id", "amount_paid").distinct().groupBy().sum("amount_paid").first()[0]
    assert sum(r.amount_paid_total for r in out) == once


def test_as_was_and_as_is_totals_agree(spark, sf001):
    out = reports.revenue_as_was_vs_as_is(spark, sf001).collect()
    assert sum(r.revenue_as_was for r in out) == sum(r.revenue_as_is for r in out)


def test_payment_shares_sum_to_one(spark, sf001):
    per = {}
    for r in reports.payment_method_mix(spark, sf001).collect():
        per[r.month] = per.get(r.month, 0) + (r.share or 0)
    assert all(abs(v - 1) < 1e-9 for v in per.values())


def test_run_data_tests_has_sixty_checks(spark, sf001):
    out = checks.run_data_tests(spark, sf001).collect()
    assert len(out) == 60 and len({r.check_name for r in out}) == 60
    failed = {r.check_name for r in out if r.failures > 0}
    assert "stg_customers.unique.email" in failed and "fact_orders.reconcile_payments" in failed


def test_rekey_leaves_a_fresh_fact(spark, sf001, scratch):
    changed = customers.rekey_fact_after_snapshot(spark, sf001, scratch)
    assert changed.count() > 0
    stored = customers.stored_fact(spark, f"{scratch}/fact_orders")
    fresh = wm.Warehouse(spark, sf001).fact_orders()
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_approximations_within_bounds(spark, sf001, duck001):
    exact = {r[0]: r for r in duck001.sql(
        "SELECT CAST(viewed_at AS DATE), count(DISTINCT view_id), count(DISTINCT customer_id), "
        "count(DISTINCT session_id) FROM page_views GROUP BY 1").fetchall()}
    for r in reports.approx_distinct_viewers_by_day(spark, sf001).collect():
        e = exact[r.view_date]
        assert r.views == e[1]
        for est, true in ((r.viewers, e[2]), (r.sessions, e[3])):
            assert abs(est - true) <= (5 if true < 100 else 0.05 * true)


def test_quantiles_within_rank_error(spark, sf001):
    fact = wm.Warehouse(spark, sf001).fact_orders(customers=False, employees=False, payments=False)
    from pyspark.sql import functions as F
    values = {}
    for r in (fact.groupBy("order_id").agg(F.first("channel").alias("c"), F.sum("net_amount").alias("v"))
              .where("v IS NOT NULL").collect()):
        values.setdefault(r.c, []).append(float(r.v))
    for r in reports.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(values[r.channel])
        assert r.orders == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            rank = sum(1 for v in vals if v <= est)
            assert abs(rank - q * len(vals)) <= max(1, 0.01 * len(vals)) + 1


def test_history_laws_on_odd_rows(spark, odd_dir, scratch):
    from pyspark.sql import functions as F
    from starmart.operators.quality import check_history
    snap = customers.customer_snapshot(spark, odd_dir, f"{scratch}/snap")
    opens = snap.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert opens.where("n <> 1").count() == 0
    clean = customers.scd2_from_address_history(spark, odd_dir).withColumn("rid", F.monotonically_increasing_id())
    assert check_history(clean, "customer_id", "rid").count() == 0
    raw_issues = checks.check_customer_history(spark, odd_dir).count()
    assert raw_issues > 0


def test_quarantine_split_is_whole(spark, odd_dir, scratch):
    out = checks.quarantine_source_rows(spark, odd_dir, f"{scratch}/q")
    rejected = {r.table_name: r["count"] for r in out.groupBy("table_name").count().collect()}
    for table in ("shop_orders", "order_lines", "payments"):
        stored = spark.read.parquet(f"{scratch}/q/{table}")
        valid = stored.where("status = 'valid'").count()
        assert valid + rejected.get(table, 0) == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
        assert stored.where("status = 'valid' AND size(failed_rules) > 0").count() == 0
