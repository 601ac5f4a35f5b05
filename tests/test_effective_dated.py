"""The effective-dated version lookup, against the table of cases and a brute force."""

import random
from datetime import date, datetime, timedelta

import pytest

from starmart.operators.joins import effective_dated_lookup

VERSIONS = [
    (1, "a1", datetime(2024, 1, 1, 8), datetime(2024, 3, 1, 8)),
    (1, "a2", datetime(2024, 3, 1, 8), datetime(2024, 3, 1, 17)),
    (1, "a3", datetime(2024, 3, 1, 17), None),
    (2, "b1", datetime(2024, 1, 1), datetime(2024, 2, 1)),
    (2, "b2", datetime(2024, 2, 1), datetime(2024, 3, 1)),
    (2, "b3", datetime(2024, 4, 1), datetime(2024, 5, 1)),
    (3, "c1", datetime(2024, 1, 1), datetime(2024, 6, 1)),
    (3, "c2", datetime(2024, 4, 1), None),
]
VSCHEMA = "customer_id bigint, vid string, valid_from timestamp_ntz, valid_to timestamp_ntz"
CASES = [
    (10, 1, date(2023, 12, 31), "a1"),   # before all history
    (11, 1, date(2024, 2, 29), "a1"),    # in range
    (12, 1, date(2024, 3, 1), "a3"),     # day of change; a2 is empty as a date range
    (13, 2, date(2024, 3, 15), "b1"),    # a gap falls back to the earliest
    (14, 2, date(2024, 5, 1), "b1"),     # the end is exclusive
    (15, 3, date(2024, 5, 1), "c1"),     # overlap: the earliest match wins
    (16, 4, date(2024, 5, 1), None),     # no versions: row kept, NULL key
    (17, None, date(2024, 5, 1), None),  # NULL customer: row kept, NULL key
    (18, 1, date(2024, 2, 29), "a1"),    # a repeated (customer, day) probe
]


@pytest.mark.parametrize("split", [False, True])
def test_lookup_cases(spark, split):
    versions = spark.createDataFrame(VERSIONS, VSCHEMA)
    events = spark.createDataFrame([c[:3] for c in CASES], "event_id bigint, customer_id bigint, at date")
    out = effective_dated_lookup(events, versions, "customer_id", "at", "vid", split_hot_keys=split, block_days=2)
    got = {r.event_id: r.vid for r in out.collect()}
    assert got == {c[0]: c[3] for c in CASES}
    assert out.count() == len(CASES)


def test_lookup_without_fallback(spark):
    versions = spark.createDataFrame(VERSIONS, VSCHEMA)
    events = spark.createDataFrame([c[:3] for c in CASES], "event_id bigint, customer_id bigint, at date")
    got = {r.event_id: r.vid for r in
           effective_dated_lookup(events, versions, "customer_id", "at", "vid", fallback=None).collect()}
    assert got[13] is None and got[14] is None and got[10] is None and got[12] == "a3"


def _brute(versions, key, day):
    mine = [v for v in versions if v[0] == key]
    if not mine:
        return None
    in_range = [v for v in mine if v[2].date() <= day and (v[3] is None or day < v[3].date())]
    pool = in_range or mine
    return min(pool, key=lambda v: (v[2], v[1]))[1]


@pytest.mark.parametrize("seed,split", [(1, False), (2, False), (3, False), (1, True), (2, True)])
def test_lookup_matches_brute_force(spark, seed, split):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    versions = []
    for k in range(1, 8):
        for i in range(rnd.randint(0, 6)):
            start = base + timedelta(days=rnd.randint(0, 60), hours=rnd.randint(0, 23))
            end = None if rnd.random() < 0.3 else start + timedelta(days=rnd.randint(0, 20), hours=rnd.randint(0, 23))
            versions.append((k, f"v{k}_{i}", start, end))
    events = [(i, rnd.randint(1, 8), (base + timedelta(days=rnd.randint(-5, 90))).date()) for i in range(300)]
    vdf = spark.createDataFrame(versions, VSCHEMA) if versions else spark.createDataFrame([], VSCHEMA)
    edf = spark.createDataFrame(events, "event_id bigint, customer_id bigint, at date")
    got = {r.event_id: r.vid for r in effective_dated_lookup(edf, vdf, "customer_id", "at", "vid",
                                                             split_hot_keys=split, block_days=3).collect()}
    assert got == {e[0]: _brute(versions, e[1], e[2]) for e in events}


def test_split_mode_on_sample_orders(spark, sf001):
    from starmart.plans.warehouse import Warehouse, resolve_customer_versions
    wh = Warehouse(spark, sf001)
    orders = wh.source("shop_orders").select("order_id", "customer_id", "order_date")
    a = resolve_customer_versions(orders, wh.dim_customers, "order_date")
    b = resolve_customer_versions(orders, wh.dim_customers, "order_date", split_hot_keys=True)
    assert sorted((r.order_id, r.customer_key) for r in a.collect()) == \
        sorted((r.order_id, r.customer_key) for r in b.collect())


def test_warehouse_switch_keeps_the_fact(spark, sf0001):
    from starmart.plans.warehouse import Warehouse
    plain = Warehouse(spark, sf0001).fact_orders()
    split = Warehouse(spark, sf0001, split_hot_keys=True).fact_orders()
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
