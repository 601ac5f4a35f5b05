"""Data checks: each kind on planted bad rows, the suite, reconciliation and history checks."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators.quality import (Check, check_history, check_suite, custom_check,
                                        enforce_contract, mask_pii, schema_contract_report)
from starmart.plans.checks import reconcile
from starmart.sources.schemas import SCHEMAS

import pytest


def test_suite_counts_planted_faults(spark):
    child = spark.createDataFrame(
        [(1, 10, "web", -1), (2, 10, "web", 0), (2, 99, "kiosk", None), (None, None, None, 5), (3, 11, "Web", 1)],
        "id bigint, parent bigint, channel string, qty int")
    parent = spark.createDataFrame([(10,), (11,), (11,)], "pid bigint")
    checks = [
        Check("child.unique.id", "child", "unique", "id"),
        Check("child.not_null.id", "child", "not_null", "id"),
        Check("child.accepted_values.channel", "child", "accepted_values", "channel", ("web", "mobile")),
        Check("child.relationships.parent", "child", "relationships", "parent", parent=("parent", "pid")),
        Check("child.not_negative.qty", "child", "not_negative", "qty"),
        Check("parent.unique.pid", "parent", "unique", "pid"),
        custom_check("child.custom.big", "child", lambda m: m["child"].where(F.col("qty") > 3)),
    ]
    got = {r.check_name: r.failures for r in check_suite(spark, {"child": child, "parent": parent}, checks).collect()}
    assert got == {"child.unique.id": 1, "child.not_null.id": 1, "child.accepted_values.channel": 2,
                   "child.relationships.parent": 1, "child.not_negative.qty": 1, "parent.unique.pid": 1,
                   "child.custom.big": 1}


def test_clean_data_passes(spark):
    df = spark.createDataFrame([(1, "web"), (2, "mobile")], "id bigint, channel string")
    checks = [Check("t.unique.id", "t", "unique", "id"),
              Check("t.accepted_values.channel", "t", "accepted_values", "channel", ("web", "mobile"))]
    assert [r.failures for r in check_suite(spark, {"t": df}, checks).collect()] == [0, 0]


def test_reconciliation_modes(spark):
    # each order has lines totalling 100.00
    lines = spark.createDataFrame([(o, Decimal("60.00")) for o in range(1, 6)] +
                                  [(o, Decimal("40.00")) for o in range(1, 6)],
                                  "order_id bigint, net_amount decimal(18,2)")
    orders = spark.createDataFrame([(1, "delivered"), (2, "delivered"), (3, "cancelled"), (4, "delivered"),
                                    (5, "delivered")], "order_id bigint, order_status string")
    pays = spark.createDataFrame(
        [(11, 1, Decimal("100.01")), (12, 2, Decimal("100.02")), (13, 3, Decimal("50.00")),
         (15, 5, Decimal("60.00")), (16, 5, Decimal("40.00"))],
        "payment_id bigint, order_id bigint, amount decimal(10,2)")
    default = sorted((r.order_id, r.payment_id) for r in reconcile(lines, pays, orders).collect())
    assert default == [(2, 12), (5, 15), (5, 16)]
    complete = sorted(r.order_id for r in reconcile(lines, pays, orders, complete=True).collect())
    assert complete == [2, 4]


def test_history_issues(spark):
    schema = "history_id bigint, customer_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"

    def d(day):
        return datetime(2024, 1, day)

    rows = [(1, 1, d(1), d(10)), (2, 1, d(5), d(20)),     # overlap
            (3, 1, d(25), None),                          # gap after 20
            (4, 1, d(26), None),                          # overlap (earlier open) + multiple open
            (5, 2, d(3), d(3)),                           # inverted
            (6, 3, d(1), d(2)), (7, 3, d(2), None)]       # clean
    got = sorted((r.history_id, r.issue) for r in
                 check_history(spark.createDataFrame(rows, schema), "customer_id", "history_id").collect())
    assert got == [(2, "overlap"), (3, "gap"), (3, "multiple_open"), (4, "multiple_open"), (4, "overlap"),
                   (5, "inverted")]


def test_mask_pii_ignores_case_and_padding(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([(1, " Jo@Mail.test "), (2, "jo@mail.test"), (3, None)], "id bigint, email string")
    out = {r.id: r.email_hash for r in mask_pii(df, [], {"email": "email_hash"}, "pii-salt:").collect()}
    assert out[1] == out[2] and out[3] is None and len(out[1]) == 64


def test_contract_report(spark):
    good = spark.createDataFrame([(1, "a", "b")], "employee_id bigint, first_name string, last_name string")
    report = schema_contract_report(spark, "employees", good, SCHEMAS["employees"],
                                    ["employee_id", "first_name", "last_name", "role", "region"])
    rows = {r.column_name: r for r in report.collect()}
    assert rows["employee_id"].ok and not rows["role"].ok and rows["role"].actual_type is None
    with pytest.raises(Exception):
        enforce_contract(report)
