"""Slowly changing dimension operators."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.history import (as_of, run_snapshots, scd0_first_seen, scd2_from_changes,
                                        scd2_from_extracts, scd2_snapshot, scd3_previous,
                                        scd6_with_current, version_changes)
from starmart.plans.warehouse import customer_history, dim_customers

EX = ("customer_id bigint, first_name string, last_name string, email string, city string, "
      "country string, segment string, extracted_at timestamp_ntz")
T1, T2, T3 = datetime(2024, 1, 1, 6), datetime(2024, 2, 1, 6), datetime(2024, 3, 1, 6)
TRACKED = ["email", "city", "country", "segment"]
NAMES = ["first_name", "last_name"]


def _extracts(spark):
    rows = [
        # 1: unchanged in every run, repeated row in run 1
        (1, "Ann", "Lee", "a@x.io", "Oslo", "Norway", "consumer", T1),
        (1, "Ann", "Lee", "a@x.io", "Oslo", "Norway", "consumer", T1),
        (1, "Ann", "Lee", "a@x.io", "Oslo", "Norway", "consumer", T2),
        # 2: city A -> B -> A
        (2, "Bo", "Ek", "b@x.io", "A", "Sweden", "consumer", T1),
        (2, "Bo", "Ek", "b@x.io", "B", "Sweden", "consumer", T2),
        (2, "Bo", "Ek", "b@x.io", "A", "Sweden", "consumer", T3),
        # 3: email changes case only, then a name change alone
        (3, "Cy", "Ng", "c@x.io", "Rome", "Italy", "enterprise", T1),
        (3, "Cy", "Ng", "C@x.io", "Rome", "Italy", "enterprise", T2),
        (3, "Cyd", "Ng", "C@x.io", "Rome", "Italy", "enterprise", T3),
        # 4: city to NULL and back; vanishes in run 3
        (4, "Di", "Al", "d@x.io", "Bonn", None, "consumer", T1),
        (4, "Di", "Al", "d@x.io", None, None, "consumer", T2),
        # 5: appears in run 3 only
        (5, "Ed", "Yu", "e@x.io", "Lima", "Peru", "small_business", T3),
    ]
    return spark.createDataFrame(rows, EX)


def _versions(df):
    return sorted((r.customer_id, r.valid_from, r.valid_to, r.city, r.email, r.first_name) for r in df.collect())


def test_batch_history_rules(spark):
    hist = scd2_from_extracts(_extracts(spark), "customer_id", "extracted_at", TRACKED, NAMES)
    v = _versions(hist)
    assert [x for x in v if x[0] == 1] == [(1, T1, None, "Oslo", "a@x.io", "Ann")]
    assert [x[1:4] for x in v if x[0] == 2] == [(T1, T2, "A"), (T2, T3, "B"), (T3, None, "A")]
    # case-only email change opens a version; a name change alone does not
    assert [x[1:] for x in v if x[0] == 3] == [(T1, T2, "Rome", "c@x.io", "Cy"), (T2, None, "Rome", "C@x.io", "Cy")]
    # a change to NULL counts; a vanished key stays open
    assert [x[1:4] for x in v if x[0] == 4] == [(T1, T2, "Bonn"), (T2, None, None)]
    assert [x[1:3] for x in v if x[0] == 5] == [(T3, None)]
    opens = hist.where(F.col("valid_to").isNull()).groupBy("customer_id").count().collect()
    assert all(r["count"] == 1 for r in opens) and len(opens) == 5


def test_run_by_run_equals_batch_and_restarts(spark, scratch):
    ex = _extracts(spark)
    batch = _versions(scd2_from_extracts(ex, "customer_id", "extracted_at", TRACKED, NAMES))
    state = f"{scratch}/snap"
    first = run_snapshots(spark, ex, state, "customer_id", "extracted_at", TRACKED, NAMES, until=T2)
    assert first.where(F.col("valid_from") > T2).count() == 0
    resumed = run_snapshots(spark, ex, state, "customer_id", "extracted_at", TRACKED, NAMES)
    assert _versions(resumed) == batch
    again = run_snapshots(spark, ex, state, "customer_id", "extracted_at", TRACKED, NAMES)
    assert _versions(again) == batch


def test_snapshot_rejects_old_run(spark):
    ex = _extracts(spark)
    hist = scd2_from_extracts(ex, "customer_id", "extracted_at", TRACKED, NAMES)
    with pytest.raises(ValueError):
        scd2_snapshot(hist, ex.where(F.col("extracted_at") == T3), "customer_id", TRACKED, T3, NAMES)


def test_snapshot_rejects_conflicting_rows(spark):
    rows = [(9, "X", "Y", "x@x.io", "P", "Q", "consumer", T1), (9, "X", "Y", "x@x.io", "R", "Q", "consumer", T1)]
    ex = spark.createDataFrame(rows, EX)
    empty = spark.createDataFrame([], "customer_id bigint, first_name string, last_name string, email string, "
                                      "city string, country string, segment string, valid_from timestamp_ntz, "
                                      "valid_to timestamp_ntz")
    with pytest.raises(Exception):
        scd2_snapshot(empty, ex, "customer_id", TRACKED, T1, NAMES).collect()


def test_history_readers(spark):
    regions = spark.createDataFrame([("Norway", "EMEA"), ("Sweden", "EMEA")], "country string, region string")
    hist = customer_history(_extracts(spark))
    dim = dim_customers(hist, regions)
    at = {r.customer_id: r.city for r in as_of(dim, datetime(2024, 2, 15)).collect()}
    assert at == {1: "Oslo", 2: "B", 3: "Rome", 4: None}
    reg = {r.customer_id: r.region for r in dim.where("is_current").collect()}
    assert reg[1] == "EMEA" and reg[3] == "Unknown" and reg[4] == "Unknown"
    prev = {r.customer_id: (r.current_city, r.previous_city) for r in
            scd3_previous(dim, "customer_id", "city").collect()}
    assert prev[2] == ("A", "B") and prev[1] == ("Oslo", None) and prev[4] == (None, "Bonn")
    six = scd6_with_current(dim.select("customer_id", "city", "valid_from", "valid_to"), "customer_id", ["city"])
    assert {r.current_city for r in six.where("customer_id = 2").collect()} == {"A"}
    moves = version_changes(dim, "customer_id", ["city", "country"]).collect()
    assert sorted((r.customer_id, r.from_city, r.to_city) for r in moves) == \
        [(2, "A", "B"), (2, "B", "A"), (4, "Bonn", None)]


def test_first_seen_keeps_null(spark):
    first = {r.customer_id: r for r in scd0_first_seen(_extracts(spark), "customer_id", "extracted_at",
                                                       ["city", "email"]).collect()}
    assert first[4].city == "Bonn" and first[3].email == "c@x.io" and first[5].extracted_at == T3


def test_versions_from_change_feed(spark):
    schema = ("history_id bigint, customer_id bigint, city string, country string, segment string, "
              "valid_from timestamp_ntz, valid_to timestamp_ntz")
    rows = [
        (1, 1, "A", "X", "s", T1, T3),        # recorded end is ignored
        (2, 1, "A", "X", "s", T2, None),      # no-op: same values
        (3, 1, "B", "X", "s", T3, None),
        (4, 1, "C", "X", "s", T3, None),      # same start: greatest history id wins
        (5, 2, None, None, "s", T1, None),
        (6, 2, None, None, "s", T2, T1),      # no-op with NULLs (and an inverted range)
    ]
    out = scd2_from_changes(spark.createDataFrame(rows, schema), "customer_id", "valid_from",
                            ["city", "country", "segment"], "history_id")
    got = sorted((r.customer_id, r.city, r.valid_from, r.valid_to) for r in out.collect())
    assert got == [(1, "A", T1, T3), (1, "C", T3, None), (2, None, T1, None)]


def _brute_history(rows):
    """Type 2 versions by applying runs one at a time in plain Python."""
    by_run = {}
    for r in set(rows):
        by_run.setdefault(r[-1], []).append(r)
    open_, closed = {}, []
    for run in sorted(by_run):
        for r in by_run[run]:
            k, names, tracked = r[0], r[1:3], r[3:7]
            cur = open_.get(k)
            if cur is None:
                open_[k] = (names, tracked, run)
            elif cur[1] != tracked:
                closed.append((k, cur[2], run, cur[1][1]))
                open_[k] = (names, tracked, run)
    return sorted(closed + [(k, v[2], None, v[1][1]) for k, v in open_.items()])


@pytest.mark.parametrize("seed", [11, 12])
def test_random_extracts_three_ways(spark, scratch, seed):
    import random
    rnd = random.Random(seed)
    runs = [datetime(2024, m, 1, 6) for m in (1, 3, 5, 7)]
    rows = []
    for k in range(1, 40):
        city = rnd.choice(["A", "B", None])
        email = f"u{k}@x.io"
        for run in runs:
            if rnd.random() < 0.2:
                continue                                   # absent from this run
            if rnd.random() < 0.3:
                city = rnd.choice(["A", "B", "b", None])
            if rnd.random() < 0.1:
                email = email.upper()
            row = (k, "F", rnd.choice(["L", "M"]), email, city, "C", "consumer", run)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)                           # exact repeat
    ex = spark.createDataFrame(rows, EX)
    want = _brute_history(rows)
    batch = scd2_from_extracts(ex, "customer_id", "extracted_at", TRACKED, NAMES)
    staged = run_snapshots(spark, ex, f"{scratch}/s{seed}", "customer_id", "extracted_at", TRACKED, NAMES,
                           compact_every=2)
    for df in (batch, staged):
        got = sorted((r.customer_id, r.valid_from, r.valid_to, r.city) for r in df.collect())
        assert got == want


def test_type0_retain_and_type4_split(spark):
    from starmart.operators.history import scd0_retain, scd4_split
    dim = spark.createDataFrame([(1, None), (2, "b")], "k int, v string")
    ext = spark.createDataFrame([(1, "a"), (2, "z"), (3, "c"), (3, "c")], "k int, v string")
    out = sorted(tuple(r) for r in scd0_retain(dim, ext, "k", ["v"]).collect())
    assert out == [(1, None), (2, "b"), (3, "c")]          # the stored value wins, even NULL
    hist = scd2_from_extracts(_extracts(spark), "customer_id", "extracted_at", TRACKED, NAMES)
    current, full = scd4_split(hist)
    assert current.count() == 5 and full.count() == hist.count()
    assert current.join(full, ["customer_id", "valid_from"], "left_anti").count() == 0
