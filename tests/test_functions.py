"""Column expressions: money, keys, calendar and seeded draws."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.money import line_amount, round_cents, times_cost
from starmart.plans.warehouse import customer_key, dim_date


def test_line_measures(spark):
    rows = [(3, "10.05", "10", "6.00"), (1, "0.25", "50", "0.20"), (2, "50.00", "100", "30.00"),
            (1, "5.00", "0", None), (1, "1.00", None, "1.00"), (-2, "3.00", "150", "1.00")]
    df = spark.createDataFrame(rows, "q int, p string, d string, c string").select(
        "q", F.col("p").cast("decimal(10,2)").alias("p"), F.col("d").cast("decimal(5,2)").alias("d"),
        F.col("c").cast("decimal(10,2)").alias("c"))
    out = df.select(line_amount("q", "p", "d").alias("net")).withColumn("x", F.lit(1))
    out = df.select(line_amount("q", "p", "d").alias("net"), round_cents(times_cost("q", "c")).alias("cost"),
                    round_cents(line_amount("q", "p", "d") - times_cost("q", "c")).alias("margin")).collect()
    got = [(r.net, r.cost, r.margin) for r in out]
    assert got[0] == (Decimal("27.14"), Decimal("18.00"), Decimal("9.14"))
    assert got[1] == (Decimal("0.13"), Decimal("0.20"), Decimal("-0.07"))
    assert got[2] == (Decimal("0.00"), Decimal("60.00"), Decimal("-60.00"))
    assert got[3] == (Decimal("5.00"), None, None)
    assert got[4][0] is None
    # a discount above 100 on a negative quantity: exact arithmetic, sign kept
    assert got[5][0] == Decimal("3.00")


def test_half_away_from_zero(spark):
    df = spark.createDataFrame([("0.125",), ("-0.125",)], "v string").select(F.col("v").cast("decimal(10,3)").alias("v"))
    assert [r[0] for r in df.select(round_cents("v")).collect()] == [Decimal("0.13"), Decimal("-0.13")]


def test_keys(spark):
    df = spark.createDataFrame([(1,)], "product_id bigint")
    assert df.select(surrogate_key("product_id")).first()[0] == "c4ca4238a0b923820dcc509a6f75849b"
    v = spark.sql("SELECT 1L AS customer_id, TIMESTAMP_NTZ'2024-01-01 08:00:00' AS valid_from")
    assert v.select(customer_key()).first()[0] == "d60972788855bbbdfd53a2c6e2b2086e"
    nulls = spark.createDataFrame([(None,)], "product_id bigint")
    assert nulls.select(surrogate_key("product_id")).first()[0] is None


def test_calendar(spark):
    cal = {r.date_day: r for r in dim_date(spark).collect()}
    assert min(cal) == date(2023, 1, 1) and max(cal) == date(2025, 4, 1)
    a = cal[date(2023, 1, 1)]
    assert (a.date_key, a.year, a.quarter, a.month_name, a.iso_week, a.day_of_week, a.day_name, a.is_weekend) == \
        (20230101, 2023, 1, "January", 52, 7, "Sunday", True)
    b = cal[date(2024, 2, 29)]
    assert (b.date_key, b.quarter, b.month_name, b.iso_week, b.day_of_week, b.day_name, b.is_weekend) == \
        (20240229, 1, "February", 9, 4, "Thursday", False)
    c = cal[date(2024, 12, 30)]
    assert (c.iso_week, c.day_of_week, c.day_name, c.quarter, c.month_name) == (1, 1, "Monday", 4, "December")


def test_seeded_draw_is_layout_independent(spark):
    from starmart.functions.draws import seeded_draw
    a = spark.range(1, 200, numPartitions=1).select("id", seeded_draw(42, "order_id", "id").alias("d"))
    b = spark.range(1, 200, numPartitions=7).select("id", seeded_draw(42, "order_id", "id").alias("d"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert all(0 <= r.d < 2 ** 32 for r in a.collect())


def test_hash_diff_and_key_text(spark):
    import hashlib
    from pyspark.sql import types as T
    from starmart.functions.keys import hash_diff, key_text
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    got = df.select(hash_diff("x", "y", "z")).first()[0]
    assert got == hashlib.md5(b"a||c").hexdigest()            # NULL written as empty text
    ts = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-01 08:00:00.5' AS t")
    assert ts.select(key_text("t", T.TimestampNTZType())).first()[0] == "2024-01-01 08:00:00"
