"""Seeded sample data for the shop's source tables, at any size.

The shop is told as the story of its customers: each signs up in some town,
may move house, and orders as often as its appetite says, so a few customers
place much of the orders.  An order's age decides how far it has come, its
basket grows with the customer's appetite, and products sell by popularity.
:func:`generate_sample_source` sizes the shop like the tables in a folder.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, ntz_literal
from starmart.functions.draws import uniform
from starmart.functions.money import MONEY, line_amount
from starmart.operators.joins import join_aggregated, lateral_expand
from starmart.operators.synth import chance, generate_table, pick
from starmart.session import run_dir
from starmart.sources.schemas import CUSTOMER_SEGMENTS, ORDER_CHANNELS, PAYMENT_METHODS, SCHEMAS
from starmart.sources.tables import read_source

#: Invented towns and the invented country of each.
TOWNS = {"Brackwater": "Estmark", "Dunholm": "Estmark", "Ferrow": "Kalvia", "Ostergate": "Kalvia",
         "Pellin": "Kalvia", "Quarrel Bay": "Sorrenland", "Tamsin": "Sorrenland", "Vexford": "Umbria Minor"}
COUNTRIES = sorted(set(TOWNS.values()))
#: Product lines: kinds of product, typical price and cost as a share of the price.
LINES = {"Garden": (["Tools", "Seeds"], 24, 0.55), "Kitchen": (["Pans", "Knives", "Storage"], 38, 0.6),
         "Music": (["Strings", "Keys"], 210, 0.7), "Outdoor": (["Tents", "Packs"], 95, 0.65)}
SYLLABLES = ["ba", "den", "fi", "gor", "la", "mi", "nor", "pe", "ru", "sol", "ta", "wyn"]


def _name(seed: int, part: str, key: Column) -> Column:
    """An invented name of three syllables."""
    return F.initcap(F.concat(*[pick(seed, f"{part}{i}", key, SYLLABLES) for i in range(3)]))


def _rank(u: Column, n: int, skew: float) -> Column:
    """An id from 1 to ``n`` for a uniform draw; low ids come up more often with more ``skew``."""
    return F.least(F.floor(F.pow(u, skew) * n) + 1, F.lit(n)).cast("bigint")


def _days(start: Column, days: Column) -> Column:
    return F.timestamp_add("SECOND", F.floor(days * 86400).cast("bigint"), start)


def _customers(spark: SparkSession, n: int, seed: int, opened: Column, closed: Column, days: int) -> DataFrame:
    towns = F.create_map(*[F.lit(x) for pair in TOWNS.items() for x in pair])
    people = generate_table(spark, n, {
        "first_name": lambda k: _name(seed, "given", k), "last_name": lambda k: _name(seed, "family", k),
        "city": lambda k: pick(seed, "town", k, list(TOWNS)),
        "segment": lambda k: F.element_at(F.array(*map(F.lit, CUSTOMER_SEGMENTS)),
                                          F.when(uniform(seed, "kind", k) < 0.7, 1).otherwise(2 + (k % 2).cast("int"))),
        # The shop grows: sign-ups thicken towards the end.
        "created_at": lambda k: _days(opened, F.sqrt(uniform(seed, "signup", k)) * days),
    }, "customer_id")
    return people.withColumns({
        "email": F.lower(F.concat("first_name", F.lit("."), "last_name", F.col("customer_id").cast("string"), F.lit("@mail.example"))),
        "country": towns[F.col("city")], "updated_at": F.col("created_at"), "extracted_at": closed})


def _addresses(people: DataFrame, seed: int, closed: Column) -> DataFrame:
    """One row per home: a customer stays 400 days on average before the next move, at most five times."""
    key = F.col("customer_id")
    lived = F.datediff(closed, "created_at")
    homes = lateral_expand(people, F.least(F.lit(5), 1 + F.floor(lived * uniform(seed, "restless", key) / 200)), "home")
    count = F.count("*").over(Window.partitionBy("customer_id"))
    spell = lived / count
    towns = F.create_map(*[F.lit(x) for pair in TOWNS.items() for x in pair])
    home = F.concat_ws("/", key.cast("string"), F.col("home").cast("string"))
    return (homes.withColumns({"last": count == F.col("home"), "spell": spell})
            .withColumn("city", F.when(F.col("last"), F.col("city")).otherwise(pick(seed, "home", home, list(TOWNS))))
            .select((key * 8 + F.col("home")).alias("history_id"), "customer_id", "city", towns[F.col("city")].alias("country"),
                    "segment", _days(F.col("created_at"), F.col("spell") * (F.col("home") - 1)).alias("valid_from"),
                    F.when(~F.col("last"), _days(F.col("created_at"), F.col("spell") * F.col("home"))).alias("valid_to")))


def _products(spark: SparkSession, n: int, seed: int, opened: Column) -> DataFrame:
    items = generate_table(spark, n, {"category": lambda k: pick(seed, "line", k, list(LINES))}, "product_id")
    kinds = F.create_map(*[x for c, (k, _, _) in LINES.items() for x in (F.lit(c), F.array(*map(F.lit, k)))])[F.col("category")]
    typical = F.create_map(*[F.lit(x) for c, (_, price, _) in LINES.items() for x in (c, float(price))])[F.col("category")]
    share = F.create_map(*[F.lit(x) for c, (_, _, cost) in LINES.items() for x in (c, cost)])[F.col("category")]
    key = F.col("product_id")
    return (items.withColumn("subcategory", F.element_at(kinds, (key % F.size(kinds) + 1).cast("int")))
            # Prices spread from a third to three times the line's typical price.
            .withColumn("unit_price", F.round(typical * F.pow(F.lit(3.0), uniform(seed, "price", key) * 2 - 1), 2).cast("decimal(10,2)"))
            .withColumns({"unit_cost": F.round(F.col("unit_price") * share, 2).cast("decimal(10,2)"),
                          "sku": F.concat(F.upper(F.substring("category", 1, 2)), F.lit("."), key.cast("string")),
                          "product_name": F.concat_ws(" ", _name(seed, "brand", key), "subcategory"),
                          "is_active": ~chance(seed, "retired", key, 0.08), "created_at": opened, "updated_at": opened}))


def generate_shop(spark: SparkSession, out_dir: str, customers: int, products: int, employees: int,
                  orders: int, seed: int = 42, start: date = date(2023, 1, 1), days: int = 730,
                  loaded_at: datetime = datetime(2025, 1, 1)) -> dict[str, str]:
    """Write the seven generated tables below ``out_dir``; returns their paths.

    The same arguments give the same rows, however the work is partitioned.
    """
    opened, closed = date_literal(start).cast("timestamp_ntz"), ntz_literal(loaded_at)
    people = _customers(spark, customers, seed, opened, closed, days)
    goods = _products(spark, products, seed, opened)
    staff = generate_table(spark, employees, {
        "first_name": lambda k: _name(seed, "staff given", k), "last_name": lambda k: _name(seed, "staff family", k),
        "role": lambda k: F.when(k % 5 == 0, "team_lead").otherwise("adviser"),
        "region": lambda k: F.element_at(F.array(*map(F.lit, ("AMER", "APAC", "EMEA", "LATAM"))), (k % 4 + 1).cast("int")),
    }, "employee_id")

    sales = generate_table(spark, orders, {
        "customer_id": lambda k: _rank(uniform(seed, "buyer", k), customers, 1.8),
        "channel": lambda k: pick(seed, "channel", k, ORDER_CHANNELS),
        "order_date": lambda k: F.date_add(date_literal(start), F.floor(F.sqrt(uniform(seed, "ordered", k)) * days).cast("int")),
        "luck": lambda k: uniform(seed, "course", k),
    }, "order_id")
    age = F.datediff(closed, "order_date")
    sales = sales.withColumns({
        # Nobody advises in the web shop; elsewhere every customer has one adviser.
        "employee_id": F.when(F.col("channel") != "web", F.col("customer_id") % employees + 1),
        "order_status": F.when(F.col("luck") < 0.06, "cancelled").when(age < 3, "pending").when(age < 9, "shipped")
        .when(F.col("luck") > 0.93, "returned").otherwise("delivered"),
        "created_at": F.col("order_date").cast("timestamp_ntz")})
    sales = sales.withColumns({
        "ship_date": F.when(F.col("order_status").isin("shipped", "delivered", "returned"), F.date_add("order_date", F.when(
            F.col("channel") == "store", 0).otherwise(2))), "updated_at": F.col("created_at")})

    basket = 1 + F.floor(3 * F.pow(uniform(seed, "basket", "order_id"), 2))
    item = F.concat_ws("/", F.col("order_id").cast("string"), F.col("n").cast("string"))
    lines = lateral_expand(sales.select("order_id"), basket, "n").select(
        (F.col("order_id") * 8 + F.col("n")).alias("order_item_id"), "order_id",
        _rank(uniform(seed, "article", item), products, 2.5).alias("product_id"),
        F.ceil(1 / (0.1 + uniform(seed, "pieces", item))).cast("int").alias("quantity"))
    # Discounts are for quantity.
    discount = F.when(F.col("quantity") >= 8, 12).when(F.col("quantity") >= 4, 6).otherwise(0).cast("decimal(5,2)")
    lines = lines.withColumn("discount_pct", discount).join(goods.select("product_id", "unit_price"), "product_id")

    due = lines.withColumn("due", line_amount("quantity", "unit_price", "discount_pct"))
    paid = join_aggregated(sales.where("order_status <> 'cancelled'"), due, "order_id", {"amount": F.sum("due")})
    payments = paid.select(
        F.col("order_id").alias("payment_id"), "order_id", F.coalesce("amount", F.lit(0).cast(MONEY)).alias("amount"),
        pick(seed, "means", "customer_id", PAYMENT_METHODS).alias("payment_method"),
        _days(F.col("created_at"), uniform(seed, "paid", "order_id")).alias("paid_at"))

    tables = {"customer_extracts": people, "address_history": _addresses(people, seed, closed), "products": goods,
              "employees": staff, "shop_orders": sales, "order_lines": lines, "payments": payments}
    paths = {name: f"{out_dir}/{name}.parquet" for name in tables}
    for name, df in tables.items():
        df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]).write.mode("overwrite").parquet(paths[name])
    return paths


def generate_sample_source(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                           seed: int = 42) -> DataFrame:
    """Generate the seven source tables sized like those in ``source_dir``.

    Returns one row per generated table with its row count.
    """
    def size(table: str, key: str) -> int:
        return max(1, read_source(spark, source_dir, table).select(key).distinct().count())

    paths = generate_shop(spark, out_dir or run_dir(spark, "sample_source"), size("customer_extracts", "customer_id"),
                          size("products", "product_id"), size("employees", "employee_id"), size("shop_orders", "order_id"), seed)
    counts = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
