"""Declared schemas of the shop's raw source tables.

Keys are 64-bit integers, money is ``decimal(10,2)``, percentages
``decimal(5,2)`` and timestamps carry no zone.  ``NOT_NULL`` lists the columns
the shop's database declares NOT NULL; the data contract checks enforce them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_PCT = T.DecimalType(5, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_ORDER_COLS = (
    ("order_id", _L), ("customer_id", _L), ("employee_id", _L),
    ("order_status", _S), ("order_date", _D), ("ship_date", _D),
    ("channel", _S), ("created_at", _TS), ("updated_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "customer_extracts": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("city", _S), ("country", _S), ("segment", _S), ("created_at", _TS),
        ("updated_at", _TS), ("extracted_at", _TS)),
    "address_history": _schema(
        ("history_id", _L), ("customer_id", _L), ("city", _S), ("country", _S),
        ("segment", _S), ("valid_from", _TS), ("valid_to", _TS)),
    "products": _schema(
        ("product_id", _L), ("sku", _S), ("product_name", _S), ("category", _S),
        ("subcategory", _S), ("unit_cost", _MONEY), ("unit_price", _MONEY),
        ("is_active", _B), ("created_at", _TS), ("updated_at", _TS)),
    "employees": _schema(
        ("employee_id", _L), ("first_name", _S), ("last_name", _S), ("role", _S),
        ("region", _S)),
    "country_regions": _schema(("country", _S), ("region", _S)),
    "shop_orders": _schema(*_ORDER_COLS),
    "order_lines": _schema(
        ("order_item_id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
        ("unit_price", _MONEY), ("discount_pct", _PCT)),
    "payments": _schema(
        ("payment_id", _L), ("order_id", _L), ("payment_method", _S),
        ("amount", _MONEY), ("paid_at", _TS)),
    "order_changes": _schema(
        ("seq", _L), ("op", _S), *_ORDER_COLS, ("captured_at", _TS)),
    "page_views": _schema(
        ("view_id", _L), ("viewed_at", _TS), ("received_at", _TS), ("session_id", _S),
        ("customer_id", _L), ("product_id", _L), ("page_path", _S), ("channel", _S),
        ("referrer", _S)),
    "stock_counts": _schema(
        ("count_id", _L), ("product_id", _L), ("warehouse", _S), ("counted_on", _D),
        ("on_hand", _I), ("counted_at", _TS)),
}

#: The order of columns of the orders table, shared by the extract and the change log.
ORDER_COLUMNS = [c for c, _ in _ORDER_COLS]

#: The seven tables of the shop's operational database.
DATABASE_TABLES = [
    "customer_extracts", "address_history", "products", "employees",
    "shop_orders", "order_lines", "payments",
]

#: Columns the shop's database declares NOT NULL (every column not listed as
#: nullable in the table description).
NULLABLE: dict[str, set[str]] = {
    "customer_extracts": {"city", "country"},
    "products": {"subcategory"},
    "shop_orders": {"employee_id", "ship_date"},
    "address_history": {"city", "country", "valid_to"},
}

NOT_NULL: dict[str, list[str]] = {
    t: [f.name for f in SCHEMAS[t].fields if f.name not in NULLABLE.get(t, set())]
    for t in DATABASE_TABLES
}

#: Accepted values of the shop's enumerated columns.
ORDER_STATUSES = ["delivered", "shipped", "pending", "cancelled", "returned"]
ORDER_CHANNELS = ["web", "mobile", "store", "phone"]
CUSTOMER_SEGMENTS = ["consumer", "small_business", "enterprise"]
PAYMENT_METHODS = ["credit_card", "paypal", "gift_card", "bank_transfer"]
