"""Exact money arithmetic.

Money never passes through floating point.  A discounted line amount is
``quantity * unit_price * (100 - discount_pct) * 0.01``: every factor is a
decimal, the product is exact (scale 6), and rounding to cents is half away
from zero (Spark's ``round`` on decimals).  Multiplying by ``0.01`` instead of
dividing by 100 keeps the result a decimal with a fixed scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
EXACT = "decimal(28,6)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount_exact(quantity: Column | str, unit_price: Column | str,
                      discount_pct: Column | str) -> Column:
    """Unrounded discounted amount, ``decimal(28,6)``; NULL when any input is NULL."""
    q = _c(quantity).cast("decimal(10,0)")
    return (q * _c(unit_price) * (F.lit(100) - _c(discount_pct)) * F.lit(0.01).cast("decimal(2,2)")).cast(EXACT)


def round_cents(c: Column | str) -> Column:
    """Round to two decimals, half away from zero, as ``decimal(18,2)``."""
    return F.round(_c(c), 2).cast(MONEY)


def line_amount(quantity: Column | str, unit_price: Column | str,
                discount_pct: Column | str) -> Column:
    """Discounted line amount rounded to cents, ``decimal(18,2)``."""
    return round_cents(line_amount_exact(quantity, unit_price, discount_pct))


def times_cost(quantity: Column | str, unit_cost: Column | str) -> Column:
    """Exact ``quantity * unit_cost`` (no rounding)."""
    return _c(quantity).cast("decimal(10,0)") * _c(unit_cost)
