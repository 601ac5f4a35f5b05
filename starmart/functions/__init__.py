"""Column expressions used across the warehouse.

All are built-in Spark SQL expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from starmart.functions.dates import (date_key, month_start, month_name, day_name,
                                      iso_day_of_week, timestamp_to_text)
from starmart.functions.draws import seeded_draw
from starmart.functions.keys import hash_diff, surrogate_key
from starmart.functions.money import line_amount, line_amount_exact, round_cents

__all__ = [
    "date_key", "month_start", "month_name", "day_name", "iso_day_of_week",
    "timestamp_to_text", "seeded_draw", "hash_diff", "surrogate_key",
    "line_amount", "line_amount_exact", "round_cents",
]
