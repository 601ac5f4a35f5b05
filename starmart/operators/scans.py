"""Running aggregates within a key that stay parallel when one key is huge.

A window ``PARTITION BY key ORDER BY ...`` puts every row of a key in one
task.  :func:`exclusive_prefix` computes the same running aggregate over the
*earlier* rows of each key in two levels:

1. each row's block is computed from the row itself, so every use of the
   frame agrees on it, and a key with many rows is cut into many blocks;
2. within each (key, block) a window gives the running value, and each
   block's total is one row;
3. a window over the block totals of each key (one row per block) carries
   the values of all earlier blocks, which are joined back and combined.

Supported aggregates are associative: ``max``, ``min`` and ``sum``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}


def time_block(at: str, days: int = 90, descending: bool = False) -> Column:
    """Block number of a date or timestamp column: its span of ``days`` days."""
    number = F.floor(F.unix_date(F.to_date(at)) / F.lit(days))
    return -number if descending else number


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
    pick = F.greatest if kind == "max" else F.least
    return pick(carried, local)


def exclusive_prefix(df: DataFrame, key: str | Sequence[str], order: Sequence[Column | str],
                     aggs: Mapping[str, tuple[str, Column]], block: Column) -> DataFrame:
    """``df`` with, per row, aggregates over the earlier rows of its ``key``.

    ``key`` names the key columns, which must not be NULL; an empty list makes
    the whole frame one group.  ``aggs`` maps an output column to ``(kind,
    expression)`` with kind ``max``, ``min`` or ``sum``; rows are ordered by
    ``order`` (column names or sort columns such as ``F.col("t").desc()``,
    which must order a key's rows totally).  ``block`` is a deterministic,
    non-NULL expression over the row that never falls along ``order``, such
    as :func:`time_block`; it sets how finely a key is cut, never the result.
    A row without earlier rows gets NULL for ``max``/``min`` and 0 for
    ``sum``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cut = df.withColumns({"__blk": block} | {f"__v_{name}": expr for name, (_, expr) in aggs.items()})
    earlier = Window.partitionBy(*keys, "__blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = cut.withColumns({f"__l_{name}": _AGGS[kind](f"__v_{name}").over(earlier)
                             for name, (kind, _) in aggs.items()})
    totals = cut.groupBy(*keys, "__blk").agg(*[_AGGS[kind](f"__v_{name}").alias(f"__t_{name}")
                                               for name, (kind, _) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, "__blk", *[_AGGS[kind](f"__t_{name}").over(before).alias(f"__c_{name}")
                                            for name, (kind, _) in aggs.items()])
    joined = local.join(carry, [*keys, "__blk"], "left")
    out = joined.withColumns({name: _combine(kind, F.col(f"__c_{name}"), F.col(f"__l_{name}"))
                              for name, (kind, _) in aggs.items()})
    return out.select(*df.columns, *aggs.keys())
