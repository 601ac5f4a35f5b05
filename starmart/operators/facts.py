"""Fact table patterns beyond the transaction grain.

* :func:`periodic_snapshot` - one row per entity and period, idle periods
  included, with a running total.
* :func:`accumulating_snapshot` - one row per process instance with
  milestone date keys and the lags between them.
* :func:`factless_fact` - key-only event rows.
* :func:`snowflake_dimension` - moves attributes into a sub-dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_literal, month_start
from starmart.functions.keys import surrogate_key


def periodic_snapshot(events: DataFrame, entity: str, at: str, measure: str, last_month: date,
                      out_measure: str, out_running: str, zero: Column | None = None) -> DataFrame:
    """Monthly snapshot per entity from its first event month to ``last_month``.

    Events are rolled up to (entity, month) first (a partial aggregation);
    each entity's months are then generated from its first month, idle months
    get ``zero``, and a running sum per entity follows the months.  The grid
    per entity is bounded by the number of months in the window.
    """
    zero = zero if zero is not None else F.lit(0)
    monthly = events.groupBy(entity, month_start(at).alias("month")).agg(F.sum(measure).alias("__m"))
    first = monthly.groupBy(entity).agg(F.min("month").alias("__first"))
    end = date_literal(last_month)
    months = first.select(entity, F.explode(
        F.when(F.col("__first") <= end, F.sequence("__first", end, F.expr("INTERVAL 1 MONTH")))).alias("month"))
    grid = months.join(monthly, [entity, "month"], "left")
    value = F.coalesce(F.col("__m"), zero)
    w = Window.partitionBy(entity).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.select(entity, "month", value.alias(out_measure),
                       F.sum(value).over(w).alias(out_running))


def accumulating_snapshot(process: DataFrame, key: str, milestones: Mapping[str, Column],
                          lags: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Milestone date keys and day lags per process row.

    ``milestones`` maps an output name to a date column; each gets a
    ``<name>_key`` (``yyyyMMdd``).  ``lags`` maps an output name to
    ``(from_milestone, to_milestone)`` and gives whole days, NULL when either
    milestone is missing.
    """
    with_dates = process.withColumns({f"__{n}": c for n, c in milestones.items()})
    cols = [F.col(key)]
    cols += [date_key(f"__{n}").alias(f"{n}_key") for n in milestones]
    cols += [F.datediff(F.col(f"__{b}"), F.col(f"__{a}")).cast("int").alias(n) for n, (a, b) in lags.items()]
    keep = [c for c in process.columns if c != key]
    return with_dates.select(*cols, *keep)


def factless_fact(events: DataFrame, id_col: str, keys: Sequence[Column]) -> DataFrame:
    """Key-only rows, one per distinct event id."""
    return events.dropDuplicates([id_col]).select(id_col, *keys)


def snowflake_dimension(dim: DataFrame, cols: Sequence[str], sub_key: str,
                        count_col: str = "rows") -> tuple[DataFrame, DataFrame]:
    """Split ``cols`` of ``dim`` into a sub-dimension keyed by md5 of the values.

    Returns ``(sub_dimension, dimension)``: the sub-dimension has one row per
    distinct value combination with ``count_col`` rows of ``dim`` using it;
    the dimension drops ``cols`` and carries ``sub_key`` instead.  The key is
    computed from the values, so no join is needed to attach it.
    """
    keyed = dim.withColumn(sub_key, surrogate_key(*cols))
    sub = keyed.groupBy(sub_key, *cols).agg(F.count(F.lit(1)).alias(count_col))
    slim = keyed.drop(*cols)
    return sub, slim
