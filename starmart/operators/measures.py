"""Measure operators: additive, semi-additive and non-additive rules.

* :func:`sum_at_grain` / :func:`average_at_grain` take an order-level measure
  once per order even though the fact repeats it on every line.
* :func:`weighted_average` averages a ratio with weights instead of averaging
  the ratio itself.
* :func:`closing_balance` is semi-additive: it sums across entities but takes
  the last value in time.
* :func:`drill_across` aggregates two facts separately and combines them on a
  shared (conformed) key, so neither fact multiplies the other.
* :func:`top_k_per_group` ranks within groups without a global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _once_per_grain(fact: DataFrame, grain: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per grain value with the (repeated) ``cols``.

    ``first`` is enough because the columns are constant within a grain
    value; the aggregation is partial, so repeated lines are collapsed on the
    map side before the shuffle.
    """
    return fact.groupBy(*grain).agg(*[F.first(c).alias(c) for c in cols])


def sum_at_grain(fact: DataFrame, grain: Sequence[str], measure: str, by: Sequence[str],
                 out_col: str | None = None, count_col: str | None = None) -> DataFrame:
    """Sum an order-level ``measure`` once per ``grain`` value, grouped by ``by``."""
    once = _once_per_grain(fact, grain, [*by, measure])
    aggs = [F.sum(measure).alias(out_col or f"{measure}_total")]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return once.groupBy(*by).agg(*aggs)


def average_at_grain(fact: DataFrame, grain: Sequence[str], measure: str, by: Sequence[str],
                     out_col: str | None = None, count_col: str | None = None) -> DataFrame:
    """Mean of an order-level ``measure`` with each ``grain`` value counted once.

    NULL values are left out of both the mean and ``count_col``.
    """
    once = _once_per_grain(fact, grain, [*by, measure])
    aggs = [F.avg(F.col(measure).cast("double")).alias(out_col or f"avg_{measure}")]
    if count_col:
        aggs.insert(0, F.count(measure).alias(count_col))
    return once.groupBy(*by).agg(*aggs)


def weighted_average(df: DataFrame, value: Column, weight: Column, by: Sequence[str],
                     out_col: str, weight_col: str | None = None) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per group; NULL when the weight total is 0.

    Rows with a NULL value are left out of both sums.
    """
    w = F.when(value.isNotNull(), weight)
    aggs = [F.sum(w).alias("__w"), F.sum(value * w).alias("__vw")]
    out = df.groupBy(*by).agg(*aggs)
    ratio = F.when(F.col("__w") != 0, F.col("__vw").cast("double") / F.col("__w").cast("double"))
    cols = [*by]
    if weight_col:
        cols.append(F.col("__w").alias(weight_col))
    return out.select(*cols, ratio.alias(out_col))


def closing_balance(snapshot: DataFrame, entity: Sequence[str], period: Column, order: Sequence[str],
                    measure: str, by: Sequence[str], out_col: str, count_col: str) -> DataFrame:
    """Semi-additive closing balance: last value per entity and period, summed by ``by``.

    For each entity and period the row that is greatest under ``order`` is the
    closing one (``max_by`` on a struct, a partial aggregation).  Closing
    values are then summed across entities, never across periods; periods
    without a row contribute nothing.
    """
    last = F.max_by(F.col(measure), F.struct(*order))
    per_entity = (snapshot.withColumn("__period", period)
                  .groupBy(*by, *[e for e in entity if e not in by], "__period")
                  .agg(last.alias("__closing")))
    return (per_entity.groupBy(*by, "__period")
            .agg(F.sum("__closing").cast("bigint").alias(out_col), F.count(F.lit(1)).alias(count_col)))


def drill_across(left: DataFrame, right: DataFrame, key: Sequence[str],
                 zero: Mapping[str, Column] | None = None) -> DataFrame:
    """Combine two facts aggregated to the same conformed ``key``.

    Each input must already be one row per key.  A full outer join keeps keys
    present on either side; ``zero`` fills a missing side's measures.
    """
    out = left.join(right, list(key), "full_outer")
    if zero:
        out = out.withColumns({c: F.coalesce(F.col(c), z) for c, z in zero.items()})
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (ties must be broken by ``order``).

    ``row_number`` with a ``<= k`` filter lets Spark insert a group limit
    before the shuffle, so only ``k`` rows per group and partition travel.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
