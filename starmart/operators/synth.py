"""Seeded synthetic rows, generated as a distributed job.

Every value is a function of (seed, column name, row id) through
:func:`starmart.functions.draws.seeded_draw`, so a table is the same however
it is partitioned and can be regenerated piecewise.  Children are emitted
per parent with :func:`starmart.operators.joins.lateral_expand`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.draws import seeded_draw, uniform


def pick(seed: int, name: str, key: Column | str, values: Sequence, weights: Sequence[int] | None = None) -> Column:
    """A value of ``values`` drawn for ``key``; ``weights`` are integer relative weights."""
    weights = list(weights or [1] * len(values))
    total = sum(weights)
    slot = (seeded_draw(seed, name, key) % total).cast("int")
    expanded = [v for v, w in zip(values, weights) for _ in range(w)]
    return F.element_at(F.array(*[F.lit(v) for v in expanded]), slot + 1)


def between(seed: int, name: str, key: Column | str, lo: int, hi: int) -> Column:
    """An integer drawn uniformly from ``lo..hi`` inclusive."""
    return (F.lit(lo) + (seeded_draw(seed, name, key) % (hi - lo + 1))).cast("bigint")


def chance(seed: int, name: str, key: Column | str, p: float) -> Column:
    """True with probability ``p``."""
    return uniform(seed, name, key) < p


def generate_table(spark: SparkSession, n: int, columns: Mapping[str, Callable[[Column], Column]],
                   id_col: str = "id", first_id: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` rows with ids ``first_id..`` and one column per ``columns[name](id)``."""
    ids = spark.range(first_id, first_id + n, numPartitions=partitions).select(F.col("id").alias(id_col))
    key = F.col(id_col)
    return ids.select(id_col, *[fn(key).alias(name) for name, fn in columns.items()])


def random_pick(df: DataFrame, key: str, k: int, seed: int, name: str | None = None) -> DataFrame:
    """``k`` rows chosen at random but reproducibly: the smallest seeded draws of ``key``."""
    draw = seeded_draw(seed, name or key, key)
    return df.withColumn("draw", draw).orderBy("draw", key).limit(k)
