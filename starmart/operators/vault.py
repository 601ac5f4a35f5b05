"""Data Vault loading: hubs, links and satellites.

All three are append-only.  Each function returns only the rows to append,
so a reload of data already in the vault adds nothing.  The batch may hold
several load runs at once; the result equals loading them one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.keys import hash_diff, surrogate_key


def hub_rows(batch: DataFrame, existing: DataFrame | None, key: str, load_col: str,
             source: str | Column, hub_key: str) -> DataFrame:
    """New hub rows: business keys not yet in the hub, with their first load time."""
    src = source if isinstance(source, Column) else F.lit(source)
    first = batch.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(F.col(load_col).alias("t"), src.alias("s"))).alias("__f"))
    rows = first.select(surrogate_key(key).alias(hub_key), key, F.col("__f.t").alias("load_date"),
                        F.col("__f.s").alias("record_source"))
    if existing is not None:
        rows = rows.join(existing.select(key), key, "left_anti").select(*rows.columns)
    return rows


def link_rows(batch: DataFrame, existing: DataFrame | None, keys: Sequence[str], load_col: str,
              source_col: str, link_key: str, hub_keys: Sequence[str],
              priority_col: str | None = None) -> DataFrame:
    """New link rows: key combinations not yet linked, with first load time and source.

    ``batch`` carries ``keys``, ``load_col`` and ``source_col``; the earliest
    load wins (ties by source name).  With ``priority_col`` the row with the
    smallest priority wins first, then the earliest load.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    prio = [F.col(priority_col).alias("p")] if priority_col else []
    first = batch.where(not_null).groupBy(*keys).agg(
        F.min(F.struct(*prio, F.col(load_col).alias("t"), F.col(source_col).alias("s"))).alias("__f"))
    rows = first.select(surrogate_key(*keys).alias(link_key), *keys,
                        *[surrogate_key(k).alias(h) for k, h in zip(keys, hub_keys)],
                        F.col("__f.t").alias("load_date"), F.col("__f.s").alias("record_source"))
    if existing is not None:
        rows = rows.join(existing.select(*keys), list(keys), "left_anti").select(*rows.columns)
    return rows


def satellite_rows(batch: DataFrame, existing: DataFrame | None, key: str, load_col: str,
                   attrs: Sequence[str], hub_key: str) -> DataFrame:
    """New satellite rows: a row whenever the attributes' hash differs from the last stored one.

    Per key, loads are taken in ``load_col`` order and exact repeats count
    once.  A load is kept when its ``hash_diff`` differs from the key's
    previous row (the last stored row for the first load of the batch), so
    a key that returns unchanged after being absent adds nothing.
    """
    rows = (batch.select(key, load_col, *attrs).dropDuplicates([key, load_col])
            .withColumn("hash_diff", hash_diff(*attrs)))
    if existing is not None:
        last = existing.groupBy(key).agg(F.max_by("hash_diff", "load_date").alias("__stored"),
                                         F.max("load_date").alias("__stored_at"))
        rows = rows.join(last, key, "left").where(
            F.col("__stored_at").isNull() | (F.col(load_col) > F.col("__stored_at")))
    else:
        rows = rows.withColumn("__stored", F.lit(None).cast("string"))
    w = Window.partitionBy(key).orderBy(load_col)
    prev = F.coalesce(F.lag("hash_diff").over(w), F.col("__stored"))
    marked = rows.withColumn("__prev", prev)
    out = marked.where(F.col("__prev").isNull() | (F.col("__prev") != F.col("hash_diff")))
    return out.select(surrogate_key(key).alias(hub_key), key, F.col(load_col).alias("load_date"),
                      "hash_diff", *attrs)


def changed_rows(load: DataFrame, existing: DataFrame | None, key: str, attrs: Sequence[str],
                 hub_key: str) -> DataFrame:
    """New satellite rows of a single load that holds one row per key.

    A row is kept when its ``hash_diff`` differs from the key's last stored
    row.  A first load is appended as it is read, without a shuffle.
    ``load`` carries ``load_date``.
    """
    rows = load.select(surrogate_key(key).alias(hub_key), key, "load_date", hash_diff(*attrs).alias("hash_diff"), *attrs)
    if existing is None:
        return rows
    last = existing.groupBy(key).agg(F.max_by("hash_diff", "load_date").alias("__stored"))
    return rows.join(last, key, "left").where(~F.col("hash_diff").eqNullSafe(F.col("__stored"))).select(*rows.columns)
