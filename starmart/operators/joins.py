"""Join operators.

Spark picks the physical join.  These operators only decide the logical shape,
and broadcast a side only when its size is bounded: either provably (a
calendar built from parameters) or checked with a bounded count.  Beyond the
bound the join stays a shuffle join, and adaptive execution can still convert
it at run time or split a skewed partition.

The effective-dated lookup (:func:`effective_dated_lookup`) is the
distributed form of "the version of this key valid on this date".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bound for a broadcast side, in rows.
BROADCAST_ROWS = 1_000_000
_FAR_FUTURE = "9999-12-31"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it is cheap even when
    the table turns out to be large; a larger table is returned unmarked and
    joins by shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_with_default(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                        value_col: str, default: str | Column = "Unknown",
                        out_col: str | None = None,
                        max_broadcast_rows: int | None = None) -> DataFrame:
    """Enrich ``df`` from a small lookup; misses and NULL keys get ``default``.

    The lookup must have one row per key (check it with ``check_unique``).
    Matching is exact: no trimming, no case folding.  By default Spark's own
    size check decides the join (a lookup read from a small file is
    broadcast, a large one is shuffled); ``max_broadcast_rows`` forces a
    broadcast behind a bounded row count instead, for lookups whose size
    Spark cannot estimate (for example after an aggregation).
    """
    keys = [on] if isinstance(on, str) else list(on)
    out_col = out_col or value_col
    right = lookup.select(*keys, F.col(value_col).alias("__lookup_value"))
    if max_broadcast_rows is not None:
        right = bounded_broadcast(right, max_broadcast_rows)
    default_col = default if isinstance(default, Column) else F.lit(default)
    joined = df.join(right, keys, "left")
    return joined.withColumn(out_col, F.coalesce("__lookup_value", default_col)).drop("__lookup_value")


def join_aggregated(parent: DataFrame, child: DataFrame, key: str | Sequence[str],
                    aggs: Mapping[str, Column],
                    defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Roll ``child`` up to ``key`` first, then left-join it to ``parent``.

    Because the child is aggregated before the join, a parent row can never
    be multiplied by its children.  The aggregation is partial on the map side,
    so a hot key is pre-aggregated before it is shuffled.  ``defaults`` fills
    the aggregates of parents without children.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rolled = child.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    out = parent.join(rolled, keys, "left")
    if defaults:
        out = out.withColumns({n: F.coalesce(F.col(n), d) for n, d in defaults.items()})
    return out


def correlated_total(parent: DataFrame, child: DataFrame, key: str, expr: Column,
                     out_col: str, zero: Column | None = None) -> DataFrame:
    """Per-parent total of ``expr`` over its children, ``zero`` when none.

    The decorrelated form of ``(SELECT coalesce(sum(expr), 0) FROM child WHERE
    child.key = parent.key)``.
    """
    zero = zero if zero is not None else F.lit(0)
    return join_aggregated(parent, child, key, {out_col: F.sum(expr)}, {out_col: zero})


def anti_join(child: DataFrame, parent: DataFrame, on: str | Sequence[str],
              parent_on: str | Sequence[str] | None = None) -> DataFrame:
    """Rows of ``child`` whose non-NULL key has no match in ``parent``.

    NULL keys are not orphans: they pass, as in a foreign-key constraint.
    """
    left = [on] if isinstance(on, str) else list(on)
    right = left if parent_on is None else ([parent_on] if isinstance(parent_on, str) else list(parent_on))
    keys = parent.select(*[F.col(r).alias(f"__pk{i}") for i, r in enumerate(right)]).distinct()
    cond = None
    for i, lcol in enumerate(left):
        c = child[lcol] == keys[f"__pk{i}"]
        cond = c if cond is None else cond & c
    not_null = None
    for lcol in left:
        c = F.col(lcol).isNotNull()
        not_null = c if not_null is None else not_null & c
    return child.where(not_null).join(keys, cond, "left_anti")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]],
              how: str = "inner") -> DataFrame:
    """Join a fact to several dimensions, each by its surrogate key.

    ``dims`` holds ``(dimension, fact_key_column, dimension_key_column)``.
    Each dimension should carry only the columns the query needs, so the scan
    reads nothing else.
    """
    out = fact
    for dim, fk, dk in dims:
        if fk == dk:
            out = out.join(dim, fk, how)
        else:
            out = out.join(dim, out[fk] == dim[dk], how).drop(dim[dk])
    return out


def lateral_expand(df: DataFrame, n: Column | str, out_col: str = "n") -> DataFrame:
    """Emit ``n`` numbered child rows (1..n) per parent; none when ``n < 1`` or NULL."""
    count = F.col(n) if isinstance(n, str) else n
    seq = F.when(count >= 1, F.sequence(F.lit(1), count.cast("int")))
    return df.withColumn(out_col, F.explode(seq))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (ties broken by the order given)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def scalar_subquery_filter(df: DataFrame, col: str, agg: str = "min") -> DataFrame:
    """Rows whose ``col`` equals the table's ``min`` or ``max`` of it.

    The uncorrelated scalar is a subquery of the plan: Spark computes it once
    before the filter, and the value is pushed into the scan as a filter.
    """
    fn = {"min": F.min, "max": F.max}[agg]
    return df.where(F.col(col) == df.select(fn(col)).scalar())


def effective_dated_lookup(events: DataFrame, versions: DataFrame, key: str, at: str,
                           version_id: str, out_col: str | None = None,
                           valid_from: str = "valid_from", valid_to: str = "valid_to",
                           grain: str = "date", fallback: str | None = "earliest",
                           split_hot_keys: bool = False, block_days: int = 90) -> DataFrame:
    """Attach to each event the version of its key valid at the event's time.

    For an event of ``key`` at ``at``, the candidate versions are those with
    ``valid_from <= at < valid_to`` (a NULL ``valid_to`` is open).  With
    ``grain='date'`` both bounds and the event time are cut to calendar days,
    so an event on the day of a change gets the new version and a version that
    opens and closes on one day is never valid.  Among candidates the one with
    the earliest ``valid_from`` wins.  When there is none, ``fallback='earliest'``
    takes the key's earliest version and ``fallback=None`` gives NULL.  A key
    without versions, or a NULL key, gives NULL.  Events are never dropped or
    multiplied.

    How it runs (no pairs of events and versions are formed):

    1. Events are reduced to distinct (key, time) probes.  The reduction is a
       partial aggregation, so a key holding a large share of the events is
       cut down to its distinct times before it is shuffled.
    2. Probes and versions are unioned and partitioned by key once.  Versions
       sorted by ``valid_from`` yield the *records*: versions whose end is later
       than every earlier version's end.  The earliest valid version for time
       ``d`` is always the record with the smallest end after ``d``, provided
       that record starts on or before ``d``.
    3. A second ordering of the same partition (by position, descending) finds
       that record for every probe with a running ``last(ignorenulls)``.
    4. Resolved probes are joined back to the events on (key, time).

    The windows of steps 2-3 hold one key's versions and distinct event
    times in one task.  With ``split_hot_keys=True`` (for version tables
    where one key may hold a large share of the rows) the same three values
    come from two-level running aggregates
    (:func:`starmart.operators.scans.exclusive_prefix`) and an aggregation
    instead, so such a key is split into spans of ``block_days`` days.
    """
    out_col = out_col or version_id
    if grain not in ("date", "timestamp"):
        raise ValueError("grain must be 'date' or 'timestamp'")

    def pos(c: str) -> Column:
        return F.to_date(c) if grain == "date" else F.col(c)

    far = (F.to_date(F.lit(_FAR_FUTURE)) if grain == "date"
           else F.to_timestamp_ntz(F.lit(_FAR_FUTURE + " 00:00:00")))

    probe_pos = pos(at)
    probes = (events.where(F.col(key).isNotNull() & F.col(at).isNotNull())
              .select(F.col(key).alias("__k"), probe_pos.alias("__pos")).distinct())

    vers = versions.select(
        F.col(key).alias("__k"),
        F.col(version_id).alias("__vid"),
        F.col(valid_from).alias("__vf_ts"),
        pos(valid_from).alias("__vf"),
        F.coalesce(pos(valid_to), far).alias("__vt"),
    )
    if split_hot_keys:
        resolved = _resolve_split(probes, vers, fallback, block_days)
        ev = events.withColumn("__pos", probe_pos)
        joined = ev.join(resolved, (ev[key] == resolved["__k"]) & (ev["__pos"] == resolved["__rpos"]), "left")
        return joined.drop("__k", "__pos", "__rpos").withColumnRenamed("__chosen", out_col)

    # kind 0 = version, 1 = probe.  Versions sort first, by valid_from.
    stream = vers.select(
        "__k", F.lit(0).alias("__kind"), "__vid", "__vf_ts", "__vf", "__vt",
        F.col("__vt").alias("__pos"),
    ).unionByName(probes.select(
        "__k", F.lit(1).alias("__kind"), F.lit(None).cast(vers.schema["__vid"].dataType).alias("__vid"),
        F.lit(None).cast(vers.schema["__vf_ts"].dataType).alias("__vf_ts"),
        F.lit(None).cast(vers.schema["__vf"].dataType).alias("__vf"),
        F.lit(None).cast(vers.schema["__vt"].dataType).alias("__vt"),
        "__pos",
    ))

    by_start = Window.partitionBy("__k").orderBy("__kind", "__vf_ts", "__vid")
    earlier_end = F.max("__vt").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    earliest = F.first("__vid").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = stream.select(
        "__k", "__kind", "__pos",
        F.when((F.col("__kind") == 0) & (earlier_end.isNull() | (F.col("__vt") > earlier_end)),
               F.struct(F.col("__vid").alias("vid"), F.col("__vf").alias("vf"))).alias("__rec"),
        earliest.alias("__earliest"),
    )
    # Descending position; at equal position probes come before records, so a
    # record ending exactly on the probe's day is not counted (ends exclusive).
    by_pos = Window.partitionBy("__k").orderBy(F.col("__pos").desc(), F.col("__kind").desc())
    nearest = F.last("__rec", ignorenulls=True).over(
        by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = marked.select("__k", "__kind", "__pos", "__earliest", nearest.alias("__near")).where("__kind = 1")
    hit = F.col("__near").isNotNull() & (F.col("__near.vf") <= F.col("__pos"))
    chosen = F.when(hit, F.col("__near.vid"))
    if fallback == "earliest":
        chosen = chosen.otherwise(F.col("__earliest"))
    elif fallback is not None:
        raise ValueError("fallback must be 'earliest' or None")
    resolved = resolved.select("__k", F.col("__pos").alias("__rpos"), chosen.alias("__chosen"))

    ev = events.withColumn("__pos", probe_pos)
    joined = ev.join(resolved, (ev[key] == resolved["__k"]) & (ev["__pos"] == resolved["__rpos"]), "left")
    return joined.drop("__k", "__pos", "__rpos").withColumnRenamed("__chosen", out_col)


def _resolve_split(probes: DataFrame, vers: DataFrame, fallback: str | None,
                   block_days: int) -> DataFrame:
    """Steps 2-3 of :func:`effective_dated_lookup` without a window over a whole key."""
    from starmart.operators.scans import exclusive_prefix, time_block

    ends = exclusive_prefix(vers, "__k", ["__vf_ts", "__vid"], {"__prev_end": ("max", F.col("__vt"))},
                            time_block("__vf_ts", block_days))
    records = ends.where(F.col("__prev_end").isNull() | (F.col("__vt") > F.col("__prev_end")))
    rec = F.struct(F.col("__vt").alias("t"), F.col("__vid").alias("vid"), F.col("__vf").alias("vf"))
    stream = records.select("__k", F.col("__vt").alias("__pos"), F.lit(0).alias("__kind"), rec.alias("__rec")) \
        .unionByName(probes.select("__k", "__pos", F.lit(1).alias("__kind"),
                                   F.lit(None).cast(records.select(rec).schema[0].dataType).alias("__rec")))
    nearest = exclusive_prefix(stream, "__k", [F.col("__pos").desc(), F.col("__kind").desc()],
                               {"__near": ("min", F.col("__rec"))},
                               time_block("__pos", block_days, descending=True)).where("__kind = 1")
    hit = F.col("__near").isNotNull() & (F.col("__near.vf") <= F.col("__pos"))
    chosen = F.when(hit, F.col("__near.vid"))
    if fallback == "earliest":
        first = vers.groupBy("__k").agg(F.min(F.struct("__vf_ts", "__vid")).alias("__f")) \
            .select("__k", F.col("__f.__vid").alias("__earliest"))
        nearest = nearest.join(first, "__k", "left")
        chosen = chosen.otherwise(F.col("__earliest"))
    elif fallback is not None:
        raise ValueError("fallback must be 'earliest' or None")
    return nearest.select("__k", F.col("__pos").alias("__rpos"), chosen.alias("__chosen"))
