"""Slowly changing dimensions.

A Type 2 history holds one row per version with a half-open validity range
``[valid_from, valid_to)``; a NULL ``valid_to`` marks the open (current)
version.  Comparisons of tracked attributes are exact and NULL-safe: NULL
equals NULL, NULL versus a value is a change, case and spaces matter.

Two ways build a Type 2 history from extracts, and they give the same rows:

* :func:`scd2_snapshot` applies one extract run to a stored history (a keyed
  full outer join of the open versions with the extract).  It is what a
  scheduled load runs, and :func:`run_snapshots` drives it run by run with
  persisted state and restart.
* :func:`scd2_from_extracts` rebuilds the whole history from all runs in one
  keyed window pass, for a full refresh.

The other operators derive the Type 0, 3, 4, 6 and 7 views of a history and
the change-feed form (:func:`scd2_from_changes`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from starmart.functions.dates import ntz_literal
from starmart.operators.scans import exclusive_prefix, time_block
from starmart.sources.tables import read_table_or_none

VF, VT = "valid_from", "valid_to"


def same_values(cols: Sequence[str], left: str | None = None, right: str | None = None) -> Column:
    """NULL-safe equality of ``cols`` between two aliases (or struct columns)."""
    cond = F.lit(True)
    for c in cols:
        lc = F.col(f"{left}.{c}") if left else F.col(c)
        rc = F.col(f"{right}.{c}") if right else F.col(c)
        cond = cond & lc.eqNullSafe(rc)
    return cond


# ---------------------------------------------------------------------------
# Type 2 from extracts
# ---------------------------------------------------------------------------

def scd2_snapshot(history: DataFrame, extract: DataFrame, key: str, check_cols: Sequence[str],
                  as_of: datetime, carry_cols: Sequence[str] = (),
                  latest_valid_from: datetime | None = None) -> DataFrame:
    """Apply one extract taken at ``as_of`` to a Type 2 ``history``.

    * A key without an open version opens one at ``as_of`` with the extract's values.
    * A key whose ``check_cols`` differ from its open version has that version
      closed at ``as_of`` and a new one opened.
    * ``carry_cols`` (for example names) are stored but not compared: a version
      keeps the values it was opened with.
    * Keys missing from the extract keep their open version.
    * Exact repeated extract rows count once; two different rows for one key
      fail the run.

    ``as_of`` must be later than every ``valid_from`` in the history, else the
    run is rejected (it would close a version at or before its start).  Pass
    ``latest_valid_from`` when it is already known to skip that check's scan.
    """
    if latest_valid_from is None:
        latest_valid_from = history.agg(F.max(VF)).first()[0]
    if latest_valid_from is not None and as_of <= latest_valid_from:
        raise ValueError(f"run time {as_of} is not after the latest valid_from {latest_valid_from}")

    values = [*carry_cols, *check_cols]
    ts = ntz_literal(as_of)
    # One row per key; exact copies collapse, conflicting rows raise an error
    # when the run is written.
    ex = (extract.groupBy(key)
          .agg(F.min(F.struct(*values)).alias("lo"), F.max(F.struct(*values)).alias("hi"))
          .select(key, F.when(F.col("lo") == F.col("hi"), F.col("lo"))
                  .otherwise(F.raise_error(F.concat(F.lit("conflicting extract rows for key "),
                                                    F.col(key).cast("string")))).alias("e")))
    open_ = history.where(F.col(VT).isNull()).select(key, F.struct(*values, VF).alias("o"))
    closed = history.where(F.col(VT).isNotNull()).select(key, *values, VF, VT)

    j = open_.join(ex, key, "full_outer")
    changed = (F.col("o").isNotNull() & F.col("e").isNotNull()
               & ~same_values(check_cols, "o", "e"))
    null_ts = F.lit(None).cast("timestamp_ntz")
    kept = F.struct(*[F.col(f"o.{c}").alias(c) for c in values], F.col(f"o.{VF}").alias(VF),
                    F.when(changed, ts).otherwise(null_ts).alias(VT))
    opened = F.struct(*[F.col(f"e.{c}").alias(c) for c in values], ts.alias(VF), null_ts.alias(VT))
    rows = (F.when(F.col("o").isNull(), F.array(opened))
            .when(changed, F.array(kept, opened))
            .otherwise(F.array(kept)))
    updated = j.select(key, F.explode(rows).alias("r")).select(key, "r.*")
    return closed.unionByName(updated)


def scd2_from_extracts(extracts: DataFrame, key: str, run_col: str, check_cols: Sequence[str],
                       carry_cols: Sequence[str] = ()) -> DataFrame:
    """Type 2 history from every extract run at once.

    Equal to applying :func:`scd2_snapshot` to each run in ``run_col`` order,
    starting from an empty history.  Per key, rows are ordered by run time; a
    row opens a version when its tracked values differ from the key's previous
    present row (absent runs are skipped, so a vanished key stays open), and a
    version ends where the key's next version starts.  One shuffle by key.
    """
    values = [*carry_cols, *check_cols]
    w = Window.partitionBy(key).orderBy(run_col)
    tracked = F.struct(*check_cols)
    prev = F.lag(tracked).over(w)
    prev_run = F.lag(run_col).over(w)
    conflict = (prev_run == F.col(run_col)) & ~tracked.eqNullSafe(prev)
    marked = extracts.select(
        key, run_col, *values,
        F.when(conflict, F.raise_error(F.concat(F.lit("conflicting extract rows for key "),
                                                F.col(key).cast("string"))))
        .otherwise(~tracked.eqNullSafe(prev)).alias("__opens"))
    opened = marked.where("__opens")
    w2 = Window.partitionBy(key).orderBy(run_col)
    return opened.select(key, *values, F.col(run_col).alias(VF),
                         F.lead(run_col).over(w2).alias(VT))


def run_snapshots(spark: SparkSession, extracts: DataFrame, state_dir: str, key: str,
                  run_col: str, check_cols: Sequence[str], carry_cols: Sequence[str] = (),
                  until: datetime | None = None, compact_every: int = 12) -> DataFrame:
    """Apply extract runs one at a time, each storing only the versions that it opens.

    State lives in ``state_dir``.  The N-th applied run appends its openings
    below ``openings/version=N``; a version's end is never written, as it is
    the start of the key's next one.  Every ``compact_every`` runs the open
    versions are also stored as a whole, so that a run compares its extract
    with those and the few openings since.  ``_runs`` logs each applied run
    time.  A restart resumes after the last logged run, so no run is applied
    twice; a run already applied changes nothing.  Runs after ``until`` are
    left for a later call.  Returns the history.
    """
    log_path = f"{state_dir}/_runs"
    log = read_table_or_none(spark, log_path)
    applied = sorted(r["run"] for r in log.select("run").collect()) if log is not None else []
    # One row per extract run: the run list is tiny.
    runs = sorted(r[0] for r in extracts.select(run_col).distinct().collect())
    version = len(applied)
    values = [*carry_cols, *check_cols]
    # An empty history with the extract's column types, planned without data.
    empty = extracts.select(key, *values, F.col(run_col).alias(VF), F.col(run_col).alias(VT)).where(F.lit(False))
    layout = StructType([*empty.drop(VT).schema.fields, StructField("version", IntegerType())])

    def stored(name: str, first: int, last: int) -> DataFrame:
        if last < max(first, 1):
            return empty.drop(VT)
        rows = spark.read.schema(layout).parquet(f"{state_dir}/{name}")
        return rows.where(F.col("version").between(first, last)).drop("version")

    def still_open(whole: int, last: int) -> DataFrame:
        """The newest version of each key after run ``last``, from all of run ``whole`` and the openings since."""
        known = stored("open", whole, whole).unionByName(stored("openings", whole + 1, last))
        newest = known.groupBy(key).agg(F.max(F.struct(VF, *values)).alias("v"))
        return newest.select(key, *[F.col(f"v.{c}") for c in [*values, VF]])

    latest = applied[-1] if applied else None
    late = [run for run in runs if latest is not None and run < latest and run not in applied]
    if late:
        raise ValueError(f"extract run {late[0]} is older than the last applied run {latest}: its versions can't be added")
    for run in runs:
        if latest is not None and run <= latest:
            continue
        if until is not None and run > until:
            break
        # Every stored valid_from is at or before the last applied run, and
        # an empty history has none.
        before = still_open(version - version % compact_every, version).withColumn(VT, F.lit(None).cast("timestamp_ntz"))
        after = scd2_snapshot(before, extracts.where(F.col(run_col) == ntz_literal(run)), key,
                              check_cols, run, carry_cols, latest_valid_from=latest or datetime.min)
        version += 1
        after.where(F.col(VF) == ntz_literal(run)).drop(VT).write.mode("overwrite").parquet(f"{state_dir}/openings/version={version}")
        if version % compact_every == 0:
            still_open(version - compact_every, version).write.mode("overwrite").parquet(f"{state_dir}/open/version={version}")
        (spark.createDataFrame([(version,)], "version int")
         .select(ntz_literal(run).alias("run"), "version")
         .write.mode("append").parquet(log_path))
        latest = run
    following = F.lead(VF).over(Window.partitionBy(key).orderBy(VF))
    return stored("openings", 1, version).withColumn(VT, following)


# ---------------------------------------------------------------------------
# Type 2 from a change feed
# ---------------------------------------------------------------------------

def scd2_from_changes(changes: DataFrame, key: str, ts: str, check_cols: Sequence[str],
                      tiebreak: str, block_days: int = 90) -> DataFrame:
    """Clean Type 2 versions from a dated change feed.

    Each row is a change of ``check_cols`` taking effect at ``ts``.  Of rows
    with equal key and ``ts`` only the greatest ``tiebreak`` counts.  A row
    whose values equal the previous kept row's is a no-op and dropped.  Each
    kept row is valid until the next kept row; the last is open.  The result
    never overlaps or leaves gaps and has exactly one open version per key.

    Built to stay parallel when one key holds a large share of the feed:
    the per-(key, ``ts``) winner is a partial aggregation, and the previous
    row and the next kept start are two-level running aggregates
    (:func:`starmart.operators.scans.exclusive_prefix`) rather than windows
    over a whole key.
    """
    latest = (changes.groupBy(key, ts)
              .agg(F.max(F.struct(tiebreak, *check_cols)).alias("__w"))
              .select(key, ts, *[F.col(f"__w.{c}").alias(c) for c in check_cols]))
    with_prev = exclusive_prefix(latest, key, [ts],
                                 {"__prev": ("max", F.struct(F.col(ts).alias("t"), *check_cols))},
                                 time_block(ts, block_days))
    kept = with_prev.where(F.col("__prev").isNull() | ~same_values(check_cols, "__prev", None)).drop("__prev")
    with_next = exclusive_prefix(kept, key, [F.col(ts).desc()], {"__next": ("min", F.col(ts))},
                                 time_block(ts, block_days, descending=True))
    return with_next.select(key, *check_cols, F.col(ts).alias(VF), F.col("__next").alias(VT))


# ---------------------------------------------------------------------------
# Reading a history
# ---------------------------------------------------------------------------

def as_of(history: DataFrame, ts: datetime | str) -> DataFrame:
    """Versions valid at ``ts``: ``valid_from <= ts < valid_to`` (NULL open)."""
    t = ntz_literal(ts)
    return history.where((F.col(VF) <= t) & (F.col(VT).isNull() | (t < F.col(VT))))


def current_rows(history: DataFrame) -> DataFrame:
    """The open version of each key."""
    return history.where(F.col(VT).isNull())


def timeline(history: DataFrame, key: str, value) -> DataFrame:
    """Every version of one key, in ``valid_from`` order."""
    return history.where(F.col(key) == F.lit(value)).orderBy(VF)


# ---------------------------------------------------------------------------
# Type 0, 3, 4, 6 and 7
# ---------------------------------------------------------------------------

def scd0_first_seen(extracts: DataFrame, key: str, run_col: str, cols: Sequence[str]) -> DataFrame:
    """Type 0: each key's values as first captured, never overwritten.

    The row of the earliest run containing the key; exact repeats count once.
    A partial aggregation by key, so a hot key is reduced before the shuffle.
    """
    first = F.min(F.struct(run_col, *cols)).alias("__first")
    return extracts.groupBy(key).agg(first).select(key, "__first.*")


def scd1_overwrite(dim: DataFrame, extract: DataFrame, key: str,
                   updated_col: str | None = None) -> DataFrame:
    """Type 1 from a partial extract: the extract's row replaces the stored row of its key.

    Keys absent from the extract keep their stored row; new keys are added.
    With several extract rows for a key, the one with the greatest
    ``updated_col`` wins.  (A full extract is simply a rebuild.)
    """
    cols = dim.columns
    incoming = extract.select(*cols)
    if updated_col is not None:
        rest = [c for c in cols if c != key]
        incoming = (incoming.groupBy(key)
                    .agg(F.max(F.struct(F.col(updated_col).alias("__u"), *rest)).alias("__w"))
                    .select(key, *[F.col(f"__w.{c}").alias(c) for c in rest]).select(*cols))
    untouched = dim.join(incoming.select(key), key, "left_anti").select(*cols)
    return untouched.unionByName(incoming)


def scd0_retain(dim: DataFrame, extract: DataFrame, key: str, frozen_cols: Sequence[str]) -> DataFrame:
    """Type 0 load: add new keys from ``extract``; stored rows always win, even NULL values."""
    new = extract.select(key, *frozen_cols).join(dim.select(key), key, "left_anti")
    return dim.select(key, *frozen_cols).unionByName(new.dropDuplicates([key]))


def scd4_split(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type 4: (current table with one open version per key, full history)."""
    return current_rows(history), history


def scd3_previous(history: DataFrame, key: str, col: str, out_current: str | None = None,
                  out_previous: str | None = None, out_changed_at: str | None = None) -> DataFrame:
    """Type 3: the current value of ``col`` beside the value before the last change.

    Versions are ordered by ``valid_from``.  The current stretch is the latest
    run of consecutive versions whose ``col`` equals the open version's
    (NULL-safe); the previous value is that of the version just before it and
    the change time is the stretch's first ``valid_from``.  Both are NULL when
    the value never changed.  One shuffle by key.
    """
    out_current = out_current or f"current_{col}"
    out_previous = out_previous or f"previous_{col}"
    out_changed_at = out_changed_at or f"{col}_changed_at"
    w = Window.partitionBy(key).orderBy(VF)
    prev_val = F.lag(col).over(w)
    is_first = F.row_number().over(w) == 1
    marked = history.select(key, col, VF, VT, prev_val.alias("__prev"), is_first.alias("__first"))
    change = ~F.col("__first") & ~F.col(col).eqNullSafe(F.col("__prev"))
    last_change = F.max_by(F.struct(F.col("__prev").alias("p"), F.col(VF).alias("t")),
                           F.when(change, F.col(VF)))
    return (marked.groupBy(key)
            .agg(F.max_by(col, F.when(F.col(VT).isNull(), F.col(VF))).alias(out_current),
                 last_change.alias("__lc"))
            .select(key, out_current, F.col("__lc.p").alias(out_previous),
                    F.col("__lc.t").alias(out_changed_at)))


def scd6_with_current(history: DataFrame, key: str, cols: Sequence[str],
                      prefix: str = "current_") -> DataFrame:
    """Type 6: every version also carries the open version's values of ``cols``."""
    w = Window.partitionBy(key)
    cur = F.max_by(F.struct(*cols), F.when(F.col(VT).isNull(), F.col(VF))).over(w)
    out = history.withColumn("__cur", cur)
    return out.select(*history.columns, *[F.col(f"__cur.{c}").alias(f"{prefix}{c}") for c in cols])


def version_changes(history: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Versions whose ``cols`` differ from the key's previous version (NULL-safe).

    Returns ``key``, ``changed_at`` (the new version's ``valid_from``) and
    ``from_<col>`` / ``to_<col>`` for each column.  The first version is never
    a change.
    """
    w = Window.partitionBy(key).orderBy(VF)
    prev = F.lag(F.struct(*cols)).over(w)
    marked = history.select(key, VF, *cols, prev.alias("__prev"))
    moved = marked.where(F.col("__prev").isNotNull() & ~same_values(cols, "__prev", None))
    return moved.select(key, F.col(VF).alias("changed_at"),
                        *[c for col in cols for c in (F.col(f"__prev.{col}").alias(f"from_{col}"),
                                                      F.col(col).alias(f"to_{col}"))])
