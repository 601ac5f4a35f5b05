"""Data quality checks.

A row-level check returns the violating rows (no rows means pass).  A
:class:`Check` names one check on one model; :func:`check_suite` counts the
failures of many checks in one pass per model: every row emits tagged
entries (its checked key values, and one entry per predicate it violates)
and a single aggregation over (check, value) counts uniqueness, orphans and
violations together.  Custom checks (a function returning violating rows)
are counted alone.

NULL passes every check except ``not_null``; matching is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.dates import hours_between, ntz_literal
from starmart.operators.joins import anti_join
from starmart.operators.scans import exclusive_prefix, time_block


# ---------------------------------------------------------------------------
# Row-level checks (return violating rows)
# ---------------------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Values of ``cols`` occurring more than once (NULLs ignored), with their count."""
    keys = [cols] if isinstance(cols, str) else list(cols)
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys])
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL ``col`` is outside ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``col`` matches no ``parent.field_``."""
    return anti_join(child, parent, col, field_)


def check_not_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is below zero (zero and NULL pass)."""
    return df.where(F.col(col) < 0)


def check_dependency(df: DataFrame, lhs: str | Sequence[str], rhs: str | Sequence[str]) -> DataFrame:
    """Values of ``lhs`` that map to more than one distinct ``rhs`` (NULL ``lhs`` ignored).

    Returns ``lhs``, the number of distinct ``rhs`` values, and their min and max.
    """
    left = [lhs] if isinstance(lhs, str) else list(lhs)
    right = [rhs] if isinstance(rhs, str) else list(rhs)
    r = F.struct(*right) if len(right) > 1 else F.col(right[0])
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in left])
    pairs = df.where(not_null).select(*left, r.alias("__r")).distinct()
    return (pairs.groupBy(*left)
            .agg(F.count("__r").alias("distinct_values"), F.min("__r").alias("min_value"),
                 F.max("__r").alias("max_value"))
            .where("distinct_values > 1"))


def check_history(history: DataFrame, key: str, row_id: str, valid_from: str = "valid_from",
                  valid_to: str = "valid_to", block_days: int = 90) -> DataFrame:
    """Overlaps, gaps, multiple open versions and inverted ranges in a validity history.

    Rows are ordered by ``valid_from`` then ``row_id`` within ``key``; a NULL
    ``valid_to`` is open (infinite).  For each row after the first, ``E`` is
    the latest end among earlier rows: ``overlap`` when the row starts before
    ``E`` (or an earlier row is open), ``gap`` when every earlier row is closed
    and it starts after ``E``.  ``multiple_open`` marks every open row of a key
    with two or more, ``inverted`` a row ending at or before its start.
    Returns ``row_id``, ``key`` and ``issue``.

    The running values over earlier rows come from
    :func:`starmart.operators.scans.exclusive_prefix`, so a key holding a
    large share of the rows is split across tasks; open rows per key are a
    partial aggregation joined back.
    """
    is_open = F.col(valid_to).isNull()
    scanned = exclusive_prefix(
        history.select(row_id, key, valid_from, valid_to), key, [valid_from, row_id],
        {"__e": ("max", F.col(valid_to)), "__eo": ("sum", is_open.cast("long")),
         "__n": ("sum", F.lit(1).cast("long"))}, time_block(valid_from, block_days))
    opens = history.groupBy(key).agg(F.sum(is_open.cast("long")).alias("__opens"))
    marked = scanned.join(opens, key, "left")
    has_earlier = F.col("__n") > 0
    overlap = has_earlier & ((F.col("__eo") > 0) | (F.col(valid_from) < F.col("__e")))
    gap = has_earlier & (F.col("__eo") == 0) & (F.col(valid_from) > F.col("__e"))
    issues = F.array(
        F.when(overlap, F.lit("overlap")),
        F.when(gap, F.lit("gap")),
        F.when(is_open & (F.col("__opens") >= 2), F.lit("multiple_open")),
        F.when(F.col(valid_to) <= F.col(valid_from), F.lit("inverted")),
    )
    return marked.select(row_id, key, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def check_freshness(df: DataFrame, ts: str, as_of, warn_after_hours: float,
                    error_after_hours: float, name: str) -> DataFrame:
    """One row: the newest ``ts``, its age in hours at ``as_of`` and pass/warn/error."""
    newest = df.agg(F.max(ts).alias("newest_at"))
    age = hours_between("newest_at", ntz_literal(as_of))
    status = (F.when(F.col("age_hours") > error_after_hours, "error")
              .when(F.col("age_hours") > warn_after_hours, "warn").otherwise("pass"))
    return (newest.select(F.lit(name).alias("table_name"), "newest_at", age.alias("age_hours"))
            .withColumn("status", status))


def mask_pii(df: DataFrame, drop: Sequence[str], hash_cols: Mapping[str, str], salt: str) -> DataFrame:
    """Drop personal columns and replace others by a salted SHA-256.

    ``hash_cols`` maps a source column to its output name.  The value is
    trimmed of surrounding white space and lower-cased before hashing, so
    case and padding do not change the hash; NULL stays NULL.
    """
    out = df
    for src, dst in hash_cols.items():
        clean = F.lower(F.regexp_replace(F.col(src), r"(?U)^\s+|\s+$", ""))
        out = out.withColumn(dst, F.sha2(F.concat(F.lit(salt), clean), 256))
    return out.drop(*drop, *[s for s, d in hash_cols.items() if s != d])


def schema_contract_report(spark: SparkSession, table: str, df: DataFrame, declared,
                           not_null: Sequence[str]) -> DataFrame:
    """Per declared column: expected and actual type, NULL rows and whether it passes.

    ``df`` is the table as read with its own schema; a declared column it
    lacks has a NULL actual type and NULL ``null_rows`` and fails.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [f.name for f in declared.fields if f.name in actual]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]) if present else None
    rows = []
    for f in declared.fields:
        null_rows = F.col(f"`{f.name}`") if f.name in actual else F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.lit(f.dataType.simpleString()).alias("expected_type"),
                             F.lit(actual.get(f.name)).cast("string").alias("actual_type"),
                             null_rows.cast("bigint").alias("null_rows"),
                             F.lit(f.name in not_null).alias("__nn")))
    base = counts if counts is not None else spark.range(1)
    out = base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    ok = (F.col("actual_type") == F.col("expected_type")) & (
        ~F.col("__nn") | (F.col("null_rows") == 0))
    return out.select(F.lit(table).alias("table_name"), "column_name", "expected_type", "actual_type",
                      "null_rows", F.coalesce(ok, F.lit(False)).alias("ok"))


class ContractBroken(ValueError):
    """A table breaks its declared schema contract."""


def enforce_contract(report: DataFrame) -> DataFrame:
    """Raise :class:`ContractBroken` when any row of a contract report is not ok."""
    bad = report.where(~F.col("ok")).limit(20).collect()
    if bad:
        raise ContractBroken("; ".join(f"{r.table_name}.{r.column_name}" for r in bad))
    return report


# ---------------------------------------------------------------------------
# Check suites
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """One named data check on one model.

    ``kind`` is ``not_null``, ``unique``, ``accepted_values``,
    ``relationships``, ``not_negative``, ``row`` (a custom predicate that is
    true for violating rows) or ``custom`` (a function of all models that
    returns violating rows).
    """
    name: str
    model: str
    kind: str
    column: str | None = None
    values: tuple = ()
    parent: tuple[str, str] | None = None
    predicate: Callable[[], Column] | None = field(default=None, compare=False)
    fn: Callable[[Mapping[str, DataFrame]], DataFrame] | None = field(default=None, compare=False)

    def violation(self) -> Column:
        """Predicate that is true for a violating row (row-level kinds only)."""
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "accepted_values":
            return c.isNotNull() & ~c.isin(list(self.values))
        if self.kind == "not_negative":
            return c < 0
        if self.kind == "row":
            return self.predicate()
        raise ValueError(f"{self.kind} is not a row-level check")


def custom_check(name: str, model: str, fn: Callable[[Mapping[str, DataFrame]], DataFrame]) -> Check:
    """A user-written check: ``fn(models)`` returns the violating rows."""
    return Check(name=name, model=model, kind="custom", fn=fn)


ROW_KINDS = {"not_null", "accepted_values", "not_negative", "row"}


def check_suite(spark: SparkSession, models: Mapping[str, DataFrame], checks: Sequence[Check],
                count_rows_of: str | Sequence[str] | None = None) -> DataFrame:
    """Failure count per check: ``check_name``, ``failures`` (0 when it passes).

    Uniqueness failures count distinct repeated values; all other kinds count
    violating rows.  Row predicates are counted in one plain aggregate per
    model.  For uniqueness and relationships each row emits its checked keys,
    tagged with the check's number, and a single aggregation over (check, key)
    counts those of all models.  It combines on the map side, so a key held by
    many rows is reduced before the shuffle, and no join is needed for
    relationships.  Custom checks run as their own queries.  With
    ``count_rows_of`` (a model name or a list of them) the result also holds a
    ``__rows__.<model>`` row with each model's row count.
    """
    counted = [count_rows_of] if isinstance(count_rows_of, str) else list(count_rows_of or [])
    keys: dict[str, list[Column]] = {}
    tallies: dict[str, list[tuple[str, Column]]] = {m: [(f"__rows__.{m}", F.count(F.lit(1)))] for m in counted}

    def whole(model: str, column: str) -> bool:
        return isinstance(models[model].schema[column].dataType, IntegralType)

    for number, c in enumerate(checks):
        if c.kind in ROW_KINDS:
            tallies.setdefault(c.model, []).append((c.name, F.count_if(c.violation())))
        elif c.kind != "custom":
            sides = [(c.model, c.column), *([c.parent] if c.parent else [])]
            # Whole numbers are compared as such, anything else as text.
            numbers = all(whole(*side) for side in sides)
            for is_parent, (model, column) in enumerate(sides):
                keys.setdefault(model, []).append(F.struct(
                    F.lit(number).alias("check"), F.lit(bool(is_parent)).alias("is_parent"),
                    (F.col(column) if numbers else F.lit(None)).cast("bigint").alias("number"),
                    (F.lit(None) if numbers else F.col(column)).cast("string").alias("text")))

    parts: list[DataFrame] = []
    for model, counts in tallies.items():
        totals = models[model].agg(*[n.alias(f"n{i}") for i, (_, n) in enumerate(counts)])
        parts.append(totals.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.col(f"n{i}").alias("failures")) for i, (name, _) in enumerate(counts)]))))
    if keys:
        emitted = reduce(DataFrame.unionByName, [models[m].select(F.inline(F.array(*entries))) for m, entries in keys.items()])
        per_key = (emitted.where("number IS NOT NULL OR text IS NOT NULL").groupBy("check", "number", "text")
                   .agg(F.count_if("is_parent").alias("parents"), F.count_if(~F.col("is_parent")).alias("rows")))
        unique = F.col("check").isin([i for i, c in enumerate(checks) if c.kind == "unique"])
        bad = F.when(unique, (F.col("rows") > 1).cast("bigint")).when(F.col("parents") == 0, F.col("rows")).otherwise(0)
        names = F.array(*[F.lit(c.name) for c in checks])
        parts.append(per_key.groupBy("check").agg(F.sum(bad).alias("failures"))
                     .select(F.get(names, F.col("check")).alias("check_name"), "failures"))

    for c in checks:
        if c.kind == "custom":
            parts.append(c.fn(models).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(c.name).alias("check_name"), "failures"))

    names_df = spark.createDataFrame([(c.name,) for c in checks] + [(f"__rows__.{m}",) for m in counted],
                                     "check_name string")
    if not parts:
        return names_df.select("check_name", F.lit(0).cast("bigint").alias("failures"))
    totals = reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(F.sum("failures").alias("failures"))
    return (names_df.join(totals, "check_name", "left")
            .select("check_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
