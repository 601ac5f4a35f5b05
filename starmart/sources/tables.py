"""Reading sources and writing tables.

* :func:`read_source` scans a declared source table with its explicit schema,
  so Spark never infers types and column pruning / filter pushdown reach the
  Parquet scan.
* :func:`load_lookup` loads a small CSV lookup with a header.
* :func:`publish_view` exposes a model to SQL without storing it.
* :func:`full_refresh`, :func:`append_rows` and :func:`update_where` are the
  write patterns of the warehouse: overwrite, insert with defaults, and a
  keyed update written as a new table version.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.session import run_dir
from starmart.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source file's columns differ from the declared schema."""


def source_path(location: str, name: str) -> str:
    """Path of source table ``name`` inside folder ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str,
                schema: T.StructType | None = None) -> DataFrame:
    """Scan source table ``name`` from ``location`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(source_path(location, name))


def schema_breaches(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Differences between a file's schema and the declared one.

    Reports missing columns, extra columns and columns of another type.
    Nullability is ignored (Parquet reads every column as nullable).
    """
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in actual.fields}
    out = [f"missing column {c}" for c in want if c not in have]
    out += [f"extra column {c}" for c in have if c not in want]
    out += [f"column {c} is {have[c].simpleString()}, declared {want[c].simpleString()}"
            for c in want if c in have and have[c] != want[c]]
    return out


def read_checked(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a source file and fail when its columns differ from the declaration.

    The file's own schema is taken from its footer (no data is scanned), then
    compared with the declared schema.  On success the declared schema is used.
    """
    declared = SCHEMAS[name]
    found = spark.read.parquet(source_path(location, name)).schema
    breaches = schema_breaches(found, declared)
    if breaches:
        raise SchemaMismatch(f"{name}: " + "; ".join(breaches))
    return read_source(spark, location, name, declared)


def load_lookup(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Load a CSV lookup that has a header row, with an explicit schema; ``options`` go to the CSV reader."""
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False, **options)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as a temporary view called ``name``; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df


def full_refresh(df: DataFrame, path: str, partition_by: list[str] | None = None,
                 sort_within: list[str] | None = None, last: Callable[[DataFrame], DataFrame] = lambda df: df,
                 **options: str) -> None:
    """Replace the table at ``path`` with ``df``.

    With ``partition_by`` the table is laid out in folders by those columns.
    Rows are first rebalanced on the partition columns: adaptive execution
    then sizes the write tasks (coalescing small ones, splitting a hot
    partition value across several), so each task writes few, well-sized
    files.  Each task sorts its rows by the partition columns so that it
    writes one file per value it holds.  ``last`` is applied right before the
    write, after the rows were rebalanced; ``options`` go to the Parquet writer.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    out = last(out)
    keys = list(sort_within or partition_by or [])
    if keys:
        out = out.sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite").options(**options)
    if partition_by:
        # Replace the whole table, not only the partitions present in df.
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_months(df: DataFrame, path: str) -> None:
    """Replace those ``order_month`` folders of the table at ``path`` that ``df`` has rows of.

    ``df`` may read the same table: Spark swaps the folders once all rows are written.
    """
    (df.sortWithinPartitions("order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("order_month").parquet(path))


def store_bucketed(df: DataFrame, path: str, table: str, key: str, buckets: int, partition_by: str,
                   last: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
    """Replace the table at ``path`` with ``df`` in buckets of ``key``, and list it in the catalog as ``table``.

    Read through the catalog, joins and groups on ``key`` need no shuffle;
    read from its path, it is a plain Parquet table.  Each folder of
    ``partition_by`` holds up to ``buckets`` files.  ``last`` is applied right
    before the write, after the rows were dealt to buckets.
    """
    (last(df.repartition(buckets, key)).write.mode("overwrite").option("path", path).partitionBy(partition_by)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def append_rows(df: DataFrame, path: str, columns: list[str],
                defaults: Mapping[str, Column] | None = None) -> None:
    """``INSERT INTO path (columns) SELECT ...``: columns missing from ``df`` take defaults."""
    defaults = dict(defaults or {})
    missing = [c for c in columns if c not in df.columns]
    absent = [c for c in missing if c not in defaults]
    if absent:
        raise ValueError(f"no value or default for columns {absent}")
    out = df.withColumns({c: defaults[c] for c in missing}).select(*columns)
    out.write.mode("append").parquet(path)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET col = value WHERE cond`` as a new DataFrame version.

    Rows matching ``cond`` take the new values, every other row is unchanged.
    Write the result to a new path: Parquet tables cannot be updated in place.
    """
    return df.withColumns({c: F.when(cond, v).otherwise(F.col(c)) for c, v in assignments.items()})


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    It cuts the lineage: a lost executor costs a reread of files, not the work
    that made them, and later uses don't repeat that work.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet table, or ``None`` when there is none at ``path`` yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # The folder exists, but no write to it was finished.
        return None
