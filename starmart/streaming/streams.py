"""Structured Streaming operators.

* :func:`stream_events_once` - store each event of a stream with repeated and
  late deliveries once, after any per-batch work such as a version lookup.
* :func:`stream_into_table` - keep a table current from a stream of changes.

Every query runs with a checkpoint folder, so a restart resumes after the
last committed micro-batch.  Sinks written from ``foreachBatch`` overwrite a
folder named by the batch id, so a replayed batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from starmart.sources.keyed import KeyedTable
from starmart.sources.tables import read_table_or_none


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                files_per_batch: int = 1000) -> DataFrame:
    """Parquet files under ``path`` as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(writer, available_now: bool = True) -> StreamingQuery:
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
    return q


def month_key(at: Column | str) -> Column:
    """The month of a timestamp as the integer ``yyyyMM``, by which stored events are laid out."""
    return (F.year(at) * 100 + F.month(at)).cast("int")


#: Up to how many late events of a batch are looked up by their ids instead of by reading their months.
FEW = 10


def write_events(df: DataFrame, at: str, path: str, id_col: str) -> None:
    """Replace the events at ``path``, in folders by month; files carry a Bloom filter of their ids."""
    rows = df.withColumn("month", month_key(at)).hint("rebalance", "month").sortWithinPartitions("month", at)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month")
     .option(f"parquet.bloom.filter.enabled#{id_col}", "true").parquet(path))


def unseen_events(batch: DataFrame, batch_id: int, sink_path: str, id_col: str, at: str) -> DataFrame:
    """Events of ``batch`` whose id no earlier batch in ``sink_path`` stored, one row each.

    Copies of an event carry the same time ``at``, so only the months that the
    batch contains are read.  Of months with few of its events only files that
    may hold one of those are read, by the Bloom filter of their ids.  There
    is no watermark: an event is kept however late it comes.
    """
    unique = batch.dropDuplicates([id_col])
    stored = read_table_or_none(batch.sparkSession, sink_path)
    if stored is None or "batch" not in stored.columns:
        return unique
    # One row per month; the ids are FEW at most.
    months = {r["month"]: r["count"] for r in batch.groupBy(month_key(at).alias("month")).count().collect()}
    late = []
    for month in sorted(months, key=lambda m: (months[m], m or 0)):
        if sum(months[m] for m in late) + months[month] <= FEW:
            late.append(month)
    ids = [r[0] for r in batch.where(month_key(at).isin(late)).select(id_col).collect()] if late else []
    earlier = stored.where(F.col("batch") < batch_id)
    seen = earlier.where(F.col("month").isin([m for m in months if m not in late])).select(id_col)
    if ids:
        seen = seen.unionByName(earlier.where(F.col("month").isin(late) & F.col(id_col).isin(ids)).select(id_col))
    return unique.join(seen, id_col, "left_anti")


def stream_events_once(stream: DataFrame, id_col: str, at: str, transform: Callable[[DataFrame], DataFrame],
                       sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store ``transform`` of every event once, whatever the order in which events and copies arrive.

    ``transform`` must keep ``id_col`` and ``at``.  Rows lie in folders by
    batch and month; a replayed batch replaces its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            write_events(transform(unseen_events(held, batch_id, sink_path, id_col, at)), at, f"{sink_path}/batch={batch_id}", id_col)
        finally:
            held.unpersist()
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def stream_totals_once(stream: DataFrame, id_col: str, at: str, summarise: Callable[[DataFrame], DataFrame],
                       events_path: str, totals_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Store every event once, and per batch ``summarise`` of its new events.

    The summaries must add up: their sum over all batches is the total.  A
    replayed batch replaces both of its folders.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new = unseen_events(batch, batch_id, events_path, id_col, at)
        stored = f"{events_path}/batch={batch_id}"
        write_events(new, at, stored, id_col)
        # The stored rows, so that both folders agree.
        summarise(batch.sparkSession.read.schema(new.schema).parquet(stored)).write.mode("overwrite").parquet(
            f"{totals_path}/batch={batch_id}")
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def stream_into_table(stream: DataFrame, table: KeyedTable, merge: Callable[[DataFrame, DataFrame], DataFrame],
                      checkpoint: str, first: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into a stored table, which is current after each of them.

    A table that doesn't exist yet starts from the rows of ``first``.
    ``merge(rows, batch)`` returns the new rows of the touched buckets (see
    :meth:`KeyedTable.load`).  A batch is applied again when a stop left open
    whether it was, so merging it twice must equal merging it once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()
        try:
            table.load(held, merge, first)
        finally:
            held.unpersist()
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_batches(spark: SparkSession, sink_path: str, schema: T.StructType) -> DataFrame:
    """Everything a ``foreachBatch`` sink stored (empty when no batch ran)."""
    try:
        return spark.read.schema(schema).parquet(sink_path).select(*schema.fieldNames())
    except AnalysisException:
        # No batch has run yet, so the sink folder does not exist.
        return spark.createDataFrame([], schema)
