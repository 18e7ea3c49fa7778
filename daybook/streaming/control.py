"""Helpers for starting streaming queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybook.feed import Feed, to_ddl


def read_staged_stream(
    spark: SparkSession, folder: str, feed: Feed, max_files: int | None = None
) -> DataFrame:
    """Stream typed rows from Parquet files anywhere under ``folder``, regardless of file age."""
    reader = spark.readStream.schema(to_ddl(feed.staged_columns))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "365000d").parquet(
        folder, recursiveFileLookup=True
    )


def start(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or with ``availableNow`` if it is None."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds():f} seconds").start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    The function must be idempotent because a batch may be replayed.
    """
    return start(stream_df.writeStream.foreachBatch(process_batch), checkpoint, every)
