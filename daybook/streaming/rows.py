"""Streaming routing, deduplication and incremental loading of typed rows.

Rows can arrive arbitrarily late, so state cannot be evicted with a watermark. The target table
serves as the state instead, and each micro-batch reads only the day partitions that it affects.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.days import utc_day
from daybook.functions.rules import Rules
from daybook.operators.quality import ROUTE, route_rows
from daybook.plans.merge import merge, select_missing_rows
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.store import Store
from daybook.sources.tables import Table
from daybook.streaming.control import for_each_batch, start


def routed_table(store: Store) -> Table:
    """Return the ``start_routing`` sink, with one partition for valid rows and one per rule."""
    return store.stage("routed", {**store.feed.staged_columns, ROUTE: "string"})


def start_routing(
    store: Store,
    stream: DataFrame,
    as_of: date | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Route each row to the valid partition, or quarantine it under every rule that it violates."""
    routed = route_rows(stream, Rules(store.feed, as_of))
    writer = routed.writeStream.format("parquet").partitionBy(ROUTE)
    return start(
        writer.option("path", routed_table(store).path),
        store.checkpoint("route"),
        every,
    )


def deduplicated_table(store: Store) -> DayPartitionedTable:
    """Return the ``start_deduplication`` sink."""
    return store.keyed_stage("deduplicated_stream", store.feed.columns)


def start_deduplication(
    store: Store, stream: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate rows by key across micro-batches, no matter how late duplicates arrive."""
    feed = store.feed
    table = deduplicated_table(store)

    def append_new_rows(batch_df: DataFrame, _: int) -> None:
        table.append(select_missing_rows(table, batch_df, feed.payload))

    rows_with_day = stream.select(*feed.columns, utc_day(feed.time).alias(table.day))
    return for_each_batch(
        rows_with_day, append_new_rows, store.checkpoint("deduplicate"), every
    )


def start_merging(
    store: Store, stream: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the cleaned table without applying quality rules."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge(store.cleaned, batch_df, store.feed)

    rows = stream.select(*store.feed.columns)
    return for_each_batch(rows, merge_batch, store.checkpoint("merge"), every)
