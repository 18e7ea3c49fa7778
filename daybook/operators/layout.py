"""Conversion of timestamped rows to the cleaned table's schema, which keeps only the date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feed import Feed
from daybook.functions.days import utc_day
from daybook.functions.keys import packed_key, unpack_key

# Holds the original timestamp, because the derived day column may reuse the timestamp's name.
TIME = "_time"


def with_day_key(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the day column of the feed's day key and rename the timestamp column to ``TIME``."""
    return df.withColumnRenamed(feed.time, TIME).withColumn(feed.day, utc_day(TIME))


def pack_day_key(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the day key columns with ``PACKED_KEY``, keeping the timestamp as ``TIME``."""
    return (
        with_day_key(df, feed)
        .select("*", *packed_key(feed.day_key))
        .drop(*feed.day_key)
    )


def unpack_day_key(df: DataFrame, feed: Feed) -> DataFrame:
    """Restore the id and timestamp columns after ``pack_day_key``."""
    return df.withColumns(unpack_key(feed.ids)).withColumnRenamed(TIME, feed.time)


def with_year_and_month(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Derive the year and month columns from the day. ``partition_cols`` is (year, month, day)."""
    year, month, day = partition_cols
    return df.withColumns({year: F.year(day), month: F.month(day)})


def to_stored_layout(df: DataFrame, feed: Feed) -> DataFrame:
    """Project ``df`` to the cleaned table's schema. Undated rows get a null year, month and day."""
    return with_year_and_month(with_day_key(df, feed), feed.folders).select(
        *feed.stored_columns
    )


def union_with_history(history: DataFrame, batch: DataFrame, feed: Feed) -> DataFrame:
    """Union stored and new rows by column name, without deduplicating."""
    return history.select(*feed.stored_columns).unionByName(
        to_stored_layout(batch, feed)
    )
