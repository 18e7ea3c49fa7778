"""Exact data profiles of each run's input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    trim,
)

from daybook.feed import RUN_ID, Feed
from daybook.functions.amounts import is_finite
from daybook.functions.days import utc_day
from daybook.functions.rules import Rules
from daybook.operators.audit import AS_OF, with_as_of


def profile_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Count null, unusable (blank or non-finite) and distinct values per run and column."""
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(_is_unusable(col(name), dtype)).alias("unusable_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name, dtype in feed.columns.items()
    )
    per_run = df.groupBy(RUN_ID).agg(array(*profiles).alias("profiles"))
    return per_run.select(RUN_ID, inline("profiles"))


def arrival_delay_counts(df: DataFrame, runs: DataFrame, feed: Feed) -> DataFrame:
    """Return the count and share of each run's rows by arrival delay in days."""
    per_day = df.groupBy(RUN_ID, utc_day(feed.time).alias("day")).count()
    # The window is bounded: after aggregation, a run has at most one row per day.
    run_row_count = F.sum("count").over(Window.partitionBy(RUN_ID))
    return with_as_of(per_day, runs).select(
        RUN_ID,
        datediff(AS_OF, "day").alias("days_late"),
        col("count").alias("row_count"),
        (col("count") / run_row_count).alias("share"),
    )


def stale_on_arrival(df: DataFrame, runs: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that were already stale on their run date, with that run's ``cutoff_date``."""
    rules = Rules(feed, col(AS_OF))
    # The latest run has the latest cutoff, which as a literal can be pushed down to the scan.
    latest_rules = Rules(feed, runs.agg(F.max(AS_OF)).first()[0])
    stale = with_as_of(df.filter(latest_rules.is_stale), runs).filter(rules.is_stale)
    return stale.select(*df.columns, rules.cutoff.alias("cutoff_date"))


def _is_unusable(value: Column, dtype: str) -> Column:
    if dtype == "string":
        return trim(value) == ""
    return ~is_finite(value) if dtype == "double" else lit(False)
