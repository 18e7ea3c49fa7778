"""Data quality checks and control totals for the cleaned table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_format,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    percentile,
    stack,
    transform,
    trunc,
    unix_date,
    when,
)

from daybook.feed import Feed
from daybook.functions.amounts import sum_finite
from daybook.functions.days import utc_midnight
from daybook.functions.keys import packed_key
from daybook.functions.rules import Rules


def audit_history(history: DataFrame, feed: Feed, as_of: date) -> DataFrame:
    """Count the rows that violate each rule as of the given date, per stored year and month."""
    year, month, day = feed.folders
    rules = Rules(feed, as_of)
    is_invalid = rules.is_stale | rules.is_undated | rules.is_nan | rules.is_negative
    timestamped = history.withColumns(
        {"_is_future": col(day) > lit(as_of), feed.time: utc_midnight(col(day))}
    )
    return timestamped.groupBy(year, month).agg(
        count("*").alias("row_count"),
        count_if(rules.is_stale).alias("stale_count"),
        count_if(rules.is_undated).alias("undated_count"),
        count_if(rules.is_nan).alias("nan_count"),
        count_if(rules.is_negative).alias("negative_count"),
        count_if(is_invalid).alias("invalid_count"),
        count_if("_is_future").alias("future_count"),
    )


def find_date_gaps(history: DataFrame, feed: Feed, as_of: date) -> DataFrame:
    """Return the ranges of missing dates between stored days, within the age limit."""
    day = col(feed.day)
    recent = history.filter(day.between(Rules(feed, as_of).cutoff, as_of))
    # The unpartitioned window is bounded: one row per day within the age limit.
    day_window = Window.orderBy(day)
    previous_day = lag(day).over(day_window)
    return (
        recent.groupBy(day)
        .count()
        .select(
            date_add(previous_day, 1).alias("gap_start"),
            date_sub(day, 1).alias("gap_end"),
            (datediff(day, previous_day) - 1).alias("day_count"),
            lag("count").over(day_window).alias("rows_before"),
            col("count").alias("rows_after"),
        )
        .filter(col("day_count") > 0)
    )


def find_low_volume_days(
    history: DataFrame, feed: Feed, as_of: date, min_ratio: float = 0.5
) -> DataFrame:
    """Return the days within the age limit with fewer than ``min_ratio * usual_rows`` rows.

    ``usual_rows`` is the rolling median row count of stored days, from a week before to a week after.
    """
    day = col(feed.day)
    recent = history.filter(day.between(Rules(feed, as_of).cutoff, as_of))
    # The unpartitioned window is bounded: one row per day within the age limit.
    rolling_window = Window.orderBy(unix_date(day)).rangeBetween(-7, 7)
    return (
        daily_row_counts(recent, feed.day)
        .withColumn("usual_rows", percentile("row_count", 0.5).over(rolling_window))
        .filter(col("row_count") < col("usual_rows") * min_ratio)
    )


def period_totals(history: DataFrame, feed: Feed, owner: str) -> DataFrame:
    """Compute row count, distinct owners and total amount per day, month and year, and overall.

    Row counts and amounts roll up from daily totals. Distinct counts are not additive, so each
    owner is aggregated to its set of dates (bounded by the date range) and counted once in every
    period that contains one of them.
    """
    dated = history.dropna(subset=[feed.day])
    per_day = dated.groupBy(feed.day).agg(
        array(feed.day).alias("days"),
        count("*").alias("rows"),
        sum_finite(col(feed.amount)).alias("money"),
    )
    per_owner = (
        dated.dropna(subset=[owner])
        .groupBy(*packed_key([owner]))
        .agg(collect_set(feed.day).alias("days"), lit(1).alias("owners"))
    )
    # The placeholder row ensures an overall total even when the table is empty.
    placeholder = history.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    totals = (
        _explode_periods(per_day.unionByName(per_owner, allowMissingColumns=True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("grain", "start")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("owners").alias("owner_count"),
            F.sum("money").alias("amount_total"),
        )
        .fillna(0)
    )
    grain = col("grain")
    period = (
        when(grain == "day", date_format("start", "yyyy-MM-dd"))
        .when(grain == "month", date_format("start", "yyyy-MM"))
        .when(grain == "year", date_format("start", "yyyy"))
        .otherwise("all")
    )
    return totals.select(
        grain, period.alias("period"), "row_count", "owner_count", "amount_total"
    )


def _explode_periods(df: DataFrame) -> DataFrame:
    """Explode each row into one row per period (``grain``, ``start``) that overlaps its ``days``."""
    months = array_distinct(transform("days", lambda day: trunc(day, "month")))
    starts_by_grain = {
        "day": col("days"),
        "month": col("months"),
        "year": array_distinct(transform("months", lambda month: trunc(month, "year"))),
        "all": array(lit(None).cast("date")),
    }
    stack_args = (
        arg for grain, starts in starts_by_grain.items() for arg in (lit(grain), starts)
    )
    return (
        df.withColumn("months", months)
        .select(
            "*", stack(lit(len(starts_by_grain)), *stack_args).alias("grain", "starts")
        )
        .withColumn("start", explode("starts"))
    )


def daily_row_counts(history: DataFrame, day_col: str) -> DataFrame:
    """Return the ``row_count`` per day. Undated rows are grouped under a null day."""
    return history.groupBy(day_col).agg(count("*").alias("row_count"))


def partition_changes(before: DataFrame, after: DataFrame, day_col: str) -> DataFrame:
    """Report how a load changed each day partition, given ``daily_row_counts`` before and after it."""
    old = coalesce(before["row_count"], lit(0))
    new = after["row_count"]
    state = (
        when(old == 0, "created").when(new == old, "untouched").otherwise("extended")
    )
    return after.join(
        before, after[day_col].eqNullSafe(before[day_col]), "left"
    ).select(
        after[day_col],
        old.alias("rows_before"),
        (new - old).alias("rows_added"),
        new.alias("rows_after"),
        state.alias("folder_state"),
    )
