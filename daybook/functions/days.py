"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_or_today(day: date | Column | None) -> Column:
    """Return ``day``, or if None the query's UTC date, re-evaluated per streaming micro-batch."""
    return utc_day(current_timestamp()) if day is None else lit(day)


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ value to a timestamp, interpreting it as UTC."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp")
