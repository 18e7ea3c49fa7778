"""Prefilters that avoid shuffling stored rows whose keys cannot match a batch."""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    expr,
    isnull,
    lit,
)

from daybook.functions.keys import key_hash
from daybook.operators.joins import hashes_fit_broadcast, prefilter_by_keys

# An ISO date, or None for undated rows. Cardinality is bounded by the date range.
Day = str | None


def rows_per_day(df: DataFrame, day_col: str) -> dict[Day, int]:
    """Collect the row count per day to the driver."""
    return _collect_daily_counts(df, day_col, F.count("*"))


def is_in_days(day_col: str, days: Collection[Day]) -> Column:
    """Return a condition that is true where the date in ``day_col`` is one of ``days``."""
    date_literals = ", ".join(f"DATE '{date}'" for date in days if date)
    is_listed = (
        expr(f"`{day_col}` IN ({date_literals})") if date_literals else lit(False)
    )
    return is_listed | isnull(day_col) if None in days else is_listed


def prefilter_stored(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    day_col: str,
    row_counts: Mapping[Day, int],
) -> DataFrame:
    """Return the ``stored`` rows that may share a key with ``batch``.

    ``row_counts`` holds the batch's row count for each stored day; other days cannot match and do
    not count toward the broadcast limit. Key hashes are broadcast for as many days as fit, smallest
    first, to filter those days during the scan. The remaining large days are returned unfiltered.
    """
    keys = batch.filter(is_in_days(day_col, row_counts)).select(*{*key, day_col})
    key_counts = row_counts
    if not hashes_fit_broadcast(sum(row_counts.values())):
        # Exclude large days by approximate count, so only the rest need an exact distinct count.
        estimates = _collect_daily_counts(
            keys, day_col, approx_count_distinct(key_hash(key))
        )
        keys = keys.filter(
            is_in_days(day_col, _select_broadcast_days(estimates))
        ).distinct()
        key_counts = rows_per_day(keys, day_col)
    small_days = _select_broadcast_days(key_counts)
    is_small = is_in_days(day_col, small_days)
    is_large = is_in_days(day_col, row_counts.keys() - small_days)
    filtered = prefilter_by_keys(
        stored.filter(is_small), keys.filter(is_small), key, sum(small_days.values())
    )
    return filtered.unionByName(stored.filter(is_large))


def prefilter_history(
    history: DataFrame, batch: DataFrame, key: Sequence[str], day_col: str
) -> DataFrame:
    """Apply ``prefilter_stored`` when the stored days are not known from partition directories."""
    combined = history.select(day_col, lit(True).alias("stored")).union(
        batch.select(day_col, lit(False))
    )
    per_day = combined.groupBy(day_col).agg(
        count_if(~col("stored")).alias("rows"), F.max("stored").alias("stored")
    )
    shared_days = per_day.filter("stored AND rows > 0").select(
        col(day_col).cast("string"), "rows"
    )
    return prefilter_stored(history, batch, key, day_col, dict(shared_days.collect()))


def _collect_daily_counts(df: DataFrame, day_col: str, count: Column) -> dict[Day, int]:
    return dict(
        df.groupBy(day_col)
        .agg(count)
        .withColumn(day_col, col(day_col).cast("string"))
        .collect()
    )


def _select_broadcast_days(counts: Mapping[Day, int]) -> dict[Day, int]:
    """Select days, smallest first, while their combined key hashes fit the broadcast limit."""
    days = sorted(counts, key=counts.get)
    totals = accumulate(map(counts.get, days))
    return {
        day: counts[day]
        for day, total in zip(days, totals, strict=True)
        if hashes_fit_broadcast(total)
    }
