"""Hot key detection and skew-resistant window operations.

A plain window sends a whole group to one task. These helpers salt the group, process each salt
bucket separately, and then combine one row per bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from daybook.functions.keys import key_hash
from daybook.operators.sketches import find_frequent_values

SALT = "_slice"
SALT_BUCKETS_PER_GROUP = 4096
# A key below this row count or this share of all rows is not worth salting.
MIN_CROWDED_ROWS = 5_000
MIN_HOT_KEY_SHARE = 0.0002
# A hash table of this many narrow rows takes a few dozen megabytes.
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame) -> int:
    """Return ``task_count``, raised if needed to stay within ``ROWS_PER_TASK``. Triggers a count."""
    return max(task_count(df), math.ceil(df.count() / ROWS_PER_TASK))


def build_hot_key_condition(
    df: DataFrame, key: Sequence[str], num_tasks: int | None = None
) -> Column | None:
    """Return a condition matching keys that would each fill at least half a task, or None if none do.

    ``num_tasks`` is the number of shuffle partitions and defaults to the session setting.
    Only the hashes of these keys are collected, at most ``1 / MIN_HOT_KEY_SHARE`` of them.
    """
    digest = key_hash(key)
    min_share = max(0.5 / (num_tasks or task_count(df)), MIN_HOT_KEY_SHARE)
    frequent_hashes = find_frequent_values(
        df.select(digest.alias("digest")), "digest", min_share
    )
    hot_key_hashes = [
        value for value, count in frequent_hashes.collect() if count >= MIN_CROWDED_ROWS
    ]
    return digest.isin(hot_key_hashes) if hot_key_hashes else None


def with_group_min(
    df: DataFrame, group_cols: Sequence[str], salt_by: str, value: Column, name: str
) -> DataFrame:
    """Add each group's minimum ``value`` as column ``name``. ``salt_by`` must vary within a group."""
    salted = df.withColumn(SALT, pmod(xxhash64(salt_by), lit(SALT_BUCKETS_PER_GROUP)))
    per_bucket = salted.groupBy(*group_cols, SALT).agg(F.min(value).alias(name))
    per_group = per_bucket.withColumn(
        name, F.min(name).over(Window.partitionBy(*group_cols))
    )
    return salted.join(per_group, [*group_cols, SALT]).select(*df.columns, name)


def flag_first_row(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a flag that is true only for the first row of each group, sorting nulls last.

    If ``df`` has a ``SALT`` column, only the first row of each salt bucket is compared across
    buckets, and the rest of the group stays distributed.
    """
    sort_exprs = [asc_nulls_last(column) for column in order]
    if SALT not in df.columns:
        return df.withColumn(name, _is_first(group_cols, sort_exprs))
    # Set the partition count explicitly: duplicates compress so well that Spark's size-based
    # coalescing would merge them back into a few tasks.
    num_tasks = task_count(df)
    bucket_key = [*group_cols, SALT]
    cross_bucket_key = [*group_cols, "_beaten_in"]
    return (
        df.repartition(num_tasks, *bucket_key)
        .withColumn(name, _is_first(bucket_key, sort_exprs))
        .withColumn("_beaten_in", when(~col(name), col(SALT)))
        .repartition(num_tasks, *cross_bucket_key)
        .withColumn(name, col(name) & _is_first(cross_bucket_key, sort_exprs))
        .drop("_beaten_in")
    )


def _is_first(group_cols: Sequence[str], sort_exprs: Sequence[Column]) -> Column:
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_exprs)) == 1
