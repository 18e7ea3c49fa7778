"""Deduplicate a batch and flag the rows to insert, in a single shuffle.

The day key is coarser than the deduplication key, so rows partitioned by it can be deduplicated,
ranked within their day and joined with the existing keys without another shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from daybook.feed import RUN_ID, Feed
from daybook.functions.keys import PACKED_KEY, packed_key
from daybook.operators.audit import AS_OF
from daybook.operators.dedup import COPIES, lowest
from daybook.operators.layout import TIME, pack_day_key, unpack_day_key
from daybook.operators.skew import build_hot_key_condition

# Flags: whether a row is eligible for loading, and whether it is the row inserted for its day key.
IS_LOADABLE = "loadable"
ADDED = "added"


def decision_columns(feed: Feed) -> dict[str, str]:
    """Return the output schema of ``decide``."""
    extra_columns = {
        AS_OF: "date",
        COPIES: "bigint",
        IS_LOADABLE: "boolean",
        ADDED: "boolean",
    }
    return feed.staged_columns | extra_columns


def hot_day_key_filter(df: DataFrame, feed: Feed) -> Column | None:
    """Build the condition ``decide`` uses to identify day keys with too many rows for one task."""
    return build_hot_key_condition(pack_day_key(df, feed), PACKED_KEY)


def decide(
    df: DataFrame,
    existing_df: DataFrame,
    feed: Feed,
    is_hot_key: Column | None,
    validate_before_dedup: bool = False,
) -> DataFrame:
    """Deduplicate by key within each run, and flag rows that are new to the table as ``added``.

    ``df`` must include the run id, its ``as_of`` date and the ``loadable`` flag. For each day key
    not in ``existing_df``, the first loadable deduplicated row is flagged, ordered by run and time.
    With ``validate_before_dedup``, loadable and non-loadable rows are deduplicated separately.
    """
    keyed_df = pack_day_key(df, feed)
    existing_keys_df = existing_df.select(*packed_key(feed.day_key))
    group_cols = [
        *PACKED_KEY,
        RUN_ID,
        AS_OF,
        TIME,
        *([IS_LOADABLE] if validate_before_dedup else []),
    ]
    sort_cols = [
        name for name in (*feed.payload, IS_LOADABLE) if name not in group_cols
    ]

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        first_df = subset_df.groupBy(*group_cols).agg(
            lowest(sort_cols).alias("_first"), count("*").alias(COPIES)
        )
        return first_df.select(
            *group_cols,
            COPIES,
            *(col("_first")[name].alias(name) for name in sort_cols)
        )

    regular_df = keyed_df if is_hot_key is None else keyed_df.filter(~is_hot_key)
    decisions_df = _mark_added_regular_keys(
        deduplicate(regular_df.repartition(*PACKED_KEY)), existing_keys_df
    )
    if is_hot_key is not None:
        hot_df = _mark_added_hot_keys(
            deduplicate(keyed_df.filter(is_hot_key)),
            existing_keys_df.filter(is_hot_key),
        )
        decisions_df = decisions_df.unionByName(hot_df)
    return unpack_day_key(decisions_df, feed).select(*decision_columns(feed))


def _mark_added_regular_keys(
    deduped_df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    key_window = Window.partitionBy(*PACKED_KEY).orderBy(RUN_ID, AS_OF, TIME)
    loadable_rank = count_if(IS_LOADABLE).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        deduped_df.withColumn(ADDED, col(IS_LOADABLE) & (loadable_rank == 1))
        .join(
            existing_keys_df.distinct().withColumn("_stored", lit(True)),
            PACKED_KEY,
            "left",
        )
        .withColumn(ADDED, col(ADDED) & isnull("_stored"))
        .drop("_stored")
    )


def _mark_added_hot_keys(
    deduped_df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    """Flag inserts by pre-aggregating and broadcasting, since the number of hot keys is bounded."""
    row_key = struct(*PACKED_KEY, RUN_ID, TIME, IS_LOADABLE)
    insert_keys_df = (
        deduped_df.filter(IS_LOADABLE)
        .groupBy(*PACKED_KEY)
        .agg(F.min(row_key).alias("_winner"))
        .join(existing_keys_df, PACKED_KEY, "left_anti")
        .select("_winner")
    )
    joined_df = deduped_df.join(
        broadcast(insert_keys_df), row_key == col("_winner"), "left"
    )
    return joined_df.withColumn(ADDED, isnotnull("_winner")).drop("_winner")
