"""Dry-run reconciliation that reports how a load would process a batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    spark_partition_id,
    when,
)

from daybook.feed import RUN_ID, Feed
from daybook.functions.amounts import finite_or_zero, sum_finite
from daybook.functions.days import utc_day
from daybook.functions.keys import PACKED_KEY, packed_key, unpack_key
from daybook.functions.rules import Rules, any_of
from daybook.operators.joins import lookup_join, salted_join
from daybook.operators.layout import TIME, with_day_key, pack_day_key, unpack_day_key
from daybook.operators.screen import prefilter_history
from daybook.operators.skew import (
    SALT,
    build_hot_key_condition,
    flag_first_row,
    with_group_min,
)
from daybook.session import meanwhile


def row_outcomes(df: DataFrame, history: DataFrame, rules: Rules) -> DataFrame:
    """Label each input row with an ``outcome``: the stage at which a load drops it, or 'loaded'.

    The outcome depends only on rows with the same day key, so non-skewed keys need one shuffle.
    Hot keys are salted to keep them spread across the cluster and are ranked per salt bucket.
    """
    feed = rules.feed
    keyed = pack_day_key(df.withColumn("_valid", rules.is_valid), feed)
    with meanwhile(
        df.sparkSession, lambda: _candidate_history_rows(history, df, feed)
    ) as candidates_future:
        is_hot_key = build_hot_key_condition(keyed, PACKED_KEY)
    stored = candidates_future.result().select(
        *packed_key(feed.day_key), lit(True).alias("_stored")
    )

    non_skewed = keyed if is_hot_key is None else keyed.filter(~is_hot_key)
    outcomes = _assign_outcomes(non_skewed.repartition(*PACKED_KEY), stored, feed)
    if is_hot_key is not None:
        salted = keyed.filter(is_hot_key).withColumn(SALT, spark_partition_id())
        # Safe to broadcast: history keys are unique and the number of hot keys is bounded.
        stored_hot_keys = broadcast(stored.filter(is_hot_key))
        outcomes = outcomes.unionByName(_assign_outcomes(salted, stored_hot_keys, feed))
    return unpack_day_key(outcomes, feed).select(*df.columns, "outcome")


def _assign_outcomes(keyed: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    flagged = flag_first_row(
        keyed, [*PACKED_KEY, TIME], [*feed.payload, RUN_ID], "_kept"
    )
    flagged = flagged.withColumn("_dropped", ~(col("_kept") & col("_valid")))
    flagged = flag_first_row(flagged, PACKED_KEY, ["_dropped", TIME], "_earliest")
    outcome = (
        when(~col("_kept"), "duplicate")
        .when(col("_dropped"), "rejected")
        .when(col("_stored"), "already_stored")
        .when(~col("_earliest"), "same_day_repeat")
        .otherwise("loaded")
    )
    return (
        flagged.join(stored, PACKED_KEY, "left")
        .withColumn("outcome", outcome)
        .drop(SALT)
    )


def reconcile_amounts(df: DataFrame, history: DataFrame, rules: Rules) -> DataFrame:
    """Break down a batch's received amount per day by load outcome.

    The duplicate, rejected, merged and loaded amounts add up to the received amount.
    """
    feed = rules.feed
    amount = col(feed.amount)
    deduplicated = df.groupBy(*feed.key).agg(
        F.min(amount).alias(feed.amount),
        sum_finite(amount).alias("received"),
        sum_finite(when(rules.is_non_negative, amount)).alias("positive"),
    )
    finite_amount = finite_or_zero(amount)
    # Subtracting the retained amount from a sum is numerically stable only if it is the term with
    # the smallest magnitude, so negative duplicates are handled separately.
    positive_duplicate_amount = col("positive") - greatest(finite_amount, lit(0.0))
    per_key = deduplicated.select(
        *feed.ids,
        utc_day(feed.time).alias(feed.day),
        "received",
        positive_duplicate_amount.alias("duplicate"),
        when(rules.is_valid, 0.0).otherwise(finite_amount).alias("rejected"),
        when(rules.is_valid, finite_amount).otherwise(0.0).alias("valid"),
        when(rules.is_valid, col(feed.time)).alias("valid_at"),
    )
    per_day_key = _aggregate_by_day_key(
        per_key.unionByName(
            _negative_duplicate_amounts(df, rules), allowMissingColumns=True
        ),
        _candidate_history_rows(history, df, feed),
        feed,
        *(
            F.sum(name).alias(name)
            for name in ("received", "duplicate", "rejected", "valid")
        ),
        min_by("valid", "valid_at").alias("earliest"),
    )
    loaded_amount = coalesce(when(~col("stored"), col("earliest")), lit(0.0))
    return (
        per_day_key.filter(col("received").isNotNull())
        .groupBy(feed.day)
        .agg(
            F.sum("received").alias("received_amount"),
            F.sum("duplicate").alias("duplicate_amount"),
            F.sum("rejected").alias("rejected_amount"),
            F.sum(col("valid") - loaded_amount).alias("merged_amount"),
            F.sum(loaded_amount).alias("loaded_amount"),
        )
    )


def count_stages(
    df: DataFrame, runs: DataFrame, history: DataFrame, feed: Feed
) -> DataFrame:
    """Return the input, deduplicated and added row counts and the resulting table size per run.

    Runs are merged in run id order, without applying quality rules. All runs can be counted at
    once because each key is added by the lowest run id that contains it.
    """
    run_rows = lookup_join(df, runs.select(RUN_ID), [RUN_ID], "left_semi")
    per_key = run_rows.groupBy(RUN_ID, *feed.key).count()
    input_counts = per_key.groupBy(RUN_ID).agg(
        F.sum("count").alias("input_rows"), count("*").alias("deduplicated_rows")
    )
    day_keys = with_day_key(run_rows, feed).select(*feed.day_key, RUN_ID)
    candidates = _candidate_history_rows(history, run_rows, feed)
    added_counts = (
        _aggregate_by_day_key(day_keys, candidates, feed, F.min(RUN_ID).alias(RUN_ID))
        .filter(~col("stored"))
        .groupBy(RUN_ID)
        .agg(count("*").alias("added_rows"))
    )
    counts = (
        runs.select(RUN_ID)
        .join(input_counts, RUN_ID, "left")
        .join(added_counts, RUN_ID, "left")
    )
    # The unpartitioned window is bounded: one row per run.
    cumulative_added = F.sum("added_rows").over(Window.orderBy(RUN_ID))
    initial_row_count = history.agg(count("*")).scalar()
    return counts.fillna(0).withColumn(
        "table_rows", initial_row_count + cumulative_added
    )


def find_history_conflicts(df: DataFrame, history: DataFrame, feed: Feed) -> DataFrame:
    """Return distinct rows whose key is stored with different values, added as ``stored_*`` columns."""
    stored_names = {
        name: f"stored_{name}" for name in feed.columns if name in feed.payload
    }
    candidates = _candidate_history_rows(history, df, feed).withColumnsRenamed(
        stored_names
    )
    stored = candidates.select(*packed_key(feed.day_key), *stored_names.values())
    has_conflict = any_of(
        ~col(new).eqNullSafe(col(old)) for new, old in stored_names.items()
    )
    conflicts = salted_join(pack_day_key(df, feed), stored, PACKED_KEY).filter(
        has_conflict
    )
    return (
        unpack_day_key(conflicts, feed)
        .select(*df.columns, *stored_names.values())
        .distinct()
    )


def _candidate_history_rows(history: DataFrame, df: DataFrame, feed: Feed) -> DataFrame:
    return prefilter_history(history, with_day_key(df, feed), feed.day_key, feed.day)


def _negative_duplicate_amounts(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the day key and amount (as ``duplicate``) of negative rows dropped by deduplication."""
    feed = rules.feed
    amount = col(rules.feed.amount)
    negative_counts = (
        df.filter(rules.is_negative).groupBy(*packed_key(feed.key), amount).count()
    )
    with_min = with_group_min(
        negative_counts, PACKED_KEY, feed.amount, amount, "lowest"
    )
    duplicate_count = col("count") - (amount == col("lowest")).cast("int")
    dated = with_day_key(with_min.withColumns(unpack_key(feed.key)), feed)
    return dated.select(
        *feed.day_key, (finite_or_zero(amount) * duplicate_count).alias("duplicate")
    )


def _aggregate_by_day_key(
    df: DataFrame, history: DataFrame, feed: Feed, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by day key and flag whether each key is already ``stored``, in a single shuffle."""
    stored = history.select(*feed.day_key, lit(True).alias("stored"))
    combined = df.withColumn("stored", lit(False)).unionByName(
        stored, allowMissingColumns=True
    )
    return combined.groupBy(*feed.day_key).agg(
        bool_or("stored").alias("stored"), *agg_exprs
    )
