"""Data quality operators that flag, count and route invalid rows and track their corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    last,
    lit,
    row_number,
    when,
)

from daybook.feed import RUN_ID
from daybook.functions.keys import key_hash
from daybook.functions.rules import ALL_REASONS, GATE_REASONS, Rules, any_of
from daybook.operators.joins import prefilter_by_keys

REASON = "reason"
ROUTE = "route"
VALID_ROUTE = "valid"


def flag_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a boolean column with the result of each quality check."""
    return df.withColumns(
        {
            "is_stale": rules.is_stale,
            "is_fresh": rules.is_fresh,
            "is_negative": rules.is_negative,
            "is_non_negative": rules.is_non_negative,
            "has_null": rules.has_null,
            "is_complete": rules.is_complete,
        }
    )


def rule_counts(rules: Rules) -> list[Column]:
    """Return aggregates that count the rows matching each check in one pass. Counts may overlap."""
    return [
        count("*").alias("row_count"),
        count_if(rules.has_null).alias("null_count"),
        count_if(rules.is_negative).alias("negative_count"),
        count_if(rules.is_stale).alias("stale_count"),
        count_if(rules.is_fresh).alias("fresh_count"),
        count_if(rules.is_undated).alias("undated_count"),
        count_if(rules.is_valid).alias("valid_count"),
    ]


def count_by_file(df: DataFrame, files: DataFrame, rules: Rules) -> DataFrame:
    """Compute ``rule_counts`` for each file in ``files``, whose columns are the join key to ``df``."""
    counts = df.groupBy(*files.columns).agg(*rule_counts(rules))
    return files.join(counts, files.columns, "left").fillna(0)


def find_violations(
    df: DataFrame, rules: Rules, reasons: Sequence[str] = ALL_REASONS
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in ``reason``."""
    invalid = df.filter(any_of(rules.breaks[name] for name in reasons))
    return invalid.withColumn(REASON, explode(rules.broken(reasons)))


def filter_to_violating_keys(
    df: DataFrame, rules: Rules, reasons: Sequence[str]
) -> DataFrame:
    """Keep all rows of keys that have a violation. Rows of other keys may also remain.

    Only keys with a violation can still have an invalid row after deduplication.
    """
    invalid = df.filter(any_of(rules.breaks[name] for name in reasons))
    return prefilter_by_keys(df, invalid, rules.feed.key, invalid.count())


def route_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Emit each row once per violated rule, named in ``route``, or once with the route 'valid'."""
    routes = when(rules.is_valid, array(lit(VALID_ROUTE))).otherwise(rules.broken())
    return df.withColumn(ROUTE, explode(routes))


def sample_violations(
    df: DataFrame, rules: Rules, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample the distinct rows that fail the quality gate, per run and rule.

    Rows are ranked by a hash of their content, so the sample does not depend on row order or
    partitioning. ``population`` is the number of rows sampled from. Spark applies the rank limit
    in every partition before the shuffle, so no single task receives all of a large group.
    """
    group_cols = [RUN_ID, REASON]
    violations = find_violations(df, rules, GATE_REASONS).distinct()
    sample_window = Window.partitionBy(*group_cols).orderBy(
        key_hash(df.columns, seed), *df.columns
    )
    sampled = violations.withColumn("_draw", row_number().over(sample_window)).filter(
        col("_draw") <= size
    )
    populations = violations.groupBy(*group_cols).agg(count("*").alias("population"))
    return sampled.join(populations, group_cols).select(
        *df.columns, REASON, "population"
    )


def track_corrections(df: DataFrame, rules: Rules) -> DataFrame:
    """Find the next correction for each key and run with a null or negative amount.

    ``corrected_run_id`` is the first later run with a usable amount for the key, and
    ``corrected_amount`` is the lowest such amount in that run. Both are null until corrected.
    """
    feed = rules.feed
    amount = col(feed.amount)
    with_ids = df.dropna(subset=list(feed.ids))
    invalid = with_ids.filter(~rules.is_non_negative)
    per_run = (
        prefilter_by_keys(with_ids, invalid, feed.key, invalid.count())
        .groupBy(*feed.key, RUN_ID)
        .agg(
            bool_or(~rules.is_non_negative).alias("faulty"),
            F.min(when(rules.is_non_negative & ~rules.is_nan, amount)).alias("usable"),
        )
    )
    # The window is bounded: after aggregation, a key has at most one row per run.
    later_runs_window = (
        Window.partitionBy(key_hash(feed.key), *feed.key)
        .orderBy(desc(RUN_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    correction_run_id = when(col("usable").isNotNull(), col(RUN_ID))
    with_corrections = per_run.select(
        RUN_ID,
        *feed.key,
        last(correction_run_id, ignorenulls=True)
        .over(later_runs_window)
        .alias("corrected_run_id"),
        last("usable", ignorenulls=True)
        .over(later_runs_window)
        .alias("corrected_amount"),
        "faulty",
    )
    return with_corrections.filter("faulty").drop("faulty")
