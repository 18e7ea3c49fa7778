"""Low-cost approximate statistics for profiling input before deduplication."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log,
    pmod,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from daybook.feed import RUN_ID
from daybook.functions.amounts import is_finite
from daybook.functions.keys import key_hash

# 2^15 HyperLogLog buckets give a standard error of about 0.6%.
_LOG_BUCKETS = 15
# A KLL sketch of this size has a normalized rank error below 0.04% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_MERGE_SALT_BUCKETS = 256
# Amounts in the same histogram bin differ by at most 1%.
_BINS_PER_LOG_UNIT = 100
# This many buckets per possible frequent value keeps a typical bucket well below the threshold.
_BUCKETS_PER_FREQUENT_VALUE = 16


def estimate_distinct(df: DataFrame, owner: str, key: Sequence[str]) -> DataFrame:
    """Count rows and estimate distinct keys and non-null ``owner`` values, per run and overall.

    The overall row has a null run id. It is merged from the per-run sketches, so the input is read
    once and only sketches are shuffled.
    """
    owner_hash = when(col(owner).isNotNull(), xxhash64(owner))
    partial_sketches = _group_by_run_and_salt(df).agg(
        count("*").alias("rows"),
        hll_sketch_agg(owner_hash, _LOG_BUCKETS).alias("owners"),
        hll_sketch_agg(key_hash(key), _LOG_BUCKETS).alias("keys"),
    )
    per_run_and_overall = partial_sketches.withColumn(
        RUN_ID, explode(array(RUN_ID, lit(None)))
    )
    # The placeholder row ensures an overall row even when the input is empty.
    placeholder = df.sparkSession.range(1, numPartitions=1).select(lit(0).alias("rows"))
    return (
        per_run_and_overall.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(RUN_ID)
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("owners")).alias("owner_count"),
            hll_sketch_estimate(hll_union_agg("keys")).alias("key_count"),
        )
    )


def estimate_quantiles(
    df: DataFrame, amount_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count each run's finite amounts and estimate their quantiles, one named column per quantile.

    Each estimate is an actual amount from the run. For large runs it may vary slightly between calls.
    """
    per_run = (
        _group_by_run_and_salt(df.filter(is_finite(col(amount_col))))
        .agg(kll_sketch_agg_double(amount_col, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(RUN_ID)
        .agg(kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    )
    amount_count = kll_sketch_get_n_double("sketch").alias("amount_count")
    return per_run.select(RUN_ID, amount_count, *estimates)


def estimate_medians(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Return the ``row_count`` and ``median`` (within 1%) of each group's positive amounts.

    Intended for high-cardinality groupings, where a task sees too few rows per group for a sketch
    to save space. Builds a log-scale histogram and interpolates within the median bin.
    """
    bins = df.groupBy(
        group_col, floor(log(amount_col) * _BINS_PER_LOG_UNIT).alias("bin")
    ).agg(
        count("*").alias("size"),
        F.min(amount_col).alias("low"),
        F.max(amount_col).alias("high"),
    )
    bin_rows, low, high, total, rows_before = map(
        col, ("size", "low", "high", "total", "before")
    )
    # The windows are bounded: a group has one row per bin regardless of its size.
    group_window = Window.partitionBy(group_col)
    cumulative_bins = bins.withColumns(
        {
            "total": F.sum(bin_rows).over(group_window),
            "before": F.sum(bin_rows).over(group_window.orderBy("bin")) - bin_rows,
        }
    )
    # If the median falls between two bins, their nearest endpoints are averaged.
    median_bins = cumulative_bins.filter(
        (total / 2).between(rows_before, rows_before + bin_rows)
    )
    bin_fraction = try_divide((total - 1) / 2 - rows_before, bin_rows - 1)
    interpolated = low + (high - low) * greatest(
        lit(0.0), least(lit(1.0), bin_fraction)
    )
    return median_bins.groupBy(group_col).agg(
        F.max(total).alias("row_count"),
        (F.min(interpolated) + (F.max(interpolated) - F.min(interpolated)) / 2).alias(
            "median"
        ),
    )


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values found in at least ``share`` of a column's non-null rows, with ``row_count``.

    The first pass counts rows in a fixed number of hash buckets, like a count-min sketch. Only a
    frequent bucket can hold a frequent value, so the second pass counts only those buckets' values.
    The counts are exact, and neither pass shuffles one row per distinct value.
    """
    bucket_count = math.ceil(_BUCKETS_PER_FREQUENT_VALUE / share)
    bucketed = df.filter(col(column).isNotNull()).select(
        column, pmod(xxhash64(column), bucket_count).alias("_bucket")
    )
    row_count = count("*").alias("row_count")
    is_frequent = col("row_count") / col("_all") >= share
    # The window has one row per bucket, and at most 1 / share buckets are broadcast.
    frequent_buckets = (
        bucketed.groupBy("_bucket")
        .agg(row_count)
        .withColumn("_all", F.sum("row_count").over(Window.partitionBy()))
        .filter(is_frequent)
        .select("_bucket", "_all")
    )
    candidates = bucketed.join(broadcast(frequent_buckets), "_bucket")
    return (
        candidates.groupBy(column, "_all")
        .agg(row_count)
        .filter(is_frequent)
        .drop("_all")
    )


def _group_by_run_and_salt(df: DataFrame) -> GroupedData:
    """Group by run and salt for the first stage of a two-stage sketch merge.

    Each input task produces one sketch per run. A single-stage merge would send all sketches of a
    large run to one task.
    """
    return df.withColumn("_lane", spark_partition_id() % _MERGE_SALT_BUCKETS).groupBy(
        RUN_ID, "_lane"
    )
