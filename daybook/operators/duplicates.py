"""Reports on duplicate rows, ids and files.

All reports reduce large groups with staged partial aggregation, so no task holds one in full.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    trim,
    upper,
    when,
)

from daybook.feed import RUN_ID, Feed
from daybook.functions.amounts import finite_or_null
from daybook.functions.keys import key_hash
from daybook.functions.rules import Rules
from daybook.operators.joins import lookup_join
from daybook.operators.layout import TIME, with_day_key, union_with_history
from daybook.operators.skew import (
    build_hot_key_condition,
    estimate_task_count,
    with_group_min,
)
from daybook.session import materialize


def count_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    """Count each run's rows, keys, duplicates, exact duplicates and keys seen in earlier runs."""
    key_counts_df = (
        df.groupBy(RUN_ID, *feed.columns)
        .count()
        .groupBy(RUN_ID, *feed.key)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
    )
    # Each key now has at most one row per run, which bounds the window size.
    key_window = Window.partitionBy(key_hash(feed.key), *feed.key).orderBy(RUN_ID)
    return (
        key_counts_df.withColumn("seen", row_number().over(key_window) > 1)
        .groupBy(RUN_ID)
        .agg(
            F.sum("copies").alias("input_rows"),
            count("*").alias("distinct_keys"),
            F.sum(col("copies") - 1).alias("duplicate_count"),
            F.sum(col("copies") - col("versions")).alias("exact_copies"),
            count_if("seen").alias("seen_before"),
        )
    )


def find_conflicting_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Find keys whose duplicates have different values, so it matters which row is kept."""
    amount = finite_or_null(col(feed.amount))
    return (
        df.groupBy(*feed.columns)
        .count()
        .groupBy(*feed.key)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        )
        .filter(col("versions") > 1)
    )


def find_same_day_duplicates(df: DataFrame, feed: Feed) -> DataFrame:
    """Find ids with multiple timestamps on one day, which become one row in the cleaned table."""
    return (
        with_day_key(df.dropna(subset=list(feed.key)), feed)
        .groupBy(*feed.day_key)
        .agg(
            count_distinct(TIME).alias("time_count"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
        .filter(col("time_count") > 1)
    )


def find_key_variants(df: DataFrame, feed: Feed) -> DataFrame:
    """Find keys whose ids have multiple ``spellings`` that differ only in case or padding.

    Ids are returned trimmed and uppercased.
    """
    normalized_ids = (upper(trim(name)).alias(name) for name in feed.ids)
    return (
        df.dropna(subset=list(feed.ids))
        .select(*normalized_ids, feed.time, struct(*feed.ids).alias("spelling"))
        .groupBy(*feed.key)
        .agg(count_distinct("spelling").alias("spellings"), count("*").alias("copies"))
        .filter(col("spellings") > 1)
    )


def find_shared_ids(
    history_df: DataFrame, batch_df: DataFrame, feed: Feed, id_col: str, owner_col: str
) -> DataFrame:
    """Find ``id_col`` values with multiple owners across the history and the new batch.

    Most ids occur once, so map-side aggregation would only waste memory. Rows are repartitioned
    into fixed-size tasks and counted there; only hot keys are aggregated before the shuffle.
    """

    def find_multi_owner_ids(subset_df: DataFrame) -> DataFrame:
        owner_counts_df = subset_df.groupBy(id_col).agg(
            count_distinct(owner_col).alias("owner_count"),
            F.min(feed.day).alias("first_day"),
            F.max(feed.day).alias("last_day"),
        )
        return owner_counts_df.filter(col("owner_count") > 1)

    combined_df = union_with_history(history_df, batch_df, feed)
    num_tasks = estimate_task_count(combined_df)
    non_null_df = combined_df.dropna(subset=[id_col, owner_col])
    is_hot_key = build_hot_key_condition(non_null_df, [id_col], num_tasks)
    regular_df = non_null_df if is_hot_key is None else non_null_df.filter(~is_hot_key)
    shared_df = find_multi_owner_ids(regular_df.repartition(num_tasks, id_col))
    return (
        shared_df
        if is_hot_key is None
        else shared_df.unionByName(find_multi_owner_ids(non_null_df.filter(is_hot_key)))
    )


def find_redelivered_files(deliveries_df: DataFrame) -> DataFrame:
    """Find delivered files with the same name or non-empty content as an earlier file.

    ``kind`` is 'repeat' if a single earlier file matches on both, otherwise 'renamed' if one
    matches on content, otherwise 'changed'. ``earlier_file_id`` is the earliest such match. File
    contents are read once and then compared by SHA-256 digest.
    """
    files_df = materialize(
        deliveries_df.select(
            "file_id",
            "file_name",
            struct(RUN_ID, "arrived_at", "file_id").alias("place"),
            sha2("content", 256).alias("digest"),
            (col("content") == "").alias("is_empty"),
        )
    )
    match_keys = {
        "repeat": concat("digest", "file_name"),
        "renamed": when(~col("is_empty"), col("digest")),
        "changed": col("file_name"),
    }
    key_structs = (
        struct(
            lit(rank).alias("rank"), lit(kind).alias("kind"), match_key.alias("trait")
        )
        for rank, (kind, match_key) in enumerate(match_keys.items())
    )
    exploded_df = files_df.select("*", inline(array(*key_structs))).dropna(
        subset=["trait"]
    )
    with_earliest_df = with_group_min(
        exploded_df, ["rank", "trait"], "file_id", col("place"), "first"
    )
    return (
        with_earliest_df.filter(col("first") < col("place"))
        .groupBy("file_id", "file_name")
        .agg(
            min_by("kind", "rank").alias("kind"),
            min_by("first.file_id", "rank").alias("earlier_file_id"),
        )
    )


def find_superseded_keys(df: DataFrame, files_df: DataFrame, rules: Rules) -> DataFrame:
    """Find day keys whose valid rows all came from files later replaced by one of the same name.

    ``files_df`` lists every ingested file, including rejected and empty ones. Both DataFrames
    identify files by run id and ``file_name``. ``last_run_id`` is the latest run with the key.
    """
    latest_runs_df = files_df.groupBy("file_name").agg(
        F.max(RUN_ID).alias("_archived_run")
    )
    return (
        lookup_join(
            with_day_key(df.filter(rules.is_valid), rules.feed),
            latest_runs_df,
            ["file_name"],
        )
        .groupBy(*rules.feed.day_key)
        .agg(
            F.max(RUN_ID).alias("last_run_id"),
            bool_and(col(RUN_ID) < col("_archived_run")).alias("_replaced"),
        )
        .filter("_replaced")
        .drop("_replaced")
    )
