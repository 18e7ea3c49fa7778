"""Maintenance for day-partitioned tables: partition expiry and small-file compaction."""

import logging
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, count_if, lit, pmod

from daybook.functions.keys import key_hash
from daybook.session import materialize
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.files import BYTE_COUNT, FOLDER

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
# Files below this fraction of the target size are candidates for compaction.
_SMALL_FILE_RATIO = 0.75


def expire_partitions(
    table: DayPartitionedTable, as_of: date, max_age_days: int
) -> int:
    """Remove partitions older than ``max_age_days`` and return the number of rows removed.

    The partitions move to the retired folder. No data is rewritten, and undated rows are kept.
    """
    table.recover()
    cutoff = str(as_of - timedelta(days=max_age_days))
    expired_partitions = [
        folder for folder, day in table.day_folders().items() if _is_before(day, cutoff)
    ]
    removed_count = table.read_folders(expired_partitions).count()
    table.retire(expired_partitions)
    log.info(
        "expired %d rows in %d folders of %s",
        removed_count,
        len(expired_partitions),
        table.path,
    )
    return removed_count


def compact(
    table: DayPartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files in each partition where they would fit into fewer files.

    Files close to ``target_bytes`` are skipped, so a few late-arriving rows do not trigger a
    rewrite of a large partition. Returns ``files_before`` and ``files_after`` per day.
    """
    table.recover()
    partitions = table.day_folders()
    files_before_df = materialize(table.files(partitions))
    _merge_small_files(table, files_before_df, target_bytes)

    is_old = col("_is_old")
    combined_df = files_before_df.withColumn("_is_old", lit(True)).unionByName(
        table.files(partitions).withColumn("_is_old", lit(False))
    )
    return combined_df.groupBy(table.day).agg(
        count_if(is_old).alias("files_before"), count_if(~is_old).alias("files_after")
    )


def _merge_small_files(
    table: DayPartitionedTable, files_df: DataFrame, target_bytes: int
) -> None:
    """Rewrite each day's small files as hash buckets of about ``target_bytes``, one file each."""
    small_file_threshold = math.ceil(target_bytes * _SMALL_FILE_RATIO)
    small_files_df = files_df.filter(col(BYTE_COUNT) < small_file_threshold)
    # One row per day partition, so this stays small enough to collect and broadcast.
    fragmented_df = (
        small_files_df.groupBy(FOLDER, col(table.day).alias("_day"))
        .agg(count("*").alias("files"), F.sum(BYTE_COUNT).alias("bytes"))
        .withColumn("_slots", ceil(col("bytes") / target_bytes))
        .filter(col("files") > col("_slots"))
    )
    bytes_by_partition = dict(fragmented_df.select(FOLDER, "bytes").collect())
    if not bytes_by_partition:
        return
    bucket_counts_df = fragmented_df.groupBy("_day").agg(
        F.max("_slots").alias("_slots")
    )
    parallelism = table.spark.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, math.ceil(sum(bytes_by_partition.values()) / target_bytes)
    )
    repartitioned_df = (
        table.read_folders(bytes_by_partition)
        .filter(col("_metadata.file_size") < small_file_threshold)
        .join(broadcast(bucket_counts_df), col(table.day).eqNullSafe(col("_day")))
        .repartition(num_tasks, *table.levels, pmod(key_hash(table.key), "_slots"))
    )
    table.rewrite(
        repartitioned_df,
        small_files_df.filter(col(FOLDER).isin(list(bytes_by_partition))),
    )


def _is_before(day: str | None, cutoff: str) -> bool:
    # ISO dates sort lexicographically, except that years after 9999 begin with a plus sign.
    return day is not None and not day.startswith("+") and day < cutoff
