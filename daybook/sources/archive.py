"""The raw archive, which stores every ingested file unmodified under its original name.

Files are sharded into directories by the first three hex digits of the MD5 of their name. This
gives each name a deterministic path, keeps directories within filesystem limits, and allows the
archive to be listed in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from daybook.feed import RUN_ID
from daybook.sources import storage
from daybook.sources.files import (
    BYTE_COUNT,
    FILE_NAME,
    FOLDER,
    PATH,
    for_each_file,
    join_path,
    list_files,
    sha256,
    repartition_files,
)
from daybook.sources.landing import filter_csv_files, run_folder

_FOLDER_DIGITS = 3


def archive_files(files: DataFrame, archive: str, retired: str) -> None:
    """Move the listed files of one or more runs into ``archive``, on the executors.

    Files with the same name (at most one per run) are archived in run order, and each replaced
    version is moved to ``retired``. Safe to retry after a failure.
    """
    storage.make_folder(archive)
    sorted_files = repartition_files(files, FILE_NAME).sortWithinPartitions(RUN_ID)
    target_path = join_path(
        archive, md5(FILE_NAME).substr(1, _FOLDER_DIGITS), col(FILE_NAME)
    )
    backup_dir = join_path(storage.new_timestamped_path(retired), run_folder())
    for_each_file(sorted_files, storage.replace, col(PATH), target_path, backup_dir)


def list_archived_files(spark: SparkSession, archive: str) -> DataFrame:
    """List the CSV files in the archive's root and shard directories."""
    return filter_csv_files(
        list_files(spark, archive, ["", *storage.list_subfolders(archive)])
    ).drop(FOLDER)


def describe_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Return the name, size and SHA-256 checksum of each archived file."""
    files = list_archived_files(spark, archive)
    return files.select(FILE_NAME, BYTE_COUNT, sha256(PATH).alias("sha256"))
