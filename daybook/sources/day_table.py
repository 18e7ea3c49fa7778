"""A keyed Parquet table partitioned by year, month and day."""

from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, xxhash64

from daybook.sources import storage
from daybook.sources.files import (
    BYTE_COUNT,
    FOLDER,
    join_path,
    move_files,
    input_file_path,
    repartition_files,
)
from daybook.sources.tables import MarkerFile, Table, empty_dataframe

# A data file's path relative to the table root, and the numeric ID that links rows to that file.
FILE = "_file"
FILE_ID = "_file_id"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DayPartitionedTable(Table):
    """A table partitioned by its last three columns. Concurrent writers are not supported.

    New rows are appended as new files. Only ``rewrite`` replaces existing files.
    """

    key: tuple[str, ...]

    @property
    def levels(self) -> list[str]:
        """The names of the year, month and day partition columns."""
        return list(self.columns)[-3:]

    @property
    def day(self) -> str:
        """The name of the day partition column."""
        return self.levels[-1]

    def exists(self) -> bool:
        """Return whether any rows have been written. An empty directory does not count."""
        return bool(storage.list_subfolders(self.path))

    def day_folders(self) -> dict[str, str | None]:
        """Map each partition's relative path to its ISO date, or None for the null partition."""
        folders = [""]
        for _ in self.levels:
            folders = [
                f"{parent}/{name}".lstrip("/")
                for parent in folders
                for name in storage.list_subfolders(f"{self.path}/{parent}")
            ]
        days = {folder: unquote(folder.rpartition("=")[2]) for folder in folders}
        return {
            folder: None if day == _NULL_PARTITION else day
            for folder, day in days.items()
        }

    def folders_of(self, days: Container[str | None]) -> list[str]:
        """Return the partition paths for the given ISO dates. None selects the null partition."""
        return [folder for folder, day in self.day_folders().items() if day in days]

    def files(self, folders: Iterable[str]) -> DataFrame:
        """List the given partitions' data files: day, folder, size, ``FILE`` and ``FILE_ID``."""
        files = self._list([f"{self.path}/{folder}" for folder in folders])
        folder = substring_index(FILE, "/", len(self.levels))
        day = substring_index(folder, "=", -1).try_cast("date")
        return files.withColumns({FOLDER: folder, self.day: day})

    def read_folders(
        self, folders: Iterable[str], with_file: bool = False
    ) -> DataFrame:
        """Read the given partitions without listing any others, optionally adding ``FILE_ID``."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not with_file:
            return self._scan(paths)
        if not paths:
            return empty_dataframe(self.spark, {**self.columns, FILE_ID: "bigint"})
        return self._scan(paths).withColumn(FILE_ID, _file_id())

    def read_between(self, start: date, end: date) -> DataFrame:
        """Read the rows dated from ``start`` to ``end``, inclusive."""
        folders = self.day_folders().items()
        in_range = (
            folder for folder, day in folders if day and str(start) <= day <= str(end)
        )
        return self.read_folders(in_range).filter(col(self.day).between(start, end))

    def spread(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` for writing: small partitions get one file and large ones are split."""
        return df.select(*self.columns).hint("rebalance", *self.levels)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` without deduplicating and return the number of rows written."""
        previous_count = self._size.read() if self.exists() else 0
        self._size.write(None)
        appended_count = self._write(self.spread(df), self.path, self.levels)
        self._size.write(
            None if previous_count is None else previous_count + appended_count
        )
        return appended_count

    def size(self) -> int:
        """Return the row count. Appends update a cached total; other changes force a recount."""
        if not self.exists():
            return 0
        if (row_count := self._size.read()) is None:
            self._size.write(row_count := self.read().count())
        return row_count

    def retire(self, folders: Iterable[str]) -> None:
        """Move entire day partitions from the table to the ``retired`` directory."""
        retired_dir = storage.new_timestamped_path(self.retired)
        self._size.write(None)
        for folder in folders:
            storage.move(f"{self.path}/{folder}", f"{retired_dir}/{folder}")

    def rewrite(self, df: DataFrame, old_files: DataFrame) -> None:
        """Replace the data files listed in ``old_files`` with the rows of ``df``.

        New files are fully staged and moved into the table before any old file is removed, so a
        failure at any point loses no data. At worst, readers see duplicate rows until ``recover``
        completes the rewrite.
        """
        self._write(df, f"{self._pending}/incoming", self.levels)
        old_files.select(FILE).write.parquet(f"{self._pending}/outgoing", mode="append")
        storage.publish(f"{self._pending}/ready")
        self.recover()

    def recover(self) -> None:
        """Commit a fully staged rewrite or abort an incomplete one. Writers call this first."""
        ready_marker = f"{self._pending}/ready"
        if storage.exists(ready_marker):
            self._size.write(None)
            staging_dir = f"{self._pending}/incoming"
            old_files = self.spark.read.schema(f"{FILE} string").parquet(
                f"{self._pending}/outgoing"
            )
            _move_between(self._list([staging_dir]), staging_dir, self.path)
            retired_dir = storage.new_timestamped_path(self.retired)
            _move_between(repartition_files(old_files, FILE), self.path, retired_dir)
            # Remove the marker first, because directory moves are not atomic on object stores.
            storage.retire_path(ready_marker, self.retired)
        storage.retire_path(self._pending, self.retired)

    @property
    def _size(self) -> MarkerFile:
        return MarkerFile(f"{self.path}/_size", self.retired)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_rewrite"

    def _list(self, paths: list[str]) -> DataFrame:
        """Recursively list the data files under ``paths`` without opening them."""
        if not paths:
            return empty_dataframe(
                self.spark, {FILE: "string", FILE_ID: "bigint", BYTE_COUNT: "bigint"}
            )
        # A retried task may have already moved some of its files.
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        return reader.load(paths, "binaryFile").select(
            input_file_path(len(self.levels) + 1).alias(FILE),
            _file_id().alias(FILE_ID),
            col("length").alias(BYTE_COUNT),
        )


def _file_id() -> Column:
    return xxhash64("_metadata.file_path")


def _move_between(files: DataFrame, source: str, target: str) -> None:
    move_files(files, join_path(source, col(FILE)), join_path(target, col(FILE)))
