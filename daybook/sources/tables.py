"""Parquet tables that are overwritten in full, per run or per micro-batch.

Replaced data is moved to a ``retired`` directory and retained there.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from daybook.feed import RUN_ID, to_ddl
from daybook.sources import storage

BATCH_ID = "batch_id"
SNAPSHOTS_KEPT = 30


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given ``columns`` that the optimizer knows is empty."""
    null_cols = (lit(None).cast(dtype).alias(name) for name, dtype in columns.items())
    return spark.range(1).select(*null_cols).limit(0)


def read_parquet(
    spark: SparkSession,
    folders: Sequence[str],
    columns: Mapping[str, str],
    **options: str,
) -> DataFrame:
    """Read the declared ``columns`` from the Parquet files in zero or more ``folders``."""
    if not folders:
        return empty_dataframe(spark, columns)
    return (
        spark.read.schema(to_ddl(columns))
        .options(**options)
        .parquet(*folders)
        .select(*columns)
    )


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with an explicit schema."""

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    retired: str

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._scan([self.path] if self.exists() else [])

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return read_parquet(self.spark, folders, self.columns, basePath=self.path)

    def _write(
        self, df: DataFrame, folder: str, partition_by: Sequence[str] = ()
    ) -> int:
        """Append ``df`` to ``folder`` and return the row count observed during the write."""
        # Clear task output left by a killed job, which Spark would otherwise commit with this one.
        storage.retire_path(f"{folder}/_temporary", self.retired)
        observation = Observation()
        observed_df = df.select(*self.columns).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.parquet(folder, mode="append", partitionBy=list(partition_by))
        return observation.get["rows"]


class Stage(Table):
    """An unpartitioned staging table that holds one batch."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written.

        The previous batch remains until the new one is fully written, so ``df`` may read from it.
        """
        temp_path = storage.temp_path_for(self.path)
        row_count = self._write(df, temp_path)
        storage.replace(
            temp_path, self.path, storage.new_timestamped_path(self.retired)
        )
        return row_count


@dataclass(frozen=True)
class RunTable(Table):
    """A table partitioned by run ID and then by the ``split_by`` columns."""

    split_by: tuple[str, ...] = ()

    def run_ids(self) -> set[int]:
        """Return the IDs of the runs that have rows."""
        return {
            int(name.removeprefix(f"{RUN_ID}="))
            for name in storage.list_subfolders(self.path)
        }

    def has_run(self, run_id: int) -> bool:
        """Return whether the given run has rows."""
        return storage.exists(self._folder(run_id))

    def read_runs(self, run_ids: Iterable[int]) -> DataFrame:
        """Read the given runs without listing any other partitions."""
        return self._scan(
            [self._folder(run_id) for run_id in run_ids if self.has_run(run_id)]
        )

    def create(self, df: DataFrame) -> None:
        """Populate an empty table, publishing all runs at once and without shuffling ``df``."""
        temp_path = storage.temp_path_for(self.path)
        storage.move(self.path, temp_path)
        self._write(df, temp_path, (RUN_ID, *self.split_by))
        storage.move(temp_path, self.path)

    def replace(self, df: DataFrame, runs: DataFrame) -> None:
        """Overwrite the partitions of ``runs`` with ``df``, clearing those with no new rows.

        The old data remains until the new data is fully written, so ``df`` may read from it.
        """
        partition_cols = (RUN_ID, *self.split_by)
        rebalanced_df = df.hint("rebalance", *partition_cols)
        if not self.exists():
            return self.create(rebalanced_df)
        run_ids = [run_id for (run_id,) in runs.select(RUN_ID).collect()]
        with storage.temporary_folder(self.path) as temp_dir:
            temp_table = RunTable(
                self.spark, f"{temp_dir}/rows", self.columns, self.retired
            )
            self._write(rebalanced_df, temp_table.path, partition_cols)
            self._exchange(temp_table, run_ids)

    def take_over(self, source: "RunTable") -> None:
        """Move the runs of ``source`` into this table, replacing matching runs. Safe to retry."""
        self._exchange(source, source.run_ids())

    def _exchange(self, source: "RunTable", run_ids: Iterable[int]) -> None:
        for run_id in run_ids:
            storage.retire_path(self._folder(run_id), self.retired)
            storage.move(source._folder(run_id), self._folder(run_id))

    def _folder(self, run_id: int) -> str:
        return f"{self.path}/{RUN_ID}={run_id}"


class SnapshotTable(Table):
    """A small result table that a stream republishes after each micro-batch."""

    def latest_batch(self) -> int:
        """Return the latest published batch ID, or -1 if there is none."""
        return max(self._batches(), default=-1)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        batch_id = self.latest_batch()
        return self._scan([self._folder(batch_id)] if batch_id >= 0 else [])

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``df`` as the snapshot for a batch. Readers never see a partial snapshot.

        The most recent snapshots are retained for active readers; older ones are retired.
        """
        Stage(self.spark, self._folder(batch_id), self.columns, self.retired).replace(
            df
        )
        for expired_batch_id in self._batches()[:-SNAPSHOTS_KEPT]:
            storage.retire_path(self._folder(expired_batch_id), self.retired)

    def _batches(self) -> list[int]:
        names = storage.list_subfolders(self.path)
        return sorted(int(name.removeprefix(f"{BATCH_ID}=")) for name in names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


@dataclass(frozen=True)
class MarkerFile:
    """An integer stored as the name of the only file in a directory and updated by renaming."""

    folder: str
    retired: str

    def read(self) -> int | None:
        """Return the stored value, or None if it is missing or unknown."""
        names = [entry.name for entry in storage.list_file_entries(self.folder)]
        return (
            int(names[0])
            if len(names) == 1 and names[0].lstrip("-").isdigit()
            else None
        )

    def write(self, value: int | None) -> None:
        """Store ``value``. Passing None marks the value as unknown."""
        target = f"{self.folder}/{'unknown' if value is None else value}"
        paths = [
            f"{self.folder}/{entry.name}"
            for entry in storage.list_file_entries(self.folder)
        ]
        for extra_path in paths[1:]:
            storage.retire_path(extra_path, self.retired)
        if paths:
            storage.move(paths[0], target)
        elif value is not None:
            storage.publish(target)
