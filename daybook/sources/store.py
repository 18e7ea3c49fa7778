"""The storage layout of a feed: its directories and tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from daybook.feed import RUN_ID, TRANSACTIONS, Feed
from daybook.operators.audit import RUN_LOG_COLUMNS
from daybook.operators.decisions import decision_columns
from daybook.operators.quality import REASON
from daybook.session import qualify_path, tune_session
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.files import FILE_NAME, LINE
from daybook.sources.tables import MarkerFile, RunTable, SnapshotTable, Stage

# The run that originally delivered a replacement row, inserted when another run was withdrawn.
SOURCE_RUN = "source_run_id"


class Store:
    """The storage zones of a feed. Each is located under ``root`` unless its path is overridden.

    Attributes:
        landing: Landing zone for incoming CSV files.
        archive: Ingested files, unmodified.
        batches: File manifest and typed rows for each run.
        retired: Data that jobs have replaced or expired. Jobs never purge it.
        cleaned: The table maintained by the jobs, partitioned by year, month and day.
        quarantine: Rows that fail a validation rule, partitioned by run and rule.
        rejected_files: Lines from files with an invalid header, partitioned by run.
        unreadable: Files that could not be opened, grouped by run.
        run_log: One row of metrics and audit status per run.
        journal: The retained rows of each loaded run, and which of them it inserted.
        pending_load: Journal entries for the load in progress.
        pending_input: Checksum of that load's input, set while all its decisions are pending.
        withdrawn: Rows rolled back from the cleaned table, partitioned by run.
        replacements: Rows inserted in place of withdrawn rows, partitioned by the withdrawn run.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed = TRANSACTIONS,
        *,
        landing: str | None = None,
        archive: str | None = None,
        invalid: str | None = None,
        cleaned: str | None = None,
    ) -> None:
        tune_session(spark)
        self.spark = spark
        self.feed = feed
        self.root = qualify_path(spark, root)
        self.landing = self._zone("landing", landing)
        self.archive = self._zone("archive", archive)
        self.batches = self._zone("batches")
        self.retired = self._zone("retired")
        self.cleaned = DayPartitionedTable(
            spark,
            self._zone("cleaned", cleaned),
            feed.stored_columns,
            self.retired,
            feed.day_key,
        )
        invalid = self._zone("invalid", invalid)
        self.quarantine = RunTable(
            spark,
            f"{invalid}/rows",
            {**feed.staged_columns, REASON: "string"},
            self.retired,
            split_by=(REASON,),
        )
        self.rejected_files = self._by_run(
            f"{invalid}/files", {FILE_NAME: "string", LINE: "string"}
        )
        self.unreadable = f"{invalid}/unreadable"
        self.run_log = self._by_run(self._zone("run_log"), RUN_LOG_COLUMNS)
        self.journal = self._by_run(
            self._zone("journal/loaded"), decision_columns(feed)
        )
        self.pending_load = self._by_run(
            self._zone("journal/pending"), decision_columns(feed)
        )
        self.pending_input = MarkerFile(
            f"{self.pending_load.path}/_input", self.retired
        )
        self.withdrawn = self._by_run(f"{invalid}/withdrawn", feed.stored_columns)
        self.replacements = self._by_run(
            self._zone("journal/replacements"),
            {**feed.stored_columns, SOURCE_RUN: "bigint"},
        )

    def stage(self, name: str, columns: Mapping[str, str]) -> Stage:
        """Return the staging table for one step's output, e.g. a typed batch or trained model."""
        return Stage(self.spark, self._zone(name), columns, self.retired)

    def keyed_stage(self, name: str, columns: Mapping[str, str]) -> DayPartitionedTable:
        """Return an incremental, day-partitioned staging table keyed at full time precision."""
        partition_cols = {
            "stage_year": "int",
            "stage_month": "int",
            "stage_day": "date",
        }
        path = self._zone(name)
        return DayPartitionedTable(
            self.spark, path, {**columns, **partition_cols}, self.retired, self.feed.key
        )

    def snapshots(self, name: str, columns: Mapping[str, str]) -> SnapshotTable:
        """Return a snapshot table that a stream publishes to after each micro-batch."""
        return SnapshotTable(self.spark, self._zone(name), columns, self.retired)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return self._zone(f"checkpoints/{stream_name}")

    def _by_run(self, path: str, columns: Mapping[str, str]) -> RunTable:
        return RunTable(self.spark, path, {**columns, RUN_ID: "bigint"}, self.retired)

    def _zone(self, name: str, override_path: str | None = None) -> str:
        return (
            qualify_path(self.spark, override_path)
            if override_path
            else f"{self.root}/{name}"
        )
