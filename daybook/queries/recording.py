"""Helpers for reading a recorded dataset and replaying it into an isolated store.

A recorded dataset is a directory with four Parquet tables:

* ``load_runs``: the runs, with their start times and labels.
* ``landing_files``: delivered files, each with its run ID and full content.
* ``staged_transactions``: typed rows before validation, each with its run ID.
* ``cleaned_history``: a snapshot of the cleaned table before these runs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    percentile_approx,
    rand,
    regexp_extract,
    replace,
    substring_index,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.feed import RUN_ID, TRANSACTIONS, Feed
from daybook.functions.rules import Rules
from daybook.operators.audit import scheduled_runs
from daybook.operators.columns import conform_to_schema
from daybook.session import new_scratch_path, tune_session
from daybook.sources import storage
from daybook.sources.files import FILE_NAME, join_path, write_files
from daybook.sources.landing import run_folder
from daybook.sources.store import Store
from daybook.streaming.control import read_staged_stream

# Reference date for jobs that validate a whole table; per-run jobs use each run's own date.
AS_OF_DATE = date(2025, 5, 25)

# Number of rounds in a row replay. The stream is stopped and restarted between rounds.
REPLAY_ROUNDS = 3

_ESCAPES = {"%": "%25", "/": "%2F", "\0": "%00"}


@dataclass(frozen=True)
class RecordedDataset:
    """Reader for the recorded Parquet tables in ``folder``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        tune_session(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def runs(self) -> DataFrame:
        """Return the scheduled runs in the schema that the jobs expect."""
        return scheduled_runs(self.table("load_runs"))

    def deliveries(self) -> DataFrame:
        """Return the delivered files."""
        return self.table("landing_files")

    def staged(self) -> DataFrame:
        """Return the rows of all runs, conformed to the staging schema."""
        return conform_to_schema(
            self.table("staged_transactions"), TRANSACTIONS.staged_columns
        )

    def batch(self) -> DataFrame:
        """Return all staged rows as a single batch, without run IDs."""
        return self.staged().drop(RUN_ID)

    def history(self) -> DataFrame:
        """Return the snapshot of the cleaned table before the runs."""
        return conform_to_schema(
            self.table("cleaned_history"), TRANSACTIONS.stored_columns
        )

    def empty_store(self, feed: Feed = TRANSACTIONS) -> Store:
        """Create an empty store in the shared scratch directory."""
        return Store(self.spark, new_scratch_path(self.spark, "store"), feed)

    def store_with_history(self) -> Store:
        """Create a store whose cleaned table is seeded with the recorded history."""
        store = self.empty_store()
        store.cleaned.append(self.history())
        return store


def batch_rules() -> Rules:
    """Return the quality rules for jobs that process a whole table as one batch."""
    return Rules(TRANSACTIONS, AS_OF_DATE)


def land_by_id(deliveries: DataFrame, folder: str) -> None:
    """Write deliveries as files named by file ID to avoid name collisions."""
    write_files(deliveries, join_path(folder, _id_with_extension()), col("content"))


def land_by_run_and_id(deliveries: DataFrame, folder: str) -> None:
    """Write deliveries as files named by file ID, in one ``run_id=N`` directory per run."""
    write_files(
        deliveries,
        join_path(folder, run_folder(), _id_with_extension()),
        col("content"),
    )


def _id_with_extension() -> Column:
    return concat(
        col("file_id").cast("string"), regexp_extract(FILE_NAME, r"\.\w{1,8}\z", 0)
    )


def file_id() -> Column:
    """Parse the file ID from the name of a file written by ``land_by_id``."""
    return substring_index(FILE_NAME, ".", 1).cast("bigint").alias("file_id")


def land_by_name(deliveries: DataFrame, folder: str) -> None:
    """Write deliveries under their original names, in one ``run_id=N`` directory per run.

    Only slashes and null bytes, which file names cannot contain, and ``%`` are percent-encoded.
    """
    name = col(FILE_NAME)
    for character, escaped in _ESCAPES.items():
        name = replace(name, lit(character), lit(escaped))
    write_files(deliveries, join_path(folder, run_folder(), name), col("content"))


def delivered_name() -> Column:
    """Decode the original name of a file written by ``land_by_name``."""
    name = col(FILE_NAME)
    for character, escaped in reversed(_ESCAPES.items()):
        name = replace(name, lit(escaped), lit(character))
    return name.alias(FILE_NAME)


def replay_deliveries(
    deliveries: DataFrame,
    store: Store,
    start_query: Callable[[], StreamingQuery],
    stop_at: float = 0.5,
) -> None:
    """Land the deliveries in two rounds, running the streaming query to completion after each.

    The first round covers runs up to the approximate ``stop_at`` quantile of the files' run IDs.
    The query is then restarted once more after the second round, with no new files.
    """
    (split_run_id,) = deliveries.agg(percentile_approx(RUN_ID, stop_at, 100)).first()
    is_first_round = col(RUN_ID) <= lit(split_run_id)
    for round_filter in (is_first_round, ~is_first_round):
        land_by_id(deliveries.filter(round_filter), store.landing)
        start_query().awaitTermination()
    start_query().awaitTermination()


def replay_rows(
    df: DataFrame, store: Store, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay ``df`` in random splits, running the streaming query to completion after each."""
    pending_dir = f"{store.root}/outbox"
    input_dir = f"{store.root}/inbox"
    df.withColumn("wave", floor(rand(0) * REPLAY_ROUNDS)).write.parquet(
        pending_dir, partitionBy="wave"
    )
    for partition in storage.list_subfolders(pending_dir):
        storage.move(f"{pending_dir}/{partition}", f"{input_dir}/{partition}")
        start_query(
            read_staged_stream(store.spark, input_dir, store.feed)
        ).awaitTermination()
