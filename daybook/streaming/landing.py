"""Streaming ingestion from the landing folder.

A rate stream acts as the trigger: each micro-batch lists the folder once and starts a regular run.
Spark's file source is not used because it skips empty files, previously seen file names and files
a week older than the newest one. The current run id is stored next to the checkpoint, so an
interrupted run resumes from its manifest after a restart.
"""

import dataclasses
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.functions.days import today
from daybook.operators.audit import Run
from daybook.plans.ingest import (
    Batch,
    IngestOptions,
    ingest,
    get_started_run_ids,
    list_pending_files,
)
from daybook.plans.load import Policy, RunStoppedError
from daybook.plans.runs import load_batch
from daybook.sources import storage
from daybook.sources.store import Store
from daybook.sources.tables import MarkerFile
from daybook.streaming.control import for_each_batch

log = logging.getLogger(__name__)

_OWNER = "stream"


@dataclass(frozen=True)
class Watch:
    """Polling and retry settings for the landing folder.

    Attributes:
        every: Trigger interval. If None, the stream processes all pending files and then stops.
        max_files: Maximum files per run, oldest first. The rest are left for the next run.
        first_run_id: Minimum run id for the stream. Ids start above all existing runs in the store
            and skip any that other writers claim later.
        retries: Maximum number of retries for a failed run.
        retry_delay: Delay before the first retry. It doubles with each subsequent retry.
    """

    every: timedelta | None = timedelta(minutes=2)
    max_files: int | None = None
    first_run_id: int = 1
    retries: int = 2
    retry_delay: timedelta = timedelta(minutes=2)


def start_ingesting(store: Store, watch: Watch) -> StreamingQuery:
    """Stage and archive each incoming CSV file exactly once, without validating its header."""

    def ingest_files(batch: Batch, _: int, files: DataFrame) -> bool:
        return ingest(batch, files, check_headers=False)

    return _start_polling(store, watch, IngestOptions(_OWNER), ingest_files)


def start_loading(
    store: Store,
    watch: Watch,
    policy: Policy = Policy.RULES_FIRST,
    as_of: date | None = None,
) -> StreamingQuery:
    """Ingest incoming CSV files and load them into the cleaned table.

    Without ``as_of``, each run is validated as of the day it executes. A run that fails a quality
    gate on every attempt is recorded as failed in the run log, and the stream continues. Any other
    error terminates the stream once retries are exhausted, and restarting with the same policy
    resumes the same run.
    """
    queries: list[StreamingQuery] = []

    def load_files(batch: Batch, run_id: int, files: DataFrame) -> bool:
        run = Run(run_id, as_of or today(), source_path=store.landing)

        def run_attempt(attempt_number: int) -> bool:
            if has_files := ingest(batch, files):
                load_batch(batch, dataclasses.replace(run, attempt=attempt_number))
            return has_files

        try:
            return _retry(
                watch, run_attempt, lambda: all(query.isActive for query in queries)
            )
        except RunStoppedError as error:
            log.error("%s", error)
            return True

    queries.append(
        _start_polling(store, watch, IngestOptions(_OWNER, policy), load_files)
    )
    return queries[0]


def _start_polling(
    store: Store,
    watch: Watch,
    options: IngestOptions,
    process_files: Callable[[Batch, int, DataFrame], bool],
) -> StreamingQuery:
    """Start a stream that polls the landing folder.

    ``process_files`` receives each run's batch, id and pending files, and returns whether there
    were any files to process.
    """
    run_marker = MarkerFile(f"{store.checkpoint('landing')}/run", store.retired)

    def handle_tick(*_: object) -> None:
        while True:
            run_id = _resolve_run_id(
                store, run_marker.read(), options, watch.first_run_id
            )
            run_marker.write(run_id)
            batch = Batch.of_run(store, run_id, options)
            may_have_backlog = watch.max_files or batch.manifest.exists()
            if not process_files(
                batch, run_id, list_pending_files(store, run_id, watch.max_files)
            ):
                return
            run_marker.write(run_id + 1)
            if watch.every is not None or not may_have_backlog:
                return

    storage.make_folder(store.landing)
    ticks = store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        ticks, handle_tick, f"{store.checkpoint('landing')}/ticks", watch.every
    )


def _resolve_run_id(
    store: Store, current_id: int | None, options: IngestOptions, min_id: int
) -> int:
    """Return ``current_id`` if it is unused or belongs to this stream's unfinished run.

    Otherwise, return a new id that is above all existing ids and at least ``min_id``.
    """
    if current_id is not None and not store.run_log.has_run(current_id):
        if Batch.of_run(store, current_id).recorded_terms() in (None, options):
            return current_id
    return max([min_id - 1, *get_started_run_ids(store), *store.run_log.run_ids()]) + 1


def _retry(
    watch: Watch, attempt: Callable[[int], bool], is_active: Callable[[], bool]
) -> bool:
    """Call ``attempt`` with a 1-based attempt number, retrying failures with exponential backoff.

    Stopping the stream cancels its jobs, and the resulting failure must not trigger a retry.
    """
    for attempt_number in range(1, watch.retries + 1):
        try:
            return attempt(attempt_number)
        except Exception as error:
            if is_active():
                log.warning("attempt %d failed: %s", attempt_number, error)
                sleep(watch.retry_delay.total_seconds() * 2 ** (attempt_number - 1))
            if not is_active():
                raise
    return attempt(watch.retries + 1)
