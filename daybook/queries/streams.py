"""Jobs that replay the recorded rows and files as streams, including query restarts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.plans.ingest import read_staged_rows
from daybook.plans.load import Policy
from daybook.queries import sql
from daybook.queries.recording import (
    AS_OF_DATE,
    RecordedDataset,
    file_id,
    replay_deliveries,
    replay_rows,
)
from daybook.sources.archive import describe_archive
from daybook.sources.store import Store
from daybook.streaming import rows, totals
from daybook.streaming.landing import Watch, start_ingesting, start_loading

# Replays run without a trigger interval or retry delay.
_REPLAY_CONFIG = Watch(every=None, retry_delay=timedelta(0))

STREAM_FILE_INGEST_SQL = (
    f"WITH {sql.LANDED_CTES} SELECT file_id, {sql.FIELDS} FROM landed"
)


def stream_file_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest CSV files as they land, each exactly once across restarts.

    Each micro-batch is staged and its files are archived. Headers are skipped without validation.
    Returns the staged rows of all micro-batches, each with its ``file_id``.
    """
    store = _ingest_as_stream(RecordedDataset(spark, sf_dir))
    return read_staged_rows(store).select(file_id(), *TRANSACTIONS.columns)


INGEST_ONCE_ARCHIVE_SQL = """
SELECT file_id, strlen(content) AS byte_count, sha256(content) AS sha256
FROM landing_files WHERE ends_with(file_name, '.csv')
"""


def ingest_once_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the archive after streaming ingestion, which stores each delivery once, unmodified.

    Returns the size and SHA-256 checksum of each archived file, including empty files.
    """
    store = _ingest_as_stream(RecordedDataset(spark, sf_dir))
    return describe_archive(spark, store.archive).select(
        file_id(), "byte_count", "sha256"
    )


def stream_landing_to_cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the cleaned table as files land, with validation, quarantine and audit logging.

    Each micro-batch is a full run, as in the ``watch`` command. Rules apply before deduplication,
    so the loaded keys do not depend on micro-batch boundaries. Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    replay_deliveries(
        recording.deliveries(),
        store,
        lambda: start_loading(store, _REPLAY_CONFIG, as_of=AS_OF_DATE),
    )
    return store.cleaned.read()


def stream_timed_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the recorded files through the automated quality gate and return the run log.

    Each micro-batch reads all available files and either loads in full, or is aborted, retried
    twice and logged as failed. The files of the first recorded run land first, then all others.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    replay_deliveries(
        recording.deliveries(),
        store,
        lambda: start_loading(store, _REPLAY_CONFIG, Policy.GATED, AS_OF_DATE),
        stop_at=0.0,
    )
    return store.run_log.read().drop("source_path")


def stream_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a stream within and across micro-batches.

    Each key is written by the first micro-batch that contains it. There is no watermark, so late
    rows are never dropped and future dates do not evict state. Returns the deduplicated table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    replay_rows(
        recording.staged(),
        store,
        lambda stream: rows.start_deduplication(store, stream),
    )
    return rows.deduplicated_table(store).read().select(*TRANSACTIONS.columns)


def stream_incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a stream into the cleaned table incrementally, accepting late rows of any age.

    Each (customer, transaction ID, date) key is inserted by the first micro-batch that contains it,
    so reprocessing a micro-batch is idempotent. No quality rules apply. Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    replay_rows(
        recording.staged(), store, lambda stream: rows.start_merging(store, stream)
    )
    return store.cleaned.read()


STREAM_ROUTE_RECORDS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT *, 'valid' AS route FROM staged WHERE {sql.is_valid()}
UNION ALL SELECT *, 'null_records' FROM staged WHERE {sql.HAS_NULL}
UNION ALL SELECT *, 'negative_amount' FROM staged WHERE amount < 0
UNION ALL SELECT *, 'nan_amount' FROM staged WHERE isnan(amount)
UNION ALL SELECT *, 'stale_date' FROM staged WHERE transaction_date < {sql.CUTOFF}
UNION ALL SELECT *, 'null_date' FROM staged WHERE transaction_date IS NULL
"""


def stream_route_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each incoming row to the valid output, or to the quarantine for each rule it violates.

    Each ``route`` has its own directory: 'valid', or the name of one of the five rules. Rows are
    not deduplicated. Returns the rows from all routes.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    staged_df = recording.staged()
    replay_rows(
        staged_df, store, lambda stream: rows.start_routing(store, stream, AS_OF_DATE)
    )
    return rows.routed_table(store).read()


STREAM_QUALITY_COUNTS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT run_id, count(*) AS row_count, count(*) FILTER ({sql.HAS_NULL}) AS null_count,
    count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (transaction_date < {sql.CUTOFF}) AS stale_count,
    count(*) FILTER ({sql.is_valid()}) AS valid_count
FROM staged GROUP BY run_id
"""


def stream_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain running counts of each run's null, negative, stale and valid rows.

    Every incoming row is counted, including duplicates, so quality issues are visible before a run
    completes. The counts are published after each micro-batch. Returns the final counts.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    staged_df = recording.staged()
    replay_rows(
        staged_df,
        store,
        lambda stream: totals.start_quality_counts(store, stream, AS_OF_DATE),
    )
    return totals.quality_counts_table(store).read()


STREAM_DAILY_TOTALS_SQL = f"""
WITH {sql.STAGED_CTE}, lowest AS (
    SELECT transaction_date AS sold_at, min(amount) AS amount
    FROM staged WHERE {sql.is_valid()} GROUP BY {sql.KEY}
)
SELECT sold_at::DATE AS transaction_date, count(*) AS transaction_count,
    sum(if(isfinite(amount), amount, 0)) AS amount_total
FROM lowest GROUP BY ALL
"""


def stream_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily totals of valid, deduplicated rows as late rows and duplicates arrive.

    Each key counts once, with the lowest valid amount seen so far; infinite amounts count as zero.
    Totals are published after each micro-batch, including past days. Returns the final totals.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    staged_df = recording.staged()
    replay_rows(
        staged_df,
        store,
        lambda stream: totals.start_daily_totals(store, stream, AS_OF_DATE),
    )
    return totals.daily_totals_table(store).read().drop("bands")


def _ingest_as_stream(recording: RecordedDataset) -> Store:
    store = recording.empty_store()
    replay_deliveries(
        recording.deliveries(), store, lambda: start_ingesting(store, _REPLAY_CONFIG)
    )
    return store
