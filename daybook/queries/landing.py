"""Jobs that read, validate, stage and archive landing files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from daybook.feed import RUN_ID, TRANSACTIONS
from daybook.operators.columns import ACCEPTED, MISSING_COLUMNS
from daybook.operators.duplicates import find_superseded_keys, find_redelivered_files
from daybook.operators.quality import count_by_file
from daybook.plans.ingest import (
    Batch,
    ingest,
    get_processed_stage,
    recover_reordered_rows,
    stage_landing,
)
from daybook.queries import sql
from daybook.queries.recording import (
    RecordedDataset,
    batch_rules,
    delivered_name,
    file_id,
    land_by_id,
    land_by_name,
    land_by_run_and_id,
)
from daybook.session import materialize
from daybook.sources import landing
from daybook.sources.archive import archive_files, describe_archive
from daybook.sources.files import FILE_NAME, LINE
from daybook.sources.store import Store

CSV_SCAN_TYPED_SQL = f"WITH {sql.LANDED_CTES} SELECT file_id, {sql.FIELDS} FROM landed"


def csv_scan_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the landing directory into a typed DataFrame without moving any files.

    Use this to inspect pending data. Each data line yields a row with its ``file_id`` and its
    first five fields, regardless of the file's header.
    """
    df = landing.read_rows(
        _land_and_list_files(RecordedDataset(spark, sf_dir)), TRANSACTIONS
    )
    return df.select(file_id(), *TRANSACTIONS.columns)


INGEST_LANDING_FILES_SQL = f"WITH {sql.LANDED_CTES} SELECT {sql.FIELDS} FROM landed"


def ingest_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage every CSV data line as Parquet, with nulls for malformed fields.

    Runs only the first step of the pipeline: the previous stage is overwritten and the files are
    archived. Headers are skipped without validation and fields are mapped by position. Returns the
    staged rows, including duplicates.
    """
    store = _create_landed_store(RecordedDataset(spark, sf_dir))
    stage_landing(store, run_id=1, check_headers=False)
    return get_processed_stage(store).read().select(*TRANSACTIONS.columns)


MALFORMED_LINES_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT file_id, line, {sql.FIELDS} FROM landed
WHERE len(fields) <> 5
    OR (fields[4] <> '' AND amount IS NULL)
    OR (fields[5] <> '' AND transaction_date IS NULL)
"""


def malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the malformed lines that ingestion silently accepts, with their parsed values.

    A line is malformed if it does not have exactly five fields, or if its amount or timestamp is
    non-empty but cannot be parsed. ``line`` holds the raw text, which the sender needs to diagnose
    the error.
    """
    malformed_df = landing.read_malformed_lines(
        _land_and_list_files(RecordedDataset(spark, sf_dir)), TRANSACTIONS
    )
    return malformed_df.select(file_id(), LINE, *TRANSACTIONS.columns)


VALIDATE_FILE_HEADERS_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT file_id, file_name,
    coalesce(array_to_string(
        list_filter(required, lambda name: NOT list_contains(header_names, name)), ','
    ), '') AS missing_columns,
    accepted
FROM headers
"""


def validate_file_headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each CSV header and report any missing required columns.

    Returns one row per file, including empty files. ``missing_columns`` is a comma-separated list.
    A file is ``accepted`` only if its header starts with all required columns in schema order,
    because its fields would otherwise be read into the wrong columns.
    """
    recording = RecordedDataset(spark, sf_dir)
    header_checks_df = _with_delivery_metadata(
        landing.inspect_headers(_land_and_list_files(recording), TRANSACTIONS),
        recording,
    )
    return header_checks_df.select("file_id", FILE_NAME, MISSING_COLUMNS, ACCEPTED)


FILE_QUALITY_REPORT_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT h.file_id, h.run_id, h.file_name,
    count(l.file_id) AS row_count,
    count(l.file_id) FILTER ({sql.HAS_NULL}) AS null_count,
    count(l.file_id) FILTER (amount < 0) AS negative_count,
    count(l.file_id) FILTER (transaction_date < {sql.CUTOFF}) AS stale_count,
    count(l.file_id) FILTER (transaction_date IS NULL) AS undated_count
FROM headers h LEFT JOIN landed l ON l.file_id = h.file_id
WHERE h.accepted
GROUP BY ALL
"""


def file_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count quality violations per accepted file so they can be traced to the sender.

    Rows are counted before deduplication, and a row can contribute to multiple counts. A file with
    a valid header and no data reports zeros.
    """
    recording = RecordedDataset(spark, sf_dir)
    accepted_files_df = materialize(
        landing.inspect_headers(_land_and_list_files(recording), TRANSACTIONS).filter(
            ACCEPTED
        )
    )
    rows_df = landing.read_rows(accepted_files_df, TRANSACTIONS)
    report_df = count_by_file(
        rows_df, accepted_files_df.select(FILE_NAME), batch_rules()
    )
    count_columns = [
        "row_count",
        "null_count",
        "negative_count",
        "stale_count",
        "undated_count",
    ]
    return _with_delivery_metadata(report_df, recording).select(
        "file_id", RUN_ID, FILE_NAME, *count_columns
    )


QUARANTINE_REJECTED_FILES_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT file_id, h.run_id, line FROM file_lines JOIN headers h USING (file_id) WHERE NOT accepted
"""


def quarantine_rejected_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine files with an invalid header as raw text so they are not parsed incorrectly.

    Returns every non-blank line of the quarantined files, including headers, with its file id and
    run id.
    """
    store = _ingest_by_run(RecordedDataset(spark, sf_dir)).store
    return store.rejected_files.read().select(file_id(), RUN_ID, LINE)


SCHEMA_QUARANTINE_SQL = f"""
WITH {sql.LANDED_CTES} SELECT file_id, {sql.FIELDS}, run_id FROM landed WHERE accepted
"""


def schema_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that are staged after files with an invalid header are quarantined.

    This is the complement of ``quarantine_rejected_files``: the typed input to deduplication, with
    each row's file id and run id.
    """
    staged_df = _ingest_by_run(RecordedDataset(spark, sf_dir)).stage.read()
    return staged_df.select(file_id(), *TRANSACTIONS.staged_columns)


RECOVER_REORDERED_FILES_SQL = f"""
WITH {sql.LANDED_CTES}, reordered AS (
    SELECT file_id,
        list_transform(required, lambda name: l.fields[list_position(header_names, name)]) AS fields
    FROM file_lines l JOIN headers USING (file_id)
    WHERE NOT is_header AND NOT accepted AND list_has_all(header_names, required)
)
SELECT file_id, {sql.TYPED_FIELDS} FROM reordered
"""


def recover_reordered_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover files with reordered columns by mapping their fields by header name.

    These files are rejected even though they have all required columns. Their lines are read from
    quarantine, parsed and staged; a duplicate column name resolves to its first occurrence. Returns
    the recovered rows, with no quality rules applied yet.
    """
    recovered_stage = recover_reordered_rows(
        _ingest_by_run(RecordedDataset(spark, sf_dir))
    )
    return recovered_stage.read().select(file_id(), *TRANSACTIONS.columns)


ARCHIVE_INGESTED_FILES_SQL = """
SELECT file_name, strlen(content) AS byte_count, sha256(content) AS sha256
FROM landing_files WHERE ends_with(file_name, '.csv')
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY run_id DESC) = 1
"""


def archive_ingested_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move each run's CSV files to the archive unchanged and list the archive's contents.

    The archive keeps one file per name, from the latest run that delivered it. Size and SHA-256 are
    computed from the archived bytes, so they can be verified against the sender's.
    """
    archive_df = describe_archive(
        spark, create_archived_store(RecordedDataset(spark, sf_dir)).archive
    )
    return archive_df.select(delivered_name(), "byte_count", "sha256")


RESENT_FILES_SQL = """
WITH firsts AS (
    SELECT file_id, file_name, content = '' AS is_empty,
        first_value(file_id) OVER (
            PARTITION BY file_name, content ORDER BY run_id, arrived_at, file_id) AS by_both,
        first_value(file_id) OVER (
            PARTITION BY content ORDER BY run_id, arrived_at, file_id) AS by_content,
        first_value(file_id) OVER (
            PARTITION BY file_name ORDER BY run_id, arrived_at, file_id) AS by_name
    FROM landing_files WHERE ends_with(file_name, '.csv')
)
SELECT file_id, file_name,
    CASE WHEN by_both <> file_id THEN 'repeat'
        WHEN by_content <> file_id AND NOT is_empty THEN 'renamed'
        WHEN by_name <> file_id THEN 'changed'
    END AS kind,
    CASE kind WHEN 'repeat' THEN by_both WHEN 'renamed' THEN by_content ELSE by_name
    END AS earlier_file_id
FROM firsts WHERE kind IS NOT NULL
"""


def resent_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier file or would overwrite it in the archive.

    ``kind`` is 'repeat' if an earlier file had the same name and content, else 'renamed' if one had
    the same non-empty content, else 'changed' if one had the same name. ``earlier_file_id`` is the
    first matching file, ordered by run id, arrival time and file id.
    """
    deliveries_df = RecordedDataset(spark, sf_dir).deliveries()
    return find_redelivered_files(
        deliveries_df.filter(col(FILE_NAME).endswith(landing.CSV_SUFFIX))
    )


ARCHIVE_LOSSES_SQL = f"""
WITH {sql.LANDED_CTES}, archived AS (SELECT arg_max(file_id, run_id) FROM headers GROUP BY file_name)
SELECT {sql.DAY_KEY} AS transaction_date, max(run_id) AS last_run_id
FROM (FROM landed WHERE accepted AND {sql.is_valid()})
GROUP BY 1, 2, 3 HAVING NOT bool_or(file_id IN (FROM archived))
"""


def archive_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that a rebuild would lose because their source file name was reused.

    The archive keeps only the latest file per name. Returns each customer, transaction id and date
    whose valid rows appear only in superseded files, with the last run that delivered it. That
    run's files are in the retired directory and should be backed up before it is purged.
    """
    batch = _ingest_by_run(RecordedDataset(spark, sf_dir), land_by_name)
    return find_superseded_keys(
        batch.stage.read(), batch.manifest.read(), batch_rules()
    )


def create_archived_store(recording: RecordedDataset) -> Store:
    """Create a store with the files from all recorded runs landed and archived."""
    store = recording.empty_store()
    land_by_name(recording.deliveries(), store.landing)
    files_df = landing.list_csv_files_by_run(store.spark, store.landing)
    archive_files(files_df, store.archive, store.retired)
    return store


def _create_landed_store(recording: RecordedDataset) -> Store:
    """Create a store with all recorded deliveries in its landing directory."""
    store = recording.empty_store()
    land_by_id(recording.deliveries(), store.landing)
    return store


def _land_and_list_files(recording: RecordedDataset) -> DataFrame:
    return landing.list_csv_files(
        recording.spark, _create_landed_store(recording).landing
    )


def _ingest_by_run(
    recording: RecordedDataset,
    land_files: Callable[[DataFrame, str], None] = land_by_run_and_id,
) -> Batch:
    """Validate and ingest all recorded deliveries under their original run ids."""
    store = recording.empty_store()
    land_files(recording.deliveries(), store.landing)
    batch = Batch(store, "recorded")
    ingest(batch, landing.list_csv_files_by_run(store.spark, store.landing))
    return batch


def _with_delivery_metadata(
    per_file_df: DataFrame, recording: RecordedDataset
) -> DataFrame:
    """Add each delivery's file id, run id and original file name to per-file results."""
    metadata_df = recording.deliveries().select("file_id", RUN_ID, FILE_NAME)
    return (
        per_file_df.select(file_id(), "*").drop(FILE_NAME).join(metadata_df, "file_id")
    )
