"""End-to-end runs, from landed files or staged rows to the cleaned table and the run log."""

import contextlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybook.feed import RUN_ID, TRANSACTIONS, Feed
from daybook.operators.audit import LEDGER_COLUMNS, STATUS, Run, get_run_ids
from daybook.operators.joins import sparse_join
from daybook.plans import runs
from daybook.plans.load import (
    Policy,
    RunStoppedError,
    audit_runs,
    load,
    recover_failed_runs,
)
from daybook.plans.withdraw import withdraw
from daybook.queries import sql
from daybook.queries.landing import create_archived_store
from daybook.queries.recording import (
    AS_OF_DATE,
    RecordedDataset,
    land_by_id,
    land_by_run_and_id,
)
from daybook.sources.store import Store

LANDING_TO_CLEANED_SQL = f"""
WITH {sql.LANDED_CTES}, kept AS ({sql.kept("landed WHERE accepted")})
{sql.select_merged_rows(f"kept WHERE {sql.is_valid()}")}
"""


def landing_to_cleaned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load landed CSV files into the cleaned table, rejecting invalid files and rows.

    This is the full pipeline behind the ``run`` command. A single run validates the headers of all
    recorded files, stages and archives them, deduplicates the rows, quarantines the invalid ones,
    merges the rest into the history and writes its audit record. Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    land_by_id(recording.deliveries(), store.landing)
    runs.run_landing(store, Run(1, AS_OF_DATE, source_path=store.landing))
    return store.cleaned.read()


LANDING_TO_CLEANED_STRICT_SQL = f"""
WITH {sql.LANDED_CTES}, kept AS ({sql.deduplicate_by_run("landed")}), passing AS (
    SELECT run_id FROM load_runs
    EXCEPT SELECT run_id FROM headers WHERE NOT accepted
    EXCEPT SELECT run_id FROM kept WHERE {sql.FAILS_QUALITY_GATE}
)
{sql.select_merged_rows("kept SEMI JOIN passing USING (run_id)", order="run_id, transaction_date")}
"""


def landing_to_cleaned_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each run's files in full, or fail the run at schema validation or the quality gate.

    An invalid header, or a null or negative row left after deduplication, fails the entire run;
    later runs continue. A passing run is loaded including its stale, null-date and NaN rows.
    Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    land_by_run_and_id(recording.deliveries(), store.landing)
    with contextlib.suppress(RunStoppedError):
        runs.run_backlog(store, recording.runs(), "recorded", Policy.STRICT)
    return store.cleaned.read()


SCHEDULED_LOADS_SQL = f"""
WITH {sql.STAGED_CTE}, {sql.RUNS_CTE}, kept AS ({sql.deduplicate_by_run("staged JOIN runs USING (run_id)")})
{sql.select_merged_rows("kept WHERE " + sql.is_valid("cutoff"), order="run_id, transaction_date")}
"""


def scheduled_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each run's staged rows using its own as-of date and merge them incrementally.

    Invalid rows are quarantined without failing the run. Each key is loaded from the first run
    with a valid row for it, so a key rejected in one run can be loaded by a later one. Every run
    gets an audit record. Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    load(store, recording.staged(), recording.runs())
    return store.cleaned.read()


MANUAL_RUN_REPORT_SQL = f"""
WITH {sql.BATCH_LOAD_CTES}
SELECT '20250525' AS run_date, count(*) FILTER ({sql.is_valid()}) AS valid_count,
    count(*) FILTER ({sql.HAS_NULL}) AS null_count,
    count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (transaction_date < {sql.CUTOFF}) AS stale_count,
    (SELECT count(*) FROM added) AS loaded_rows,
    (SELECT count(*) FROM added) + (SELECT count(*) FROM cleaned_history) AS table_rows
FROM kept
"""


def manual_run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a staged batch as the ``load`` command does, and return its summary report.

    Returns one row: the run's label, its counts of valid, null, negative and stale rows after
    deduplication, the number of rows inserted and the table's row count.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    load(
        store,
        recording.batch(),
        Run(1, AS_OF_DATE, run_date="20250525", source_path=sf_dir),
    )
    count_columns = ["valid_count", "null_count", "negative_count", "stale_count"]
    loaded_rows = col("rows_added").alias("loaded_rows")
    return store.run_log.read().select(
        "run_date", *count_columns, loaded_rows, "table_rows"
    )


def _added_by_runs_sql(condition: str = "true") -> str:
    """Build a query for the rows inserted by scheduled runs matching ``condition``, with run IDs."""
    first_rows_sql = sql.first_per_day_key(
        f"valid WHERE {condition}", order="run_id, transaction_date"
    )
    return f"SELECT {sql.STORED_FIELDS}, run_id FROM ({first_rows_sql}) c WHERE NOT {sql.is_stored('c')}"


_VALID_BY_RUN_CTES = f"""{sql.STAGED_CTE}, {sql.RUNS_CTE}, valid AS (
    FROM ({sql.deduplicate_by_run("staged JOIN runs USING (run_id)")}) WHERE {sql.is_valid("cutoff")}
)"""

LOAD_LEDGER_SQL = f"""
WITH {_VALID_BY_RUN_CTES}, added AS ({_added_by_runs_sql()})
SELECT run_id, (SELECT count(*) FROM valid v WHERE v.run_id = r.run_id) AS valid_count,
    (SELECT count(*) FROM added a WHERE a.run_id = r.run_id) AS rows_added,
    (SELECT count(*) FROM added a WHERE a.run_id <= r.run_id)
        + (SELECT count(*) FROM cleaned_history) AS table_rows
FROM runs r
"""


def load_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all runs, rerun the first, and return each run's inserted and table row counts.

    The counts are read from the run log. The rerun uses only persisted state and finds all of its
    keys already loaded, but the run keeps the counts from its first completion.
    """
    recording = RecordedDataset(spark, sf_dir)
    root = recording.store_with_history().root
    schedule_df = recording.runs()
    for runs_df in (schedule_df, schedule_df.orderBy(RUN_ID).limit(1)):
        load(Store(spark, root), recording.staged(), runs_df)
    return (
        Store(spark, root).run_log.read().select(RUN_ID, "valid_count", *LEDGER_COLUMNS)
    )


WITHDRAW_RUN_SQL = f"""
WITH {_VALID_BY_RUN_CTES}, faulty AS (SELECT run_id FROM runs ORDER BY run_id LIMIT 1 OFFSET 1),
withdrawn AS (FROM ({_added_by_runs_sql()}) SEMI JOIN faulty USING (run_id))
SELECT * EXCLUDE (run_id), 'withdrawn' AS state FROM withdrawn
UNION ALL BY NAME SELECT *, 'unchanged' AS state FROM cleaned_history
UNION ALL BY NAME
SELECT * EXCLUDE (run_id),
    if({sql.is_stored("a", "withdrawn")}, 'replacement', 'unchanged') AS state
FROM ({_added_by_runs_sql("run_id NOT IN (FROM faulty)")}) a
"""


def withdraw_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all runs, then roll back the second one as the ``withdraw`` command does.

    Returns that run's rows from the invalid zone with ``state`` 'withdrawn', plus the full table.
    Rows from later runs that replace a withdrawn row are 'replacement'; the rest are 'unchanged'.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    join_keys = list(TRANSACTIONS.day_key)
    load(store, recording.staged(), recording.runs())
    for run_id in sorted(get_run_ids(recording.runs()))[1:2]:
        withdraw(Store(spark, store.root), run_id)

    withdrawn_df = store.withdrawn.read().drop(RUN_ID)
    withdrawn_keys_df = withdrawn_df.select(
        *join_keys, lit("replacement").alias("state")
    )
    cleaned_df = sparse_join(
        store.cleaned.read(), withdrawn_keys_df, join_keys, "left"
    ).fillna({"state": "unchanged"})
    return withdrawn_df.withColumn("state", lit("withdrawn")).unionByName(cleaned_df)


def _metrics_cte(source: str) -> str:
    """Build the ``metrics`` CTE and its dependencies, aggregating ``source`` to one row per run."""
    return f"""{sql.RUNS_CTE}, kept AS ({sql.deduplicate_by_run(source)}), metrics AS (
    SELECT r.run_id, run_date, source_path, count(k.run_id) AS total,
        (SELECT count(*) FROM {source} s WHERE s.run_id = r.run_id) AS input_rows,
        count(k.run_id) FILTER ({sql.is_valid("cutoff")}) AS valid_count,
        count(k.run_id) FILTER ({sql.HAS_NULL}) AS null_count,
        count(k.run_id) FILTER (amount < 0) AS negative_count
    FROM runs r LEFT JOIN kept k ON k.run_id = r.run_id
    GROUP BY r.run_id, run_date, source_path
)"""


RUN_METRICS_SQL = f"""
WITH {sql.STAGED_CTE}, {_metrics_cte("staged")}
SELECT run_id, run_date, total, input_rows - total AS duplicate_count, valid_count,
    total - valid_count AS failed, null_count, negative_count
FROM metrics
"""


def run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log each run's total, duplicate, valid, failed, null and negative row counts.

    ``total`` is the row count after deduplication, and ``failed`` is how many of those rows violate
    a rule on the run's as-of date. Every scheduled run gets a row in the run log, with zero counts
    if it was empty.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    audit_runs(store, recording.staged(), recording.runs())
    count_columns = [
        "total",
        "duplicate_count",
        "valid_count",
        "failed",
        "null_count",
        "negative_count",
    ]
    return store.run_log.read().select(RUN_ID, "run_date", *count_columns)


AUDIT_LOG_SQL = f"""
WITH {sql.STAGED_CTE}, {_metrics_cte("staged")}
SELECT run_id, run_date, source_path,
    CASE WHEN null_count + negative_count > 0 THEN 'failed'
        WHEN valid_count > 0 THEN 'success'
        ELSE 'partial_success'
    END AS status
FROM metrics
"""


def audit_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's final audit record (label, source and status) under ``Policy.STRICT``.

    ``status`` is 'failed' if a null or negative row fails the quality gate, 'success' if the run
    passes with at least one valid row, and 'partial_success' if it passes with none, such as an
    empty or entirely stale run.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    audit_runs(store, recording.staged(), recording.runs(), Policy.STRICT)
    return store.run_log.read().select(RUN_ID, "run_date", "source_path", STATUS)


LANDING_RUN_AUDIT_SQL = f"""
WITH {sql.LANDED_CTES}, passed_on AS (SELECT * FROM landed WHERE accepted), {_metrics_cte("passed_on")}
SELECT run_id, run_date,
    (SELECT count(*) FROM headers h WHERE h.run_id = m.run_id) AS file_count,
    (SELECT count(*) FROM headers h WHERE h.run_id = m.run_id AND NOT accepted) AS rejected_files,
    input_rows, total, input_rows - total AS duplicate_count, valid_count,
    total - valid_count AS failed, if(failed < total, 'success', 'partial_success') AS status
FROM metrics m
"""


def landing_run_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest and validate each run's landed files, and write the results to the run log.

    Returns, per scheduled run, the total and rejected file counts, the accepted files' row counts
    before and after deduplication, and the valid row count. ``status`` is 'success' if any row is
    valid, otherwise 'partial_success'. The cleaned table is not modified.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    schedule_df = recording.runs()
    land_by_run_and_id(recording.deliveries(), store.landing)
    batch = runs.ingest_backlog(store, schedule_df, "recorded")
    audit_runs(store, batch.stage.read(), schedule_df, files=batch.manifest.read())
    ingest_columns = ["file_count", "rejected_files", "input_rows"]
    quality_columns = ["total", "duplicate_count", "valid_count", "failed"]
    return store.run_log.read().select(
        RUN_ID, "run_date", *ingest_columns, *quality_columns, STATUS
    )


RECOVER_BLOCKED_RUNS_SQL = f"""
WITH {sql.STAGED_CTE}, kept AS ({sql.deduplicate_by_run("staged")}),
blocked AS (SELECT run_id FROM kept WHERE {sql.FAILS_QUALITY_GATE}),
loaded AS (SELECT * FROM kept ANTI JOIN blocked USING (run_id)),
held_back AS (SELECT * FROM kept SEMI JOIN blocked USING (run_id) WHERE {sql.is_valid()})
SELECT {sql.STORED_FIELDS}, run_id
FROM ({sql.first_per_day_key("held_back", order="run_id, transaction_date")}) candidate
WHERE NOT {sql.is_stored("candidate")} AND NOT {sql.is_stored("candidate", "loaded")}
"""


def recover_blocked_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all runs through the quality gate, then recover the valid rows of the failed runs.

    This prevents one invalid row from permanently blocking a delivery. Each key still missing from
    the table gets its earliest valid row from the first failed run that has one. Returns only the
    recovered rows, each with its run ID.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.store_with_history()
    staged_df = recording.staged()
    with contextlib.suppress(RunStoppedError):
        load(store, staged_df, runs.infer_runs(staged_df, AS_OF_DATE), Policy.STRICT)
    return recover_failed_runs(store, staged_df, AS_OF_DATE).read()


REBUILD_FROM_ARCHIVE_SQL = f"""
WITH {sql.LANDED_CTES}, archived AS (SELECT arg_max(file_id, run_id) FROM headers GROUP BY file_name),
kept AS ({sql.kept("landed WHERE accepted AND file_id IN (FROM archived)")})
SELECT {sql.STORED_FIELDS} FROM ({sql.first_per_day_key(f"kept WHERE {sql.is_valid()}")})
"""


def rebuild_from_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the cleaned table from the archived files, as in disaster recovery.

    The archive holds the latest delivery of each file name and is not modified. Files with a valid
    header are deduplicated, validated and loaded as one batch. Returns the rebuilt table.
    """
    store = create_archived_store(RecordedDataset(spark, sf_dir))
    runs.rebuild_cleaned_table(store, AS_OF_DATE)
    return store.cleaned.read()


EVENTS_FEED = Feed(
    columns={
        "event_id": "bigint",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
        "ts": "timestamp",
    },
    key=("user_id", "event_id", "ts"),
    critical=("user_id", "event_id", "value"),
    amount="value",
    time="ts",
    folders=("event_year", "event_month", "event_date"),
    max_age_days=14,
)

CONFIGURED_FEED_LOAD_SQL = """
WITH kept AS (
    SELECT * FROM events QUALIFY row_number() OVER (
        PARTITION BY user_id, event_id, ts
        ORDER BY value NULLS LAST, event_type NULLS LAST, props NULLS LAST) = 1
)
SELECT event_id, user_id, event_type, value, props, year(ts)::INTEGER AS event_year,
    month(ts)::INTEGER AS event_month, ts::DATE AS event_date
FROM kept
WHERE user_id IS NOT NULL AND event_id IS NOT NULL AND value >= 0 AND NOT isnan(value)
    AND ts >= DATE '2024-01-17'
QUALIFY row_number() OVER (PARTITION BY user_id, event_id, ts::DATE ORDER BY ts) = 1
"""


def configured_feed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the same load on an ``events`` table by changing only the feed configuration.

    ``EVENTS_FEED`` defines its own key, critical columns and a maximum age of 14 days, evaluated
    here as of 2024-01-31. Returns the resulting cleaned table.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store(EVENTS_FEED)
    load(
        store, recording.table("events"), Run(1, date(2024, 1, 31), source_path=sf_dir)
    )
    return store.cleaned.read()
