"""Jobs that apply the data quality rules to staged rows."""

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import RUN_ID, TRANSACTIONS
from daybook.functions.rules import GATE_REASONS
from daybook.operators import quality
from daybook.operators.dedup import COPIES, deduplicate
from daybook.operators.profiles import stale_on_arrival
from daybook.plans.load import Policy, check_runs
from daybook.queries import sql
from daybook.queries.recording import RecordedDataset, batch_rules

_STAGED_WHERE = f"WITH {sql.STAGED_CTE} SELECT * FROM staged WHERE"

FILTER_STALE_SQL = f"{_STAGED_WHERE} transaction_date < {sql.CUTOFF}"


def filter_stale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows dated before the staleness cutoff.

    The cutoff is midnight UTC, 730 days before ``AS_OF_DATE``. Rows with a null date are neither
    stale nor fresh.
    """
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().is_stale)


FILTER_FRESH_SQL = f"{_STAGED_WHERE} transaction_date >= {sql.CUTOFF}"


def filter_fresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows dated on or after the staleness cutoff, including future-dated rows."""
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().is_fresh)


FILTER_NULL_CRITICAL_SQL = f"{_STAGED_WHERE} {sql.HAS_NULL}"


def filter_null_critical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows with a null in a critical column.

    The critical columns are ``customer_id``, ``transaction_id`` and ``amount``. Blank strings and
    NaN do not count as null.
    """
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().has_null)


FILTER_NEGATIVE_SQL = f"{_STAGED_WHERE} amount < 0"


def filter_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows with a negative amount."""
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().is_negative)


FILTER_NON_NEGATIVE_SQL = f"{_STAGED_WHERE} amount >= 0 OR isnan(amount)"


def filter_non_negative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows with a non-null, non-negative amount.

    Spark orders NaN above every number, so a NaN amount passes this filter.
    """
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().is_non_negative)


DROP_NULL_CRITICAL_SQL = f"{_STAGED_WHERE} NOT {sql.HAS_NULL} AND NOT isnan(amount)"


def drop_null_critical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the rows with a null or NaN in a critical column."""
    return RecordedDataset(spark, sf_dir).staged().filter(batch_rules().is_complete)


RULE_FLAGS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT *,
    coalesce(transaction_date < {sql.CUTOFF}, false) AS is_stale,
    coalesce(transaction_date >= {sql.CUTOFF}, false) AS is_fresh,
    coalesce(amount < 0, false) AS is_negative,
    coalesce(amount >= 0, false) AS is_non_negative,
    {sql.HAS_NULL} AS has_null,
    NOT {sql.HAS_NULL} AND NOT isnan(amount) AS is_complete
FROM staged
"""


def rule_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add one boolean column per quality check to the staged rows, for debugging.

    Flags are never null. ``is_stale`` and ``is_fresh`` are both false for a null date, as are
    ``is_negative`` and ``is_non_negative`` for a null amount. A NaN amount sets neither
    ``has_null`` nor ``is_complete``.
    """
    return quality.flag_rows(RecordedDataset(spark, sf_dir).staged(), batch_rules())


STALE_RECORDS_SQL = f"""
WITH {sql.STAGED_CTE}, {sql.RUNS_CTE}
SELECT {sql.FIELDS}, run_id, cutoff AS cutoff_date
FROM staged JOIN runs USING (run_id) WHERE transaction_date < cutoff
"""


def stale_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that were already stale when their run ingested them.

    ``cutoff_date`` is 730 days before the run's start date, and a row is stale if it is dated
    before the cutoff. Rows from unscheduled runs are excluded.
    """
    recording = RecordedDataset(spark, sf_dir)
    return stale_on_arrival(recording.staged(), recording.runs(), TRANSACTIONS)


VALID_RECORDS_SQL = (
    f"WITH {sql.BATCH_LOAD_CTES} SELECT {sql.FIELDS} FROM kept WHERE {sql.is_valid()}"
)


def valid_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated rows that pass all rules, with their full timestamps.

    Validation follows deduplication, which keeps the lowest amount per key. A negative duplicate
    therefore causes the key to be rejected, while a null or NaN duplicate does not.
    """
    deduplicated_df = deduplicate(RecordedDataset(spark, sf_dir).batch(), TRANSACTIONS)
    return deduplicated_df.filter(batch_rules().is_valid).drop(COPIES)


QUALITY_CHECK_SQL = f"""
WITH {sql.STAGED_CTE}, {sql.RUNS_CTE}, kept AS ({sql.deduplicate_by_run("staged")})
SELECT r.run_id, count(k.run_id) AS total,
    count(k.run_id) FILTER (transaction_date < cutoff) AS stale_count,
    count(k.run_id) FILTER (transaction_date >= cutoff) AS fresh_count,
    count(k.run_id) FILTER ({sql.HAS_NULL}) AS null_count,
    count(k.run_id) FILTER (amount < 0) AS negative_count,
    null_count = 0 AND negative_count = 0 AS passed
FROM runs r LEFT JOIN kept k ON k.run_id = r.run_id GROUP BY r.run_id
"""


def quality_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's stale, null and negative rows and evaluate the quality gate.

    Counts cover the run's deduplicated rows, using its own as-of date. A run has ``passed`` if it
    has no null or negative rows; stale rows do not fail it. Violating rows are quarantined first,
    and the counts are read back from the run log.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    check_runs(store, recording.staged(), recording.runs(), Policy.STRICT)
    count_columns = [
        "total",
        "stale_count",
        "fresh_count",
        "null_count",
        "negative_count",
    ]
    return store.run_log.read().select(RUN_ID, *count_columns, "passed")


QUARANTINE_INVALID_ROWS_SQL = f"""
WITH {sql.STAGED_CTE}, kept AS ({sql.deduplicate_by_run("staged")})
SELECT *, 'null_records' AS reason FROM kept WHERE {sql.HAS_NULL}
UNION ALL SELECT *, 'negative_amount' FROM kept WHERE amount < 0
"""


def quarantine_invalid_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine each run's null and negative rows, writing one dataset per rule.

    Rows are deduplicated within their run first. Returns the quarantined rows; a row that violates
    both rules appears once per ``reason``.
    """
    recording = RecordedDataset(spark, sf_dir)
    staged_df = recording.staged()
    quarantine = recording.empty_store().quarantine
    candidates_df = quality.filter_to_violating_keys(
        staged_df, batch_rules(), GATE_REASONS
    )
    deduplicated_df = deduplicate(candidates_df, TRANSACTIONS, within=[RUN_ID])
    violations_df = quality.find_violations(
        deduplicated_df, batch_rules(), GATE_REASONS
    )
    quarantine.replace(violations_df, runs=staged_df.select(RUN_ID).distinct())
    return quarantine.read()


QUARANTINE_WRITE_SQL = f"""
WITH {sql.STAGED_CTE}, {sql.RUNS_CTE}, kept AS ({sql.deduplicate_by_run("staged JOIN runs USING (run_id)")})
SELECT {sql.FIELDS}, run_id, reason FROM (
    SELECT *, 'null_records' AS reason FROM kept WHERE {sql.HAS_NULL}
    UNION ALL SELECT *, 'negative_amount' FROM kept WHERE amount < 0
    UNION ALL SELECT *, 'nan_amount' FROM kept WHERE isnan(amount)
    UNION ALL SELECT *, 'stale_date' FROM kept WHERE transaction_date < cutoff
    UNION ALL SELECT *, 'null_date' FROM kept WHERE transaction_date IS NULL
)
"""


def quarantine_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine every row rejected under ``Policy.FILTER``, once per violated rule.

    Unlike ``quarantine_invalid_rows``, this applies all five rules, so it includes stale,
    null-date and NaN rows, which do not fail the quality gate. Each scheduled run is validated
    using its own as-of date. Returns the quarantined rows.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    check_runs(store, recording.staged(), recording.runs(), Policy.FILTER)
    return store.quarantine.read()


QUARANTINE_RESOLUTION_SQL = f"""
WITH {sql.STAGED_CTE}, faults AS (
    SELECT DISTINCT run_id, {sql.KEY} FROM staged
    WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL AND (amount IS NULL OR amount < 0)
)
SELECT f.*, c.run_id AS corrected_run_id, c.amount AS corrected_amount
FROM faults f LEFT JOIN staged c
    ON c.customer_id = f.customer_id AND c.transaction_id = f.transaction_id
    AND c.transaction_date IS NOT DISTINCT FROM f.transaction_date
    AND c.run_id > f.run_id AND c.amount >= 0 AND NOT isnan(c.amount)
QUALIFY row_number() OVER (
    PARTITION BY f.run_id, f.customer_id, f.transaction_id, f.transaction_date
    ORDER BY c.run_id, c.amount) = 1
"""


def quarantine_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track which null or negative amounts a later run corrected, and which are unresolved.

    Returns one row per run and violating key. ``corrected_run_id`` is the next run that contains
    the key with a valid amount, and ``corrected_amount`` is the lowest such amount in that run.
    Both are null until a correction arrives.
    """
    return quality.track_corrections(
        RecordedDataset(spark, sf_dir).staged(), batch_rules()
    )


def quarantine_review_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 invalid rows per run and rule for manual review.

    Distinct null or negative rows are sampled uniformly, and smaller groups are returned in full.
    ``population`` is the size of the group that a row was sampled from.
    """
    return quality.sample_violations(
        RecordedDataset(spark, sf_dir).staged(), batch_rules(), size=20
    )
