"""Jobs that reconcile a load by row outcome, daily amount and per-run row count."""

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.operators import reconcile
from daybook.queries import sql
from daybook.queries.recording import RecordedDataset, batch_rules

ROW_DISPOSITION_SQL = f"""
WITH {sql.STAGED_CTE}, judged AS (
    SELECT *, {sql.is_valid()} AS is_valid, {sql.is_stored("s")} AS is_stored,
        row_number() OVER (
            PARTITION BY {sql.KEY} ORDER BY amount NULLS LAST, product_id NULLS LAST, run_id
        ) = 1 AS is_kept
    FROM staged s
)
SELECT {sql.FIELDS}, run_id,
    CASE WHEN NOT is_kept THEN 'duplicate'
        WHEN NOT is_valid THEN 'rejected'
        WHEN is_stored THEN 'already_stored'
        WHEN transaction_date > min(transaction_date) FILTER (is_kept AND is_valid)
            OVER (PARTITION BY {sql.DAY_KEY}) THEN 'same_day_repeat'
        ELSE 'loaded'
    END AS outcome
FROM judged
"""


def row_disposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each input row as loaded, or with the reason it is dropped.

    ``outcome`` is the first that applies: 'duplicate' if deduplication removes the row, 'rejected'
    if it violates a rule, 'already_stored' if its key exists in the history, 'same_day_repeat' if
    an earlier valid row has the same day key, and otherwise 'loaded'.
    """
    recording = RecordedDataset(spark, sf_dir)
    return reconcile.row_outcomes(
        recording.staged(), recording.history(), batch_rules()
    )


LOAD_RECONCILIATION_SQL = f"""
WITH outcomes AS (
    SELECT transaction_date::DATE AS transaction_date, outcome,
        if(isfinite(amount), amount, 0) AS money
    FROM ({ROW_DISPOSITION_SQL})
)
SELECT transaction_date, sum(money) AS received_amount,
    sum(if(outcome = 'duplicate', money, 0)) AS duplicate_amount,
    sum(if(outcome = 'rejected', money, 0)) AS rejected_amount,
    sum(if(outcome IN ('already_stored', 'same_day_repeat'), money, 0)) AS merged_amount,
    sum(if(outcome = 'loaded', money, 0)) AS loaded_amount
FROM outcomes GROUP BY transaction_date
"""


def load_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each day's received amount against the amounts dropped, merged and loaded.

    ``received_amount`` is the sum of the other four totals: duplicates, invalid rows, valid rows
    whose key already exists, and inserted rows. NaN and infinite amounts count as zero, and rows
    with a null date form one group.
    """
    recording = RecordedDataset(spark, sf_dir)
    return reconcile.reconcile_amounts(
        recording.batch(), recording.history(), batch_rules()
    )


HISTORY_CONFLICTS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT DISTINCT s.*, h.product_id AS stored_product_id, h.amount AS stored_amount
FROM staged s JOIN cleaned_history h
    ON h.customer_id = s.customer_id AND h.transaction_id = s.transaction_id
    AND h.transaction_date IS NOT DISTINCT FROM s.transaction_date::DATE
WHERE h.product_id IS DISTINCT FROM s.product_id OR h.amount IS DISTINCT FROM s.amount
"""


def history_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find staged rows that conflict with the history and would be silently dropped by a merge.

    Returns each distinct staged row that matches a stored row on customer, transaction ID and date
    but differs in product or amount, along with the stored values. Use ``upsert_corrections`` to
    apply these rows as updates.
    """
    recording = RecordedDataset(spark, sf_dir)
    return reconcile.find_history_conflicts(
        recording.staged(), recording.history(), TRANSACTIONS
    )


STAGE_ROW_COUNTS_SQL = f"""
WITH {sql.STAGED_CTE}, listed AS (SELECT * FROM staged SEMI JOIN load_runs USING (run_id)),
firsts AS ({sql.first_per_day_key("listed", order="run_id")}),
counts AS (
    SELECT run_id,
        (SELECT count(*) FROM listed WHERE run_id = r.run_id) AS input_rows,
        (SELECT count(DISTINCT ({sql.KEY})) FROM listed WHERE run_id = r.run_id)
            AS deduplicated_rows,
        (SELECT count(*) FROM firsts f WHERE run_id = r.run_id AND NOT {sql.is_stored("f")})
            AS added_rows
    FROM load_runs r
)
SELECT *,
    ((SELECT count(*) FROM cleaned_history) + sum(added_rows) OVER (ORDER BY run_id))::BIGINT
        AS table_rows
FROM counts
"""


def stage_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's deduplicated row count and the table's row count after its merge.

    Scheduled runs are processed in ID order without quality rules, so ``added_rows`` counts the
    keys that appear in neither the history nor an earlier run.
    """
    recording = RecordedDataset(spark, sf_dir)
    staged_df = recording.staged()
    runs_df = recording.runs()
    history_df = recording.history()
    return reconcile.count_stages(staged_df, runs_df, history_df, TRANSACTIONS)
