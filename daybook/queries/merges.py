"""Jobs that create the cleaned table or merge a staged batch into it."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.operators.history import daily_row_counts, partition_changes
from daybook.operators.key_screen import probe_bloom_filter
from daybook.operators.layout import with_day_key, union_with_history, to_stored_layout
from daybook.plans.learning import build_key_bloom_filter
from daybook.plans.merge import create_or_merge, merge_and_count, merge_valid, upsert
from daybook.queries import sql
from daybook.queries.recording import RecordedDataset, batch_rules
from daybook.session import materialize

DERIVE_PARTITION_COLUMNS_SQL = (
    f"WITH {sql.STAGED_CTE} SELECT {sql.STORED_FIELDS} FROM staged"
)


def derive_partition_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the year, month and date partition columns for staged rows."""
    return to_stored_layout(RecordedDataset(spark, sf_dir).batch(), TRANSACTIONS)


UNION_HISTORY_AND_BATCH_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT * FROM cleaned_history UNION ALL BY NAME SELECT {sql.STORED_FIELDS} FROM staged
"""


def union_history_and_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union stored and staged transactions without deduplicating them.

    Staged rows are converted to the cleaned table's schema. No rows are dropped, so the output row
    count is the sum of the input row counts.
    """
    recording = RecordedDataset(spark, sf_dir)
    return union_with_history(recording.history(), recording.batch(), TRANSACTIONS)


FIRST_LOAD_SQL = f"WITH {sql.BATCH_LOAD_CTES} SELECT {sql.STORED_FIELDS} FROM kept"


def first_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the cleaned table from a deduplicated batch, partitioned by date.

    With no existing data to merge into, every surviving row is written, valid or not, and rows with
    the same ids at different times on the same day stay separate. Returns the new table.
    """
    recording = RecordedDataset(spark, sf_dir)
    table = recording.empty_store().cleaned
    create_or_merge(table, recording.batch(), TRANSACTIONS)
    return table.read()


INCREMENTAL_LOAD_SQL = f"WITH {sql.BATCH_LOAD_CTES} {sql.select_merged_rows('kept')}"


def incremental_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a batch into the history, keeping one row per customer, transaction id and date.

    The merge is insert-only: each new key gets its earliest row by event time, even if that row
    arrived late. No quality rules are applied. Returns the full table and logs its row count.
    """
    recording = RecordedDataset(spark, sf_dir)
    table = recording.store_with_history().cleaned
    merge_and_count(table, recording.batch(), TRANSACTIONS)
    return table.read()


_NEWEST_FIRST = "run_id DESC, transaction_date DESC, amount, product_id NULLS LAST"

UPSERT_CORRECTIONS_SQL = f"""
WITH {sql.STAGED_CTE}, newest AS ({sql.first_per_day_key(f"staged WHERE {sql.is_valid()}", _NEWEST_FIRST)})
SELECT coalesce(h.transaction_id, n.transaction_id) AS transaction_id,
    coalesce(h.customer_id, n.customer_id) AS customer_id,
    if(n.amount IS NULL, h.product_id, n.product_id) AS product_id,
    coalesce(n.amount, h.amount) AS amount,
    if(h.amount IS NULL, n.transaction_year, h.transaction_year) AS transaction_year,
    if(h.amount IS NULL, n.transaction_month, h.transaction_month) AS transaction_month,
    coalesce(h.transaction_date, n.transaction_date) AS transaction_date
FROM cleaned_history h FULL JOIN (SELECT {sql.STORED_FIELDS} FROM newest) n USING ({sql.KEY})
"""


def upsert_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest valid version of each transaction into the cleaned table.

    The latest version has the highest run id, with ties broken by the latest time of day. New keys
    are inserted and invalid rows are ignored. Returns the full table.
    """
    recording = RecordedDataset(spark, sf_dir)
    table = recording.store_with_history().cleaned
    upsert(table, recording.staged(), batch_rules())
    return table.read()


PARTITION_LOAD_REPORT_SQL = f"""
WITH {sql.BATCH_LOAD_CTES}
SELECT transaction_date, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after,
    CASE WHEN rows_before = 0 THEN 'created' WHEN rows_added = 0 THEN 'untouched' ELSE 'extended'
    END AS folder_state
FROM (
    SELECT transaction_date, false AS is_new FROM cleaned_history
    UNION ALL SELECT transaction_date, true FROM added
)
GROUP BY transaction_date
"""


def partition_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a batch with late-arriving rows and report its effect on each date partition.

    Returns one row per partition, with row counts before and after the valid rows are merged.
    Downstream consumers only need to refresh partitions whose ``folder_state`` is not 'untouched'.
    """
    recording = RecordedDataset(spark, sf_dir)
    table = recording.store_with_history().cleaned
    counts_before_df = materialize(daily_row_counts(table.read(), table.day))
    merge_valid(table, recording.batch(), batch_rules())
    return partition_changes(
        counts_before_df, daily_row_counts(table.read(), table.day), table.day
    )


REPLAY_LOAD_SQL = f"""
WITH {sql.BATCH_LOAD_CTES}, sizes AS (
    SELECT (SELECT count(*) FROM cleaned_history) AS old_rows, count(*) AS new_rows FROM added
)
SELECT 1 AS attempt, old_rows AS rows_before, new_rows AS rows_added,
    old_rows + new_rows AS rows_after
FROM sizes
UNION ALL SELECT 2, old_rows + new_rows, 0, old_rows + new_rows FROM sizes
"""


def replay_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the same batch twice to show that the merge is idempotent.

    Both loads run in full. Returns one row per ``attempt`` with the table's row count before and
    after the load.
    """
    recording = RecordedDataset(spark, sf_dir)
    table = recording.store_with_history().cleaned
    batch_df = recording.batch()
    row_counts = [table.read().count()]
    for _ in range(2):
        merge_valid(table, batch_df, batch_rules())
        row_counts.append(table.read().count())
    attempts = [
        (attempt, before, after - before, after)
        for attempt, (before, after) in enumerate(pairwise(row_counts), start=1)
    ]
    schema = "attempt int, rows_before bigint, rows_added bigint, rows_after bigint"
    return spark.createDataFrame(attempts, schema)


def approx_stored_key_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use a Bloom filter of the stored keys to identify batch keys that are definitely new.

    Returns each distinct customer, transaction id and date in the batch. ``maybe_stored`` is based
    only on the persisted filter, which has no false negatives and a false positive rate of about
    1 in 250, so only flagged keys need an exact lookup.
    """
    recording = RecordedDataset(spark, sf_dir)
    bloom_filter = build_key_bloom_filter(recording.empty_store(), recording.history())
    return probe_bloom_filter(
        with_day_key(recording.batch(), TRANSACTIONS),
        TRANSACTIONS.day_key,
        bloom_filter,
    )
