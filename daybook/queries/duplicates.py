"""Jobs that deduplicate batches and report duplicates that deduplication hides or misses."""

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.operators import duplicates
from daybook.operators.linking import link_retries
from daybook.plans.load import stage_deduplicated
from daybook.queries import sql
from daybook.queries.recording import RecordedDataset

DEDUPLICATE_BATCH_SQL = (
    f"WITH {sql.STAGED_CTE} SELECT {sql.FIELDS} FROM ({sql.kept('staged')})"
)


def deduplicate_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate a staged batch by key and write the result as the next stage.

    The key is the customer id, transaction id and exact timestamp, with null-safe comparison. No
    quality rules are applied yet. Returns the deduplicated stage and logs its row count.
    """
    recording = RecordedDataset(spark, sf_dir)
    return stage_deduplicated(recording.empty_store(), recording.batch()).read()


DUPLICATE_COUNTS_SQL = f"""
WITH {sql.STAGED_CTE}, per_key AS (
    SELECT run_id, count(*) AS copies, count(DISTINCT (product_id, amount)) AS versions,
        run_id > min(run_id) OVER (PARTITION BY {sql.KEY}) AS seen
    FROM staged GROUP BY run_id, {sql.KEY}
)
SELECT run_id, sum(copies)::BIGINT AS input_rows, count(*) AS distinct_keys,
    sum(copies - 1)::BIGINT AS duplicate_count, sum(copies - versions)::BIGINT AS exact_copies,
    count(*) FILTER (seen) AS seen_before
FROM per_key GROUP BY run_id
"""


def duplicate_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's duplicates, exact duplicates and keys already seen in earlier runs.

    ``duplicate_count`` is the number of rows that deduplication removes, and ``exact_copies`` is
    how many of those are dropped without losing information. A high ``seen_before`` suggests a
    redelivery.
    """
    return duplicates.count_duplicates(
        RecordedDataset(spark, sf_dir).staged(), TRANSACTIONS
    )


CONFLICTING_DUPLICATES_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT {sql.KEY}, count(*) AS copies, count(DISTINCT (product_id, amount)) AS versions,
    min(amount) FILTER (isfinite(amount)) AS min_amount,
    max(amount) FILTER (isfinite(amount)) AS max_amount
FROM staged GROUP BY {sql.KEY} HAVING versions > 1
"""


def conflicting_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find keys whose duplicate rows have conflicting products or amounts.

    Returns each key with its row count (``copies``), its number of distinct ``versions`` and the
    range of its finite amounts, which shows the financial impact of the conflict.
    """
    return duplicates.find_conflicting_keys(
        RecordedDataset(spark, sf_dir).batch(), TRANSACTIONS
    )


SAME_DAY_REPEATS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT customer_id, transaction_id, sold_at::DATE AS transaction_date,
    count(DISTINCT sold_at) AS time_count, min(sold_at) AS first_time, max(sold_at) AS last_time
FROM (SELECT customer_id, transaction_id, transaction_date AS sold_at FROM staged)
WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY ALL HAVING time_count > 1
"""


def same_day_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions that become duplicates only once the timestamp is truncated to a date.

    Returns one row per customer, transaction id and date with multiple timestamps, along with
    their count, minimum and maximum. The cleaned table keeps only one row from each group.
    """
    return duplicates.find_same_day_duplicates(
        RecordedDataset(spark, sf_dir).batch(), TRANSACTIONS
    )


RESPELLED_DUPLICATES_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT upper(trim(s.customer_id, ' ')) AS customer_id,
    upper(trim(s.transaction_id, ' ')) AS transaction_id, transaction_date,
    count(DISTINCT (s.customer_id, s.transaction_id)) AS spellings, count(*) AS copies
FROM staged s WHERE s.customer_id IS NOT NULL AND s.transaction_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING spellings > 1
"""


def respelled_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicates that deduplication misses because their ids differ in padding or case.

    Keys must match exactly, so each variant counted in ``spellings`` would load as a separate sale.
    Returns one row per transaction and timestamp, with its ids trimmed and uppercased.
    """
    return duplicates.find_key_variants(
        RecordedDataset(spark, sf_dir).batch(), TRANSACTIONS
    )


REUSED_TRANSACTION_IDS_SQL = f"""
WITH {sql.STAGED_CTE}
SELECT transaction_id, count(DISTINCT customer_id) AS customer_count,
    min(transaction_date) AS first_day, max(transaction_date) AS last_day
FROM (SELECT {sql.KEY} FROM cleaned_history UNION ALL SELECT {sql.DAY_KEY} FROM staged)
WHERE customer_id IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY transaction_id HAVING customer_count > 1
"""


def reused_transaction_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transaction ids shared by multiple customers, which deduplication by key allows.

    Checks stored and staged rows together. Returns each id with its customer count and the first
    and last date on which it was used.
    """
    recording = RecordedDataset(spark, sf_dir)
    shared_ids_df = duplicates.find_shared_ids(
        recording.history(),
        recording.batch(),
        TRANSACTIONS,
        "transaction_id",
        "customer_id",
    )
    return shared_ids_df.withColumnRenamed("owner_count", "customer_count")


def linked_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group transactions that were retried under new ids into connected components.

    Two of a customer's transactions are linked if they have rows with the same product, amount and
    timestamp, which deduplication by key cannot detect. Returns every linked transaction with its
    group's lowest id and size.
    """
    batch_df = RecordedDataset(spark, sf_dir).batch()
    return link_retries(
        batch_df, TRANSACTIONS, owner="customer_id", record_id="transaction_id"
    )
