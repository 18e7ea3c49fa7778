"""Jobs that profile deliveries using exact statistics, sketches and trained amount models."""

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.operators import sketches
from daybook.operators.amounts import AmountRanges, ExpectedAmounts
from daybook.operators.profiles import arrival_delay_counts, profile_columns
from daybook.plans import learning
from daybook.queries import sql
from daybook.queries.recording import RecordedDataset


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five arbitrary rows from a staged batch."""
    return RecordedDataset(spark, sf_dir).batch().limit(5)


_UNUSABLE_CONDITIONS = {
    "transaction_id": "trim(transaction_id, ' ') = ''",
    "customer_id": "trim(customer_id, ' ') = ''",
    "product_id": "trim(product_id, ' ') = ''",
    "amount": "NOT isfinite(amount)",
    "transaction_date": "false",
}

COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT run_id, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(*) FILTER ({unusable}) AS unusable_count,
        count(DISTINCT {name}) AS distinct_count
    FROM staged_transactions GROUP BY run_id
    """ for name, unusable in _UNUSABLE_CONDITIONS.items())


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null, unusable and distinct values per column to help diagnose quality failures.

    Returns one row per run and column with exact counts. ``unusable_count`` covers non-null values
    that carry no information: empty or space-only strings, NaN and infinities.
    """
    return profile_columns(RecordedDataset(spark, sf_dir).staged(), TRANSACTIONS)


LATE_ARRIVALS_SQL = f"""
WITH {sql.STAGED_CTE}, {sql.RUNS_CTE}
SELECT run_id, (as_of - transaction_date::DATE)::INTEGER AS days_late, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id)::DOUBLE AS share
FROM staged JOIN runs USING (run_id) GROUP BY run_id, days_late
"""


def late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's arrival delays, which show how far back its load affects the table.

    Returns a histogram per run of ``days_late``, the days from a sale to the start of the run, with
    each bucket's ``share`` of the run. The delay is negative for future-dated rows and null for
    undated rows.
    """
    recording = RecordedDataset(spark, sf_dir)
    return arrival_delay_counts(recording.staged(), recording.runs(), TRANSACTIONS)


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct customer and key counts per run and overall.

    Comparing these with the exact ``row_count`` shows the duplicate rate without the shuffle that
    deduplication requires. Estimates are typically within 1%. The overall row has a null
    ``run_id``.
    """
    staged_df = RecordedDataset(spark, sf_dir).staged()
    estimates_df = sketches.estimate_distinct(
        staged_df, "customer_id", TRANSACTIONS.key
    )
    return estimates_df.withColumnRenamed("owner_count", "customer_count")


def approx_amount_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate amount quantiles per run to help detect unit or sign errors.

    ``p01``, ``p50`` and ``p99`` are percentiles of the run's finite amounts, including duplicates
    and negative values. ``amount_count`` is the exact count of those amounts.
    """
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return sketches.estimate_quantiles(
        RecordedDataset(spark, sf_dir).staged(), "amount", quantiles
    )


APPROX_HOT_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS row_estimate FROM staged_transactions
WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(*) * 100 >= (SELECT count(customer_id) FROM staged_transactions)
"""


def approx_hot_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find customer ids with at least 1% of the rows, such as catch-all accounts.

    Rows with a null customer id are excluded. A sketch finds the candidates and a second pass
    counts them, so ``row_estimate`` is exact despite its name.
    """
    hot_customers_df = sketches.find_frequent_values(
        RecordedDataset(spark, sf_dir).staged(), "customer_id", share=0.01
    )
    return hot_customers_df.withColumnRenamed("row_count", "row_estimate")


LEARNED_AMOUNT_OUTLIERS_SQL = f"""
WITH {sql.STAGED_CTE}, ranges AS (
    SELECT product_id, avg(ln(amount)) AS log_mean, stddev_pop(ln(amount)) AS log_deviation
    FROM cleaned_history WHERE isfinite(amount) AND amount > 0
    GROUP BY product_id HAVING count(*) >= 10 AND min(amount) < max(amount)
)
SELECT {sql.FIELDS}, run_id,
    CASE WHEN amount > 0 THEN (ln(amount) - log_mean) / log_deviation END AS score
FROM staged JOIN ranges USING (product_id) WHERE isfinite(amount) AND abs(score) > 4
"""


def learned_amount_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find rows whose amount passes the non-negative check but is an outlier for the product.

    Fits the mean and standard deviation of each product's log amount on the history and persists
    them. Returns staged rows more than four standard deviations from the mean, such as cents sent
    as whole units, with the z-score as ``score``. Products with fewer than ten sales or only one
    price are skipped.
    """
    recording = RecordedDataset(spark, sf_dir)
    estimator = AmountRanges(product="product_id", amount="amount")
    model = learning.train_amount_range_model(
        recording.empty_store(), recording.history(), estimator
    )
    return estimator.outliers(recording.staged(), model)


def learned_expected_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the amount of each staged row using a model trained on the history.

    ``expected_amount`` can be used to impute missing or invalid amounts and never depends on staged
    amounts. Persists the model and logs its error on the staged rows alongside a baseline's.
    """
    recording = RecordedDataset(spark, sf_dir)
    store = recording.empty_store()
    staged_df = recording.staged()
    estimator = ExpectedAmounts(product="product_id", amount="amount")
    model = learning.train_expected_amount_model(
        store, recording.history(), staged_df, estimator
    )
    return estimator.predict(staged_df, model)
