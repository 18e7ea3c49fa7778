"""Jobs that read, audit and maintain the cleaned table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.feed import TRANSACTIONS
from daybook.operators.history import (
    audit_history,
    find_date_gaps,
    period_totals,
    find_low_volume_days,
)
from daybook.plans.upkeep import expire_partitions
from daybook.queries import sql
from daybook.queries.recording import AS_OF_DATE, RecordedDataset

HISTORY_DATE_RANGE_SQL = """
SELECT * FROM cleaned_history WHERE transaction_date BETWEEN DATE '2025-04-28' AND DATE '2025-05-04'
"""


def history_date_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one week of the cleaned table using partition pruning.

    The week is 2025-04-28 through 2025-05-04. Only its partition directories are listed, and the
    year, month and date are derived from their paths.
    """
    table = RecordedDataset(spark, sf_dir).store_with_history().cleaned
    return table.read_between(date(2025, 4, 28), date(2025, 5, 4))


HISTORY_AUDIT_SQL = f"""
SELECT transaction_year, transaction_month, count(*) AS row_count,
    count(*) FILTER (transaction_date < {sql.CUTOFF}) AS stale_count,
    count(*) FILTER (transaction_date IS NULL) AS undated_count,
    count(*) FILTER (isnan(amount)) AS nan_count,
    count(*) FILTER (amount < 0) AS negative_count,
    count(*) FILTER (NOT {sql.is_valid()}) AS invalid_count,
    count(*) FILTER (transaction_date > DATE '2025-05-25') AS future_count
FROM cleaned_history GROUP BY ALL
"""


def history_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count stored rows per month that passed the quality gate but violate a quality rule.

    The gate checks only for nulls and negative amounts, so stale, undated and NaN rows can be
    stored. ``invalid_count`` counts each row once, however many rules it violates. Future-dated
    rows are also reported but are not considered invalid.
    """
    return audit_history(
        RecordedDataset(spark, sf_dir).history(), TRANSACTIONS, AS_OF_DATE
    )


MISSING_DAYS_SQL = f"""
WITH days AS (
    SELECT transaction_date AS sold_on, count(*) AS row_count FROM cleaned_history
    WHERE transaction_date BETWEEN {sql.CUTOFF} AND DATE '2025-05-25' GROUP BY ALL
)
SELECT sold_on + 1 AS gap_start, lead(sold_on) OVER calendar - 1 AS gap_end,
    (gap_end - sold_on)::INTEGER AS day_count,
    row_count AS rows_before, lead(row_count) OVER calendar AS rows_after
FROM days WINDOW calendar AS (ORDER BY sold_on) QUALIFY day_count > 0
"""


def missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date gaps where a daily delivery never arrived or was not loaded.

    Returns one row per range of missing dates between the retention cutoff and ``AS_OF_DATE``. The
    row counts of the days before and after the gap indicate how many rows are missing.
    """
    return find_date_gaps(
        RecordedDataset(spark, sf_dir).history(), TRANSACTIONS, AS_OF_DATE
    )


SHORT_DAYS_SQL = f"""
SELECT transaction_date, count(*) AS row_count,
    median(count(*)) OVER (
        ORDER BY transaction_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
    ) AS usual_rows
FROM cleaned_history WHERE transaction_date BETWEEN {sql.CUTOFF} AND DATE '2025-05-25'
GROUP BY transaction_date QUALIFY row_count < usual_rows / 2
"""


def short_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find low-volume days, which suggest that only some shops' files were loaded.

    ``missing_days`` cannot detect these partial loads. A day is flagged if its row count is less
    than half of ``usual_rows``, the rolling median from seven days before to seven days after.
    """
    return find_low_volume_days(
        RecordedDataset(spark, sf_dir).history(), TRANSACTIONS, AS_OF_DATE
    )


_TOTALS = """count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_total
FROM cleaned_history WHERE transaction_date IS NOT NULL"""

CLEANED_PERIOD_TOTALS_SQL = f"""
SELECT 'all' AS grain, 'all' AS period, {_TOTALS}
UNION ALL SELECT 'year', strftime(transaction_date, '%Y'), {_TOTALS} GROUP BY 2
UNION ALL SELECT 'month', strftime(transaction_date, '%Y-%m'), {_TOTALS} GROUP BY 2
UNION ALL SELECT 'day', strftime(transaction_date, '%Y-%m-%d'), {_TOTALS} GROUP BY 2
"""


def cleaned_period_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily, monthly, yearly and overall control totals for the cleaned table.

    Use these to reconcile the table with accounting records. ``grain`` is the aggregation level and
    ``period`` is the day, month or year. Row counts and finite amounts are additive across levels;
    the exact distinct customer counts are not. Rows with a null date are excluded.
    """
    totals_df = period_totals(
        RecordedDataset(spark, sf_dir).history(), TRANSACTIONS, "customer_id"
    )
    return totals_df.withColumnRenamed("owner_count", "customer_count")


EXPIRE_STALE_HISTORY_SQL = f"""
SELECT * FROM cleaned_history WHERE transaction_date IS NULL OR transaction_date >= {sql.CUTOFF}
"""


def expire_stale_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expire partitions older than the retention period and return the remaining rows.

    Partitions more than 730 days before ``AS_OF_DATE`` are removed whole, so no files are
    rewritten. Rows with a null date are retained. Logs the number of expired rows.
    """
    table = RecordedDataset(spark, sf_dir).store_with_history().cleaned
    expire_partitions(table, AS_OF_DATE, TRANSACTIONS.max_age_days)
    return table.read()
