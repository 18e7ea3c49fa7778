"""Run metadata, metrics and audit status."""

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from daybook.feed import RUN_ID, Feed
from daybook.functions.days import utc_day
from daybook.functions.rules import Rules
from daybook.operators.columns import ACCEPTED, conform_to_schema
from daybook.operators.dedup import COPIES
from daybook.operators.joins import lookup_join
from daybook.operators.quality import rule_counts

AS_OF = "as_of"
STATUS = "status"

# Default run label and audit statuses.
DEFAULT_RUN_DATE = "20250521"
SUCCESS = "success"
PARTIAL_SUCCESS = "partial_success"
FAILED = "failed"
WITHDRAWN = "withdrawn"

# Load metrics for the cleaned table. Both are null for a run that was validated but not loaded.
LEDGER_COLUMNS = {"rows_added": "bigint", "table_rows": "bigint"}

RUN_LOG_COLUMNS = {
    RUN_ID: "bigint",
    "run_date": "string",
    "source_path": "string",
    AS_OF: "date",
    "attempt": "int",
    "file_count": "bigint",
    "rejected_files": "bigint",
    "input_rows": "bigint",
    "total": "bigint",
    "duplicate_count": "bigint",
    "valid_count": "bigint",
    "failed": "bigint",
    "null_count": "bigint",
    "negative_count": "bigint",
    "stale_count": "bigint",
    "fresh_count": "bigint",
    "passed": "boolean",
    STATUS: "string",
    **LEDGER_COLUMNS,
}


class RunConflictError(ValueError):
    """Raised when a run id refers to an existing run that cannot be rerun as requested."""


@dataclass(frozen=True)
class Run:
    """Identifier and metadata for a single run.

    Attributes:
        run_id: Reusing an id retries the run and replaces its records.
        as_of: Reference date for the age limit.
        run_date: Free-form label for the run log. Does not affect results.
        source_path: Source location recorded in the run log.
        attempt: Attempt number, starting at 1.
    """

    run_id: int
    as_of: date
    run_date: str = DEFAULT_RUN_DATE
    source_path: str = ""
    attempt: int = 1


# A single run, or a DataFrame of runs with the schema returned by ``scheduled_runs``.
Runs = Run | DataFrame


def scheduled_runs(schedule_df: DataFrame) -> DataFrame:
    """Convert a schedule to the runs DataFrame jobs expect, using each start date as ``as_of``."""
    return schedule_df.select(
        RUN_ID,
        utc_day("started_at").alias(AS_OF),
        coalesce("run_date", lit(DEFAULT_RUN_DATE)).alias("run_date"),
        "source_path",
        lit(1).alias("attempt"),
    )


def runs_from_template(template: Run, ids_df: DataFrame) -> DataFrame:
    """Build a runs DataFrame with the given ids, copying all other fields from ``template``."""
    metadata = {
        name: lit(value) for name, value in asdict(template).items() if name != RUN_ID
    }
    return ids_df.select(RUN_ID).withColumns(metadata)


def assign_runs(df: DataFrame, runs: Runs, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return the rows for ``runs``, tagged with run id and ``as_of``, and the runs DataFrame."""
    if isinstance(runs, DataFrame):
        return with_as_of(conform_to_schema(df, feed.staged_columns), runs), runs
    metadata = {RUN_ID: lit(runs.run_id).cast("bigint"), AS_OF: lit(runs.as_of)}
    run_id_df = df.sparkSession.range(
        runs.run_id, runs.run_id + 1, numPartitions=1
    ).toDF(RUN_ID)
    return conform_to_schema(df, feed.columns).withColumns(
        metadata
    ), runs_from_template(runs, run_id_df)


def get_run_ids(runs: Runs) -> list[int]:
    """Return the run ids from a single run or a runs DataFrame."""
    if isinstance(runs, Run):
        return [runs.run_id]
    return [run_id for (run_id,) in runs.select(RUN_ID).collect()]


def with_as_of(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given runs and add each run's ``as_of`` date."""
    return lookup_join(df, runs_df.select(RUN_ID, AS_OF), [RUN_ID]).select(
        *df.columns, AS_OF
    )


def summarize_runs(
    deduped_df: DataFrame,
    runs_df: DataFrame,
    rules: Rules,
    files_df: DataFrame | None,
    has_failed: Column,
) -> DataFrame:
    """Build one run-log row per run, with zero counts for empty runs.

    Args:
        deduped_df: The deduplicated rows of the runs.
        runs_df: The runs to report on.
        rules: The data quality rules to compute counts for.
        files_df: Header validation results for the runs' files, if the rows came from files.
        has_failed: Condition on a run's other columns that marks it as failed.
    """
    row_counts_df = deduped_df.groupBy(RUN_ID).agg(
        F.sum(COPIES).alias("input_rows"), *rule_counts(rules)
    )
    counts_df = (
        _with_file_counts(runs_df, files_df)
        .join(row_counts_df, RUN_ID, "left")
        .fillna(0)
    )

    total = col("row_count")
    valid = col("valid_count")
    metrics_df = counts_df.withColumns(
        {
            "total": total,
            "duplicate_count": col("input_rows") - total,
            "failed": total - valid,
            "passed": (col("null_count") == 0) & (col("negative_count") == 0),
        }
    )
    status = (
        when(has_failed, FAILED).when(valid > 0, SUCCESS).otherwise(PARTIAL_SUCCESS)
    )
    ledger_defaults = {
        name: lit(None).cast(dtype) for name, dtype in LEDGER_COLUMNS.items()
    }
    return metrics_df.withColumns({STATUS: status, **ledger_defaults}).select(
        *RUN_LOG_COLUMNS
    )


def get_blocked_runs(run_log_df: DataFrame) -> DataFrame:
    """Return the ids of runs blocked by a quality gate."""
    return run_log_df.filter(col(STATUS) == FAILED).select(RUN_ID)


def _with_file_counts(runs_df: DataFrame, files_df: DataFrame | None) -> DataFrame:
    if files_df is None:
        zero = lit(0).cast("bigint")
        return runs_df.withColumns({"file_count": zero, "rejected_files": zero})
    counts_df = files_df.groupBy(RUN_ID).agg(
        count("*").alias("file_count"), count_if(~col(ACCEPTED)).alias("rejected_files")
    )
    return runs_df.join(counts_df, RUN_ID, "left")
