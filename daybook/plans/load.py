"""Load typed rows into the cleaned table: deduplicate, validate, quarantine, merge and audit.

Each job accepts a single run or a DataFrame of runs. A backlog is processed in one pass, with the
same result as processing its runs in ID order, and existing partitions are read only once.
"""

import enum
import logging
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from daybook.feed import RUN_ID, Feed, to_ddl
from daybook.functions.rules import ALL_REASONS, GATE_REASONS, Rules
from daybook.operators.audit import (
    AS_OF,
    FAILED,
    LEDGER_COLUMNS,
    STATUS,
    WITHDRAWN,
    RunConflictError,
    Runs,
    assign_runs,
    get_run_ids,
    get_blocked_runs,
    summarize_runs,
)
from daybook.operators.columns import conform_to_schema
from daybook.operators.decisions import ADDED, IS_LOADABLE
from daybook.operators.dedup import deduplicate
from daybook.operators.layout import with_day_key, with_year_and_month
from daybook.operators.quality import find_violations, filter_to_violating_keys
from daybook.plans import journal
from daybook.session import meanwhile
from daybook.sources.store import Store
from daybook.sources.tables import Stage

log = logging.getLogger(__name__)

_AUDIT_LOG_FORMAT = (
    "run %(run_id)d (%(run_date)s) from %(source_path)s: %(status)s; %(failed)d of %(total)d rows"
    " invalid, %(null_count)d null, %(negative_count)d negative, %(stale_count)d stale"
)

# Run log entries for the runs in one call, keyed by run ID.
_RunLogEntries = dict[int, dict]


class Policy(enum.StrEnum):
    """How a run handles invalid input. Files with an invalid header are always quarantined.

    Attributes:
        FILTER: Deduplicate, quarantine invalid rows and load the rest.
        RULES_FIRST: Like ``FILTER``, but an invalid duplicate never displaces a valid row, so the
            loaded keys do not depend on how the input is split into runs.
        GATED: Load nothing if any deduplicated row fails the null or negative check. Otherwise
            load all deduplicated rows, including stale, undated and NaN ones.
        STRICT: Like ``GATED``, but a file with an invalid header also fails its run.
    """

    FILTER = "filter"
    RULES_FIRST = "rules-first"
    GATED = "gated"
    STRICT = "strict"

    @property
    def is_gated(self) -> bool:
        """Whether a run is loaded either in full or not at all."""
        return self in (Policy.GATED, Policy.STRICT)

    @property
    def reasons(self) -> Sequence[str]:
        """The rule violations that send a row to quarantine."""
        return GATE_REASONS if self.is_gated else ALL_REASONS

    def stops(self) -> Column:
        """Return a predicate on the run log metrics that is true if the run should fail."""
        fails_quality_gate = lit(self.is_gated) & ~col("passed")
        return (
            fails_quality_gate | (col("rejected_files") > 0)
            if self is Policy.STRICT
            else fails_quality_gate
        )


class RunStoppedError(RuntimeError):
    """The runs in ``run_ids`` failed validation. Their invalid rows and audit rows are saved."""

    def __init__(self, run_ids: Sequence[int]) -> None:
        super().__init__(
            f"stopped by the schema check or the quality gate: runs {list(run_ids)}"
        )
        self.run_ids = list(run_ids)


def load(
    store: Store,
    df: DataFrame,
    runs: Runs,
    policy: Policy = Policy.FILTER,
    files: DataFrame | None = None,
) -> int:
    """Execute ``runs`` and return the number of rows added to the cleaned table.

    All writes are idempotent: the merge skips existing keys, and the quarantine and run log are
    overwritten per run. Retrying completes a load interrupted at any point and logs the same
    ``rows_added`` and ``table_rows``. The run log is written last, so it lists only finished runs.

    Args:
        store: The store to write to.
        df: The typed input rows.
        runs: A single ``Run``, which is assigned all rows, or a DataFrame from
            ``scheduled_runs``, in which case rows are assigned by ``run_id``.
        policy: How to handle invalid input.
        files: Header validation results for the source files, if the rows came from files.

    Raises:
        MissingColumnsError: ``df`` is missing a required column; nothing was written.
        RunConflictError: One of the runs has been withdrawn; nothing was written.
        RunStoppedError: Some runs failed validation; all others were loaded.
    """
    run_ids = get_run_ids(runs)
    previous_entries = _read_log_entries(store, runs)
    df, runs = assign_runs(df, runs, store.feed)

    if policy.is_gated:
        entries = _quarantine_and_summarize(store, df, runs, policy, files)
        passed_df = df.filter(~col(RUN_ID).isin(_get_failed_run_ids(entries)))
        pending = journal.begin_or_resume_load(
            store, passed_df.withColumn(IS_LOADABLE, lit(True)), run_ids
        )
    else:
        flagged_df = df.withColumn(IS_LOADABLE, _rules_by_run(store.feed).is_valid)
        pending = journal.begin_or_resume_load(
            store, flagged_df, run_ids, policy is Policy.RULES_FIRST
        )
        with meanwhile(
            store.spark, lambda: _write_quarantine(store, pending.kept, runs, policy)
        ):
            entries = _build_log_entries(pending.kept, runs, store.feed, policy, files)

    appended_count, added_by_run = journal.complete_load(store, pending)
    _write_run_log(
        store,
        entries,
        _compute_load_counts(
            run_ids, added_by_run, previous_entries, store.cleaned.size()
        ),
        runs,
    )
    if failed_run_ids := _get_failed_run_ids(entries):
        raise RunStoppedError(failed_run_ids)
    return appended_count + pending.recovered


def check_runs(
    store: Store, df: DataFrame, runs: Runs, policy: Policy = Policy.FILTER
) -> list[int]:
    """Write the quarantine and run log as ``load`` would, without modifying the cleaned table.

    Returns the IDs of the runs that would fail validation in ``load``.
    """
    previous_entries = _read_log_entries(store, runs)
    df, runs = assign_runs(df, runs, store.feed)
    entries = _quarantine_and_summarize(store, df, runs, policy, None)
    _write_run_log(store, entries, previous_entries, runs)
    return _get_failed_run_ids(entries)


def audit_runs(
    store: Store,
    df: DataFrame,
    runs: Runs,
    policy: Policy = Policy.FILTER,
    files: DataFrame | None = None,
) -> None:
    """Write only the run log, reading just the columns that the validation rules need."""
    previous_entries = _read_log_entries(store, runs)
    df, runs = assign_runs(df, runs, store.feed)
    deduped_df = _deduplicate_by_run(
        _drop_detail_columns(df, store.feed), store.feed, policy
    )
    _write_run_log(
        store,
        _build_log_entries(deduped_df, runs, store.feed, policy, files),
        previous_entries,
        runs,
    )


def stage_deduplicated(store: Store, df: DataFrame) -> Stage:
    """Deduplicate a batch as a standalone step, overwriting the previously staged batch."""
    stage = store.stage("deduplicated", store.feed.columns)
    row_count = stage.replace(
        deduplicate(conform_to_schema(df, store.feed.columns), store.feed)
    )
    log.info("kept %d rows in %s", row_count, stage.path)
    return stage


def recover_failed_runs(store: Store, df: DataFrame, as_of: date) -> Stage:
    """Load the valid rows in ``df`` that belong to runs marked as failed in the run log.

    Keys that other runs have since loaded are not duplicated. The runs keep their status, but
    their rows are journalled and counted in the run log, so they can be withdrawn like any
    others. Returns a staging table of the rows added by this call, each with its run ID.
    """
    feed = store.feed
    is_valid = Rules(store.feed, as_of).is_valid
    journal.recover_load(store)
    failed_runs_df = get_blocked_runs(store.run_log.read()).withColumn(
        AS_OF, lit(as_of)
    )
    entries = _read_log_entries(store, failed_runs_df)
    blocked_df, _ = assign_runs(df, failed_runs_df, feed)
    decisions_df = journal.compute_load_decisions(
        store, blocked_df.withColumn(IS_LOADABLE, is_valid)
    )
    pending = journal.begin_load(store, decisions_df, list(entries))

    recovered_stage = store.stage("rescued", {**feed.stored_columns, RUN_ID: "bigint"})
    recovered_stage.replace(
        with_year_and_month(
            with_day_key(pending.kept.filter(ADDED), feed), feed.folders
        )
    )
    appended_count, added_by_run = journal.complete_load(store, pending)
    _write_run_log(
        store,
        entries,
        _compute_load_counts(
            list(entries), added_by_run, entries, store.cleaned.size()
        ),
        failed_runs_df,
    )
    log.info("rescued %d rows", appended_count)
    return recovered_stage


def _quarantine_and_summarize(
    store: Store,
    df: DataFrame,
    runs_df: DataFrame,
    policy: Policy,
    files: DataFrame | None,
) -> _RunLogEntries:
    """Quarantine invalid rows and compute run metrics without materializing a copy of the input.

    Detail columns are shuffled only for keys that have an invalid row.
    """
    feed = store.feed

    def quarantine_violations() -> None:
        candidates_df = filter_to_violating_keys(
            df, _rules_by_run(feed), policy.reasons
        )
        _write_quarantine(
            store, _deduplicate_by_run(candidates_df, feed, policy), runs_df, policy
        )

    with meanwhile(store.spark, quarantine_violations):
        deduped_df = _deduplicate_by_run(_drop_detail_columns(df, feed), feed, policy)
        return _build_log_entries(deduped_df, runs_df, feed, policy, files)


def _write_quarantine(
    store: Store, deduped_df: DataFrame, runs_df: DataFrame, policy: Policy
) -> None:
    store.quarantine.replace(
        find_violations(deduped_df, _rules_by_run(store.feed), policy.reasons), runs_df
    )


def _build_log_entries(
    deduped_df: DataFrame,
    runs_df: DataFrame,
    feed: Feed,
    policy: Policy,
    files: DataFrame | None,
) -> _RunLogEntries:
    return _collect_by_run_id(
        summarize_runs(deduped_df, runs_df, _rules_by_run(feed), files, policy.stops())
    )


def _read_log_entries(store: Store, runs: Runs) -> _RunLogEntries:
    """Read the run log entries from earlier attempts of ``runs``. Raise if any was withdrawn."""
    entries = (
        _collect_by_run_id(store.run_log.read_runs(get_run_ids(runs)))
        if store.run_log.exists()
        else {}
    )
    if withdrawn_ids := [
        run_id for run_id, entry in entries.items() if entry[STATUS] == WITHDRAWN
    ]:
        raise RunConflictError(
            f"runs {withdrawn_ids} have been withdrawn; use a new id"
        )
    return entries


def _collect_by_run_id(run_log_df: DataFrame) -> _RunLogEntries:
    return {row[RUN_ID]: row.asDict() for row in sorted(run_log_df.collect())}


def _get_failed_run_ids(entries: _RunLogEntries) -> list[int]:
    return [run_id for run_id, entry in entries.items() if entry[STATUS] == FAILED]


def _compute_load_counts(
    run_ids: Sequence[int],
    added_by_run: dict[int, int],
    previous_entries: _RunLogEntries,
    table_rows: int,
) -> _RunLogEntries:
    """Compute each run's load counts, working backwards from the table's current row count.

    A rerun that added no rows keeps its previously logged counts.
    """
    load_counts = {}
    for run_id in sorted(run_ids, reverse=True):
        total_added = added_by_run.get(run_id, 0)
        previously_added = previous_entries.get(run_id, {}).get("rows_added")
        if previously_added is not None and total_added <= previously_added:
            load_counts[run_id] = previous_entries[run_id]
        else:
            load_counts[run_id] = {"rows_added": total_added, "table_rows": table_rows}
            table_rows -= total_added - (previously_added or 0)
    return load_counts


def _write_run_log(
    store: Store,
    entries: _RunLogEntries,
    load_counts: _RunLogEntries,
    runs_df: DataFrame,
) -> None:
    if not entries:
        return
    rows = [
        entry | {name: load_counts.get(run_id, {}).get(name) for name in LEDGER_COLUMNS}
        for run_id, entry in entries.items()
    ]
    arrow_table = pa.Table.from_pylist(rows)
    store.run_log.replace(
        store.spark.createDataFrame(arrow_table, to_ddl(store.run_log.columns)), runs_df
    )
    for row in rows:
        log.info(_AUDIT_LOG_FORMAT, row)


def _drop_detail_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop the payload columns that no run metric depends on."""
    detail_cols = set(feed.payload) - {feed.amount}
    # Critical detail columns are validated after deduplication, which needs the full payload to
    # break ties.
    return df.drop(*detail_cols) if detail_cols.isdisjoint(feed.critical) else df


def _deduplicate_by_run(df: DataFrame, feed: Feed, policy: Policy) -> DataFrame:
    if policy is Policy.RULES_FIRST:
        flagged_df = df.withColumn("_valid", _rules_by_run(feed).is_valid)
        return deduplicate(flagged_df, feed, within=[RUN_ID, AS_OF, "_valid"]).drop(
            "_valid"
        )
    return deduplicate(df, feed, within=[RUN_ID, AS_OF])


def _rules_by_run(feed: Feed) -> Rules:
    return Rules(feed, col(AS_OF))
