"""End-to-end pipeline entry points for scheduled, streaming and manual runs."""

from datetime import date

from pyspark.sql import DataFrame

from daybook.feed import RUN_ID
from daybook.functions.rules import Rules
from daybook.operators.audit import Run, RunConflictError, Runs, runs_from_template
from daybook.operators.columns import ACCEPTED
from daybook.operators.joins import lookup_join
from daybook.plans.ingest import (
    MANIFEST_COLUMNS,
    Batch,
    IngestOptions,
    ingest,
    get_started_run_ids,
    list_pending_files,
)
from daybook.plans.load import Policy, load
from daybook.plans.merge import merge_valid
from daybook.session import materialize, temporary_tables
from daybook.sources import landing
from daybook.sources.archive import list_archived_files
from daybook.sources.store import Store
from daybook.sources.tables import read_parquet


def run_landing(
    store: Store, run: Run, policy: Policy = Policy.FILTER, max_files: int | None = None
) -> int | None:
    """Ingest the CSV files in the landing folder and load them into the cleaned table.

    ``max_files`` limits the run to the oldest files and leaves the rest for the next run.
    Returns the number of rows added, or None if no files were pending and nothing was written.

    Raises:
        RunConflictError: The run ID was already used with a different run type or policy.
    """
    batch = Batch.of_run(store, run.run_id, IngestOptions(policy=policy))
    if store.run_log.has_run(run.run_id) and not batch.manifest.exists():
        raise RunConflictError(
            f"run {run.run_id} has finished and has no files to take up again"
        )
    if not ingest(batch, list_pending_files(store, run.run_id, max_files)):
        return None
    return load_batch(batch, run)


def find_unfinished_runs(store: Store) -> list[int]:
    """Return the IDs of runs that claimed files to load but wrote no audit row, oldest first.

    Their files are not visible to later runs. Use ``resume`` to complete such a run.
    """
    unfinished_ids = get_started_run_ids(store) - store.run_log.run_ids()
    manifests = (Batch.of_run(store, run_id).manifest for run_id in unfinished_ids)
    files_df = read_parquet(
        store.spark, [m.path for m in manifests if m.exists()], MANIFEST_COLUMNS
    )
    resumable_runs_df = files_df.dropna(subset="policy").select(RUN_ID).distinct()
    return sorted(run_id for (run_id,) in resumable_runs_df.collect())


def resume(store: Store, run: Run) -> int:
    """Complete a run reported by ``find_unfinished_runs``, using its original policy."""
    batch = Batch.of_run(
        store, run.run_id, Batch.of_run(store, run.run_id).recorded_terms()
    )
    ingest(batch, batch.manifest.read())
    return load_batch(batch, run)


def run_backlog(
    store: Store, runs_df: DataFrame, batch_name: str, policy: Policy = Policy.FILTER
) -> int:
    """Process a backlog of runs whose files are in ``run_id=N`` subfolders of the landing folder.

    ``batch_name`` identifies the backlog for retries. Runs without files also get an audit row.
    """
    return load_batch(ingest_backlog(store, runs_df, batch_name, policy), runs_df)


def ingest_backlog(
    store: Store, runs_df: DataFrame, batch_name: str, policy: Policy | None = None
) -> Batch:
    """Ingest the ``run_id=N`` folders for ``runs_df`` as one batch, skipping other runs' files."""
    batch = Batch(store, batch_name, IngestOptions(policy=policy))
    pending_files_df = landing.list_csv_files_by_run(store.spark, store.landing)
    ingest(
        batch,
        lookup_join(pending_files_df, runs_df.select(RUN_ID), [RUN_ID], "left_semi"),
    )
    return batch


def load_batch(batch: Batch, runs: Runs) -> int:
    """Load an ingested batch using its configured policy and return the number of rows added."""
    policy = Policy(batch.terms.policy)
    return load(batch.store, batch.stage.read(), runs, policy, batch.manifest.read())


def infer_runs(staged_df: DataFrame, as_of: date) -> DataFrame:
    """Infer runs from the staged run IDs when there is no schedule. All runs share ``as_of``."""
    return runs_from_template(
        Run(0, as_of), materialize(staged_df.select(RUN_ID).distinct())
    )


def rebuild_cleaned_table(store: Store, as_of: date) -> int:
    """Rebuild the cleaned table from the archive, e.g. after data loss.

    The archive is not modified.
    """
    feed = store.feed
    files_df = landing.inspect_headers(
        list_archived_files(store.spark, store.archive), feed
    )
    with temporary_tables(store.spark) as to_temp_table:
        typed_df = landing.read_rows(
            to_temp_table(files_df.filter(ACCEPTED)), feed
        ).select(*feed.columns)
        return merge_valid(store.cleaned, to_temp_table(typed_df), Rules(feed, as_of))
