"""Roll back a faulty run from the cleaned table, even after later runs have been loaded."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from daybook.feed import RUN_ID
from daybook.functions.keys import PACKED_KEY, packed_key, unpack_key
from daybook.operators.audit import STATUS, WITHDRAWN, get_run_ids
from daybook.operators.decisions import ADDED, IS_LOADABLE
from daybook.operators.dedup import keep_first
from daybook.operators.joins import prefilter_by_keys, sparse_join
from daybook.operators.layout import (
    TIME,
    with_day_key,
    to_stored_layout,
    with_year_and_month,
)
from daybook.plans.journal import recover_load
from daybook.plans.merge import replace_rows, read_candidate_matches
from daybook.session import temporary_table
from daybook.sources.day_table import FILE_ID
from daybook.sources.store import SOURCE_RUN, Store

log = logging.getLogger(__name__)


def withdraw(store: Store, run_id: int) -> int:
    """Roll back a run as if it had never been loaded and return the number of rows removed.

    Removed rows are saved in ``store.withdrawn``. If another run delivered the same key, its row
    is inserted instead and recorded in ``store.replacements``. Rows that have since been corrected
    or expired are unaffected, and only files containing a withdrawn row are rewritten. The run
    status is updated last, so an interrupted withdrawal can be resumed by calling this again.

    Raises:
        ValueError: The run is not in the run log, or its journal entries have been purged.
    """
    run_log_df = store.run_log.read_runs([run_id])
    if (run_record := run_log_df.first()) is None:
        raise ValueError(f"the run log has no run {run_id}")
    if run_record[STATUS] == WITHDRAWN:
        return 0
    recover_load(store)
    if run_record.rows_added and not store.journal.has_run(run_id):
        raise ValueError(f"the journal no longer has the rows of run {run_id}")

    run_id_col = lit(run_id).cast("bigint")
    table = store.cleaned
    if not store.withdrawn.has_run(run_id):
        store.withdrawn.replace(
            _read_run_rows(store, run_id).withColumn(RUN_ID, run_id_col), run_log_df
        )
    withdrawn_df = store.withdrawn.read_runs([run_id])
    if withdrawn_count := withdrawn_df.count():
        replacements_df = _find_replacement_rows(
            store, withdrawn_df, withdrawn_count, run_id
        )
        store.replacements.replace(
            replacements_df.withColumn(RUN_ID, run_id_col), run_log_df
        )
        matched_df = _filter_matching_rows(
            read_candidate_matches(table, withdrawn_df, with_file=True),
            withdrawn_df,
            table.key,
        )
        with temporary_table(matched_df.select(*table.key, FILE_ID)) as to_delete_df:
            replace_rows(table, to_delete_df, store.replacements.read_runs([run_id]))
    store.run_log.replace(run_log_df.withColumn(STATUS, lit(WITHDRAWN)), run_log_df)
    log.info("withdrew %d rows of run %d", withdrawn_count, run_id)
    return withdrawn_count


def _read_run_rows(store: Store, run_id: int) -> DataFrame:
    """Return the stored rows that a run inserted or supplied as replacements for withdrawn rows."""
    inserted_df = to_stored_layout(
        store.journal.read_runs([run_id]).filter(ADDED), store.feed
    )
    replacements_df = store.replacements.read().filter(col(SOURCE_RUN) == run_id)
    run_rows_df = inserted_df.unionByName(replacements_df.select(inserted_df.columns))
    return _filter_matching_rows(
        read_candidate_matches(store.cleaned, run_rows_df),
        run_rows_df,
        tuple(run_rows_df.columns),
    )


def _find_replacement_rows(
    store: Store, withdrawn_df: DataFrame, withdrawn_count: int, run_id: int
) -> DataFrame:
    """Return the row that the remaining runs would have loaded for each withdrawn key."""
    feed, key = store.feed, store.cleaned.key
    withdrawn_runs_df = store.run_log.read().filter(col(STATUS) == WITHDRAWN)
    is_remaining_run = ~col(RUN_ID).isin(
        run_id, *store.withdrawn.run_ids(), *get_run_ids(withdrawn_runs_df)
    )
    loadable_df = with_day_key(
        store.journal.read().filter(is_remaining_run & col(IS_LOADABLE)), feed
    )
    candidates_df = prefilter_by_keys(
        loadable_df, withdrawn_df, key, withdrawn_count
    ).select(*key, RUN_ID, TIME, *feed.payload)
    deduplicated_df = keep_first(candidates_df, key, [RUN_ID, TIME, *feed.payload])
    replacements_df = deduplicated_df.join(
        withdrawn_df.select(*packed_key(key)), PACKED_KEY, "left_semi"
    )
    with_source_df = replacements_df.select(
        *key, *feed.payload, col(RUN_ID).alias(SOURCE_RUN)
    )
    return with_year_and_month(with_source_df, feed.folders)


def _filter_matching_rows(
    df: DataFrame, lookup_df: DataFrame, join_columns: tuple[str, ...]
) -> DataFrame:
    join_key = packed_key(join_columns)
    keyed_df = df.select("*", *join_key).drop(*join_columns)
    matched_df = sparse_join(
        keyed_df, lookup_df.select(*join_key), PACKED_KEY, "left_semi"
    )
    return matched_df.withColumns(unpack_key(join_columns)).select(*df.columns)
