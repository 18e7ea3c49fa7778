"""Merge a batch into a day-partitioned table. Cost scales with the batch, not the table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, struct, unix_micros, when

from daybook.feed import RUN_ID, Feed
from daybook.functions.keys import PACKED_KEY, packed_key, unpack_key
from daybook.functions.rules import Rules, any_of
from daybook.operators.dedup import deduplicate, keep_first
from daybook.operators.joins import broadcast_if_small, sparse_join
from daybook.operators.layout import (
    TIME,
    with_day_key,
    to_stored_layout,
    with_year_and_month,
)
from daybook.operators.screen import rows_per_day, prefilter_stored
from daybook.session import temporary_table
from daybook.sources.day_table import FILE_ID, DayPartitionedTable

log = logging.getLogger(__name__)


def read_candidate_matches(
    table: DayPartitionedTable, rows: DataFrame, with_file: bool = False
) -> DataFrame:
    """Read the existing rows that may share a key with ``rows``. This scans the keys of ``rows``.

    Only the partitions for the batch's days are read, and they are prefiltered by key hash during
    the scan to avoid shuffling a large partition for a few late-arriving rows.
    """
    if not table.exists():
        return table.read_folders([], with_file)
    batch_counts = rows_per_day(rows, table.day)
    partitions = {
        folder: day
        for folder, day in table.day_folders().items()
        if day in batch_counts
    }
    counts_by_day = {day: batch_counts[day] for day in partitions.values()}
    return prefilter_stored(
        table.read_folders(partitions, with_file),
        rows,
        table.key,
        table.day,
        counts_by_day,
    )


def select_missing_rows(
    table: DayPartitionedTable,
    rows: DataFrame,
    order_by: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the first row by ``order_by`` for each key missing from ``table``, ready to append.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with all its keys as ``source``.
    """
    table.recover()
    existing_df = read_candidate_matches(table, rows if source is None else source)
    deduped_df = keep_first(rows, table.key, order_by)
    new_df = deduped_df.join(
        existing_df.select(*packed_key(table.key)), PACKED_KEY, "left_anti"
    )
    return with_year_and_month(new_df, table.levels)


def select_rows_to_insert(
    table: DayPartitionedTable,
    rows: DataFrame,
    feed: Feed,
    by_run: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that a merge would insert. See ``select_missing_rows`` for ``source``.

    The earliest row is selected for each new day key, with ties broken by lowest payload. With
    ``by_run``, the lowest run ID takes precedence, as if the runs were merged sequentially.
    """
    precedence_cols = [RUN_ID] if by_run else []
    keyed_df = with_day_key(rows.select(*feed.columns, *precedence_cols), feed)
    keyed_source_df = None if source is None else with_day_key(source, feed)
    return select_missing_rows(
        table, keyed_df, [*precedence_cols, TIME, *feed.payload], keyed_source_df
    )


def merge(
    table: DayPartitionedTable,
    rows: DataFrame,
    feed: Feed,
    by_run: bool = False,
    source: DataFrame | None = None,
) -> int:
    """Append the rows from ``select_rows_to_insert`` and return their count.

    The merge is insert-only and idempotent; existing files are not modified.
    """
    added_count = table.append(select_rows_to_insert(table, rows, feed, by_run, source))
    log.info("added %d rows to %s", added_count, table.path)
    return added_count


def merge_valid(table: DayPartitionedTable, rows: DataFrame, rules: Rules) -> int:
    """Deduplicate ``rows`` and merge the valid ones, without writing the quarantine or run log."""
    feed = rules.feed
    valid_df = deduplicate(rows.select(*feed.columns), feed).filter(rules.is_valid)
    return merge(table, valid_df, feed, source=rows.filter(rules.is_valid))


def merge_and_count(table: DayPartitionedTable, rows: DataFrame, feed: Feed) -> int:
    """Like ``merge``, but return the table's row count, which reads every file's footer."""
    merge(table, rows, feed)
    row_count = table.read().count()
    log.info("%s now has %d rows", table.path, row_count)
    return row_count


def create_or_merge(table: DayPartitionedTable, rows: DataFrame, feed: Feed) -> int:
    """Like ``merge``, but create a missing table directly from the deduplicated batch.

    In that case, rows with the same IDs at different times on the same day are all kept.
    """
    if table.exists():
        return merge(table, rows, feed)
    return table.append(
        to_stored_layout(deduplicate(rows.select(*feed.columns), feed), feed)
    )


def upsert(table: DayPartitionedTable, rows: DataFrame, rules: Rules) -> int:
    """Upsert the latest valid record for each day key.

    Latest means highest run ID, then latest time. Only files that contain a changed row are
    rewritten. Returns the number of rows inserted or updated, which is 0 on a rerun.
    """
    table.recover()
    with temporary_table(_compute_upsert_changes(table, rows, rules)) as changes_df:
        replace_rows(table, changes_df.filter(col(FILE_ID).isNotNull()), changes_df)
        return changes_df.count()


def replace_rows(
    table: DayPartitionedTable, deletes_df: DataFrame, inserts_df: DataFrame
) -> None:
    """Delete the keys in ``deletes_df`` by rewriting their files, and add ``inserts_df``.

    ``deletes_df`` must be materialized and include the ``FILE_ID`` of each key's existing row.
    """
    partitions = table.folders_of(rows_per_day(deletes_df, table.day))
    affected_files_df = broadcast_if_small(deletes_df.select(FILE_ID).distinct())
    existing_df = (
        table.read_folders(partitions, with_file=True)
        .join(affected_files_df, FILE_ID, "left_semi")
        .select(*table.columns, *packed_key(table.key))
        .drop(*table.key)
    )
    retained_df = sparse_join(
        existing_df, deletes_df.select(*packed_key(table.key)), PACKED_KEY, "left_anti"
    )
    unchanged_df = retained_df.withColumns(unpack_key(table.key)).select(*table.columns)
    old_files_df = table.files(partitions).join(affected_files_df, FILE_ID, "left_semi")
    table.rewrite(
        table.spread(unchanged_df.unionByName(inserts_df.select(*table.columns))),
        old_files_df,
    )


def _compute_upsert_changes(
    table: DayPartitionedTable, rows: DataFrame, rules: Rules
) -> DataFrame:
    """Return the rows to insert or update. Updates carry the ``FILE_ID`` of the existing row."""
    feed = rules.feed
    valid_df = with_day_key(rows.filter(rules.is_valid), feed)
    # Bitwise NOT reverses integer sort order and, unlike negation, cannot overflow.
    sort_keys = {
        "_run_rank": bitwise_not(RUN_ID),
        "_time_rank": bitwise_not(unix_micros(TIME)),
    }
    ranked_df = valid_df.withColumns(sort_keys).select(
        *table.key, *sort_keys, *feed.payload
    )
    latest_df = keep_first(ranked_df, table.key, [*sort_keys, *feed.payload])

    year_col, month_col, _ = table.levels
    old_struct = struct(*feed.payload, year_col, month_col, FILE_ID).alias("old")
    existing_df = read_candidate_matches(table, valid_df, with_file=True).select(
        *packed_key(table.key), old_struct
    )
    is_new = col("old").isNull()
    is_changed = any_of(
        ~col(name).eqNullSafe(col("old")[name]) for name in feed.payload
    )
    partition_cols = {
        n: when(is_new, col(n)).otherwise(col("old")[n]) for n in (year_col, month_col)
    }
    return (
        with_year_and_month(latest_df, table.levels)
        .join(existing_df, PACKED_KEY, "left")
        .filter(is_new | is_changed)
        .withColumns(partition_cols)
        .select(*table.columns, col("old")[FILE_ID].alias(FILE_ID))
    )
