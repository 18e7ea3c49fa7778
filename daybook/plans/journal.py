"""Write-ahead journal of each run's deduplicated rows, flagging those added to the cleaned table.

A load persists its decisions before applying them. A retry can therefore reuse them and identify
the rows that the run has already inserted, and a withdrawal can find the later deliveries that
those rows blocked.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from daybook.feed import RUN_ID
from daybook.functions.keys import key_hash
from daybook.operators.decisions import ADDED, IS_LOADABLE, hot_day_key_filter, decide
from daybook.operators.dedup import COPIES
from daybook.operators.layout import with_day_key, to_stored_layout
from daybook.plans.merge import merge, read_candidate_matches
from daybook.session import meanwhile
from daybook.sources.store import Store


class PendingLoad(NamedTuple):
    """A load whose decisions are persisted but not yet committed.

    Attributes:
        kept: The deduplicated rows with their persisted load decisions.
        is_taken_up: Whether the decisions are resumed from an interrupted attempt, which may
            already have inserted some of the rows.
        recovered: The number of rows inserted beforehand to complete an attempt with different
            input.
    """

    kept: DataFrame
    is_taken_up: bool = False
    recovered: int = 0


def compute_load_decisions(
    store: Store, df: DataFrame, rules_first: bool = False
) -> DataFrame:
    """Run ``decide`` on ``df`` against the current state of the cleaned table."""
    feed = store.feed
    with meanwhile(store.spark, lambda: hot_day_key_filter(df, feed)) as hot_key_future:
        existing_df = read_candidate_matches(
            store.cleaned, with_day_key(df.filter(IS_LOADABLE), feed)
        )
    return decide(df, existing_df, feed, hot_key_future.result(), rules_first)


def begin_or_resume_load(
    store: Store, df: DataFrame, run_ids: Sequence[int], rules_first: bool = False
) -> PendingLoad:
    """Resume an interrupted load with the same input, or begin a new load for ``df``.

    Any other interrupted load is recovered first.
    """
    is_retry = any(map(store.pending_load.has_run, run_ids))
    with meanwhile(
        store.spark, lambda: _compute_load_checksum(store, df, run_ids, rules_first)
    ) as checksum_future:
        if is_retry and store.pending_input.read() == checksum_future.result():
            return PendingLoad(_read_pending_decisions(store), is_taken_up=True)
        recovered_count = recover_load(store)
        pending = begin_load(
            store, compute_load_decisions(store, df, rules_first), run_ids
        )
    store.pending_input.write(checksum_future.result())
    return pending._replace(recovered=recovered_count) if is_retry else pending


def begin_load(
    store: Store, decisions_df: DataFrame, run_ids: Sequence[int]
) -> PendingLoad:
    """Persist the decisions for the given runs as a pending load.

    Rows inserted by earlier attempts of these runs are carried over with ``COPIES`` set to 0.
    """
    previously_added_df = (
        store.journal.read_runs(run_ids).filter(ADDED).withColumn(COPIES, lit(0))
    )
    store.pending_input.write(None)
    store.pending_load.create(decisions_df.unionByName(previously_added_df))
    return PendingLoad(_read_pending_decisions(store))


def complete_load(store: Store, pending: PendingLoad) -> tuple[int, dict[int, int]]:
    """Apply and commit a pending load. Return the appended row count and each run's total."""
    added_df = store.pending_load.read().filter(ADDED)
    with meanwhile(
        store.spark, added_df.groupBy(RUN_ID).count().collect
    ) as counts_future:
        if pending.is_taken_up:
            appended_count = merge(store.cleaned, added_df, store.feed)
        else:
            appended_count = store.cleaned.append(
                to_stored_layout(pending.kept.filter(ADDED), store.feed)
            )
    _commit_load(store)
    return appended_count, dict(counts_future.result())


def recover_load(store: Store) -> int:
    """Insert the missing rows of an interrupted load and return their count.

    Jobs that use the journal call this first.
    """
    store.cleaned.recover()
    if not store.pending_load.run_ids():
        return 0
    appended_count = merge(
        store.cleaned, store.pending_load.read().filter(ADDED), store.feed
    )
    _commit_load(store)
    return appended_count


def _read_pending_decisions(store: Store) -> DataFrame:
    return store.pending_load.read().filter(col(COPIES) > 0)


def _commit_load(store: Store) -> None:
    # Clear the checksum first, because runs move to the journal one at a time, not atomically.
    store.pending_input.write(None)
    store.journal.take_over(store.pending_load)


def _compute_load_checksum(
    store: Store, df: DataFrame, run_ids: Sequence[int], rules_first: bool
) -> int:
    """Return a checksum of a load's settings and rows that is independent of row order."""
    totals = df.agg(count("*"), F.sum(key_hash(df.columns).cast("decimal(20)"))).first()
    hash_inputs = (store.feed, sorted(run_ids), rules_first, *totals)
    return int.from_bytes(
        hashlib.blake2b(repr(hash_inputs).encode(), digest_size=16).digest()
    )
