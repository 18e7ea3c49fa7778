"""Operational and data quality reports. Each report takes a store and an as-of date.

Delivery reports cover only the batches that have not been purged from the store.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from daybook.feed import RUN_ID
from daybook.functions.rules import Rules
from daybook.operators import history, profiles
from daybook.operators.duplicates import (
    count_duplicates,
    find_superseded_keys,
    find_key_variants,
)
from daybook.operators.quality import rule_counts, track_corrections
from daybook.operators.reconcile import find_history_conflicts
from daybook.plans.ingest import read_manifests, read_staged_rows
from daybook.sources.files import FILE_NAME
from daybook.sources.store import Store


def runs(store: Store, _: date) -> DataFrame:
    """Return the metrics and audit status of every finished run."""
    return store.run_log.read()


def files(store: Store, as_of: date) -> DataFrame:
    """Count invalid rows per source file, so they can be traced to their sender."""
    count_exprs = rule_counts(Rules(store.feed, as_of))
    return read_staged_rows(store).groupBy(RUN_ID, FILE_NAME).agg(*count_exprs)


def columns(store: Store, _: date) -> DataFrame:
    """Count nulls, blanks, non-numbers and distinct values per run and column."""
    return profiles.profile_columns(read_staged_rows(store), store.feed)


def duplicates(store: Store, _: date) -> DataFrame:
    """Count each run's duplicate rows, both within the run and against earlier runs."""
    return count_duplicates(read_staged_rows(store), store.feed)


def spellings(store: Store, _: date) -> DataFrame:
    """Find duplicates missed by deduplication because an ID differs in padding or case."""
    return find_key_variants(read_staged_rows(store), store.feed)


def lateness(store: Store, _: date) -> DataFrame:
    """Count each run's rows by arrival delay in days."""
    return profiles.arrival_delay_counts(
        read_staged_rows(store), store.run_log.read(), store.feed
    )


def corrections(store: Store, as_of: date) -> DataFrame:
    """Report which null or negative amounts a later run corrected and which are unresolved."""
    return track_corrections(read_staged_rows(store), Rules(store.feed, as_of))


def conflicts(store: Store, _: date) -> DataFrame:
    """Find staged rows that differ from the cleaned table's row for the same key."""
    return find_history_conflicts(
        read_staged_rows(store), store.cleaned.read(), store.feed
    )


def unarchived(store: Store, as_of: date) -> DataFrame:
    """Find keys that a rebuild would lose because a later file reused their source file's name."""
    rules = Rules(store.feed, as_of)
    return find_superseded_keys(read_staged_rows(store), read_manifests(store), rules)


def faults(store: Store, as_of: date) -> DataFrame:
    """Report rule violations in the cleaned table by month."""
    return history.audit_history(store.cleaned.read(), store.feed, as_of)


def gaps(store: Store, as_of: date) -> DataFrame:
    """Find date ranges for which the cleaned table has no rows."""
    return history.find_date_gaps(store.cleaned.read(), store.feed, as_of)


def dips(store: Store, as_of: date) -> DataFrame:
    """Find days with less than half the row count of the surrounding days."""
    return history.find_low_volume_days(store.cleaned.read(), store.feed, as_of)


def totals(store: Store, _: date) -> DataFrame:
    """Roll up row counts, amounts and distinct values of the first ID column.

    Totals are reported per day, month and year, and overall.
    """
    return history.period_totals(
        store.cleaned.read(), store.feed, owner=store.feed.ids[0]
    )


_DELIVERY_REPORTS = (runs, files, columns, duplicates, spellings, lateness, corrections)
_TABLE_REPORTS = (conflicts, unarchived, faults, gaps, dips, totals)

REPORTS: dict[str, Callable[[Store, date], DataFrame]] = {
    report.__name__: report for report in (*_DELIVERY_REPORTS, *_TABLE_REPORTS)
}
