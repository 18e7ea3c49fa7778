"""Data quality rules for a feed, expressed as boolean columns."""

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_sub,
    isnan,
    isnull,
    lit,
    when,
)

from daybook.feed import Feed
from daybook.functions.days import day_or_today, utc_midnight

NULL_RECORDS = "null_records"
NEGATIVE_AMOUNT = "negative_amount"
NAN_AMOUNT = "nan_amount"
STALE_DATE = "stale_date"
NULL_DATE = "null_date"

# Rejection reasons: those that fail the quality gate, and all those that make a row invalid.
GATE_REASONS = (NULL_RECORDS, NEGATIVE_AMOUNT)
ALL_REASONS = (*GATE_REASONS, NAN_AMOUNT, STALE_DATE, NULL_DATE)


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine ``predicates`` with logical OR."""
    return reduce(operator.or_, predicates, lit(False))


class Rules:
    """Validation predicates for ``feed`` as of a fixed date, a date column, or today by default.

    Predicates never evaluate to null, so they are safe to negate and count. Each is built from
    simple comparisons that Spark can push down to a Parquet scan.
    """

    def __init__(self, feed: Feed, as_of: date | Column | None = None) -> None:
        self.feed = feed
        self._as_of = as_of
        self._amount = col(feed.amount)
        self._time = col(feed.time)

    @cached_property
    def cutoff(self) -> Column:
        """The earliest date within the retention period."""
        return date_sub(day_or_today(self._as_of), self.feed.max_age_days)

    @cached_property
    def is_stale(self) -> Column:
        """True if the timestamp is before the cutoff."""
        return self._time.isNotNull() & (self._time < utc_midnight(self.cutoff))

    @cached_property
    def is_fresh(self) -> Column:
        """True if the timestamp is at or after the cutoff, including future timestamps."""
        return self._time.isNotNull() & (self._time >= utc_midnight(self.cutoff))

    @cached_property
    def is_undated(self) -> Column:
        """True if the timestamp is null; such a row is neither stale nor fresh."""
        return self._time.isNull()

    @cached_property
    def is_negative(self) -> Column:
        """True if the amount is less than zero."""
        return self._amount.isNotNull() & (self._amount < 0)

    @cached_property
    def is_non_negative(self) -> Column:
        """True if the amount is zero or greater. Spark treats NaN as greater than zero."""
        return self._amount.isNotNull() & (self._amount >= 0)

    @cached_property
    def is_nan(self) -> Column:
        """True if the amount is NaN. Null is not NaN."""
        return isnan(self._amount)

    @cached_property
    def has_null(self) -> Column:
        """True if any critical column is null. Blank strings do not count as null."""
        return any_of(isnull(name) for name in self.feed.critical)

    @cached_property
    def is_complete(self) -> Column:
        """True if all critical columns are non-null and the amount is not NaN."""
        return ~self.has_null & ~self.is_nan

    @cached_property
    def is_valid(self) -> Column:
        """True if the row passes every rule."""
        return self.is_complete & ~self.is_negative & self.is_fresh

    @cached_property
    def breaks(self) -> dict[str, Column]:
        """The violation predicate for each reason in ``ALL_REASONS``."""
        return {
            NULL_RECORDS: self.has_null,
            NEGATIVE_AMOUNT: self.is_negative,
            NAN_AMOUNT: self.is_nan,
            STALE_DATE: self.is_stale,
            NULL_DATE: self.is_undated,
        }

    def broken(self, reasons: Sequence[str] = ALL_REASONS) -> Column:
        """Return an array of the rejection ``reasons`` that apply to a row."""
        return array_compact(
            array(*(when(self.breaks[name], name) for name in reasons))
        )
