"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct

from daybook.feed import Feed
from daybook.functions.keys import PACKED_KEY, packed_key, unpack_key

# Number of input rows that a deduplicated row represents, including itself.
COPIES = "_copies"


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, with the key's row count in ``COPIES``.

    Rows are sorted ascending with nulls last, by ``order_by`` and then by the remaining columns.
    Key comparison is null-safe. The result also includes ``PACKED_KEY``, on which it can be
    joined without another shuffle.

    Uses an aggregate instead of a window to tolerate any amount of key skew: each input
    partition contributes at most one row per key to the shuffle.
    """
    columns = [name for name in df.columns if name != COPIES]
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in (*key_cols, *order_by)),
    ]
    first_df = df.groupBy(*packed_key(key_cols)).agg(
        lowest(sort_cols).alias("_first"), count("*").alias(COPIES)
    )
    fields = unpack_key(key_cols) | {
        name: col(f"_first.`{name}`") for name in sort_cols
    }
    return first_df.select(*(fields[name] for name in columns), COPIES, *PACKED_KEY)


def deduplicate(df: DataFrame, feed: Feed, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by the feed's key, separately for each group of the ``within`` columns.

    The row with the lowest amount is kept, so a negative duplicate is reported rather than hidden,
    and a row with a null or NaN amount never replaces a usable one.
    """
    order_by = [name for name in feed.payload if name in df.columns]
    return keep_first(df, [*within, *feed.key], order_by).drop(*PACKED_KEY)


def lowest(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the minimum struct of ``columns``, with nulls last."""
    if len(columns) == 1:
        # A scalar min allows hash aggregation, whereas a struct min needs sort-based aggregation.
        return struct(F.min(columns[0]).alias(columns[0]))
    nulls_last = (term for name in columns for term in (isnull(name), name))
    return F.min(struct(*nulls_last))
