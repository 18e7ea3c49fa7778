"""Streaming quality counts and control totals, published after every micro-batch."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    floor,
    inline,
    lit,
    log10,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from daybook.feed import RUN_ID, Feed
from daybook.functions.amounts import finite_or_zero
from daybook.functions.days import day_or_today, utc_day
from daybook.functions.rules import Rules
from daybook.operators.audit import AS_OF
from daybook.operators.layout import with_year_and_month
from daybook.operators.quality import rule_counts
from daybook.plans.merge import read_candidate_matches
from daybook.session import settings, temporary_table
from daybook.sources.day_table import DayPartitionedTable
from daybook.sources.store import Store
from daybook.sources.tables import BATCH_ID, SnapshotTable
from daybook.streaming.control import for_each_batch, start

_COUNTS = ("row_count", "null_count", "negative_count", "stale_count", "valid_count")
_COUNT_STATE_PARTITIONS = 4
_PREVIOUS_AMOUNT = "_previous_amount"


def quality_counts_table(store: Store) -> SnapshotTable:
    """Return the ``start_quality_counts`` sink."""
    return store.snapshots(
        "quality_counts", dict.fromkeys((RUN_ID, *_COUNTS), "bigint")
    )


def start_quality_counts(
    store: Store,
    stream: DataFrame,
    as_of: date | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain running counts of null, negative, stale and valid rows for each run."""
    # A streaming aggregate cannot reference the current time directly, so project the date first.
    with_as_of = stream.withColumn(AS_OF, day_or_today(as_of))
    counts = with_as_of.groupBy(RUN_ID).agg(*rule_counts(Rules(store.feed, col(AS_OF))))
    writer = counts.writeStream.outputMode("complete")
    writer = writer.foreachBatch(quality_counts_table(store).publish)
    # A stream permanently keeps one state store per shuffle partition. The state here is only one
    # row per run, so a few partitions are enough.
    with settings(
        stream.sparkSession,
        {"spark.sql.shuffle.partitions": str(_COUNT_STATE_PARTITIONS)},
    ):
        return start(writer, store.checkpoint("quality_counts"), every)


def daily_totals_table(store: Store) -> SnapshotTable:
    """Return the ``start_daily_totals`` sink. ``bands`` holds subtotals by amount magnitude."""
    columns = {
        store.feed.day: "date",
        "transaction_count": "bigint",
        "amount_total": "double",
        "bands": "array<struct<band: bigint, keys: bigint, money: double>>",
    }
    return store.snapshots("daily_totals", columns)


def start_daily_totals(
    store: Store,
    stream: DataFrame,
    as_of: date | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the daily count of valid keys and the sum of each key's minimum valid amount.

    A ledger table records the amount counted for each key. Each micro-batch looks up only its own
    keys and applies new keys and lower amounts to the latest totals, so no day is recomputed.
    """
    feed = store.feed
    totals = daily_totals_table(store)
    ledger_columns = {name: feed.columns[name] for name in (*feed.key, feed.amount)}
    ledger = store.keyed_stage(
        "daily_totals_ledger", {**ledger_columns, BATCH_ID: "bigint"}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= totals.latest_batch():
            return
        with temporary_table(
            _compute_ledger_changes(batch_df, batch_id, ledger, feed)
        ) as changes:
            ledger.append(changes)
            totals.publish(_update_totals(totals.read(), changes, feed), batch_id)

    valid_rows = stream.filter(Rules(feed, as_of).is_valid)
    rows_with_day = valid_rows.select(
        *ledger_columns, utc_day(feed.time).alias(ledger.day)
    )
    return for_each_batch(
        rows_with_day, process_batch, store.checkpoint("daily_totals"), every
    )


def _compute_ledger_changes(
    batch_df: DataFrame, batch_id: int, ledger: DayPartitionedTable, feed: Feed
) -> DataFrame:
    """Return ledger entries for new keys and lower amounts, with the previous amount if any."""
    # Ignore entries from an interrupted attempt at this batch: they never reached the totals.
    committed = read_candidate_matches(ledger, batch_df).filter(
        col(BATCH_ID) < batch_id
    )
    previous = committed.select(
        *feed.key, ledger.day, col(feed.amount).alias(_PREVIOUS_AMOUNT)
    )
    entries = (
        batch_df.unionByName(previous, allowMissingColumns=True)
        .groupBy(*feed.key, ledger.day)
        .agg(
            F.min(feed.amount).alias(feed.amount),
            F.min(_PREVIOUS_AMOUNT).alias(_PREVIOUS_AMOUNT),
        )
        .filter(
            col(_PREVIOUS_AMOUNT).isNull() | (col(feed.amount) < col(_PREVIOUS_AMOUNT))
        )
        .withColumn(BATCH_ID, lit(batch_id).cast("bigint"))
    )
    return with_year_and_month(entries, ledger.levels)


def _update_totals(totals: DataFrame, changes: DataFrame, feed: Feed) -> DataFrame:
    """Return the totals with each changed key's new amount added and its old amount subtracted."""
    previous = col(_PREVIOUS_AMOUNT)
    deltas = array(
        _amount_delta(col(feed.amount), 1),
        when(previous.isNotNull(), _amount_delta(previous, -1)),
    )
    delta_rows = changes.select(
        utc_day(feed.time).alias(feed.day), inline(array_compact(deltas))
    )
    return (
        totals.select(feed.day, inline("bands"))
        .unionByName(delta_rows)
        .groupBy(feed.day, "band")
        .agg(F.sum("keys").alias("keys"), F.sum("money").alias("money"))
        .filter(col("keys") > 0)
        .groupBy(feed.day)
        .agg(
            F.sum("keys").alias("transaction_count"),
            F.sum("money").alias("amount_total"),
            collect_list(struct("band", "keys", "money")).alias("bands"),
        )
    )


def _amount_delta(amount: Column, sign: int) -> Column:
    """Build a signed delta that adds an amount to a total or retracts it.

    Amounts are summed in magnitude bands, one per factor of 1000 (about 200 at most). In a single
    floating-point sum, a huge amount would destroy the precision of the others, even if it were
    corrected later.
    """
    finite_amount = finite_or_zero(amount)
    return struct(
        floor(log10(finite_amount) / 3).alias("band"),
        lit(sign).alias("keys"),
        (finite_amount * sign).alias("money"),
    )
