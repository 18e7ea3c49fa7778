"""Streaming tests covering restarts, replayed micro-batches and late-arriving rows."""

import dataclasses
import math
import os
import threading
import time
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from daybook import (
    Policy,
    Run,
    RunStoppedError,
    Store,
    Watch,
    run_landing,
    start_loading,
)
from daybook.functions.days import today
from daybook.plans import ingest
from daybook.plans.ingest import read_staged_rows
from daybook.session import settings
from daybook.sources import storage, tables
from daybook.sources.tables import SnapshotTable
from daybook.streaming import landing, rows, totals
from daybook.streaming.control import read_staged_stream
from tests.support import (
    AS_OF,
    HEADER,
    read_archived_files,
    read_files_recursively,
    write_landing_file,
    make_transaction,
    staged,
    values,
)

DRAIN = Watch(every=None, retry_delay=timedelta(0))


def make_csv_line(transaction_id: str, amount: str = "1") -> str:
    return f"{transaction_id},C1,P1,{amount},2025-05-20 10:00:00"


def feed(store: Store, start_query: Callable, *transactions: tuple, **options) -> None:
    """Append any given transactions to the input directory and run the query to completion."""
    input_dir = f"{store.root}/inbox"
    if transactions:
        staged(store.spark, *transactions).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    start_query(
        store, read_staged_stream(store.spark, input_dir, store.feed), **options
    ).awaitTermination()


def inject_failure_after(step: Callable) -> Callable:
    def run_and_fail(*args):
        step(*args)
        raise InterruptedError

    return run_and_fail


def test_files_are_ingested_exactly_once_regardless_of_age_or_name(store):
    write_landing_file(store, "a.csv", HEADER, make_csv_line("T1"))
    landing.start_ingesting(store, DRAIN).awaitTermination()

    write_landing_file(store, "a.csv", HEADER, make_csv_line("T2"))
    os.utime(
        write_landing_file(store, "ancient.csv", "any header", make_csv_line("T3")),
        (0, 0),
    )
    write_landing_file(store, "b.csv", HEADER, make_csv_line("T4"))
    write_landing_file(store, "empty.csv")
    for _ in range(2):
        landing.start_ingesting(store, DRAIN).awaitTermination()

    assert values(read_staged_rows(store), "transaction_id") == ["T1", "T2", "T3", "T4"]
    assert set(read_archived_files(store)) == {
        "a.csv",
        "ancient.csv",
        "b.csv",
        "empty.csv",
    }
    assert not read_files_recursively(store.landing)


@pytest.mark.parametrize(("name", "age"), [("a.csv", 0), ("ancient.csv", 10**9)])
def test_redelivered_or_old_file_is_ingested_without_waiting_for_new_files(
    store, name, age
):
    write_landing_file(store, "a.csv", HEADER, make_csv_line("T1"))
    landing.start_ingesting(store, DRAIN).awaitTermination()

    os.utime(
        write_landing_file(store, name, HEADER, make_csv_line("T2")),
        (0, time.time() - age),
    )
    landing.start_ingesting(store, DRAIN).awaitTermination()

    assert values(read_staged_rows(store), "transaction_id") == ["T1", "T2"]


def test_batch_interrupted_after_archiving_is_not_reingested(store, monkeypatch):
    write_landing_file(store, "a.csv", HEADER, make_csv_line("T1"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            ingest, "archive_files", inject_failure_after(ingest.archive_files)
        )
        start_loading(
            store, dataclasses.replace(DRAIN, retries=0), as_of=AS_OF
        ).awaitTermination()
    write_landing_file(store, "b.csv", HEADER, make_csv_line("T2"))

    start_loading(store, DRAIN, as_of=AS_OF).awaitTermination()

    assert values(read_staged_rows(store), "run_id", "transaction_id") == [
        (1, "T1"),
        (2, "T2"),
    ]
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2"]
    assert values(store.run_log.read(), "run_id", "file_count") == [(1, 1), (2, 1)]
    assert values(store.run_log.read(), "rows_added", "table_rows") == [(1, 1), (1, 2)]


def test_drain_with_max_files_ingests_all_pending_files(store):
    single_file_watch = dataclasses.replace(DRAIN, max_files=1)
    write_landing_file(store, "a.csv", HEADER, make_csv_line("T1"))
    landing.start_ingesting(store, single_file_watch).awaitTermination()
    os.utime(
        write_landing_file(store, "b.csv", HEADER, make_csv_line("T2")),
        (0, time.time() - 60),
    )
    write_landing_file(store, "a.csv", HEADER, make_csv_line("T3"))

    landing.start_ingesting(store, single_file_watch).awaitTermination()

    ingested_rows = values(read_staged_rows(store), "run_id", "transaction_id")
    assert ingested_rows == [
        (1, "T1"),
        (2, "T2"),
        (3, "T3"),
    ] and not read_files_recursively(store.landing)


def test_stream_skips_run_stopped_by_quality_gate(store):
    start_loading(store, DRAIN, as_of=AS_OF).awaitTermination()
    write_landing_file(
        store, "bad.csv", HEADER, make_csv_line("T1"), make_csv_line("T2", "-1")
    )
    with pytest.raises(RunStoppedError):
        run_landing(store, Run(1, AS_OF), Policy.STRICT)
    write_landing_file(store, "new.csv", HEADER, make_csv_line("T3"))

    start_loading(store, DRAIN, as_of=AS_OF).awaitTermination()

    assert values(store.run_log.read(), "run_id", "status") == [
        (1, "failed"),
        (2, "success"),
    ]
    assert values(store.cleaned.read(), "transaction_id") == ["T3"]


def test_timed_gate_retries_invalid_batch_twice_then_continues(store, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(landing, "sleep", retry_delays.append)
    hour_ago = time.time() - 3600
    os.utime(
        write_landing_file(
            store, "bad.csv", HEADER, make_csv_line("T1"), make_csv_line("T2", "-1")
        ),
        (hour_ago, hour_ago),
    )
    write_landing_file(store, "good.csv", HEADER, make_csv_line("T3"))

    watch = Watch(every=timedelta(milliseconds=200), max_files=1)
    query = start_loading(store, watch, Policy.GATED, AS_OF)
    try:
        while len(query.recentProgress) < 2:
            query.awaitTermination(1)
    finally:
        query.stop()

    assert retry_delays == [120, 240]
    run_log_rows = values(store.run_log.read(), "run_id", "attempt", "status")
    assert run_log_rows == [(1, 3, "failed"), (2, 1, "success")]
    assert values(store.cleaned.read(), "transaction_id") == ["T3"]
    assert values(store.quarantine.read(), "transaction_id") == ["T2"]


def test_attempt_interrupted_by_query_stop_is_not_retried(store, monkeypatch):
    retry_delays = []
    queries = []
    started = threading.Event()
    interrupted = threading.Event()

    def block_until_stopped(*_):
        started.set()
        while all(query.isActive for query in queries):
            time.sleep(0.05)
        interrupted.set()
        raise InterruptedError

    monkeypatch.setattr(landing, "sleep", retry_delays.append)
    monkeypatch.setattr(landing, "ingest", block_until_stopped)
    queries.append(start_loading(store, Watch()))
    assert started.wait(60)
    queries[0].stop()

    assert interrupted.wait(60)
    time.sleep(0.5)
    assert retry_delays == []


def test_stream_without_input_files_writes_no_tables(store):
    write_landing_file(store, "notes.txt", "hello")
    start_loading(store, DRAIN).awaitTermination()
    assert {path.name for path in Path(store.root).iterdir()} == {
        "landing",
        "checkpoints",
    }


def test_merge_is_idempotent_on_batch_replay(store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(rows, "merge", inject_failure_after(rows.merge))
        feed(
            store,
            rows.start_merging,
            make_transaction("T1"),
            make_transaction(None, time=None),
        )
    feed(store, rows.start_merging, make_transaction("T2", time="1970-01-01"))
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2", None]


def test_deduplication_keeps_late_rows_after_future_dated_row(store):
    feed(
        store,
        rows.start_deduplication,
        make_transaction("T1"),
        make_transaction("T2", time="2099-01-01"),
    )
    feed(
        store,
        rows.start_deduplication,
        make_transaction("T1", amount=1.0),
        make_transaction("T3", time="1970-01-01"),
    )
    deduplicated_df = rows.deduplicated_table(store).read()
    assert values(deduplicated_df, "transaction_id", "amount") == [
        ("T1", 10),
        ("T2", 10),
        ("T3", 10),
    ]


def test_quality_counts_do_not_double_count_replayed_batch(store, monkeypatch):
    start_query = totals.start_quality_counts
    table = totals.quality_counts_table(store)
    feed(
        store,
        start_query,
        make_transaction(),
        make_transaction(amount=None),
        as_of=AS_OF,
    )
    assert values(table.read(), "row_count", "null_count") == [(2, 1)]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            SnapshotTable, "publish", inject_failure_after(SnapshotTable.publish)
        )
        feed(store, start_query, make_transaction(), as_of=AS_OF)
    feed(store, start_query, as_of=AS_OF)
    assert values(table.read(), "row_count", "null_count") == [(3, 1)]


def test_quality_counts_limit_state_stores_regardless_of_shuffle_partitions(store):
    with settings(store.spark, {"spark.sql.shuffle.partitions": "5000"}):
        for _ in range(2):
            feed(store, totals.start_quality_counts, make_transaction(), as_of=AS_OF)
        assert store.spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert (
        len(storage.list_subfolders(f"{store.checkpoint('quality_counts')}/state/0"))
        == 4
    )
    assert values(totals.quality_counts_table(store).read(), "valid_count") == [2]


def test_stream_as_of_date_defaults_to_today(store):
    transactions = [
        make_transaction(f"T{age}", time=str(today() - timedelta(days=age)))
        for age in (728, 732)
    ]
    feed(store, rows.start_routing, *transactions)
    feed(store, totals.start_quality_counts)
    feed(store, totals.start_daily_totals)

    routes = values(rows.routed_table(store).read(), "transaction_id", "route")
    assert routes == [("T728", "valid"), ("T732", "stale_date")]
    assert values(totals.quality_counts_table(store).read(), "stale_count") == [1]
    assert values(totals.daily_totals_table(store).read(), "transaction_count") == [1]


def test_snapshot_table_retains_only_latest_snapshots(store, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOTS_KEPT", 2)
    table = store.snapshots("sizes", {"id": "bigint"})
    for batch_id in (8, 9, 10):
        table.publish(store.spark.range(batch_id), batch_id)

    assert table.read().count() == 10
    assert storage.list_subfolders(table.path) == ["batch_id=10", "batch_id=9"]
    assert len(storage.list_subfolders(store.retired)) == 1


@pytest.mark.parametrize(
    "publish", [lambda *_: None, SnapshotTable.publish], ids=["before", "after"]
)
def test_daily_totals_use_min_valid_amount_per_key_across_restart(
    store, monkeypatch, publish
):
    def read_daily_totals() -> list[tuple]:
        totals_df = totals.daily_totals_table(store).read()
        return values(
            totals_df, "transaction_date", "transaction_count", "amount_total"
        )

    start_query = totals.start_daily_totals
    day = date(2025, 5, 20)
    first_batch = [
        make_transaction("T1", amount=1e300),
        make_transaction("T2", amount=0.25),
        make_transaction("T3", amount=math.inf),
    ]
    feed(store, start_query, *first_batch, as_of=AS_OF)
    assert read_daily_totals() == [(day, 3, 1e300)]

    second_batch = [
        make_transaction("T1", amount=2.0),
        make_transaction("T2"),
        make_transaction("T3"),
        make_transaction("T4", time="2024-01-01"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SnapshotTable, "publish", inject_failure_after(publish))
        feed(
            store,
            start_query,
            *second_batch,
            make_transaction("T2", amount=-1.0),
            as_of=AS_OF,
        )
    feed(store, start_query, as_of=AS_OF)
    assert read_daily_totals() == [(date(2024, 1, 1), 1, 10.0), (day, 3, 12.25)]
