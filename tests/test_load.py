"""End-to-end load tests for each policy. The malformed CSV lines are synthetic test data."""

import contextlib
import dataclasses
import os
from datetime import date
from pathlib import Path

import pytest

from daybook import (
    MissingColumnsError,
    Policy,
    Run,
    RunStoppedError,
    Store,
    load,
    run_landing,
)
from daybook.plans.load import stage_deduplicated
from daybook.plans.runs import rebuild_cleaned_table
from daybook.queries.recording import RecordedDataset
from daybook.sources.day_table import DayPartitionedTable
from tests.support import (
    AS_OF,
    HEADER,
    assert_same_rows,
    read_files_recursively,
    write_landing_file,
    collect_rows,
    make_transaction,
    staged,
    values,
)

RUN = Run(1, AS_OF)
DIRTY_LINES = [
    "T01,C1,P1,10.0,2025-05-20 10:00:00",
    "T01,C1,P1,10.0,2025-05-20 10:00:00",
    "T01,C1,P2,11.0,2025-05-20 10:00:00",
    "T01,C1,P1,12.0,2025-05-20 18:00:00",
    "T01,C2,P1,13.0,2025-05-20 10:00:00",
    ",C1,P1,5.0,2025-05-20 11:00:00",
    ",C1,P2,6.0,2025-05-20 11:00:00",
    "T02,,P1,-1.0,2025-05-20 12:00:00",
    "T03,C1,P1,abc,2025-05-20 13:00:00",
    "T04,C1,P1,-0.01,2025-05-20 14:00:00",
    "T05,C1,,0.0,2025-05-20 15:00:00",
    "T06,C1,P1,7.0,2023-05-26 00:00:00",
    "T07,C1,P1,7.0,2023-05-25 23:59:59",
    "T08,C1,P1,8.0,not-a-date",
    "T09,C1,P1,NaN,2025-05-20 16:00:00",
    "T10,C1,P1,9.0,2030-01-01 00:00:00",
]


def test_filter_policy_quarantines_invalid_rows_and_loads_valid_rows(spark, tmp_path):
    write_landing_file(
        Store(spark, str(tmp_path / "my store")), "dirty.csv", HEADER, *DIRTY_LINES
    )
    store = Store(spark, f"file:{tmp_path}/my store")

    assert run_landing(store, RUN) == 5

    assert values(store.cleaned.read(), "transaction_id", "amount") == [
        ("T01", 10.0),
        ("T01", 13.0),
        ("T05", 0.0),
        ("T06", 7.0),
        ("T10", 9.0),
    ]
    assert values(store.quarantine.read(), "reason", "transaction_id") == [
        ("nan_amount", "T09"),
        ("negative_amount", "T02"),
        ("negative_amount", "T04"),
        ("null_date", "T08"),
        ("null_records", "T02"),
        ("null_records", "T03"),
        ("null_records", None),
        ("stale_date", "T07"),
    ]
    count_cols = (
        "input_rows",
        "total",
        "valid_count",
        "null_count",
        "negative_count",
        "fresh_count",
    )
    assert values(store.run_log.read(), *count_cols, "status") == [
        (16, 13, 6, 3, 2, 11, "success")
    ]
    partition_path = (
        "transaction_year=2025/transaction_month=5/transaction_date=2025-05-20"
    )
    assert store.cleaned.day_folders()[partition_path] == "2025-05-20"


def test_failed_quality_gate_quarantines_and_logs_without_loading(store):
    load(store, staged(store.spark), RUN)
    write_landing_file(store, "dirty.csv", HEADER, *DIRTY_LINES)

    with pytest.raises(RunStoppedError) as exc_info:
        run_landing(store, Run(2, AS_OF), Policy.GATED)

    assert exc_info.value.run_ids == [2]
    assert not store.cleaned.exists()
    assert set(values(store.quarantine.read(), "reason")) == {
        "negative_amount",
        "null_records",
    }
    statuses = values(store.run_log.read(), "run_id", "status")
    assert statuses == [(1, "partial_success"), (2, "failed")]


def test_stopped_run_logs_audit_message(store, caplog):
    caplog.set_level("INFO", "daybook")
    df = staged(
        store.spark, make_transaction("T1"), make_transaction("T2", amount=None)
    )
    with pytest.raises(RunStoppedError):
        load(store, df, Run(3, AS_OF, "monday", "/in"), Policy.GATED)
    assert (
        "run 3 (monday) from /in: failed; 1 of 2 rows invalid, 1 null, 0 negative"
        in caplog.text
    )


def test_run_passing_quality_gate_loads_all_rows(store):
    write_landing_file(store, "a.csv", HEADER, *DIRTY_LINES[12:15])
    assert run_landing(store, RUN, Policy.STRICT) == 3
    assert store.quarantine.read().isEmpty()
    assert values(store.run_log.read(), "status") == ["partial_success"]


@pytest.mark.parametrize(("policy", "loaded"), [(Policy.GATED, 1), (Policy.STRICT, 0)])
def test_only_strict_policy_stops_on_invalid_header(store, policy, loaded):
    write_landing_file(store, "good.csv", HEADER, DIRTY_LINES[0])
    write_landing_file(store, "empty.csv")
    with contextlib.suppress(RunStoppedError):
        run_landing(store, RUN, policy)
    assert store.cleaned.read().count() == loaded


@pytest.mark.parametrize(
    ("policy", "loaded"), [(Policy.FILTER, 0), (Policy.RULES_FIRST, 1)]
)
def test_negative_duplicate_excludes_key_unless_rules_run_first(store, policy, loaded):
    assert (
        load(
            store,
            staged(store.spark, make_transaction(), make_transaction(amount=-1.0)),
            RUN,
            policy,
        )
        == loaded
    )
    assert values(store.quarantine.read(), "amount") == [-1.0]


def test_runs_with_max_files_process_oldest_files_first(store):
    for age, name in enumerate("abc"):
        file = write_landing_file(
            store, f"{name}.csv", HEADER, f"T{name},C1,P1,1,2025-05-20"
        )
        os.utime(file, (0, 1000 - age))

    assert run_landing(store, RUN, max_files=2) == 2
    assert set(read_files_recursively(store.landing)) == {"a.csv"}
    assert run_landing(store, Run(2, AS_OF), max_files=2) == 1


def test_batch_missing_required_column_writes_nothing(store):
    with pytest.raises(MissingColumnsError, match="amount"):
        load(store, staged(store.spark, make_transaction()).drop("amount"), RUN)
    assert not Path(store.root).exists()


def test_rerun_overwrites_only_its_own_records(store):
    invalid_df = staged(store.spark, make_transaction(amount=None))
    load(store, invalid_df, RUN)
    load(store, invalid_df, Run(2, AS_OF))

    load(
        store,
        staged(store.spark, make_transaction()),
        dataclasses.replace(RUN, attempt=2),
    )

    assert values(store.quarantine.read(), "run_id") == [2]
    assert values(store.run_log.read(), "run_id", "attempt", "null_count") == [
        (1, 2, 0),
        (2, 1, 1),
    ]


def test_retry_completes_interrupted_load(store, monkeypatch):
    df = staged(
        store.spark,
        make_transaction("T1"),
        make_transaction("T2"),
        make_transaction("T3", amount=None),
    )
    original_append = DayPartitionedTable.append

    def append_one_row_and_fail(table, new_rows):
        original_append(table, new_rows.filter("transaction_id = 'T2'"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "append", append_one_row_and_fail)
        load(store, df, RUN)
    assert store.run_log.read().isEmpty()

    assert load(store, df, RUN) == 1
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2"]
    assert (store.quarantine.read().count(), store.run_log.read().count()) == (1, 1)
    assert values(store.run_log.read(), "rows_added", "table_rows") == [(2, 2)]


def test_backlog_load_matches_sequential_runs(spark, awkward_recording):
    dataset = RecordedDataset(spark, awkward_recording)
    backlog_store = dataset.store_with_history()
    sequential_store = dataset.store_with_history()
    runs_df = dataset.runs().filter("run_id <= 3")

    load(backlog_store, dataset.staged(), runs_df)
    for run_id in values(runs_df, "run_id"):
        load(sequential_store, dataset.staged(), runs_df.filter(f"run_id = {run_id}"))

    for table in ("cleaned", "quarantine", "run_log"):
        assert_same_rows(
            *(
                collect_rows(getattr(s, table).read())
                for s in (backlog_store, sequential_store)
            )
        )


def test_rebuild_restores_cleaned_table_without_modifying_archive(store, tmp_path):
    write_landing_file(store, "dirty.csv", HEADER, *DIRTY_LINES)
    write_landing_file(store, "bad.csv", HEADER.upper(), "T99,C1,P1,1,2025-05-20")
    run_landing(store, RUN)
    archived_files = read_files_recursively(store.archive)

    rebuilt_store = Store(store.spark, store.root, cleaned=str(tmp_path / "rebuilt"))
    assert [
        rebuild_cleaned_table(rebuilt_store, AS_OF),
        rebuild_cleaned_table(rebuilt_store, AS_OF),
    ] == [5, 0]
    assert_same_rows(
        collect_rows(rebuilt_store.cleaned.read()), collect_rows(store.cleaned.read())
    )
    assert read_files_recursively(store.archive) == archived_files


def test_staleness_cutoff_counts_days_and_ignores_run_date_label(store):
    df = staged(
        store.spark,
        make_transaction("T1", time="2022-03-01"),
        make_transaction("T2", time="2022-03-02"),
    )
    load(store, df, Run(1, date(2024, 3, 1), run_date="19990101"))
    assert values(store.cleaned.read(), "transaction_id") == ["T2"]


def test_staging_table_can_be_overwritten_with_its_own_rows(store):
    stage_deduplicated(store, staged(store.spark, make_transaction("T0")))
    staging_table = stage_deduplicated(
        store, staged(store.spark, make_transaction(), make_transaction())
    )
    assert values(
        stage_deduplicated(store, staging_table.read()).read(), "transaction_id"
    ) == ["T1"]
