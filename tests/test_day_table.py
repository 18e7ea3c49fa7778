"""Test merges, upserts, partition expiry and compaction on the cleaned table."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from daybook import TRANSACTIONS, Rules, Store
from daybook.operators import joins
from daybook.plans.merge import create_or_merge, merge, merge_and_count, upsert
from daybook.plans.upkeep import compact, expire_partitions
from daybook.session import settings
from daybook.sources import day_table, storage
from daybook.sources.day_table import DayPartitionedTable
from tests.support import (
    AS_OF,
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    make_transaction,
    staged,
    values,
)


@pytest.fixture
def table(store) -> DayPartitionedTable:
    return store.cleaned


def add(table: DayPartitionedTable, *transactions: tuple) -> int:
    return merge(table, staged(table.spark, *transactions), TRANSACTIONS)


def read_data_files(table: DayPartitionedTable) -> dict[str, bytes]:
    return read_files_recursively(table.path, "*.parquet")


@pytest.mark.parametrize(
    ("adaptive", "broadcast_limit"), [("true", 1600), ("false", 0)]
)
def test_merge_inserts_only_new_keys_and_preserves_existing_files(
    table, monkeypatch, adaptive, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    existing_rows = [make_transaction("T1"), make_transaction(None, None, time=None)]
    late_rows = [
        make_transaction("T2", amount=9.0, time="2025-05-20 08:00"),
        make_transaction("T2", amount=1.0),
    ]
    with settings(table.spark, {"spark.sql.adaptive.enabled": adaptive}):
        add(table, *existing_rows)
        files_before = read_data_files(table)
        batch_df = staged(
            table.spark,
            *existing_rows,
            make_transaction("T1", amount=1.0, time="2025-05-20"),
            *late_rows,
        )
        assert merge_and_count(table, batch_df, TRANSACTIONS) == 3

    assert values(table.read(), "transaction_id", "amount") == [
        ("T1", 10),
        ("T2", 9),
        (None, 10),
    ]
    assert files_before.items() < read_data_files(table).items()


def test_only_initial_load_keeps_same_day_duplicates(table):
    def make_same_day_duplicates(txn_id):
        return staged(
            table.spark,
            make_transaction(txn_id),
            make_transaction(txn_id),
            make_transaction(txn_id, time="2025-05-20 11:00"),
        )

    assert create_or_merge(table, make_same_day_duplicates("T1"), TRANSACTIONS) == 2
    assert create_or_merge(table, make_same_day_duplicates("T2"), TRANSACTIONS) == 1


def test_write_does_not_commit_task_output_from_killed_write(table, tmp_path):
    add(table, make_transaction())
    shutil.move(table.path, tmp_path / "task")
    shutil.copytree(
        tmp_path / "task", Path(table.path, "_temporary/0/task_1_0001_m_000000")
    )

    add(table, make_transaction())
    assert table.read().count() == 1


def test_date_range_read_prunes_partitions(table):
    week = (date(2025, 4, 28), date(2025, 5, 4))
    empty_df = table.read_between(*week)
    assert empty_df.isEmpty()
    assert dict(empty_df.dtypes) == TRANSACTIONS.stored_columns

    days = ["2025-04-27", "2025-04-28", "2025-05-04", "2025-05-05", None]
    add(table, *(make_transaction(time=day) for day in days))
    assert values(table.read_between(*week), "transaction_date") == list(week)
    assert len(table.read_between(*week).inputFiles()) == 2


def test_upsert_rewrites_only_files_with_changed_rows(table):
    add(table, make_transaction("T3"), make_transaction("T4", time="2025-05-21"))
    unaffected_files = read_data_files(table)
    add(table, make_transaction("T1"), make_transaction("T2"))
    corrections_df = staged(
        table.spark,
        make_transaction(
            "T1", product=None, amount=7.0, time="2025-05-20 09:00", run=3
        ),
        make_transaction("T1", amount=1.0, time="2025-05-20 08:00", run=3),
        make_transaction("T1", amount=2.0, time="2025-05-20 23:00", run=2),
        make_transaction("T2", amount=-1.0, run=4),
        make_transaction("T3"),
        make_transaction("T5", time="2025-05-21"),
    )
    rules = Rules(TRANSACTIONS, AS_OF)

    assert upsert(table, corrections_df, rules) == 2
    changed_df = table.read().filter("amount <> 10")
    assert values(changed_df, "transaction_id", "product_id", "amount") == [
        ("T1", None, 7.0)
    ]
    assert table.read().count() == 5
    files_after = read_data_files(table)
    assert unaffected_files.items() < files_after.items()

    assert upsert(table, corrections_df, rules) == 0
    assert read_data_files(table) == files_after


def test_upsert_across_many_partitions_handles_special_characters_in_path(
    spark, tmp_path
):
    table = Store(spark, str(tmp_path / "tills + 5% more")).cleaned
    transactions = [
        make_transaction(time=str(AS_OF - timedelta(days=age))) for age in range(40)
    ]
    add(table, *transactions)
    corrections_df = staged(spark, *transactions, make_transaction(amount=7.0, run=2))

    assert upsert(table, corrections_df, Rules(TRANSACTIONS, AS_OF)) == 1
    assert values(table.read(), "amount") == [7.0] + [10.0] * 39


def test_expiry_retires_only_partitions_past_retention(table):
    add(
        table,
        make_transaction(time="2023-05-26"),
        make_transaction(time="2099-01-01"),
        make_transaction(time=None),
    )
    retained_files = read_data_files(table)
    add(
        table,
        make_transaction(time="2023-05-25 23:59"),
        make_transaction(time="0999-01-01"),
    )

    assert [
        expire_partitions(table, AS_OF, 730),
        expire_partitions(table, AS_OF, 730),
    ] == [2, 0]
    assert read_data_files(table) == retained_files
    assert len(read_files_recursively(table.retired, "*.parquet")) == 2


def test_compaction_merges_small_files_and_splits_large_partition(table):
    for batch in range(4):
        large_partition_rows = (
            make_transaction(f"T{batch}-{n}", f"C{n * 7919}") for n in range(3000)
        )
        add(table, *large_partition_rows, make_transaction(f"T{batch}", time=None))
    add(table, make_transaction(time="2025-01-01"))
    rows = collect_rows(table.read())
    total_bytes = sum(map(len, read_data_files(table).values()))

    report = {
        day: file_counts
        for day, *file_counts in collect_rows(compact(table, total_bytes // 3))
    }

    assert report.pop(date(2025, 5, 20)) in ([4, 2], [4, 3])
    assert report == {None: [4, 1], date(2025, 1, 1): [1, 1]}
    assert_same_rows(collect_rows(table.read()), rows)


def test_compaction_skips_files_at_target_size(table):
    add(table, *(make_transaction(f"T{n}") for n in range(3000)))
    large_files = read_data_files(table)
    for txn_id in ("U1", "U2", "U3"):
        add(table, make_transaction(txn_id))

    report_df = compact(table, target_bytes=max(map(len, large_files.values())))

    assert values(report_df, "files_before", "files_after") == [(4, 2)]
    assert large_files.items() < read_data_files(table).items()
    assert table.read().count() == 3003


@pytest.mark.parametrize(
    ("owner", "step", "calls"),
    [
        (storage, "publish", 0),
        (day_table, "move_files", 0),
        (day_table, "move_files", 1),
    ],
    ids=["before-ready", "before-new-files-enter", "before-old-files-leave"],
)
def test_interrupted_rewrite_loses_no_rows(table, monkeypatch, owner, step, calls):
    add(table, make_transaction("T1"))
    add(table, make_transaction("T2"))
    allowed_calls = [getattr(owner, step)] * calls

    def fail_after_allowed_calls(*args):
        if not allowed_calls:
            raise InterruptedError
        allowed_calls.pop()(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, fail_after_allowed_calls)
        compact(table)
    assert set(values(table.read(), "transaction_id")) == {"T1", "T2"}

    add(table, make_transaction("T2"), make_transaction("T3"))
    assert values(table.read(), "transaction_id") == ["T1", "T2", "T3"]
