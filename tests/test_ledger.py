"""Test per-run tracking of table changes and rollback by withdrawing a run."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from daybook import Run, RunConflictError, Store, load, withdraw
from daybook.operators import joins
from daybook.operators.dedup import keep_first
from daybook.plans import journal
from daybook.plans.load import Policy, RunStoppedError, check_runs, recover_failed_runs
from daybook.plans.upkeep import expire_partitions
from daybook.sources.day_table import DayPartitionedTable
from tests.support import (
    AS_OF,
    read_files_recursively,
    make_transaction,
    staged,
    values,
)


def run_load(store: Store, run_id: int, *transactions: tuple) -> int:
    return load(store, staged(store.spark, *transactions), Run(run_id, AS_OF))


def read_run_log(store: Store) -> list[tuple]:
    return values(store.run_log.read(), "run_id", "rows_added", "table_rows")


def stop(*_):
    raise InterruptedError


def run_interrupted_load(store: Store, monkeypatch, *transactions: tuple) -> None:
    """Start run 1 and interrupt it after only T1 has been written."""
    original_append = DayPartitionedTable.append
    is_first = col("transaction_id") == "T1"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            DayPartitionedTable,
            "append",
            lambda table, df: stop(original_append(table, df.filter(is_first))),
        )
        run_load(store, 1, *transactions)


def test_retry_with_same_rows_resumes_from_journal(store, monkeypatch):
    transactions = [
        make_transaction("T1"),
        make_transaction("T2"),
        make_transaction("T2"),
        make_transaction("T3", amount=-1.0),
    ]
    run_interrupted_load(store, monkeypatch, *transactions)
    monkeypatch.setattr(journal, "decide", stop)

    assert run_load(Store(store.spark, store.root), 1, *reversed(transactions)) == 1
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2"]
    assert values(store.quarantine.read(), "transaction_id") == ["T3"]
    assert values(store.journal.read(), "transaction_id") == ["T1", "T2", "T3"]
    assert values(store.run_log.read(), "input_rows", "total", "rows_added") == [
        (4, 3, 2)
    ]
    assert withdraw(store, 1) == 2


def test_retry_with_corrected_row_is_reevaluated(store, monkeypatch):
    run_interrupted_load(
        store,
        monkeypatch,
        make_transaction("T1"),
        make_transaction("T2"),
        make_transaction("T3", amount=-1.0),
    )
    assert (
        run_load(
            store,
            1,
            make_transaction("T1"),
            make_transaction("T2"),
            make_transaction("T3", amount=1.0),
        )
        == 2
    )
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2", "T3"]
    assert store.quarantine.read().isEmpty()
    assert read_run_log(store) == [(1, 3, 3)]


def test_retry_with_different_policy_is_reevaluated(store, monkeypatch):
    transactions = [
        make_transaction("T1"),
        make_transaction("T2"),
        make_transaction("T2", amount=-1.0),
    ]
    run_interrupted_load(store, monkeypatch, *transactions)
    assert (
        load(
            store, staged(store.spark, *transactions), Run(1, AS_OF), Policy.RULES_FIRST
        )
        == 1
    )
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T2"]


def test_run_metrics_survive_interruption_interleaved_run_and_recheck(
    store, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "append", stop)
        run_load(store, 1, make_transaction("T1"), make_transaction("T2"))
    assert run_load(store, 2, make_transaction("T2"), make_transaction("T3")) == 1
    run_load(store, 1, make_transaction("T1"), make_transaction("T2"))
    check_runs(
        store,
        staged(store.spark, make_transaction("T2"), make_transaction("T3")),
        Run(2, AS_OF),
    )
    assert read_run_log(store) == [(1, 2, 3), (2, 1, 3)]


def test_row_count_is_incremental_on_load_and_recomputed_after_expiry(
    store, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(DayPartitionedTable, "read", stop)
        run_load(
            store, 1, make_transaction("T1", time="2024-01-01"), make_transaction("T2")
        )
        run_load(store, 2, make_transaction("T3"))
    assert read_run_log(store) == [(1, 2, 2), (2, 1, 3)]
    expire_partitions(store.cleaned, AS_OF, max_age_days=30)
    assert store.cleaned.size() == 2


def test_successive_withdrawals_promote_rows_from_later_runs(store):
    run_load(store, 1, make_transaction("T1", amount=1.0), make_transaction("T2"))
    run_load(
        store,
        2,
        make_transaction("T1", amount=2.0),
        make_transaction("T3", time="2025-05-01"),
    )
    run_load(store, 3, make_transaction("T1", amount=2.0), make_transaction("T4"))
    (other_partition,) = Path(store.cleaned.path).rglob("*=2025-05-01")
    unaffected_files = read_files_recursively(other_partition)

    assert [withdraw(store, 1), withdraw(store, 1)] == [2, 0]
    rows = values(store.cleaned.read(), "transaction_id", "amount")
    assert rows == [("T1", 2.0), ("T3", 10.0), ("T4", 10.0)]
    assert read_files_recursively(other_partition) == unaffected_files

    assert withdraw(store, 2) == 2
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T4"]
    assert values(store.replacements.read(), "run_id", "source_run_id") == [
        (1, 2),
        (2, 3),
    ]
    assert values(store.run_log.read(), "status") == [
        "success",
        "withdrawn",
        "withdrawn",
    ]
    with pytest.raises(RunConflictError):
        run_load(store, 1, make_transaction())
    with pytest.raises(ValueError, match="no run 9"):
        withdraw(store, 9)


def test_withdrawal_interrupted_after_rewrite_completes_on_retry(store, monkeypatch):
    run_load(store, 1, make_transaction("T1"), make_transaction("T2"))
    run_load(store, 2, make_transaction("T1"), make_transaction("T3"))
    original_rewrite = DayPartitionedTable.rewrite
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            DayPartitionedTable, "rewrite", lambda *args: stop(original_rewrite(*args))
        )
        withdraw(store, 1)

    assert withdraw(store, 1) == 2
    assert values(store.cleaned.read(), "transaction_id") == ["T1", "T3"]
    assert values(store.withdrawn.read(), "transaction_id") == ["T1", "T2"]


def test_large_withdrawal_prefilters_replacement_candidates_before_ranking(
    store, monkeypatch
):
    def spy_keep_first(df, *args):
        ranked_counts.append(df.count())
        return keep_first(df, *args)

    ranked_counts = []
    run_load(store, 1, *(make_transaction(f"T{n}") for n in range(100)))
    run_load(
        store, 2, *(make_transaction(f"T{n}", amount=2.0) for n in range(90, 2000))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16 * 50)
    monkeypatch.setattr("daybook.plans.withdraw.keep_first", spy_keep_first)

    assert withdraw(store, 1) == 100
    assert values(store.cleaned.read(), "amount") == [2.0] * 1910
    assert 10 <= sum(ranked_counts) < 50


def test_recovered_rows_are_counted_once_and_can_be_withdrawn(store):
    blocked_df = staged(
        store.spark,
        make_transaction("T1"),
        make_transaction("T2"),
        make_transaction("T3", amount=-1.0),
    )
    blocked_df = blocked_df.withColumn("run_id", lit(1))
    assert recover_failed_runs(store, blocked_df, AS_OF).read().isEmpty()
    with pytest.raises(RunStoppedError):
        load(store, blocked_df, Run(1, AS_OF), Policy.GATED)
    run_load(store, 2, make_transaction("T2", amount=2.0))

    for expected in (["T1"], []):
        recovered_df = recover_failed_runs(store, blocked_df, AS_OF).read()
        assert values(recovered_df, "transaction_id") == expected
        assert read_run_log(store) == [(1, 1, 2), (2, 1, 1)]
    assert values(store.run_log.read(), "status") == ["failed", "success"]

    assert withdraw(store, 1) == 1
    assert values(store.cleaned.read(), "transaction_id", "amount") == [("T2", 2.0)]
