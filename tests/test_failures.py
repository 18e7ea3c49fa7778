"""Test mid-task failures, such as executor loss, and failures in concurrent steps."""

from collections.abc import Callable

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error

from daybook import Run, run_landing
from daybook.plans.load import audit_runs
from daybook.plans.runs import find_unfinished_runs
from daybook.plans.upkeep import compact
from daybook.session import meanwhile
from daybook.sources import storage
from daybook.sources.tables import RunTable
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


def inject_task_failure_after(step: Callable, marker_dir: str) -> Callable:
    """Wrap ``step`` so a task's first attempt runs it, adds a marker in ``marker_dir`` and fails."""

    def run_step_then_fail(*args):
        step(*args)
        task = TaskContext.get()
        if task and task.attemptNumber() == 0:
            storage.make_folder(f"{marker_dir}/{task.stageId()}")
            raise InterruptedError

    return run_step_then_fail


def test_task_failures_between_file_moves_cause_no_data_loss_or_duplicates(
    store, monkeypatch, tmp_path
):
    marker_dir = str(tmp_path / "stages")
    monkeypatch.setattr(
        storage, "move", inject_task_failure_after(storage.move, marker_dir)
    )
    for run_id in (1, 2):
        for shop in range(30):
            write_landing_file(
                store,
                f"{shop}.csv",
                HEADER,
                f"T{run_id},C{shop},P1,1,2025-04-{shop + 1:02}",
            )
        landing_files = read_files_recursively(store.landing)
        assert run_landing(store, Run(run_id, AS_OF)) == 30
    file_counts = values(compact(store.cleaned), "files_before", "files_after")

    assert len(storage.list_subfolders(marker_dir)) == 6
    assert file_counts == [(2, 1)] * 30
    assert values(store.cleaned.read(), "transaction_id") == ["T1"] * 30 + ["T2"] * 30
    assert read_archived_files(store) == landing_files
    assert len(read_files_recursively(store.retired, "*.csv")) == 30


@pytest.mark.parametrize("line", ["no header", f"{HEADER}\nT2,C1,P1,-1,2025-05-20"])
def test_run_loads_nothing_when_audit_write_fails(store, monkeypatch, line):
    def fail(*_):
        raise InterruptedError

    write_landing_file(store, "good.csv", HEADER, "T1,C1,P1,1,2025-05-20")
    write_landing_file(store, "bad.csv", line)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunTable, "replace", fail)
        run_landing(store, Run(1, AS_OF))
    assert not store.cleaned.exists()
    assert find_unfinished_runs(store) == [1]

    assert run_landing(store, Run(1, AS_OF)) == 1
    assert store.rejected_files.read().count() + store.quarantine.read().count() == 1
    assert find_unfinished_runs(store) == []


def test_failed_overwrite_preserves_existing_audit_row(store):
    audit_runs(store, staged(store.spark, make_transaction()), Run(1, AS_OF))
    failing_df = store.run_log.read().withColumn(
        "status", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        store.run_log.replace(failing_df, store.run_log.read())
    assert values(store.run_log.read(), "run_id", "status") == [(1, "success")]


def test_background_step_inherits_job_group_and_finishes_before_error_propagates(spark):
    sc, results = spark.sparkContext, []

    def run_background_step():
        results.append(
            (spark.range(9).count(), sc.getLocalProperty("spark.jobGroup.id"))
        )

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(InterruptedError), meanwhile(spark, run_background_step):
            raise InterruptedError
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(9, "nightly")]
