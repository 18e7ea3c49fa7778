"""End-to-end tests for the CLI commands."""

import json

import pytest

from daybook import cli
from daybook.plans.reports import REPORTS
from daybook.sources.day_table import DayPartitionedTable
from tests.support import HEADER, write_landing_file, make_transaction, staged, values


@pytest.fixture
def command(store, capsys, monkeypatch):
    """Provide a CLI runner for the store that returns the exit code and parsed JSON report."""
    monkeypatch.setattr(cli, "session_builder", lambda: store.spark.builder)

    def run_command(name: str, *args: object) -> tuple[int, dict]:
        exit_code = cli.main(
            [name, store.root, "--as-of", "2025-05-25", *map(str, args)]
        )
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    return run_command


def test_failed_run_exits_nonzero_and_rescue_loads_valid_rows(store, command):
    assert command("run") == (0, {"file_count": 0})
    write_landing_file(
        store, "a.csv", HEADER, "T1,C1,P1,5,2025-05-20", "T2,C1,P1,-5,2025-05-20"
    )

    exit_code, report = command("run", "--policy", "strict")
    assert (exit_code, report["status"], report["run_date"]) == (
        1,
        "failed",
        "20250521",
    )
    assert (report["negative_count"], report["table_rows"]) == (1, 0)

    assert command("run", "--run-id", report["run_id"]) == (1, {})
    assert command("rescue") == (0, {"loaded_rows": 1})
    assert command("rebuild") == (0, {"loaded_rows": 0})


def test_interrupted_run_is_detected_and_can_be_resumed(
    store, command, monkeypatch, caplog
):
    def raise_interrupted(*_):
        raise InterruptedError

    write_landing_file(store, "a.csv", HEADER, "T1,C1,P1,5,2025-05-20")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayPartitionedTable, "append", raise_interrupted)
        command("run", "--run-id", 7)
    assert command("run") == (0, {"file_count": 0})
    assert "runs [7] broke off" in caplog.text

    exit_code, report = command("resume")
    assert (exit_code, [(r["run_id"], r["rows_added"]) for r in report["resumed"]]) == (
        0,
        [(7, 1)],
    )
    assert command("resume")[1]["resumed"] == []


def test_file_with_wrong_column_order_is_rejected_and_loads_after_reorder(
    store, command
):
    header = "amount,transaction_id,customer_id,product_id,transaction_date"
    write_landing_file(store, "a.csv", header, "5,T1,C1,P1,2025-05-20")
    assert command("run", "--run-id", 1)[1]["rejected_files"] == 1

    _, reorder_report = command("reorder", 1)
    command("load", reorder_report["staged"], "--run-id", 2)
    assert values(store.cleaned.read(), "transaction_id", "amount") == [("T1", 5.0)]
    assert command("withdraw", 2) == (0, {"withdrawn_rows": 1})


def test_every_report_runs_against_store(store, command, tmp_path):
    first_batch = [
        "T1,C1,P1,5,2025-05-18",
        "T2,C1,P1,5,2025-05-18",
        "T3,C1,P1,-1,2025-05-20",
    ]
    second_batch = ["T1,C1,P1,6,2025-05-18", "T3,C1,P1,1,2025-05-20"]
    for run_id, lines in enumerate([first_batch, second_batch], start=1):
        write_landing_file(store, "a.csv", HEADER, *lines)
        command("run", "--run-id", run_id)

    row_counts = {
        name: command("report", name, tmp_path / name)[1]["row_count"]
        for name in REPORTS
    }
    assert row_counts == {
        "runs": 2,
        "files": 2,
        "columns": 10,
        "duplicates": 2,
        "spellings": 0,
        "lateness": 4,
        "corrections": 1,
        "conflicts": 2,
        "unarchived": 1,
        "faults": 1,
        "gaps": 1,
        "dips": 0,
        "totals": 5,
    }


def test_table_can_be_loaded_upserted_compacted_and_expired(store, command, tmp_path):
    batch_path = str(tmp_path / "batch")
    correction_path = str(tmp_path / "correction")
    staged(
        store.spark, make_transaction("T1"), make_transaction("T2", time="2020-01-01")
    ).write.parquet(batch_path)
    staged(store.spark, make_transaction("T1", amount=12.0)).write.parquet(
        correction_path
    )

    exit_code, report = command("load", batch_path, "--run-date", "by hand")
    assert (exit_code, report["run_date"]) == (0, "by hand")
    assert (report["valid_count"], report["stale_count"], report["rows_added"]) == (
        1,
        1,
        1,
    )

    write_landing_file(store, "a.csv", HEADER, "T3,C1,P1,5,2025-05-20")
    assert command("watch", "--drain") == (0, {"table_rows": 2})
    assert command("upsert", correction_path) == (0, {"changed_rows": 1})
    assert command("compact") == (0, {"files_before": 2, "files_after": 1})
    assert values(store.cleaned.read(), "amount") == [5.0, 12.0]
    assert command("expire", "--as-of", "2028-01-01") == (0, {"expired_rows": 2})


def test_pipeline_steps_can_run_individually(store, command):
    assert command("ingest") == (0, {"file_count": 0})
    write_landing_file(store, "a.csv", HEADER, "T0,C1,P1,-5,2025-05-20")
    _, first_ingest = command("ingest", "--run-id", 1)
    exit_code, report = command(
        "check", first_ingest["staged"], "--policy", "gated", "--run-id", 1
    )
    assert (exit_code, report["negative_count"]) == (1, 1)

    write_landing_file(store, "a.csv", HEADER, "T1,C1,P1,5,2025-05-20")
    _, second_ingest = command("ingest", "--run-id", 2)
    assert second_ingest["staged"] == first_ingest["staged"]
    assert [row["transaction_id"] for row in second_ingest["preview"]] == ["T1"]
    assert (
        command("check", second_ingest["staged"], "--policy", "gated", "--run-id", 2)[0]
        == 0
    )
    assert not store.cleaned.exists()
    assert command("load", second_ingest["staged"], "--run-id", 2)[1]["rows_added"] == 1


def test_builtin_job_writes_parquet_output(
    command, awkward_recording, tmp_path, capsys
):
    assert (
        cli.main(["job", "preview_rows", awkward_recording, str(tmp_path / "result")])
        == 0
    )
    assert json.loads(capsys.readouterr().out)["row_count"] == 5
    assert list(tmp_path.glob("result/*.parquet"))


def test_load_fails_when_required_column_is_missing(store, command, tmp_path):
    staged(store.spark, make_transaction()).drop("amount").write.parquet(
        str(tmp_path / "batch")
    )
    assert command("load", tmp_path / "batch") == (1, {})


def test_custom_feed_requires_only_config_file(store, command, tmp_path):
    feed_config = {
        "columns": {"paid_at": "timestamp", "refund": "string", "sum": "double"},
        "key": ["refund", "paid_at"],
        "critical": ["refund", "sum"],
        "amount": "sum",
        "time": "paid_at",
        "folders": ["y", "m", "d"],
        "max_age_days": 7,
    }
    (tmp_path / "refunds.json").write_text(json.dumps(feed_config))
    write_landing_file(
        store, "a.csv", "paid_at,refund,sum", "2025-05-18,R1,5", "2025-05-17,R2,5"
    )

    _, report = command(
        "run", "--feed", tmp_path / "refunds.json", "--cleaned", tmp_path / "out"
    )

    assert (report["rows_added"], report["stale_count"]) == (1, 1)
    assert (tmp_path / "out/y=2025/m=5/d=2025-05-18").is_dir()
