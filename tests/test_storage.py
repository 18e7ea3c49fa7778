"""Tests that moves are idempotent and a job only ever deletes its own temporary directory."""

from pathlib import Path

import pytest

from daybook.session import temporary_table
from daybook.sources import storage
from tests.support import read_files_recursively, make_transaction, staged


def test_replace_is_idempotent(tmp_path):
    source, target, backup_dir = (
        str(tmp_path / name) for name in ("new", "target", "retired")
    )
    storage.publish(target, b"old")
    storage.publish(source, b"new")

    for _ in range(2):
        storage.replace(source, target, backup_dir)

    assert Path(target).read_bytes() == b"new"
    assert list(read_files_recursively(backup_dir).values()) == [b"old"]


def test_move_and_publish_do_not_overwrite_existing_files(tmp_path):
    storage.publish(f"{tmp_path}/a", b"first")
    storage.publish(f"{tmp_path}/a", b"again")
    storage.publish(f"file://{tmp_path}/b", b"second")
    storage.move(f"{tmp_path}/a", f"{tmp_path}/b")
    assert read_files_recursively(str(tmp_path)) == {"a": b"first", "b": b"second"}


def test_partial_directory_move_resumes_file_by_file_on_object_store(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "_OBJECT_STORES", ("local",))
    storage.publish(f"{tmp_path}/to/a", b"moved")
    storage.publish(f"{tmp_path}/from/deep/b", b"left")

    storage.move(f"{tmp_path}/from", f"{tmp_path}/to")

    assert read_files_recursively(str(tmp_path)) == {
        "to/a": b"moved",
        "to/deep/b": b"left",
    }


def test_listing_logs_and_skips_only_non_utf8_filenames(tmp_path, caplog):
    for name in ("caf\udce9.csv", "plain.csv"):
        (tmp_path / name).touch()
    assert [entry.name for entry in storage.list_file_entries(str(tmp_path))] == [
        "plain.csv"
    ]
    assert "not UTF-8" in caplog.text


def test_temporary_table_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    storage.publish(f"{checkpoint_dir}/of another job")
    initial_paths = set(checkpoint_dir.iterdir())

    with pytest.raises(InterruptedError), temporary_table(
        staged(spark, make_transaction())
    ) as df:
        assert df.count() == 1
        assert set(checkpoint_dir.iterdir()) > initial_paths
        raise InterruptedError

    assert set(checkpoint_dir.iterdir()) == initial_paths
