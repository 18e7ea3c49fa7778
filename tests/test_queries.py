"""Tests that compare each built-in job with its reference SQL."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from daybook.queries import profiles, sql, streams
from daybook.queries.catalog import JOBS, MODULES
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    values,
)

JOB_SQL_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()), query, id=name[:-4].lower()
    )
    for module in MODULES
    for name, query in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(
    "recording", ["empty_recording", "awkward_recording", "sample_recording"]
)
@pytest.mark.parametrize(("job", "statement"), JOB_SQL_CASES)
def test_job_matches_reference_sql(spark, request, job, statement, recording):
    dataset_dir = request.getfixturevalue(recording)
    assert_matches_sql(job(spark, dataset_dir), statement, dataset_dir)


def test_documentation_lists_every_job():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in text] == []


def _build_candidate_rows_sql(source: str) -> str:
    return f"""SELECT * FROM cleaned_history UNION ALL
    SELECT {sql.STORED_FIELDS} FROM (FROM {source}) s WHERE NOT {sql.is_stored("s")}"""


@pytest.mark.parametrize(
    ("job", "choices"),
    [
        (
            streams.stream_deduplicate,
            f"WITH {sql.STAGED_CTE} SELECT {sql.FIELDS} FROM staged",
        ),
        (
            streams.stream_incremental_load,
            f"WITH {sql.STAGED_CTE} {_build_candidate_rows_sql('staged')}",
        ),
        (
            streams.stream_landing_to_cleaned,
            f"WITH {sql.LANDED_CTES} {_build_candidate_rows_sql('landed WHERE accepted AND ' + sql.is_valid())}",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "choices"),
)
def test_stream_keeps_one_candidate_row_per_key(spark, awkward_recording, job, choices):
    result_df = job(spark, awkward_recording)

    _, expected_keys = run_sql(
        f"SELECT DISTINCT {sql.KEY} FROM ({choices})", awkward_recording
    )
    assert_same_rows(
        collect_rows(result_df.select(*sql.KEY.split(", "))), expected_keys
    )
    _, candidate_rows = run_sql(choices, awkward_recording)
    assert set(map(repr, collect_rows(result_df))) <= set(map(repr, candidate_rows))


def test_timed_gate_loads_valid_batch_and_rejects_invalid_batch(spark, tmp_path):
    tables = awkward.build_tables()
    reassigned_files = [
        {**file, "run_id": 0 if file["run_id"] == 4 else 1}
        for file in tables["landing_files"].to_pylist()
    ]
    tables["landing_files"] = pa.Table.from_pylist(
        reassigned_files, tables["landing_files"].schema
    )
    dataset_dir = awkward.write_dataset(tmp_path, tables)

    run_log_df = streams.stream_timed_gate(spark, dataset_dir)

    assert values(run_log_df, "run_id", "attempt", "status") == [
        (1, 1, "success"),
        (2, 3, "failed"),
    ]
    counts_sql = f"""WITH {sql.LANDED_CTES}
    SELECT run_id + 1 AS run_id, count(*) AS total, count(*) FILTER ({sql.HAS_NULL}) AS null_count
    FROM ({sql.deduplicate_by_run("landed WHERE accepted")}) GROUP BY ALL"""
    assert_matches_sql(
        run_log_df.select("run_id", "total", "null_count"), counts_sql, dataset_dir
    )


def test_preview_returns_five_staged_rows(spark, awkward_recording):
    _, staged_rows = run_sql(
        f"WITH {sql.STAGED_CTE} SELECT {sql.FIELDS} FROM staged", awkward_recording
    )
    preview = collect_rows(profiles.preview_rows(spark, awkward_recording))
    assert len(preview) == 5
    assert Counter(map(repr, preview)) <= Counter(map(repr, staged_rows))


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {sql_case.id for sql_case in JOB_SQL_CASES})
)
def test_job_without_reference_sql_handles_empty_dataset(spark, empty_recording, name):
    expected_rows = [(None, 0, 0, 0)] if name == "approx_distinct_counts" else []
    assert collect_rows(JOBS[name](spark, empty_recording)) == expected_rows
