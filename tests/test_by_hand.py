"""Tests for reports against hand-computed results on a small dataset."""

import math
from datetime import date

import pytest

from daybook.queries.catalog import JOBS
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    collect_rows,
    make_transaction,
)

MAY_17, MAY_20, MAY_21, MAY_26 = (date(2025, 5, day) for day in (17, 20, 21, 26))
NEW_YEAR = date(2020, 1, 1)

INPUT_TABLES = {
    "load_runs": [(n, at(f"2025-05-2{n} 06:00"), None, "/in") for n in (1, 2, 3)],
    "staged_transactions": [
        make_transaction("T1"),
        make_transaction("T1"),
        make_transaction("T1", amount=4.0, time="2025-05-20 18:00"),
        make_transaction("T2", amount=3.0),
        make_transaction("T1", amount=12.0, run=2),
        make_transaction("T3", amount=-1e17, time="2025-05-21", run=2),
        make_transaction("T3", amount=-2.0, time="2025-05-21", run=2),
        make_transaction("T3", amount=7.0, time="2025-05-21", run=2),
        make_transaction("T3", "C2", " ", math.nan, None, run=2),
    ],
    "cleaned_history": [
        ("T2", "C1", "P1", 3.0, 2025, 5, MAY_20),
        ("T4", "C2", "P1", math.nan, 2025, 5, MAY_20),
        ("T1", "C2", "P1", 5.0, 2025, 5, MAY_17),
        ("T5", "C1", "P1", 1.0, 2025, 5, MAY_26),
        ("T6", "C1", "P1", -2.0, 2020, 1, NEW_YEAR),
        ("T7", "C1", "P1", 8.0, None, None, None),
    ],
    "landing_files": [
        (file_id, run_id, name, at("2025-05-20"), content)
        for file_id, run_id, name, content in [
            (9, 1, "a.csv", "one"),
            (8, 1, "empty.csv", ""),
            (7, 2, "a.csv", "one"),
            (6, 2, "b.csv", "one"),
            (5, 2, "blank.csv", ""),
            (4, 3, "a.csv", "two"),
            (3, 3, "a.txt", "one"),
        ]
    ],
}

EXPECTED = {
    "load_reconciliation": [
        (MAY_20, 39.0, 22.0, 0.0, 7.0, 10.0),
        (MAY_21, -1e17, 5.0, -1e17, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    "stage_row_counts": [(1, 4, 3, 1, 7), (2, 5, 3, 2, 9), (3, 0, 0, 0, 9)],
    "duplicate_counts": [(1, 4, 3, 1, 1, 0), (2, 5, 3, 2, 0, 1)],
    "conflicting_duplicates": [
        ("C1", "T1", at("2025-05-20 10:00"), 3, 2, 10.0, 12.0),
        ("C1", "T3", at("2025-05-21"), 3, 3, -1e17, 7.0),
    ],
    "reused_transaction_ids": [("T1", 2, MAY_17, MAY_20), ("T3", 2, MAY_21, MAY_21)],
    "resent_files": [
        (7, "a.csv", "repeat", 9),
        (6, "b.csv", "renamed", 9),
        (4, "a.csv", "changed", 9),
    ],
    "cleaned_period_totals": [
        ("day", "2020-01-01", 1, 1, -2.0),
        ("day", "2025-05-17", 1, 1, 5.0),
        ("day", "2025-05-20", 2, 2, 3.0),
        ("day", "2025-05-26", 1, 1, 1.0),
        ("month", "2020-01", 1, 1, -2.0),
        ("month", "2025-05", 4, 2, 9.0),
        ("year", "2020", 1, 1, -2.0),
        ("year", "2025", 4, 2, 9.0),
        ("all", "all", 5, 2, 7.0),
    ],
    "column_profile": [
        (1, "transaction_id", 4, 0, 0, 2),
        (1, "customer_id", 4, 0, 0, 1),
        (1, "product_id", 4, 0, 0, 1),
        (1, "amount", 4, 0, 0, 3),
        (1, "transaction_date", 4, 0, 0, 2),
        (2, "transaction_id", 5, 0, 0, 2),
        (2, "customer_id", 5, 0, 0, 2),
        (2, "product_id", 5, 0, 1, 2),
        (2, "amount", 5, 0, 1, 5),
        (2, "transaction_date", 5, 1, 0, 2),
    ],
    "late_arrivals": [
        (1, 1, 4, 1.0),
        (2, 2, 1, 0.2),
        (2, 1, 3, 0.6),
        (2, None, 1, 0.2),
    ],
    "history_audit": [
        (2025, 5, 4, 0, 0, 1, 0, 1, 1),
        (2020, 1, 1, 1, 0, 0, 1, 1, 0),
        (None, None, 1, 0, 1, 0, 0, 1, 0),
    ],
    "missing_days": [(date(2025, 5, 18), date(2025, 5, 19), 2, 1, 2)],
}


@pytest.fixture(scope="module")
def small_recording(tmp_path_factory: pytest.TempPathFactory) -> str:
    schemas = {name: table.schema for name, table in awkward.build_tables().items()}
    tables = {
        name: make_arrow_table(rows, schemas[name])
        for name, rows in INPUT_TABLES.items()
    }
    return awkward.write_dataset(tmp_path_factory.mktemp("small"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, small_recording, name):
    assert_same_rows(collect_rows(JOBS[name](spark, small_recording)), EXPECTED[name])
