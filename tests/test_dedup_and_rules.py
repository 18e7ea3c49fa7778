"""Test deduplication tie-breaking and row routing by data quality rule."""

import math

import pytest

from daybook import TRANSACTIONS, Rules
from daybook.operators.dedup import COPIES, deduplicate
from daybook.operators.quality import route_rows, track_corrections
from tests.support import (
    AS_OF,
    assert_same_rows,
    collect_rows,
    make_transaction,
    staged,
    values,
)

ROUTING_CASES = {
    "ordinary": ({}, ["valid"]),
    "at the cutoff": ({"time": "2023-05-26 00:00"}, ["valid"]),
    "just too old": ({"time": "2023-05-25 23:59:59.999999"}, ["stale_date"]),
    "future": ({"time": "2099-01-01"}, ["valid"]),
    "undated": ({"time": None}, ["null_date"]),
    "blank customer": ({"customer": " "}, ["valid"]),
    "no product": ({"product": None}, ["valid"]),
    "minus zero": ({"amount": -0.0}, ["valid"]),
    "infinite": ({"amount": math.inf}, ["valid"]),
    "minus infinite": ({"amount": -math.inf}, ["negative_amount"]),
    "not a number": ({"amount": math.nan}, ["nan_amount"]),
    "no amount": ({"amount": None}, ["null_records"]),
    "two faults": (
        {"customer": None, "amount": -0.01},
        ["negative_amount", "null_records"],
    ),
}


def test_routes_rows_by_violated_rules(spark):
    df = staged(
        spark,
        *(
            make_transaction(name, **fields)
            for name, (fields, _) in ROUTING_CASES.items()
        )
    )
    routed_df = route_rows(df, Rules(TRANSACTIONS, AS_OF))
    expected = [
        (name, route) for name, (_, routes) in ROUTING_CASES.items() for route in routes
    ]
    assert_same_rows(values(routed_df, "transaction_id", "route"), expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_keeps_lowest_amount_then_lowest_product_id(spark, partitions):
    duplicates_by_id = {
        "negative": [("P2", 5.0), ("P3", -1.0), ("P1", None)],
        "nan": [("P1", None), ("P2", math.nan)],
        "tie": [(None, 5.0), ("P2", 5.0), ("P1", math.nan), ("P3", 5.0)],
        None: [("P2", 1.0), ("P1", 2.0)],
    }
    rows = [
        make_transaction(txn_id, None, *fields, time=None)
        for txn_id, duplicates in duplicates_by_id.items()
        for fields in duplicates
    ]
    deduplicated_df = deduplicate(
        staged(spark, *rows).repartition(partitions), TRANSACTIONS
    )
    assert_same_rows(
        values(deduplicated_df, "transaction_id", "product_id", "amount", COPIES),
        [
            ("negative", "P3", -1.0, 3),
            ("nan", "P2", math.nan, 2),
            ("tie", "P2", 5.0, 4),
            (None, "P2", 1.0, 2),
        ],
    )


def test_deduplicate_preserves_similar_but_distinct_keys(spark):
    ids = [("X", None), (None, "X"), ("X", ""), ("", "X"), ("x", ""), ("X ", "")]
    rows = [
        *(make_transaction(*pair) for pair in ids),
        make_transaction("X", "", time="2025-05-20 10:00:00.000001"),
    ]
    deduplicated_df = deduplicate(staged(spark, *rows), TRANSACTIONS)
    assert_same_rows(
        collect_rows(deduplicate(deduplicated_df, TRANSACTIONS).drop(COPIES)), rows
    )


def test_correction_requires_later_run_with_valid_amount(spark):
    amounts_by_run = {
        1: [3.0],
        2: [None, 4.0],
        3: [math.nan],
        4: [9.0, 8.0],
        5: [1.0],
        6: [-1.0],
    }
    df = staged(
        spark,
        *(
            make_transaction(amount=a, run=run_id)
            for run_id, amounts in amounts_by_run.items()
            for a in amounts
        )
    )
    corrections_df = track_corrections(df, Rules(TRANSACTIONS, AS_OF))
    actual = values(corrections_df, "run_id", "corrected_run_id", "corrected_amount")
    assert actual == [(2, 4, 8.0), (6, None, None)]
