"""Test grouping of retried transactions against a brute-force reference implementation."""

import math
import random
from collections import defaultdict

import pytest

from daybook import TRANSACTIONS
from daybook.operators.linking import LINKS_PER_TASK, link_retries
from daybook.queries.duplicates import linked_duplicate_groups
from daybook.queries.recording import RecordedDataset
from tests.support import assert_same_rows, collect_rows, make_transaction, staged


def link_by_brute_force(transactions: list[tuple]) -> list[tuple]:
    nodes_by_match_key = defaultdict(set)
    for txn_id, customer, product, amount, timestamp, _ in transactions:
        if None not in (txn_id, customer, product, amount, timestamp) and math.isfinite(
            amount
        ):
            nodes_by_match_key[customer, product, amount, timestamp].add(
                (customer, txn_id)
            )
    components = {}
    for nodes in nodes_by_match_key.values():
        merged = nodes.union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return [
        (*node, min(component)[1], len(component))
        for node, component in components.items()
        if len(component) > 1
    ]


def make_transaction_chain(
    customer: str, txn_ids: list[str], product: str
) -> list[tuple]:
    """Build rows that link only consecutive transaction IDs."""
    pairs = enumerate(zip(txn_ids, txn_ids[1:], strict=False))
    return [
        make_transaction(txn_id, customer, product, float(n))
        for n, pair in pairs
        for txn_id in pair
    ]


@pytest.mark.parametrize("recording", ["awkward_recording", "sample_recording"])
def test_recorded_retry_groups_match_brute_force(spark, request, recording):
    folder = request.getfixturevalue(recording)
    expected = link_by_brute_force(
        collect_rows(RecordedDataset(spark, folder).staged())
    )
    assert expected
    assert_same_rows(collect_rows(linked_duplicate_groups(spark, folder)), expected)


@pytest.mark.parametrize("links_per_task", [LINKS_PER_TASK, 3])
def test_links_long_chains_and_hubs_regardless_of_per_task_limit(spark, links_per_task):
    shuffled_ids = random.Random(3).sample([f"T{n}" for n in range(60)], 60)
    transactions = [
        *make_transaction_chain("C1", shuffled_ids, "P1"),
        *make_transaction_chain("C1", [f"U{n:02}" for n in range(40)], "P2"),
        *make_transaction_chain("C2", ["𝛂", "Ｔ"], "P1"),
        *(make_transaction(f"T{n}", "C3") for n in range(200)),
        *(make_transaction(f"T{n}", "C4", amount=math.nan) for n in range(3)),
        *(
            make_transaction(f"T{n}", "C5", amount=zero)
            for n, zero in enumerate([0.0, -0.0])
        ),
    ]
    groups_df = link_retries(
        staged(spark, *transactions),
        TRANSACTIONS,
        "customer_id",
        "transaction_id",
        links_per_task,
    )
    assert_same_rows(collect_rows(groups_df), link_by_brute_force(transactions))
