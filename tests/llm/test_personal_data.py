"""Tests for PII detection against reference regexes, and for weak supervision.

All names, addresses and numbers in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from daybook.llm.personal_data import extract_candidates, find_personal_data
from daybook.llm.queries import personal_data_spans
from daybook.llm.weak_supervision import fit_label_model, fit_logistic
from tests.llm.support import make_documents, uses_python_udf, load_sample_texts
from tests.support import assert_same_rows, collect_rows


def passes_luhn(match: str) -> bool:
    digits = re.findall("[0-9]", match)[::-1]
    checksum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def brute_force_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_corpus_base_spans_match_reference_without_false_positives(
    spark, sample_corpus
):
    expected = []
    for doc_id, text in load_sample_texts(sample_corpus).items():
        spans = brute_force_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(collect_rows(personal_data_spans(spark, sample_corpus)), expected)


def test_base_spans_match_reference_on_random_and_adversarial_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"@.-_+( )a0é𝄞\n",
        "a@b.c",
        "255",
        "256",
        ".007",
        "1.2",
        "+49",
        "4111 1111",
        "11111111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)] + [
        "",
        "a@b.c_d@e.f",
    ]
    expected = [(n, brute_force_spans(text)) for n, text in enumerate(texts)]
    rows = [*enumerate(texts), (None, None), (0, texts[0])]
    expected += [(None, []), expected[0]]

    # These inputs would take a backtracking regex engine hours, or overflow its stack.
    rows += [(-1, "a" * 500_000 + " @" + "7" * 500_000 + " x@y" + ".z" * 100_000)]
    expected += [(-1, [("email", 1_000_003, 1_200_006)])]
    rows += [(-2, "é 8.8.8.8;" * 20_000)]
    expected += [(-2, [("ip", 10 * n + 2, 10 * n + 9) for n in range(20_000)])]

    docs_df = make_documents(spark, rows)
    assert not uses_python_udf(docs_df.select(extract_candidates(col("text"))))
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["base"]
            ],
        )
        for doc_id, spans in collect_rows(find_personal_data(docs_df))
    ]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(RULES)
    assert_same_rows(actual, expected)


def test_classifier_detects_additional_pii_and_ignores_hard_negatives(spark):
    cases = {
        "Dear Maria Garcia, thank you.": [("name", "Maria Garcia")],
        "It was signed by Peter Weber.": [("name", "Peter Weber")],
        "Please call (212) 555-0187 today.": [("telephone", "(212) 555-0187")],
        "My SSN is 219-09-9999.": [("ssn", "219-09-9999")],
        "IBAN: DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00")],
        "I was born on 1984-03-09.": [("birthdate", "1984-03-09")],
        "Write to kim [at] gmail [dot] com now.": [
            ("mailbox", "kim [at] gmail [dot] com")
        ],
        "My address: 12 Maple Street": [("address", "12 Maple Street")],
        "Licensed under the General Public License.": [],
        "The meeting on 2024-03-09 is in Blue Room.": [],
        "Your order 123-45-6789 has the tracking code 800-000-0000.": [],
    }
    texts = list(cases)
    actual = {
        texts[n]: [
            (span["kind"], texts[n][span["start"] : span["end"]]) for span in spans
        ]
        for n, spans in collect_rows(
            find_personal_data(make_documents(spark, enumerate(texts)))
        )
    }
    assert actual == cases


def test_em_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.62, 0.62, 0.62])
    y_true = np.where(rng.random(50_000) < 0.3, 1, -1)
    is_correct, has_vote = rng.random((2, len(y_true), 5)) < [[accuracies], [[0.7] * 5]]
    votes = np.where(is_correct, 1, -1) * y_true[:, None] * has_vote
    groups = np.zeros(len(y_true), int)

    model = fit_label_model(groups, votes, np.ones(len(y_true)), group_count=1)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.balances == pytest.approx([0.3], abs=0.02)
    model_preds = model.soft_labels(groups, votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (model_preds == (y_true > 0)).mean() > (
        majority_preds == (y_true > 0)
    ).mean() + 0.02


def test_logistic_fit_converges_to_soft_targets_with_imbalanced_counts():
    features = np.array([[0, 1], [0, 2]])
    targets = np.array([0.02, 0.9])
    weights = fit_logistic(features, targets, np.array([10**9, 1]), np.full(3, 0.001))
    assert 1 / (1 + np.exp(-weights[features].sum(axis=1))) == pytest.approx(
        targets, abs=0.01
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_personal_data(make_documents(spark, []))) == []
