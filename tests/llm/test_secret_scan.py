"""Tests for secret scanning against reference regexes, and for statistical key detection.

All passwords and keys in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
from pyspark.sql.functions import avg, col

from daybook.llm.queries import secret_spans
from daybook.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from daybook.llm.secret_scan import (
    compute_grade_thresholds,
    find_secrets,
    p_value_to_grade,
)
from tests.llm.support import make_documents, load_sample_texts
from tests.support import assert_same_rows, collect_rows, values

# Secret kind -> (regex, capture group to length-check, minimum length).
RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def brute_force_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(encoding)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def test_sample_corpus_base_spans_match_reference(spark, sample_corpus):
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
    assert_same_rows(collect_rows(secret_spans(spark, sample_corpus)), expected)


def test_base_spans_match_reference_on_random_and_very_long_texts(spark):
    rng = random.Random(2)
    fragments = [*"=: '\"é𝄞K\n", "Token", "API_key=", "secret:", "ſecret="]
    fragments += ["AKIA", "XY12ZW", "0123abcd" * 2]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += ["", "é passwd=12345678;" * 20_000, *keys("hex", 200_000, 1)]
    rows = [*enumerate(texts), (None, None), (0, texts[0])]
    expected = [(doc_id, brute_force_spans(text or "")) for doc_id, text in rows]
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["base"]
            ],
        )
        for doc_id, spans in collect_rows(find_secrets(make_documents(spark, rows)))
    ]
    assert {kind for _, spans in expected for kind, *_ in spans} == set(RULES)
    assert_same_rows(actual, expected)


def test_detects_keys_of_unknown_format_and_ignores_identifiers(spark):
    rng = random.Random(3)
    words = "Abstract Account Buffer Client Factory Handler Manager Request Session Stream".split()
    identifiers = [
        *("".join(rng.choices(words, k=5)) for _ in range(150)),
        *("/".join(rng.choices(words, k=4)).lower() for _ in range(75)),
        *("_".join(rng.choices(words, k=4)).upper() for _ in range(75)),
    ]
    secret_keys = [
        *keys("base62", 32, 100),
        *keys("base64", 44, 100),
        *keys("base32", 26, 100),
    ]
    texts = [f"see {token} here" for token in secret_keys + identifiers]
    spans_by_doc = dict(
        collect_rows(find_secrets(make_documents(spark, enumerate(texts))))
    )
    flagged = np.array([bool(spans_by_doc[n]) for n in range(len(texts))])
    assert flagged[:300].mean() > 0.95 and flagged[300:].mean() < 0.02
    assert spans_by_doc[0] == [{"start": 4, "end": 36, "kind": "random", "base": False}]


def test_random_key_p_values_are_approximately_uniform_for_every_encoding(spark):
    rows = [
        (key, encoding) for encoding in ENCODINGS for key in keys(encoding, 48, 400)
    ]
    p_value = combined_p_value(run_randomness_tests(col("key"), col("encoding")))
    p_values_df = spark.createDataFrame(rows, "key string, encoding string").withColumn(
        "p", p_value
    )
    stats_df = p_values_df.groupBy("encoding").agg(
        avg("p"), avg((col("p") < 0.02).cast("int"))
    )
    assert all(
        0.42 < mean < 0.58 and rejection_rate < 0.06
        for _, mean, rejection_rate in collect_rows(stats_df)
    )


def test_each_randomness_test_detects_its_target_pattern(spark):
    cases = {
        "0a0a1a1a0a1a0a0a1a1a0a1a0a1a": ("hex", "symbols"),
        "QWERTYUIOPASDFGHJKLZXCVBNMa1": ("base62", "classes"),
        "a0b7c2d9e4f1g6h3i8j5k0l7m2n9": ("base36", "runs"),
        "0123456789ABCDEFFEDCBA9876543210": ("upper hex", "serial"),
    }
    token = col("text")
    encoding = infer_encoding(col("text"))
    p_values_df = make_documents(spark, enumerate(cases)).select(
        token, encoding, run_randomness_tests(token, encoding)
    )
    for text, inferred_encoding, p_values in collect_rows(p_values_df):
        assert inferred_encoding == cases[text][0] and p_values[cases[text][1]] < 0.001


def test_thresholds_match_benjamini_hochberg_procedure(spark):
    rng = np.random.default_rng(4)
    strata = {
        "short": rng.random(500) ** 8,
        "long": rng.random(500) ** 2,
        "keys": [0.5, 0.9],
    }
    rows = [(name, float(p)) for name, p_values in strata.items() for p in p_values]
    tokens_df = spark.createDataFrame(rows, "stratum string, p double")
    tokens_df = tokens_df.withColumn("grade", p_value_to_grade(col("p")))
    graded_rows = values(tokens_df, "stratum", "grade")
    expected = {}
    for name in strata:
        grades = sorted(
            (grade for stratum, grade in graded_rows if stratum == name), reverse=True
        )
        for rank, grade in enumerate(grades, start=1):
            if 10 ** (-grade / 20) <= 0.05 * rank / len(grades):
                expected[name] = grade
    assert (
        compute_grade_thresholds(tokens_df, 0.05) == expected
        and expected["short"] < expected["long"]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(make_documents(spark, []))) == []
