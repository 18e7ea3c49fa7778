"""Tests for source targets, repeats and training positions in a curriculum mix."""

from collections import defaultdict

import numpy as np
import pytest

from daybook.llm.curriculum import (
    plan_curriculum,
    assign_schedules_round_robin,
    training_order,
)
from daybook.llm.queries import SCHEDULES, curriculum_mix
from daybook.session import settings
from tests.llm.support import make_documents, load_sample_texts
from tests.support import LARGE_INPUT_CONF, collect_rows


def brute_force_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_on_target(rows: list[tuple]) -> None:
    """Assert that (source, size, source size, target, sampled words) rows meet their targets."""
    by_source = defaultdict(list)
    for source, *metrics in rows:
        by_source[source].append(metrics)
    sizes = {
        source: sum(size for size, *_ in group) for source, group in by_source.items()
    }
    for source, target in brute_force_targets(sizes).items():
        size, source_size, actual_target, sampled = np.array(by_source[source]).T
        assert (source_size == sizes[source]).all() and np.allclose(
            actual_target, target
        )
        assert (sampled <= 3 * size).all() and abs(
            sampled.sum() - target
        ) <= size.max() / 2


def test_sample_corpus_mix_meets_targets_and_is_deterministic(spark, sample_corpus):
    mix = curriculum_mix(spark, sample_corpus)
    assert_on_target(
        collect_rows(mix.select("source", "size", "source_size", "target", "taken"))
    )
    sizes = {
        n: len(text.encode().split())
        for n, text in load_sample_texts(sample_corpus).items()
    }
    baseline = collect_rows(mix)
    assert {doc_id: size for doc_id, size, *_ in baseline} == sizes
    with settings(spark, LARGE_INPUT_CONF):
        assert collect_rows(curriculum_mix(spark, sample_corpus)) == baseline


def test_caps_small_sources_iteratively_and_counts_edge_case_rows(spark):
    counts = {
        "big": 900,
        "Z": 3,
        "a": 60,
        "": 20,
        None: 100,
        "\U0001d4d0": 300,
        "Ａ": 1,
    }
    rows = [
        (n, "w " * (5 + n % 9), source)
        for source, k in counts.items()
        for n in range(k)
    ]
    rows += [
        (1, None, "a"),
        (2, " ", "blank"),
        (None, "w\x0cw", None),
        (7, "w " * 4000, "big"),
    ]
    docs = make_documents(spark, rows + rows[:5])
    planned = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    sampled_expr = "size * size(positions)"
    result = collect_rows(
        planned.selectExpr(
            "source", "size", "source_size", "target", sampled_expr, "lot"
        )
    )
    assert len(result) == len(rows) + 5 and {row[-1] for row in result} == {"theirs"}
    assert_on_target([row[:-1] for row in result])


def test_positions_follow_inverse_cdf_of_schedules(spark):
    weights = {
        "early": [2.0, 0.0],
        "late": [0.0, None, 4.0],
        "flat": [1.0],
        "never": [-1.0, 0.0],
    }
    sources = [*weights, "unscheduled"]
    docs = make_documents(
        spark, ((n, "ten words " * 5, sources[n % 5]) for n in range(1500))
    )
    schedules = spark.createDataFrame(
        weights.items(), "source string, weights array<double>"
    )
    order = collect_rows(
        training_order(plan_curriculum(docs, schedules)).select("position", "source")
    )

    positions = np.array([position for position, _ in order])
    assert len(order) == 1500 and (np.diff(positions) >= 0).all()
    quantiles = (np.arange(500) + 0.5) / 500
    expected_positions = {
        "early": 1 - np.sqrt(1 - quantiles),
        "late": (1 + np.sqrt(quantiles)) / 2,
        "flat": quantiles,
    }
    for name, expected in expected_positions.items():
        assert np.allclose(positions[[source == name for _, source in order]], expected)


def test_single_source_plan_avoids_skew_and_is_independent_of_partition_count(spark):
    docs = make_documents(spark, ((n, "w " * (1 + n % 9), "all") for n in range(6000)))
    schedules = assign_schedules_round_robin(docs, SCHEDULES)
    plans = []
    for num_partitions in (1, 12):
        with settings(
            spark,
            LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            planned = plan_curriculum(docs, schedules, budget=1.5)
            rows = collect_rows(
                planned.selectExpr("doc_id", "positions", "spark_partition_id()")
            )
        assert (
            np.bincount([partition for *_, partition in rows]).max()
            < 2 * len(rows) / num_partitions
        )
        plans.append(sorted(row[:2] for row in rows))
    assert plans[0] == plans[1]


@pytest.mark.parametrize("rows", [[], [(1, "", "a"), (2, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    docs = make_documents(spark, rows)
    planned = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    assert collect_rows(planned.select("target", "positions")) == [(0.0, [])] * len(
        rows
    )
