"""Tests for near-duplicate embedding detection against a brute-force all-pairs comparison."""

import math
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pyarrow as pa

from daybook.llm import hyperplanes
from daybook.llm.hyperplanes import near_duplicate_vectors, choose_lsh_params
from daybook.llm.neighbourhoods import across_blocks
from tests.llm.support import min_component_ids, with_clashing_columns
from tests.support import make_arrow_table, assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    valid_rows = sorted(
        (n, label, vector)
        for n, vector, label in rows
        if None not in (n, label, *(vector or [None]))
        and 0 < math.hypot(*vector) < math.inf
    )
    normalized = {
        n: (label, np.array(vector) / math.hypot(*vector))
        for n, label, vector in valid_rows
    }
    edges = [
        (id_a, id_b)
        for (id_a, (label_a, a)), (id_b, (label_b, b)) in combinations(
            normalized.items(), 2
        )
        if (label_a, len(a)) == (label_b, len(b)) and a @ b >= 0.98
    ]
    degrees = Counter(chain(*edges))
    component_ids = min_component_ids(edges)
    return [
        (n, degrees[n], component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, *_ in rows
    ]


def run_near_duplicate_vectors(spark, rows: list[tuple], **options) -> list[tuple]:
    vectors = with_clashing_columns(
        spark.createDataFrame(make_arrow_table(rows, SCHEMA))
    )
    return collect_rows(near_duplicate_vectors(vectors, within="label", **options))


def test_edges_are_counted_once_across_tables_blocks_and_duplicates(spark, either_join):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 16))
    cluster = centres[0] + rng.standard_normal((200, 16)) * rng.uniform(
        0.02, 0.2, (200, 1)
    )
    neighbours = centres[1:] + 0.15 * rng.standard_normal((39, 16))
    # Adjacent points on the circle are just within the cosine similarity threshold.
    circle = [[math.cos(0.199 * step), math.sin(0.199 * step)] for step in range(25)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    extreme = [
        [1e300, 1e299],
        [1e-300, 1e-301],
        [-1.0, 0.0],
        [1.0],
        [2.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = [
        *np.vstack([cluster, centres, neighbours, *[cluster[7]] * 60]).tolist(),
        *circle,
    ]
    rows = [
        (n, vector, 1) for n, vector in enumerate(vectors + invalid + extreme, start=-3)
    ]
    rows += [
        rows[0],
        (None, circle[0], 1),
        (900, circle[0], None),
        (901, circle[0], None),
    ]
    rows += [(902, circle[0], 2), (903, circle[9], 2), (903, circle[1], 2)]

    expected = brute_force_groups(rows)
    assert max(degree for _, degree, *_ in expected) > 100
    assert_same_rows(
        run_near_duplicate_vectors(spark, rows, block_vectors=32), expected
    )


def test_dense_cluster_is_counted_and_compared_only_with_outliers(spark, monkeypatch):
    rng = np.random.default_rng(1)
    tile_row_counts = []
    noise_scale = np.repeat([0.02, 0.19], [600, 6])[:, None]
    cluster = rng.standard_normal(32) + noise_scale * rng.standard_normal((606, 32))
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(cluster.tolist() + cluster[:5].tolist())
    ]

    def across_blocks_spy(*args):
        tiles = across_blocks(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(hyperplanes, "across_blocks", across_blocks_spy)
    assert_same_rows(
        run_near_duplicate_vectors(spark, rows, block_vectors=16),
        brute_force_groups(rows),
    )
    assert 0 < sum(tile_row_counts) < 2 * len(rows)


def test_lsh_bits_increase_with_vector_count_at_fixed_recall():
    collision_prob = 1 - math.acos(0.98) / math.pi
    lsh_params = [
        choose_lsh_params(count, 0.98, 1e-6) for count in (10**3, 10**6, 10**10)
    ]
    assert lsh_params == sorted(set(lsh_params))
    assert all(
        (1 - collision_prob**bits) ** tables <= 1e-6 for bits, tables in lsh_params
    )


def test_empty_input_returns_no_rows(spark):
    assert run_near_duplicate_vectors(spark, []) == []
