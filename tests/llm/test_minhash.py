"""Tests for MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from daybook.llm.jaccard import hash_ranges
from daybook.llm.minhash import CirculantSigner, MinHash, find_near_duplicates
from daybook.llm.neighbourhoods import count_pairwise_overlaps
from daybook.llm.queries import minhash_near_duplicates
from daybook.llm.shingles import shingle_hashes, shingle_sets
from tests.llm.support import (
    make_documents,
    min_component_ids,
    random_words,
    load_sample_texts,
    shingle_set,
    find_similar_pairs,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    component_ids = min_component_ids(find_similar_pairs(rows, shingle_size))
    return [
        (
            n,
            len(shingle_set(text, shingle_size)),
            component_ids.get(n, n),
            component_ids.get(n, n) == n,
        )
        for n, text in rows
    ]


def replace_random_words(words: list[str], seed: int, edits: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), edits)
    return " ".join(
        f"x{seed}" if i in positions else word for i, word in enumerate(words)
    )


def test_signature_uses_circular_shifts_of_second_permutation():
    signer = CirculantSigner(length=40, universe_bits=6, seed=1)
    elements = np.array([0, 17, 63], np.uint64)
    expected = [
        np.roll(signer.shifted, -k)[signer.scatter[elements]].min() for k in range(40)
    ]
    assert signer.sign(elements << 58).tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    signer = CirculantSigner(2000, 20, seed=0)
    words = random_words("long", 4000)
    left, right = (
        shingle_hashes(" ".join(w).encode(), 5) for w in (words[:3000], words[1000:])
    )
    assert (signer.sign(left) == signer.sign(right)).mean() == pytest.approx(
        0.5, abs=0.04
    )


def test_band_count_is_minimal_for_target_false_negative_rate():
    assert (
        (1 - 0.8**5) ** MinHash().bands <= 1e-6 < (1 - 0.8**5) ** (MinHash().bands - 1)
    )


def test_pairwise_overlaps_are_exact_across_multiple_matrix_products():
    words = random_words("wide", 6000)
    texts = [" ".join(words[i : i + 5000]) for i in (0, 400, 1000)] + [
        "a b",
        "A  b",
        "a b a b",
    ]
    overlaps = count_pairwise_overlaps(
        *shingle_sets([text.encode() for text in texts], 3), len(texts)
    )
    sets = [shingle_set(text, 3) for text in texts]
    expected = np.array([[len(a & b) for b in sets] for a in sets])
    assert (np.triu(overlaps, 1) == np.triu(expected, 1)).all()


def test_sample_corpus_groups_match_brute_force(spark, sample_corpus):
    expected = brute_force_groups(list(load_sample_texts(sample_corpus).items()), 4)
    assert not all(is_canonical for *_, is_canonical in expected)
    assert_same_rows(
        collect_rows(minhash_near_duplicates(spark, sample_corpus)), expected
    )


def test_edge_cases_and_clusters_exceeding_block_size_match_brute_force(
    spark, either_join
):
    base_words = random_words("base", 150)
    chain_words = random_words("chain", 400)
    long_words = random_words("very long", 60_000)
    distinct_words = [f"w{n}" for n in range(104)]
    texts = [
        *(None, "", " \t\n", "", "Two Words", "two\x0bwords ", "É", "é", "a b"),
        # Jaccard similarity exactly at the threshold, and just below it.
        *(
            " ".join(distinct_words),
            " ".join(distinct_words[:84]),
            " ".join(distinct_words[21:]),
        ),
        *(" ".join(chain_words[i : i + 100]) for i in range(300, 0, -8)),
        *(
            replace_random_words(base_words, seed, edits=seed % 7)
            for seed in range(120)
        ),
        # Pairs that are similar to each other but far from the cluster centre.
        *(
            replace_random_words(base_words, seed, edits=5) + suffix
            for seed in range(200, 210)
            for suffix in ("", " end")
        ),
        *(" ".join(base_words[:60] + random_words(seed, 25)) for seed in range(40)),
        *(
            " ".join(long_words),
            replace_random_words(long_words, 1, 50),
            " ".join(long_words[:30_000]),
        ),
        *["the same line over and over again"] * 150,
    ]
    rows = list(enumerate(texts, start=-5))
    rows += [
        rows[4],
        rows[20],
        (None, texts[4]),
        (None, None),
        (900, texts[4]),
        (900, texts[-1]),
    ]
    grouped_df = find_near_duplicates(make_documents(spark, rows), block_bytes=40_000)
    assert_same_rows(collect_rows(grouped_df), brute_force_groups(rows, 5))


def test_shingle_shared_by_entire_cluster_is_shuffled_twice_per_batch(spark):
    shared_prefix = " ".join(random_words("common", 20))
    docs_df = make_documents(
        spark, ((n, f"{shared_prefix} own{n}") for n in range(3000))
    )
    members_df = docs_df.selectExpr(
        "doc_id % 2 hood", "doc_id id", "binary(text) text", "9L blocks"
    )
    shuffled_rows = collect_rows(
        hash_ranges(members_df, 5).selectExpr("hood", "explode(hashes)")
    )
    assert Counter(Counter(shuffled_rows).values()) == {1: 3000, 2 * 3: 2 * 16}


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(make_documents(spark, []))) == []
