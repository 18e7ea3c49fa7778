"""Test sketches, sampling and amount models against exact results."""

import bisect
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from daybook import TRANSACTIONS, Rules
from daybook.operators import sketches
from daybook.operators.amounts import AmountRanges, ExpectedAmounts
from daybook.operators.key_screen import probe_bloom_filter
from daybook.operators.layout import with_day_key
from daybook.operators.quality import sample_violations
from daybook.plans import learning
from daybook.queries import merges, profiles, quality, sql
from tests.support import (
    AS_OF,
    read_files_recursively,
    collect_rows,
    run_sql,
    make_transaction,
    staged,
    values,
)


@pytest.fixture(params=["awkward_recording", "sample_recording"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        f"""SELECT run_id, count(*), count(DISTINCT customer_id), count(DISTINCT ({sql.KEY}))
        FROM staged_transactions GROUP BY ROLLUP (run_id)""",
        folder,
    )
    result = {
        run_id: counts
        for run_id, *counts in collect_rows(
            profiles.approx_distinct_counts(spark, folder)
        )
    }

    assert len(result) == len(exact)
    for run_id, row_count, *distinct_counts in exact:
        assert result[run_id][0] == row_count
        assert result[run_id][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    _, exact = run_sql(
        """SELECT run_id, list(amount ORDER BY amount) FROM staged_transactions
        WHERE isfinite(amount) GROUP BY run_id""",
        folder,
    )
    result = {
        run_id: stats
        for run_id, *stats in collect_rows(
            profiles.approx_amount_quantiles(spark, folder)
        )
    }

    assert len(result) == len(exact)
    for run_id, amounts in exact:
        count, *estimates = result[run_id]
        assert count == len(amounts)
        for quantile, estimate in zip((0.01, 0.5, 0.99), estimates, strict=True):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    count = 3_000_017
    permuted_amount = (col("id") * 7919 % count).cast("double").alias("amount")
    df = spark.range(count, numPartitions=40).select(
        permuted_amount, lit(1).alias("run_id")
    )
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}

    ((_, actual_count, *estimates),) = collect_rows(
        sketches.estimate_quantiles(df, "amount", quantiles)
    )
    assert actual_count == count
    assert estimates == pytest.approx(
        [q * count for q in quantiles.values()], abs=0.001 * count
    )


def test_medians_are_accurate_for_any_spread_and_exact_for_small_or_constant_groups(
    spark,
):
    rng = random.Random(5)
    exact_cases = {
        "one": [3.0],
        "two": [1.0, 900.0],
        "same": [0.1] * 9,
        None: [5e-324, 1e308, 1.7e308],
    }
    wide = [rng.lognormvariate(3, 2) for _ in range(5000)]
    narrow = [1000 + rng.random() for _ in range(5001)]
    amounts = {**exact_cases, "wide": wide, "narrow": narrow}
    df = staged(
        spark,
        *(
            make_transaction(product=p, amount=a)
            for p, product_amounts in amounts.items()
            for a in product_amounts
        ),
    )

    result = collect_rows(sketches.estimate_medians(df, "product_id", "amount"))
    assert {product: count for product, count, _ in result} == {
        p: len(amounts[p]) for p in amounts
    }
    for product, _, median in result:
        tolerance = {"wide": 0.01, "narrow": 0.0001}.get(product, 0)
        assert math.isclose(
            median, statistics.median(amounts[product]), rel_tol=tolerance
        )


def test_frequent_values_threshold_is_inclusive(spark):
    customers = [
        *["A"] * 100,
        *[""] * 99,
        *[None] * 5000,
        *(f"C{n}" for n in range(9801)),
    ]
    random.Random(1).shuffle(customers)
    df = staged(spark, *(make_transaction(customer=customer) for customer in customers))
    assert collect_rows(sketches.find_frequent_values(df, "customer_id", 0.01)) == [
        ("A", 100)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    _, exact = run_sql(
        f"WITH {sql.STAGED_CTE} SELECT DISTINCT {sql.DAY_KEY}, {sql.is_stored('s')} FROM staged s",
        folder,
    )
    result = collect_rows(merges.approx_stored_key_screen(spark, folder))
    maybe_stored_by_key = {row[:3]: row[3] for row in result}

    confusion_matrix = Counter((row[3], maybe_stored_by_key[row[:3]]) for row in exact)
    assert len(result) == len(exact)
    assert confusion_matrix[True, True] > 0
    assert set(confusion_matrix) <= {(True, True), (False, True), (False, False)}
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_saved_bloom_filter_is_compact_and_matches_all_stored_keys(store):
    history_df = with_day_key(
        staged(store.spark, *(make_transaction(f"T{n}") for n in range(20_000))),
        TRANSACTIONS,
    )
    learning.build_key_bloom_filter(store, history_df)

    assert (
        sum(map(len, read_files_recursively(store.root, "*.parquet").values()))
        < 4 * 20_000
    )
    bloom_filter = learning.load_model(store, learning.STORED_KEYS)
    probed_df = probe_bloom_filter(history_df, TRANSACTIONS.day_key, bloom_filter)
    assert set(values(probed_df, "maybe_stored")) == {True}


def test_sample_has_up_to_twenty_distinct_violations_per_run_and_rule(spark, folder):
    _, violations = run_sql(
        f"""WITH {sql.STAGED_CTE}, plain AS (SELECT * REPLACE (amount + 0.0 AS amount) FROM staged)
        SELECT *, 'null_records' FROM plain WHERE {sql.HAS_NULL}
        UNION SELECT *, 'negative_amount' FROM plain WHERE amount < 0""",
        folder,
    )
    population_sizes = Counter(row[5:] for row in violations)
    sample = collect_rows(quality.quarantine_review_sample(spark, folder))

    distinct_rows = {repr(row[:7]) for row in sample}
    assert len(distinct_rows) == len(sample)
    assert distinct_rows <= set(map(repr, violations))
    expected_sizes = {
        (*group, size): min(size, 20) for group, size in population_sizes.items()
    }
    assert Counter(row[5:] for row in sample) == expected_sizes


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    invalid_rows = [
        make_transaction(f"T{n}", amount=None, run=run_id)
        for run_id in range(300)
        for n in range(10)
    ]
    rules = Rules(TRANSACTIONS, AS_OF)

    def draw_sample(df):
        return values(sample_violations(df, rules, size=5), "run_id", "transaction_id")

    sample = draw_sample(staged(spark, *invalid_rows))
    assert sample == draw_sample(
        staged(spark, *reversed(invalid_rows), *invalid_rows[::10]).repartition(3)
    )
    selection_counts = Counter(txn_id for _, txn_id in sample)
    assert len(selection_counts) == 10
    assert all(110 < count < 190 for count in selection_counts.values())


def test_outlier_detection_requires_ten_sales_per_product_and_nonzero_spread(spark):
    amounts_by_product = {
        "usual": [9.0, 11.0] * 5,
        "rare": [9.0, 11.0] * 4 + [10.0, -1.0],
        "flat": [10.0] * 12,
    }
    history_df = staged(
        spark,
        *(
            make_transaction(product=p, amount=a)
            for p, product_amounts in amounts_by_product.items()
            for a in product_amounts
        ),
    )
    amounts = [0.1, 10.0, 1000.0, 0.0, math.inf, math.nan, None]
    df = staged(
        spark,
        *(
            make_transaction(product=p, amount=a)
            for p in [*amounts_by_product, None]
            for a in amounts
        ),
    )

    ranges = AmountRanges("product_id", "amount")
    outliers_df = ranges.outliers(df, ranges.fit(history_df))
    assert values(outliers_df, "product_id", "amount") == [
        ("usual", 0.1),
        ("usual", 1000.0),
    ]


def test_expected_amounts_match_or_beat_median_baseline_on_held_out_rows(
    spark, sample_recording
):
    _, product_amounts = run_sql(
        """SELECT product_id, list(amount) FROM cleaned_history
        WHERE isfinite(amount) AND amount > 0 GROUP BY product_id""",
        sample_recording,
    )
    medians = {
        product: statistics.median(amounts)
        for product, amounts in product_amounts
        if product is not None
    }
    global_median = statistics.median(
        amount for _, amounts in product_amounts for amount in amounts
    )

    result_df = profiles.learned_expected_amounts(spark, sample_recording)
    predictions = collect_rows(
        result_df.select("product_id", "amount", "expected_amount")
    )
    assert all(0 < expected < math.inf for *_, expected in predictions)
    labeled_rows = [row for row in predictions if 0 < (row[1] or 0) < math.inf]
    model_error = statistics.fmean(
        abs(math.log(expected / amount)) for _, amount, expected in labeled_rows
    )
    baseline_error = statistics.fmean(
        abs(math.log(medians.get(p, global_median) / a)) for p, a, _ in labeled_rows
    )
    assert model_error <= baseline_error


def test_unseen_products_fall_back_to_id_variant_then_global_estimate(store, caplog):
    caplog.set_level("INFO", "daybook")
    product_amounts = [
        ("P1", 2.0),
        ("P1", 4.0),
        ("P2", 50.0),
        (None, 60.0),
        (None, 70.0),
        ("P1", math.nan),
    ]
    history_df = staged(
        store.spark,
        *(make_transaction(product=p, amount=a) for p, a in product_amounts),
    )
    expected = {"P1": 3.0, " p1": 3.0, "P1 large pack": 3.0, "P9": 50.0, None: 50.0}
    holdout_df = staged(
        store.spark,
        *(make_transaction(product=p, amount=a) for p, a in expected.items()),
    )

    estimator = ExpectedAmounts("product_id", "amount")
    learning.train_expected_amount_model(store, history_df, holdout_df, estimator)
    model = learning.load_model(store, learning.EXPECTED_AMOUNTS)

    unlabeled_df = holdout_df.withColumn("amount", lit(None).cast("double"))
    predictions = values(
        estimator.predict(unlabeled_df, model), "product_id", "expected_amount"
    )
    assert dict(predictions) == expected
    assert "error on 5 rows: 0.0, baseline 1.12" in caplog.text
    empty_model = estimator.fit(history_df.limit(0))
    assert (
        values(estimator.predict(holdout_df, empty_model), "expected_amount")
        == [None] * 5
    )
