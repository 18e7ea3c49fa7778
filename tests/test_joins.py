"""Test that broadcast, salted and shuffle joins return the same rows."""

import pytest
from pyspark.sql.functions import array, col, expr, lit, repeat, struct

from daybook.operators import joins, skew
from daybook.queries import merges, profiles, quality, reconciliation, runs
from daybook.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    get_max_partition_fraction,
    values,
)


@pytest.fixture
def nothing_fits(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


def test_long_strings_count_toward_broadcast_limit(spark):
    ids_df = spark.range(1000)
    assert joins.fits_broadcast(ids_df.withColumn("text", lit(None).cast("string")))
    assert not joins.fits_broadcast(ids_df.withColumn("text", repeat(lit("ü"), 10_000)))


@pytest.mark.parametrize("nest", [struct, array])
def test_nested_strings_count_toward_broadcast_limit(spark, nest):
    def make_nested_strings(length: int):
        return spark.range(1000).select(
            nest(repeat(lit("x"), length), lit(None)).alias("n")
        )

    assert joins.fits_broadcast(make_nested_strings(10))
    assert not joins.fits_broadcast(make_nested_strings(20_000))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_skewed_keys_across_partitions(spark, nothing_fits, how):
    # A third of the rows share one key in the lookup table; another third have a null key.
    join_key = expr("CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END")
    df = spark.range(18_000, numPartitions=16).withColumn("key", join_key)
    lookup_df = spark.range(0, 18_000, 2).select(col("id").cast("int").alias("key"))

    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert values(joined_df, "id") == values(df.join(lookup_df, "key", how), "id")
        assert get_max_partition_fraction(joined_df) < 0.25


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (runs.run_metrics, runs.RUN_METRICS_SQL),
        (runs.rebuild_from_archive, runs.REBUILD_FROM_ARCHIVE_SQL),
        (merges.upsert_corrections, merges.UPSERT_CORRECTIONS_SQL),
        (profiles.learned_amount_outliers, profiles.LEARNED_AMOUNT_OUTLIERS_SQL),
        (quality.quarantine_resolution, quality.QUARANTINE_RESOLUTION_SQL),
        (reconciliation.history_conflicts, reconciliation.HISTORY_CONFLICTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_broadcast_is_disabled(
    spark, awkward_recording, nothing_fits, monkeypatch, job, statement
):
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 1)
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "24"}):
        assert_matches_sql(job(spark, awkward_recording), statement, awkward_recording)


def test_prefilter_prunes_rows_when_key_hashes_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16 * 100)
    candidates_df = joins.prefilter_by_keys(
        spark.range(20_000), spark.range(0, 20_000, 50), ["id"], 400
    )
    assert set(values(candidates_df, "id")) >= set(range(0, 20_000, 50))
    assert candidates_df.count() < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hashes", [0, 5, 101, 1000], ids=["plain", "bloom", "hashes", "whole"]
)
def test_sparse_join_matches_plain_join_for_every_broadcast_strategy(
    spark, monkeypatch, hashes, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16 * hashes)
    # Both sides have null and duplicate join keys.
    df = spark.range(2000).withColumn("key", expr("nullif(id % 1000, 0)"))
    lookup_df = spark.range(100).selectExpr(
        "nullif(id % 80 * 20, 0) AS key", "string(id) AS label"
    )

    joined_df = joins.sparse_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert values(joined_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (runs.withdraw_run, runs.WITHDRAW_RUN_SQL),
        (merges.upsert_corrections, merges.UPSERT_CORRECTIONS_SQL),
        (quality.quarantine_resolution, quality.QUARANTINE_RESOLUTION_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_bloom_prefilter(
    spark, awkward_recording, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 32)
    monkeypatch.setattr(joins, "_MAX_KEYS_PER_WORD", 1_000_000)
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_sql(job(spark, awkward_recording), statement, awkward_recording)
