"""Tests for the query plan and partitioning properties that jobs rely on at scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, current_date, lit, md5, when

from daybook import TRANSACTIONS
from daybook.operators import joins, skew
from daybook.operators.dedup import deduplicate
from daybook.operators.duplicates import find_shared_ids
from daybook.operators.layout import with_day_key
from daybook.operators.reconcile import row_outcomes
from daybook.operators.screen import prefilter_history
from daybook.operators.skew import with_group_min
from daybook.plans import journal, merge
from daybook.queries import duplicates, quality, runs
from daybook.queries.reconciliation import ROW_DISPOSITION_SQL
from daybook.queries.recording import RecordedDataset, batch_rules
from daybook.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    get_max_partition_fraction,
    make_transaction,
    staged,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (quality.filter_stale, "LessThan(transaction_date"),
        (quality.stale_records, "LessThan(transaction_date"),
        (quality.filter_negative, "LessThan(amount"),
        (quality.quarantine_review_sample, "IsNull(customer_id)"),
    ],
)
def test_rule_predicates_are_pushed_down(
    spark, awkward_recording, plan_of, job, pushed
):
    assert pushed in plan_of(job(spark, awkward_recording), "formatted")


def test_deduplicate_partially_aggregates_before_single_shuffle(spark, plan_of):
    plan = plan_of(deduplicate(staged(spark, make_transaction()), TRANSACTIONS))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_min" in pre_shuffle_plan


def test_merge_prunes_partitions_and_reads_only_key_columns(store, plan_of):
    days = ["2025-05-19", "2025-05-20", "2025-05-21", None]
    merge.merge(
        store.cleaned,
        staged(store.spark, *(make_transaction(time=d) for d in days)),
        TRANSACTIONS,
    )
    batch_df = staged(store.spark, make_transaction("T2"), make_transaction(time=None))

    candidates_df = merge.read_candidate_matches(
        store.cleaned, with_day_key(batch_df, TRANSACTIONS)
    )
    assert len(candidates_df.inputFiles()) == 2
    assert values(candidates_df, "transaction_date") == [None]
    plan = plan_of(
        merge.select_rows_to_insert(store.cleaned, batch_df, TRANSACTIONS), "formatted"
    )
    assert "ReadSchema: struct<transaction_id:string,customer_id:string>" in plan


def test_large_batch_is_shuffled_once_and_not_broadcast(store, plan_of, monkeypatch):
    batch_df = staged(store.spark, make_transaction("T1"), make_transaction("T2"))
    merge.merge(store.cleaned, batch_df, TRANSACTIONS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16)

    with settings(store.spark, LARGE_INPUT_CONF):
        plan = plan_of(
            merge.select_rows_to_insert(store.cleaned, batch_df, TRANSACTIONS)
        )
    assert "Broadcast" not in plan
    assert plan.count("Exchange") == 2


def test_history_is_prefiltered_by_key_for_late_rows_in_large_batch(store, monkeypatch):
    def make_day_rows(day: int, num_keys: int) -> list[tuple]:
        return [
            make_transaction(f"T{n}", time=f"2025-05-{day:02}") for n in range(num_keys)
        ]

    history_rows = [row for day in range(1, 7) for row in make_day_rows(day, 50)]
    merge.merge(store.cleaned, staged(store.spark, *history_rows), TRANSACTIONS)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 16 * 20)
    late_rows = [row for day in range(1, 6) for row in make_day_rows(day, 2) * 30]
    batch_df = with_day_key(
        staged(store.spark, *late_rows, *make_day_rows(6, 40), *make_day_rows(7, 500)),
        TRANSACTIONS,
    )

    table = store.cleaned
    prefiltered_df = prefilter_history(table.read(), batch_df, table.key, table.day)
    for candidates_df in (
        merge.read_candidate_matches(table, batch_df),
        prefiltered_df,
    ):
        assert values(candidates_df.groupBy(table.day).count(), "count") == [2] * 5 + [
            50
        ]


def test_load_decisions_shuffle_batch_once(store, plan_of):
    df = staged(store.spark, make_transaction("T1"), make_transaction("T2"))
    merge.merge(store.cleaned, df, TRANSACTIONS)
    flagged_df = df.withColumns(
        {"as_of": current_date(), "loadable": batch_rules().is_valid}
    )
    with settings(store.spark, LARGE_INPUT_CONF):
        plan = plan_of(journal.compute_load_decisions(store, flagged_df))
    # One shuffle for the batch and one for the table's existing keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_skew_handling_preserves_load_results(spark, awkward_recording, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 3)
    monkeypatch.setattr(skew, "task_count", lambda _: 250)
    result_df = runs.scheduled_loads(spark, awkward_recording)
    assert_matches_sql(result_df, runs.SCHEDULED_LOADS_SQL, awkward_recording)


def test_merge_writes_many_files_for_skewed_partition_and_one_for_small_partition(
    store,
):
    day = when(col("id") % 100 == 0, "2025-05-19").otherwise("2025-05-20")
    df = store.spark.range(40_000, numPartitions=16).select(
        *(
            md5(col("id").cast("string")).alias(name)
            for name in list(TRANSACTIONS.columns)[:3]
        ),
        lit(1.0).alias("amount"),
        concat(day, lit("T10:00:00Z")).cast("timestamp").alias("transaction_date"),
    )
    with settings(
        store.spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        merge.merge(store.cleaned, df, TRANSACTIONS)

    file_counts_df = (
        store.cleaned.files(store.cleaned.day_folders())
        .groupBy("transaction_date")
        .count()
    )
    (_, small_day_file_count), (_, large_day_file_count) = values(
        file_counts_df, "transaction_date", "count"
    )
    assert small_day_file_count == 1
    assert large_day_file_count >= 6


def test_group_min_spreads_skewed_group_across_partitions(spark):
    df = spark.range(5, 4005).withColumn("group", (col("id") > 0).cast("int"))
    with settings(spark, LARGE_INPUT_CONF):
        result_df = with_group_min(df, ["group"], "id", col("id"), "lowest")
        assert values(result_df, "lowest") == [5] * 4000
        assert get_max_partition_fraction(result_df) < 0.2


def test_row_outcomes_spreads_duplicates_across_partitions(store):
    df = staged(store.spark, *[make_transaction()] * 8000).repartition(64)
    with settings(store.spark, LARGE_INPUT_CONF):
        outcomes_df = row_outcomes(df, store.cleaned.read(), batch_rules())
        assert values(outcomes_df, "outcome") == ["duplicate"] * 7999 + ["loaded"]
        assert get_max_partition_fraction(outcomes_df) < 0.3


def test_skew_handling_preserves_row_outcomes(spark, awkward_recording, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 3)
    dataset = RecordedDataset(spark, awkward_recording)
    df = dataset.staged().repartition(5)
    with settings(spark, {"spark.sql.shuffle.partitions": "250"}):
        outcomes_df = row_outcomes(df, dataset.history(), batch_rules())
    assert_matches_sql(outcomes_df, ROW_DISPOSITION_SQL, awkward_recording)


@pytest.mark.parametrize("ids", [500, 2000])
def test_find_shared_ids_bounds_partition_size_as_input_grows(store, monkeypatch, ids):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    transactions = (
        make_transaction(f"T{n}", customer)
        for n in range(ids)
        for customer in ("C1", "C2")
    )
    df = staged(store.spark, *transactions)
    shared_ids_df = find_shared_ids(
        store.cleaned.read(), df, TRANSACTIONS, "transaction_id", "customer_id"
    )
    assert values(shared_ids_df, "owner_count") == [2] * ids
    assert get_max_partition_fraction(shared_ids_df) * ids < 100


def test_skew_handling_preserves_owner_counts(spark, awkward_recording, monkeypatch):
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 3)
    monkeypatch.setattr(skew, "task_count", lambda _: 250)
    reused_ids_df = duplicates.reused_transaction_ids(spark, awkward_recording)
    assert_matches_sql(
        reused_ids_df, duplicates.REUSED_TRANSACTION_IDS_SQL, awkward_recording
    )
