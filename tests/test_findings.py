"""Test checks for issues row-level rules miss: low-volume days, key variants and replaced files."""

from datetime import date

from pyspark.sql.functions import lit

from daybook import TRANSACTIONS, Rules
from daybook.operators.duplicates import find_superseded_keys, find_key_variants
from daybook.operators.history import find_low_volume_days
from daybook.operators.layout import to_stored_layout
from tests.support import AS_OF, collect_rows, make_transaction, staged, values


def test_detects_low_volume_relative_to_neighboring_days_within_age_limit(spark):
    high_volume = {
        "2025-05-10": 40,
        "2025-05-11": 19,
        "2025-05-12": 40,
        "2025-05-13": 20,
    }
    high_volume |= {"2025-05-14": 400}
    low_volume = {"2025-01-01": 9, "2025-01-02": 1, "2025-01-03": 9}
    stale = {"2020-01-01": 40, "2020-01-02": 1, "2020-01-03": 40}
    daily_counts = {**high_volume, **low_volume, **stale, None: 1}
    df = staged(
        spark,
        *(
            make_transaction(time=day)
            for day, count in daily_counts.items()
            for _ in range(count)
        )
    )

    flagged_df = find_low_volume_days(
        to_stored_layout(df, TRANSACTIONS), TRANSACTIONS, AS_OF
    )
    assert collect_rows(flagged_df) == [
        (date(2025, 1, 2), 1, 9.0),
        (date(2025, 5, 11), 19, 40.0),
    ]


def test_key_variants_differ_only_by_case_or_padding(spark):
    variant_rows = [
        make_transaction("T1"),
        make_transaction("T1"),
        make_transaction("t1"),
        make_transaction("T1", " c1 "),
    ]
    null_date_rows = [
        make_transaction("Ü2", time=None),
        make_transaction("ü2", time=None),
    ]
    other_rows = [
        make_transaction("T3"),
        make_transaction("T 3"),
        make_transaction("t3", time="2025-05-20"),
        make_transaction(None),
        make_transaction(None, "c1"),
    ]

    variants_df = find_key_variants(
        staged(spark, *variant_rows, *null_date_rows, *other_rows), TRANSACTIONS
    )
    assert values(variants_df, "transaction_id", "spellings", "copies") == [
        ("T1", 3, 4),
        ("Ü2", 2, 2),
    ]


def test_key_is_superseded_when_archive_has_no_valid_row_for_it(spark):
    def make_file_df(file_name: str, *transactions: tuple):
        return staged(spark, *transactions).withColumn("file_name", lit(file_name))

    original_rows = [
        make_transaction(txn_id)
        for txn_id in ("resent", "spoiled", "elsewhere", "dropped")
    ]
    df = (
        make_file_df("a.csv", *original_rows, make_transaction("invalid", amount=None))
        .union(
            make_file_df(
                "a.csv",
                make_transaction("resent", run=2),
                make_transaction("spoiled", amount=-1.0, run=2),
            )
        )
        .union(make_file_df("b.csv", make_transaction("elsewhere")))
        .union(make_file_df("c.csv", make_transaction("emptied", run=2)))
    )
    ingested_files = [
        (1, "a.csv"),
        (2, "a.csv"),
        (1, "b.csv"),
        (2, "c.csv"),
        (3, "c.csv"),
    ]
    files_df = spark.createDataFrame(ingested_files, "run_id bigint, file_name string")

    superseded_df = find_superseded_keys(df, files_df, Rules(TRANSACTIONS, AS_OF))
    expected = [("dropped", 1), ("emptied", 2), ("spoiled", 1)]
    assert values(superseded_df, "transaction_id", "last_run_id") == expected
