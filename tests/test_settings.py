"""Tests for feed configuration, required columns and the shared checkpoint directory."""

import dataclasses
import json
from types import SimpleNamespace

import pytest

from daybook import TRANSACTIONS, Feed, MissingColumnsError, Store
from daybook.operators.columns import conform_to_schema, require_columns
from daybook.session import materialize, qualify_path, new_scratch_path, tune_session
from daybook.sources.landing import csv_schema
from tests.support import at, make_transaction, staged, values


def test_feed_config_round_trips_through_json():
    assert Feed.from_json(json.dumps(dataclasses.asdict(TRANSACTIONS))) == TRANSACTIONS


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"critical": ("shop",)}, "undeclared columns: shop"),
        ({"key": ("customer_id",)}, "must include the time"),
        ({"key": ("amount", "transaction_date")}, "must not include the amount"),
        ({"amount": "product_id"}, "must be declared as double"),
    ],
)
def test_invalid_feed_config_is_rejected(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        dataclasses.replace(TRANSACTIONS, **change)


def test_csv_schema_preserves_column_order_and_rejects_unsupported_types():
    assert csv_schema({"b": "double", "a": "string"}) == "`b` double, `a` string"
    with pytest.raises(ValueError, match=r"quantity \(int\)"):
        csv_schema({"id": "string", "quantity": "int"})


def test_require_columns_ignores_order_and_extras_but_is_case_sensitive(spark):
    df = staged(spark, make_transaction())
    require_columns(df.select(*reversed(df.columns)), TRANSACTIONS.columns)

    invalid_df = df.drop("product_id").withColumnRenamed("amount", "Amount")
    with pytest.raises(MissingColumnsError) as exc_info:
        require_columns(invalid_df, TRANSACTIONS.columns)
    assert exc_info.value.missing == ["product_id", "amount"]


def test_timestamp_ntz_is_read_as_utc_even_in_session_dst_gap(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-09-29 02:30:00.000001' AS ts")
    assert values(conform_to_schema(df, {"ts": "timestamp"}), "ts") == [
        at("2024-09-29 02:30:00.000001")
    ]


def test_tune_session_applies_defaults_without_overriding_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    tune_session(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(staged(spark, make_transaction()))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_relative_checkpoint_dir_uses_path_resolved_by_spark():
    context = SimpleNamespace(
        getCheckpointDir=lambda: "hdfs://names/user/etl/scratch/1"
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "scratch"}, sparkContext=context
    )
    assert new_scratch_path(session, "table").startswith(
        "hdfs://names/user/etl/scratch/1/table-"
    )


def test_unqualified_paths_use_default_filesystem(spark):
    spark.conf.set("fs.defaultFS", "hdfs://names:8020")
    try:
        assert qualify_path(spark, "/feeds/") == "hdfs://names:8020/feeds"
        assert qualify_path(spark, "file:/feeds") == "file:/feeds"
    finally:
        spark.conf.unset("fs.defaultFS")
    with pytest.raises(ValueError, match="absolute"):
        Store(spark, "feeds")
