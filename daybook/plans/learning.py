"""Train models on historical data once and persist them in the store for later batches."""

import logging

from pyspark.sql import DataFrame

from daybook.operators.amounts import AmountRanges, ExpectedAmounts
from daybook.operators.key_screen import build_bloom_filter
from daybook.sources.store import Store

log = logging.getLogger(__name__)

AMOUNT_RANGES = "amount_ranges"
EXPECTED_AMOUNTS = "expected_amounts"
STORED_KEYS = "stored_keys"


def load_model(store: Store, name: str) -> DataFrame:
    """Load the latest model saved under ``name``, which is one of this module's constants."""
    return store.spark.read.parquet(f"{store.root}/models/{name}")


def train_amount_range_model(
    store: Store, history_df: DataFrame, estimator: AmountRanges
) -> DataFrame:
    """Fit and save the typical amount range for each product."""
    return _save_model(store, AMOUNT_RANGES, estimator.fit(history_df))


def train_expected_amount_model(
    store: Store,
    history_df: DataFrame,
    holdout_df: DataFrame,
    estimator: ExpectedAmounts,
) -> DataFrame:
    """Fit and save the expected amount model, and log its error on the holdout set."""
    model_df = _save_model(store, EXPECTED_AMOUNTS, estimator.fit(history_df))
    row_count, model_error, baseline_error = estimator.evaluate(
        holdout_df, model_df
    ).first()
    log.info(
        "mean absolute log error on %d rows: %s, baseline %s",
        row_count,
        model_error,
        baseline_error,
    )
    return model_df


def build_key_bloom_filter(store: Store, history_df: DataFrame) -> DataFrame:
    """Build and save a Bloom filter of the day keys in ``history_df``."""
    return _save_model(
        store, STORED_KEYS, build_bloom_filter(history_df, store.feed.day_key)
    )


def _save_model(store: Store, name: str, model_df: DataFrame) -> DataFrame:
    stage = store.stage(f"models/{name}", dict(model_df.dtypes))
    stage.replace(model_df)
    return stage.read()
