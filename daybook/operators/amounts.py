"""Per-product amount models, fitted on historical data and used to score new rows.

Each model is a DataFrame with one row per product. It is broadcast only if its measured size is
small enough.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    max_by,
    stddev_pop,
    struct,
    substring_index,
    trim,
    try_divide,
    upper,
)

from daybook.functions.amounts import is_finite
from daybook.operators.joins import lookup_join
from daybook.operators.sketches import estimate_medians


@dataclass(frozen=True)
class _PerProductModel:
    product: str
    amount: str

    def _priced(self, df: DataFrame) -> DataFrame:
        amount = col(self.amount)
        return df.filter(is_finite(amount) & (amount > 0))


class AmountRanges(_PerProductModel):
    """Log-normal model of amounts per product, used to detect amounts in the wrong unit."""

    def fit(self, history_df: DataFrame, min_rows: int = 10) -> DataFrame:
        """Compute log-amount mean and stddev for products with enough sales and varying amounts."""
        log_amount = log(self.amount)
        return (
            self._priced(history_df.dropna(subset=[self.product]))
            .groupBy(self.product)
            .agg(
                count("*").alias("sales"),
                avg(log_amount).alias("log_mean"),
                stddev_pop(log_amount).alias("log_deviation"),
                (F.min(self.amount) < F.max(self.amount)).alias("varies"),
            )
            .filter((col("sales") >= min_rows) & col("varies"))
            .drop("varies")
        )

    def outliers(
        self, df: DataFrame, model_df: DataFrame, threshold: float = 4.0
    ) -> DataFrame:
        """Return rows whose log-amount z-score (``score``) exceeds ``threshold`` in magnitude."""
        z_score = try_divide(log(self.amount) - col("log_mean"), col("log_deviation"))
        scored_df = lookup_join(self._priced(df), model_df, [self.product]).withColumn(
            "score", z_score
        )
        return scored_df.filter(F.abs("score") > threshold).select(*df.columns, "score")


class ExpectedAmounts(_PerProductModel):
    """Model of expected sale amounts, used to suggest values for missing or invalid ones.

    The prediction is the product's median, which minimises the absolute log error. An unseen id
    falls back to the median of the most frequent id that differs only in case, padding or a
    trailing description, and then to the global median.
    """

    def fit(self, history_df: DataFrame) -> DataFrame:
        """Compute the median amount per product, plus the global median under a null product."""
        group_key = explode(array_distinct(array(self.product, lit(None))))
        sales_df = self._priced(history_df).withColumn(self.product, group_key)
        medians_df = estimate_medians(sales_df, self.product, self.amount)
        return medians_df.withColumnRenamed("row_count", "sales")

    def predict(self, df: DataFrame, model_df: DataFrame) -> DataFrame:
        """Add ``expected_amount`` to every row. It is null only if there were no training sales."""
        return self._estimates(df, model_df).select(*df.columns, "expected_amount")

    def evaluate(self, df: DataFrame, model_df: DataFrame) -> DataFrame:
        """Return one row with the mean absolute log error of the model and of a baseline.

        The baseline only matches exact product ids and otherwise predicts the global median.
        """

        def mean_abs_log_error(prediction_col: str) -> Column:
            return avg(F.abs(log(prediction_col) - log(self.amount)))

        return self._estimates(self._priced(df), model_df).agg(
            count("*").alias("scored_rows"),
            mean_abs_log_error("expected_amount").alias("model_error"),
            mean_abs_log_error("baseline_amount").alias("baseline_error"),
        )

    def _estimates(self, df: DataFrame, model_df: DataFrame) -> DataFrame:
        product = col(self.product)
        normalized_id = upper(substring_index(trim(product), " ", 1))
        products_df = model_df.filter(product.isNotNull())
        exact_lookup_df = products_df.select(product, col("median").alias("_by_id"))
        normalized_lookup_df = products_df.groupBy(
            normalized_id.alias("_spelling")
        ).agg(max_by("median", struct("sales", product)).alias("_by_spelling"))
        global_median = model_df.filter(product.isNull()).select("median").scalar()
        joined_df = lookup_join(df, exact_lookup_df, [self.product], "left").withColumn(
            "_spelling", normalized_id
        )
        return lookup_join(
            joined_df, normalized_lookup_df, ["_spelling"], "left"
        ).withColumns(
            {
                "expected_amount": coalesce("_by_id", "_by_spelling", global_median),
                "baseline_amount": coalesce("_by_id", global_median),
            }
        )
