"""Arithmetic on monetary amounts that ignores NaN and infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def is_finite(amount: Column) -> Column:
    """Check that the amount is neither infinite nor NaN, which Spark orders above infinity."""
    return (amount > -math.inf) & (amount < math.inf)


def finite_or_null(amount: Column) -> Column:
    """Return the amount if it is finite, otherwise null."""
    return when(is_finite(amount), amount)


def finite_or_zero(amount: Column) -> Column:
    """Return the amount if it is finite, otherwise 0."""
    return finite_or_null(amount).otherwise(0.0)


def sum_finite(amount: Column) -> Column:
    """Sum the finite amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(amount)), lit(0.0))
