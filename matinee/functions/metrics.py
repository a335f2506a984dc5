"""Prediction error metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    length,
    lit,
    rpad,
    sqrt,
    try_divide,
    when,
)


def rmse(prediction: Column) -> Column:
    """Aggregate function: root mean squared error against ``rating``, ignoring rows where either is null."""
    error = prediction - col("rating")
    return sqrt(avg(error * error))


def strict_rmse(prediction: Column) -> Column:
    """Aggregate function: like :func:`rmse`, but null if any prediction is null."""
    return when(count_if(prediction.isNull()) == 0, rmse(prediction))


def bias(prediction: Column) -> Column:
    """Aggregate function: mean signed error, positive when predictions exceed ``rating``."""
    return avg(prediction - col("rating"))


def percent_improvement(baseline_error: Column, new_error: Column) -> Column:
    """Return the percentage reduction in error, or null if the baseline error is zero."""
    return (1 - try_divide(new_error, baseline_error)) * 100


def support(count: Column) -> Column:
    """Bucket a positive count by rounding it down to a power of ten."""
    return rpad(lit("1"), length(count.cast("string")), "0").cast("long")
