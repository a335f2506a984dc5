"""Validation, clamping and rounding for the rating scale of 0.5 to 5 stars in steps of 0.5."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnotnull, least, lit, rint, when

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
N_RATING_LEVELS = 10


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return isnotnull(value) & (F.abs(value) < float("inf"))


def is_on_scale(value: Column) -> Column:
    """Return whether the value is one of the ten valid rating levels."""
    return value.between(MIN_RATING, MAX_RATING) & (value % RATING_STEP == 0)


def clamp(value: Column, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def round_to_step(value: Column, step: float = RATING_STEP) -> Column:
    """Round to the nearest multiple of ``step``, with ties to even: 3.25 gives 3, 3.75 gives 4."""
    return rint(value / step) * step
