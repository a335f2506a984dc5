"""Date and time expressions in UTC, independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(instant: Column | str) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_date(instant))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, rounded down, so a difference of -0.5 seconds gives -1."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(20,0)")
    return floor(micros / MICROS_PER_SECOND).cast("long")
