"""Typed literals for nullable numbers, such as the mean of an empty set of ratings."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_sql(value: float | None) -> str:
    """Return the SQL for an exact double literal. A bare ``0.25`` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double(value: float | None) -> Column:
    """Return ``value`` as a double literal column, or a typed null if it is ``None``."""
    return expr(double_sql(value))


def double_array_sql(values: Iterable[float | None]) -> str:
    """Return the SQL for an array of exact double literals."""
    return f"array({', '.join(map(double_sql, values))})"
