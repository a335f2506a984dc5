"""Arithmetic on short ``array<double>`` columns of a known length.

The sums are written out term by term, because Spark compiles plain arithmetic but interprets its
higher-order array functions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, sqrt, when


def dot(left: str, right: str, dim: int) -> Column:
    """Return the dot product of two vector columns, or null if either is null."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(dim)))


def distance(left: str, right: str, dim: int) -> Column:
    """Return the Euclidean distance between two vector columns."""
    return sqrt(
        expr(" + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(dim)))
    )


def l2_normalize(vector: str, dim: int) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are returned unchanged."""
    norm = sqrt(dot(vector, vector, dim))
    scaled = array(*[col(vector)[i] / norm for i in range(dim)])
    return when(norm > 0, scaled).otherwise(col(vector))
