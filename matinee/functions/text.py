"""Parse fields, numbers and years from strings. Malformed input yields null instead of raising an error."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract, split, trim, when

from matinee.functions.stars import is_finite

# The release year appears in the title as four digits in parentheses.
RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)"
IDENTIFIER_PATTERN = "[0-9]{1,18}"
SIGNED_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string, including any line terminators, matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fixed(text: Column | str, separator: str, n_fields: int) -> list[Column]:
    """Split into exactly ``n_fields`` fields. The last holds the remainder, and missing fields are empty strings."""
    fields = split(text, re.escape(separator), n_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(n_fields)]


def parse_identifier(text: Column | str) -> Column:
    """Parse 1 to 18 digits as a long, ignoring surrounding spaces."""
    trimmed = trim(text)
    return when(is_full_match(trimmed, IDENTIFIER_PATTERN), trimmed.try_cast("long"))


def parse_decimal(text: Column | str) -> Column:
    """Parse a plain decimal such as ``4``, ``+3.5`` or ``.5`` as a double, rejecting ``1e3`` and ``NaN``."""
    trimmed = trim(text)
    value = trimmed.try_cast("double")
    return when(
        is_full_match(trimmed, SIGNED_DECIMAL_PATTERN) & is_finite(value), value
    )


def release_year(title: Column | str) -> Column:
    """The first year in parentheses in a title: ``2001: A (1968) (1999)`` gives 1968."""
    return regexp_extract(title, RELEASE_YEAR_PATTERN, 1).try_cast("int")
