"""Parse raw lines and sheet cells into typed columns. Malformed input never fails a job."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    min_by,
    size,
    split,
    struct,
    timestamp_seconds,
    trim,
    when,
)

from matinee.functions.stars import is_on_scale
from matinee.functions.text import (
    IDENTIFIER_PATTERN,
    is_full_match,
    parse_decimal,
    parse_identifier,
    split_fixed,
)

# Dataset releases use the line formats user::movie::rating::seconds and movie::title::genres.
FIELD_SEPARATOR = "::"
RATING_FIELDS = ["user", "movie", "stars", "seconds"]
UNSIGNED_DECIMAL = r"[0-9]+(\.[0-9]+)?"
# The ten rating levels with optional zero padding, matched as text to avoid floating-point rounding.
HALF_STARS = r"0*([1-4](\.[05]0*)?|5(\.0+)?|0\.50*)"
EPOCH_SECONDS = "[0-9]{1,10}"

# Validation rules as (rejection reason, field, pattern). The first failing rule is reported.
FIELD_CHECKS = [
    ("user", "user", IDENTIFIER_PATTERN),
    ("movie", "movie", IDENTIFIER_PATTERN),
    ("rating", "stars", UNSIGNED_DECIMAL),
    ("scale", "stars", HALF_STARS),
    ("time", "seconds", EPOCH_SECONDS),
]
VALID_RATING_LINE = FIELD_SEPARATOR.join(
    f" *{pattern} *"
    for pattern in (IDENTIFIER_PATTERN, IDENTIFIER_PATTERN, HALF_STARS, EPOCH_SECONDS)
)


class ParseResult(NamedTuple):
    """The parsed rows of a file, and its rejected lines with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def parse_rating_lines(lines: DataFrame) -> ParseResult:
    """Validate and parse every ``line`` of a ratings file. Other columns are passed through.

    A single regex validates the whole line; only invalid lines are checked field by field.
    """
    is_valid = is_full_match(col("line"), VALID_RATING_LINE)
    fields = col("fields")
    field_cols = {
        name: trim(get(fields, index)) for index, name in enumerate(RATING_FIELDS)
    }
    split_lines = lines.withColumn("fields", split("line", FIELD_SEPARATOR))

    accepted = split_lines.filter(is_valid).select(
        *[column for column in lines.columns if column != "line"],
        field_cols["user"].try_cast("long").alias("user_id"),
        field_cols["movie"].try_cast("long").alias("movie_id"),
        field_cols["stars"].try_cast("double").alias("rating"),
        timestamp_seconds(field_cols["seconds"].try_cast("long")).alias("rated_at"),
    )
    reason = when(size(fields) != len(RATING_FIELDS), "fields")
    for reason_code, field_name, pattern in FIELD_CHECKS:
        reason = reason.when(
            ~is_full_match(field_cols[field_name], pattern), reason_code
        )
    return ParseResult(
        accepted,
        split_lines.filter(~is_valid).select(*lines.columns, reason.alias("reason")),
    )


def split_movie_lines(lines: DataFrame) -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genres`` to every line. Text fields are preserved verbatim."""
    identifier, title, genres = split_fixed("line", FIELD_SEPARATOR, 3)
    return lines.withColumns(
        {"movie_id": parse_identifier(identifier), "title": title, "genres": genres}
    )


def parse_movie_lines(lines: DataFrame) -> ParseResult:
    """Parse a movies file and deduplicate by ``movie_id``, keeping the first line."""
    split_lines = split_movie_lines(lines)
    movies = (
        split_lines.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(min_by(struct("title", "genres"), "line_no").alias("first"))
        .select("movie_id", "first.*")
    )
    malformed = split_lines.filter("movie_id IS NULL")
    return ParseResult(
        movies, malformed.select(*lines.columns, lit("movie").alias("reason"))
    )


def parse_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Parse the free-text ``rating`` cell as a number and add a validation ``status``.

    The status is ``rated``, ``off_scale`` (the numeric value is kept), ``blank`` or ``unreadable``.
    """
    parsed_rating = col("number")
    status = (
        when(is_on_scale(parsed_rating), "rated")
        .when(parsed_rating.isNotNull(), "off_scale")
        .when(trim("rating") != "", "unreadable")
        .otherwise("blank")
    )
    parsed = sheets.withColumn("number", parse_decimal("rating"))
    return parsed.withColumns({"rating": parsed_rating, "status": status}).drop(
        "number"
    )
