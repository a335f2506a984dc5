"""Edge case tests for the column expressions."""

from datetime import date
from hashlib import md5

import pytest
from pyspark.sql.functions import array, col, lit, timestamp_seconds

from matinee.functions import dates, lottery, metrics, stars, text, vectors
from matinee.functions.literals import double
from matinee.sources.small import small_frame
from tests.support import parse_utc

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to a list of values and collects the results."""

    def evaluate(function, values, data_type):
        df = small_frame(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return evaluate


def test_is_finite_rejects_null_nan_and_infinity(apply):
    assert (
        apply(stars.is_finite, [3.5, -1.0, None, NAN, INFINITY, -INFINITY], "double")
        == [True] * 2 + [False] * 4
    )


def test_is_on_scale_accepts_only_half_star_steps_in_range(apply):
    assert (
        apply(stars.is_on_scale, [0.5, 5.0, 3.5, 0.0, 5.5, 3.7, NAN], "double")
        == [True] * 3 + [False] * 4
    )


def test_clamp_preserves_null(apply):
    assert apply(stars.clamp, [5.3, 0.2, 3.3, None], "double") == [5.0, 0.5, 3.3, None]


def test_round_to_step_rounds_ties_to_whole_star(apply):
    assert apply(stars.round_to_step, [3.25, 3.75, 3.26, 0.74], "double") == [
        3.0,
        4.0,
        3.5,
        0.5,
    ]


def test_release_year_is_the_first_four_ascii_digits_in_parentheses(apply):
    titles = [
        "2001: A (1968) (1999)",
        "A (2010-2013)",
        "No year",
        "A (１９９４)",
        "(12345) (0042)",
        None,
    ]
    assert apply(text.release_year, titles, "string") == [
        1968,
        None,
        None,
        None,
        42,
        None,
    ]


def test_split_fixed_keeps_remainder_and_pads_missing_fields(apply):
    actual = apply(
        lambda x: array(*text.split_fixed(x, "::", 3)),
        ["1::a::b::c", "1::a", "1:::a::b", ""],
        "string",
    )
    assert actual == [
        ["1", "a", "b::c"],
        ["1", "a", ""],
        ["1", ":a", "b"],
        ["", "", ""],
    ]


def test_parse_identifier_accepts_up_to_eighteen_unsigned_digits(apply):
    texts = [" 007 ", "9" * 18, "9" * 19, "-1", "+1", "1.0", "", "1\n", "\t1"]
    assert apply(text.parse_identifier, texts, "string") == [7, 10**18 - 1] + [None] * 7


def test_parse_decimal_accepts_only_plain_decimal_notation(apply):
    texts = [
        ".5",
        "4.",
        " +3 ",
        "-1",
        "3,5",
        "4/5",
        "NaN",
        "1e1",
        "4d",
        ".",
        "9" * 400,
        None,
    ]
    assert (
        apply(text.parse_decimal, texts, "string") == [0.5, 4.0, 3.0, -1.0] + [None] * 8
    )


def test_calendar_fields_use_utc_regardless_of_session_timezone(apply):
    timestamps = [
        parse_utc("1999-12-31T23:59:59"),
        parse_utc("2000-01-01"),
        parse_utc("1969-12-31T23:59:59.5"),
        None,
    ]
    assert apply(dates.utc_year, timestamps, "timestamp") == [1999, 2000, 1969, None]
    assert apply(dates.utc_date, timestamps[:1], "timestamp") == [date(1999, 12, 31)]


def test_whole_seconds_between_rounds_down(apply):
    ends = [
        parse_utc("1970-01-01T00:00:01.9"),
        parse_utc("1969-12-31T23:59:59.5"),
        None,
    ]
    start = timestamp_seconds(lit(0))
    assert apply(
        lambda end: dates.whole_seconds_between(start, end), ends, "timestamp"
    ) == [1, -1, None]


def test_support_rounds_down_to_power_of_ten(apply):
    assert apply(metrics.support, [1, 9, 10, 999, 1000, 10**15 - 1], "long") == [
        1,
        1,
        10,
        100,
        1000,
        10**14,
    ]


def test_percent_improvement_is_null_for_zero_baseline(apply):
    assert apply(
        lambda baseline: metrics.percent_improvement(baseline, lit(1.0)),
        [2.0, 0.0],
        "double",
    ) == [50.0, None]


def test_strict_rmse_is_null_when_a_prediction_is_missing(spark):
    df = small_frame(
        spark, [(3.0, 4.0), (3.0, 2.0), (3.0, None)], "rating double, pred double"
    )
    pred = col("pred")
    assert tuple(
        df.agg(
            metrics.rmse(pred), metrics.strict_rmse(pred), metrics.bias(pred)
        ).first()
    ) == (1, None, 0)


def test_sampling_key_is_prefix_of_seeded_digest(spark):
    row = (
        small_frame(spark, [(-42,)], "rating_id long")
        .select(lottery.sampling_digest(3), lottery.sampling_key(3))
        .first()
    )
    digest = md5(b"3:-42").hexdigest()
    assert tuple(row) == (digest, int(digest[:8], 16))


def test_l2_normalize_leaves_zero_vector_unchanged(apply):
    actual = apply(
        lambda _: vectors.l2_normalize("x", 2),
        [[3.0, -4.0], [0.0, 0.0]],
        "array<double>",
    )
    assert actual == [[0.6, -0.8], [0.0, 0.0]]


@pytest.mark.parametrize("value", [0.1 + 0.2, -1e-300, 340, None])
def test_double_literal_preserves_full_precision(spark, value):
    assert spark.range(1).select(double(value)).first()[0] == value
