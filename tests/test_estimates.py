"""Test that approximate aggregates match exact results within their stated error bounds."""

from collections import Counter

import pytest

from matinee.operators import sketches
from matinee.plans import estimates
from matinee.plans.shared_sql import enriched_ratings_cte, build_statement
from tests import brute_force
from tests.odd_tables import build_edge_case_tables
from tests.support import to_records, run_sql, to_sorted_tuples, write_tables


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def assert_quantile(values: list, percentile: int, estimate: float) -> None:
    assert min(abs(value - estimate) for value in values) < 1e-9
    assert (
        sum(value < estimate - 1e-9 for value in values) / len(values)
        <= percentile / 100 + 0.005
    )
    assert (
        sum(value <= estimate + 1e-9 for value in values) / len(values)
        >= percentile / 100 - 0.005
    )


def test_distinct_counts_per_period(spark, odd_dir):
    facts = brute_force.load_enriched_rows("facts", odd_dir)
    rows_by_period = {
        str(year or "unknown"): rows
        for year, rows in brute_force.group_rows_by(facts, "rating_year").items()
    }
    expected = [
        (
            period,
            len(rows),
            approx_count(len({row["user_id"] for row in rows})),
            approx_count(len({row["movie_id"] for row in rows})),
            approx_count(len({(row["user_id"], row["movie_id"]) for row in rows})),
        )
        for period, rows in sorted({**rows_by_period, "all": facts}.items())
    ]
    assert (
        to_sorted_tuples(estimates.approx_dataset_summary(spark, odd_dir)) == expected
    )


def test_audience_estimates_update_without_rescanning_history(spark, odd_dir, tmp_path):
    history = brute_force.group_rows_by(
        brute_force.load_enriched_rows("facts", odd_dir), "genres"
    )
    feed_rows = to_records(
        run_sql(
            build_statement(enriched_ratings_cte("feed", "rating_feed"), "FROM feed"),
            odd_dir,
        )
    )
    feed = brute_force.group_rows_by(feed_rows, "genres")
    expected = {}
    for genres in {*history, *feed}:
        history_users, feed_users = (
            {row["user_id"] for row in rows[genres]} for rows in (history, feed)
        )
        expected[genres] = [
            approx_count(len(history_users)),
            approx_count(len(feed_users)),
            approx_count(len(history_users | feed_users)),
        ]

    first_run = to_sorted_tuples(
        estimates.approx_raters_by_genre(spark, odd_dir, tmp_path / "out")
    )
    assert {genres: counts for genres, *counts in first_run} == expected
    no_history_dir = write_tables(
        tmp_path / "data", **{**build_edge_case_tables(), "ratings": []}
    )
    assert (
        to_sorted_tuples(
            estimates.approx_raters_by_genre(spark, no_history_dir, tmp_path / "out")
        )
        == first_run
    )


def test_large_audience_estimates_are_accurate_and_ignore_duplicates(spark):
    movie_features = spark.range(1).selectExpr("id AS movie_id", "'Drama' AS genres")

    def build_sketches(start_id: int, end_id: int, repeats: int):
        users = spark.range(start_id, end_id, 1, 3 * repeats)
        ratings = users.selectExpr(
            "id AS user_id", f"explode(array_repeat(0L, {repeats})) AS movie_id"
        )
        return sketches.build_audience_sketches(ratings, movie_features)

    without_duplicates, with_duplicates = (
        to_sorted_tuples(
            sketches.estimate_audience_growth(
                build_sketches(0, 300_000, repeats),
                build_sketches(200_000, 400_000, repeats),
            )
        )
        for repeats in (1, 3)
    )
    assert (
        without_duplicates
        == with_duplicates
        == [
            (
                "Drama",
                approx_count(300_000),
                approx_count(200_000),
                approx_count(400_000),
            )
        ]
    )


def test_activity_quantiles(spark, odd_dir):
    facts = brute_force.load_enriched_rows("facts", odd_dir)
    group_keys = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
    rows = to_sorted_tuples(estimates.approx_activity_quantiles(spark, odd_dir))
    assert len(rows) == len(group_keys) * len(estimates.ACTIVITY_PERCENTS)
    for dimension, percentile, n_groups, value in rows:
        counts = list(Counter(row[group_keys[dimension]] for row in facts).values())
        assert n_groups == len(counts)
        assert_quantile(counts, percentile, value)


def test_error_quantiles(spark, odd_dir):
    predict = brute_force.fit_reference_model(
        brute_force.load_enriched_rows("dev", odd_dir)
    )
    rows_by_rating = brute_force.group_rows_by(
        brute_force.load_enriched_rows("validation", odd_dir), "rating"
    )
    rows = to_sorted_tuples(estimates.approx_error_quantiles(spark, odd_dir))
    assert len(rows) == len(rows_by_rating) * len(estimates.ERROR_PERCENTS)
    for rating, percentile, n, value in rows:
        assert n == len(rows_by_rating[rating])
        assert_quantile(
            [
                abs(min(max(predict(row), 0.5), 5) - rating)
                for row in rows_by_rating[rating]
            ],
            percentile,
            value,
        )
