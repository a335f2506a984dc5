"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matinee.cli import find_jobs
from matinee.plans import (
    estimates_sql,
    evaluation_sql,
    exploration_sql,
    facts_sql,
    ingest_sql,
    modelling_sql,
    recommending_sql,
    serving_sql,
    splitting_sql,
    study_sql,
)
from matinee.streaming import results_sql
from tests.support import assert_same_rows, parse_utc, run_sql, write_tables

SQL_MODULES = (
    ingest_sql,
    facts_sql,
    splitting_sql,
    exploration_sql,
    estimates_sql,
    modelling_sql,
    evaluation_sql,
    study_sql,
    recommending_sql,
    serving_sql,
    results_sql,
)
JOBS = find_jobs()
STATEMENTS = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}
MAX_CONCURRENT_JOBS = 6

# Each case pairs a job name with the fixture that provides its input tables.
CASES = [
    *((name, "odd_dir") for name in STATEMENTS),
    *(
        (name, "sample_dir")
        for name in (
            "ingest_release",
            "exploration_report",
            "model_scoreboard",
            "recommend",
        )
    ),
    *(
        (name, "tiny_dir")
        for name in (
            "activity_histogram",
            "rating_age_trend",
            "split_balance",
            "recommend",
        )
    ),
    *(
        (name, "empty_dir")
        for name in (
            "dataset_summary",
            "audit_ratings",
            "snapshot_tables",
            "baseline_errors",
        )
    ),
]


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    """Write equal-valued ratings that share no user or movie, so that no split can have test rows."""
    ratings = [(i, i, i, 4.0, parse_utc("2000-01-01")) for i in (1, 2, 3)]
    tables = {
        "ratings": ratings,
        "movies": [(1, "Only (1990)", "")],
        "rating_sheets": [(1, 1, None, None, None)],
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **tables)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Return a future per selected case. Jobs run concurrently because query planning dominates on small tables."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["audit_ratings", "holdout_split", "recommend", "score_requests"]
)
def test_job_matches_reference_sql_with_broadcasts_disabled(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql(STATEMENTS[name], odd_dir))
