"""Correctness and shuffle volume tests for operations that scale with the rating history."""

import pytest
from pyspark.sql import DataFrame

from matinee.operators import outcomes, splits
from matinee.operators.factorization import Taste, FactorizationSettings
from matinee.operators.fitting import fit
from matinee.operators.joins import estimate_size_bytes
from matinee.operators.sampling import stage_with_sample_keys
from matinee.sources.small import small_frame
from tests.support import to_sorted_tuples


def collect_with_shuffle_count(df: DataFrame) -> tuple[list[tuple], int]:
    """Collect a DataFrame and return its rows and the total number of shuffle records written."""
    rows = [tuple(row) for row in df.collect()]
    n_shuffled = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            n_shuffled += node.metrics().apply("shuffleRecordsWritten").value()
        children = [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return rows, n_shuffled


def test_finds_holdout_only_ids_without_shuffling_a_record_per_id(spark):
    base_df = spark.range(0, 12_800, 1, 2).selectExpr(
        "id DIV 2 AS user_id", "id % 10 AS movie_id", "id < 5 AS held_out"
    )
    edge_cases = [
        (-1, 63, True),
        (-(2**63), 2**63 - 1, True),
        (None, 64, True),
        (-2, 64, False),
    ]
    df = base_df.union(
        small_frame(spark, edge_cases, "user_id long, movie_id long, held_out boolean")
    )
    rows, n_shuffled = collect_with_shuffle_count(splits._find_holdout_only_ids(df))
    assert sorted(rows) == [
        (False, 63),
        (False, 2**63 - 1),
        (True, -(2**63)),
        (True, -1),
        (True, 0),
        (True, 1),
    ]
    assert 0 < n_shuffled < 200


@pytest.mark.usefixtures("no_broadcasts")
def test_predicting_with_latent_factors_adds_minimal_shuffle_over_baseline(spark):
    ratings_df = spark.range(2100).selectExpr(
        "id", "id % 7 AS user_id", "id % 3 AS movie_id", "3D AS rating"
    )
    ratings_df = ratings_df.selectExpr("*", "2000 AS rating_year")
    movie_features_df = small_frame(
        spark, [(0, "A", 1990)], "movie_id long, genres string, release_year int"
    )
    model = fit(ratings_df.filter("user_id > 0 AND movie_id < 2"), movie_features_df)
    user_factors_df = spark.range(6).selectExpr(
        "id AS user_id", "array(id / 8) AS factors"
    )
    movie_factors_df = spark.range(1, 3).selectExpr(
        "id AS movie_id", "array(double(id)) AS factors"
    )
    predictions_df = Taste(
        FactorizationSettings(length=1), user_factors_df, movie_factors_df
    ).predict(model, ratings_df)
    rows, n_shuffled = collect_with_shuffle_count(
        predictions_df.select("id", "base_pred", "pred")
    )
    assert sorted(rows) == [
        (key, 3.0, 3.0 + (key % 7 % 6) / 8 * (key % 3)) for key in range(2100)
    ]
    assert n_shuffled < 1.1 * collect_with_shuffle_count(model.predict(ratings_df))[1]


@pytest.mark.usefixtures("no_broadcasts")
def test_compute_rank_changes_shuffles_each_input_once(spark):
    previous_df = spark.range(1000).selectExpr(
        "id DIV 10 AS user_id", "int(id % 10) + 1 AS rank", "id % 10 AS movie_id"
    )
    current_df = previous_df.selectExpr(
        "user_id + 1 AS user_id", "rank", "movie_id + 1 AS movie_id", "3D AS pred"
    )
    rows, n_shuffled = collect_with_shuffle_count(
        outcomes.compute_rank_changes(
            current_df, previous_df, spark.range(100).toDF("user_id")
        )
    )
    assert sorted(rows) == [
        (
            user_id,
            rank,
            rank,
            3.0,
            rank + 1 if user_id < 100 and rank < 10 else None,
            user_id == 100,
        )
        for user_id in range(1, 101)
        for rank in range(1, 11)
    ]
    assert n_shuffled <= 2100


def test_ratings_staged_with_sample_keys_use_under_six_bytes_per_row(spark):
    ratings_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS rating_id", "pmod(hash(id), 10) / 2 AS rating"
    )
    assert estimate_size_bytes(stage_with_sample_keys(ratings_df, 1)) < 6 * 100_000
