"""Correctness and skew handling tests for joins, ranks and quantiles."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from matinee.operators import ranking
from matinee.operators.joins import skew_aware_join
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame
from tests.support import to_sorted_tuples

N_ROWS = 60_000


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def table(spark):
    return stage(
        spark.range(-1, 900).selectExpr("nullif(id, -1) AS key", "id * 2 AS doubled")
    )


def make_skewed_df(spark, hot_key: str):
    return spark.range(0, N_ROWS, 1, 16).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id % 1000) AS key"
    )


def test_small_table_is_broadcast(spark, table):
    plan = get_executed_plan(skew_aware_join(make_skewed_df(spark, "7"), table, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_key", ["7", "NULL", "5000"])
def test_shuffle_join_spreads_hot_key_across_partitions(spark, setting, table, hot_key):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined_df = skew_aware_join(
            make_skewed_df(spark, hot_key), table, "key", null_safe=True
        )
        rows = to_sorted_tuples(joined_df.withColumn("task", spark_partition_id()))
    assert [row[0] for row in rows] == list(range(N_ROWS))
    assert all(
        doubled == (-2 if key is None else 2 * key if key < 900 else None)
        for _, key, doubled, _ in rows
    )
    assert np.bincount([partition_id for *_, partition_id in rows]).max() < 0.3 * N_ROWS


def test_top_with_ties_keeps_ties_and_excludes_null_scores(spark):
    df = small_frame(spark, [(5.0,), (5.0,), (5.0,), (4.0,), (None,)], "score double")
    assert (
        to_sorted_tuples(ranking.top_with_ties(df, col("score"), 2)) == [(5.0, 1)] * 3
    )
    assert to_sorted_tuples(ranking.top_with_ties(df, col("score"), 9)) == [
        (4.0, 4),
        *[(5.0, 1)] * 3,
    ]


def test_ranks_within_groups_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, 2, 3]), float(rng.randrange(40)))
        for _ in range(400)
    ]
    ranked = [
        (group, score, 1 + sum(g == group and s > score for g, s in rows))
        for group, score in rows
    ]
    actual = ranking.top_with_ties(
        small_frame(spark, rows, "group long, score double"), col("score"), 5, ["group"]
    )
    assert sorted(map(repr, to_sorted_tuples(actual))) == sorted(
        repr(row) for row in ranked if row[2] <= 5
    )


def test_row_positions_are_consecutive_across_partitions(spark, setting):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df = ranking.with_row_position(spark.range(1000), desc("id"))
    assert to_sorted_tuples(numbered_df) == [(i, 999 - i) for i in range(1000)]


@pytest.mark.parametrize("max_levels", [3, 1000])
@pytest.mark.parametrize(
    "values", [[4.0], [1.0, 2.0], [0.1 * (n * n % 37) for n in range(102)]]
)
def test_distribution_is_exact_for_low_and_high_cardinality(
    spark, monkeypatch, values, max_levels
):
    monkeypatch.setattr(ranking, "MAX_LEVELS", max_levels)
    distribution = ranking.Distribution(
        small_frame(spark, enumerate(values), "id long, x double"), "x", "id"
    )
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    assert distribution.quantiles(probabilities) == pytest.approx(
        np.quantile(values, probabilities)
    )
    counts = np.bincount(np.searchsorted([1.0, 2.5], values), minlength=3)
    assert distribution.counts_between([1.0, 2.5]) == counts.tolist()
