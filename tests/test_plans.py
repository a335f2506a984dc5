"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from matinee.cli import find_jobs
from matinee.operators import joins, ranking
from matinee.operators.joins import (
    estimate_size_bytes,
    colocate_by_key,
    skew_aware_join,
    repartition_small_scan,
)
from matinee.sources.scratch import stage


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("user_rating_stats", {"user_id", "movie_id", "rating"}),
        ("genre_rating_stats", {"movie_id", "rating", "genres"}),
        ("rating_by_age", {"movie_id", "rating", "rated_at", "title"}),
        ("read_ratings", {"line"}),
    ],
)
def test_jobs_prune_columns_push_down_filters_and_avoid_python_udfs(
    spark, sample_dir, name, needed
):
    plan = get_executed_plan(find_jobs()[name](spark, sample_dir))
    schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == needed
    assert "PushedFilters: [IsNotNull" in plan and "Python" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ranking, "stage", lambda df: plans.append(get_executed_plan(df)) or stage(df)
    )
    ranking.top_with_ties(
        spark.range(100).selectExpr("id % 2 AS group", "id"), col("id"), 3, ["group"]
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plans[0])


def test_table_with_size_estimate_above_int64_is_not_broadcast_or_repartitioned(spark):
    ids_df = spark.range(10**15)
    huge_df = ids_df.join(ids_df.selectExpr("id", "id AS copy"), "id")
    assert estimate_size_bytes(huge_df) > 2**63
    assert "Broadcast" not in get_executed_plan(
        skew_aware_join(spark.range(10), huge_df, "id")
    )
    assert repartition_small_scan(huge_df, "id") is huge_df


def test_colocate_by_key_groups_regular_keys_and_spreads_hot_key(spark):
    df = spark.range(0, 60_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    partitioned_df = colocate_by_key(df, "key").select(
        "key", spark_partition_id().alias("task")
    )
    partitions_per_key = dict(
        partitioned_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partitions_per_key.pop(-1) >= 4
    assert sum(count == 1 for count in partitions_per_key.values()) >= 980


def test_dataset_summary_aggregates_pairs_in_bounded_salted_partitions(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_GROUPED_ROWS", 500)
    plan = get_executed_plan(find_jobs()["dataset_summary"](spark, sample_dir))
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(user_id\S+ _salt\S+ (\d+)\)", plan
    )
    assert int(n_partitions) > 20 and not re.search(
        r"hashpartitioning\(user_id\S+ movie_id", plan
    )
