"""Approximate aggregates from fixed-size sketches, for when exact counts would shuffle every rating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from matinee.operators.joins import skew_aware_join, union_by_name

# Sketches of 2**14 entries have a standard error of 0.8%, and are exact for small counts.
SKETCH_BITS = 14
# Each task emits one sketch per group. These are merged in this many shards before the final merge.
MERGE_SHARDS = 64
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _shard_column():
    return (spark_partition_id() % MERGE_SHARDS).alias("shard")


def distinct_counts_by_year(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users, movies and pairs per ``period``: a year, ``unknown`` or ``all``."""
    distinct_keys = {
        "n_users": "user_id",
        "n_movies": "movie_id",
        "n_pairs": "xxhash64(user_id, movie_id)",
    }
    sketches = (
        ratings.select("*", _shard_column())
        .groupBy("rating_year", "shard")
        .agg(
            count("*").alias("n_ratings"),
            *[
                hll_sketch_agg(expr(key), SKETCH_BITS).alias(name)
                for name, key in distinct_keys.items()
            ],
        )
    )
    periods = (
        "explode(array(coalesce(string(rating_year), 'unknown'), 'all')) AS period"
    )
    default_total = ratings.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS n_ratings"
    )
    return (
        union_by_name([sketches.selectExpr(periods, "*"), default_total])
        .groupBy("period")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )


def build_audience_sketches(ratings: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Build a theta sketch of the ``users`` who rated each ``genres`` value.

    A merged theta sketch depends only on the set of users, not on row order or duplicates.
    """
    enriched = skew_aware_join(
        ratings, movie_features.select("movie_id", "genres"), "movie_id"
    )
    return (
        enriched.select("genres", "user_id", _shard_column())
        .groupBy("genres", "shard")
        .agg(theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))
        .groupBy("genres")
        .agg(theta_union_agg("users", SKETCH_BITS).alias("users"))
    )


def estimate_audience_growth(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Estimate distinct users per ``genres`` in each of two sketch tables and in their union."""
    combined = union_by_name(
        [
            history.selectExpr("*", "users AS history"),
            feed.selectExpr("*", "users AS feed"),
        ]
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(sketch, SKETCH_BITS)).alias(
            f"users_{name}"
        )
        for name, sketch in {
            "history": "history",
            "feed": "feed",
            "total": "users",
        }.items()
    ]
    return combined.groupBy("genres").agg(*estimates)


def approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the approximate percentile and exact group size ``n`` for each group and ``percent``."""
    probabilities = [percent / 100 for percent in percents]
    group_stats = df.groupBy(group_col).agg(
        count("*").alias("n"),
        percentile_approx(value_col, probabilities, QUANTILE_ACCURACY).alias("found"),
    )
    quantiles = explode(map_from_arrays(lit(list(percents)), "found"))
    return group_stats.select(
        group_col, "n", quantiles.alias("percent", "value")
    ).select(group_col, "percent", "n", "value")
