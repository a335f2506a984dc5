"""Recommendation outcomes: rank changes after a refresh, and the ratings users gave afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, struct

from matinee.functions.literals import double
from matinee.operators.joins import skew_aware_semi_join, union_by_name
from matinee.sources.scratch import stage

USER_MOVIE_KEY = ["user_id", "movie_id"]


def compute_rank_changes(
    recs: DataFrame, previous_recs: DataFrame, known_users: DataFrame
) -> DataFrame:
    """Return each recommendation with its ``previous_rank`` and an ``is_new_user`` flag.

    Each user's history is aggregated into one row, so the recommendations are shuffled once and stay
    co-located by user.
    """
    entries = previous_recs.filter("movie_id IS NOT NULL").selectExpr(
        "user_id", "(movie_id, rank) AS entry"
    )
    history = union_by_name(
        [entries, known_users.selectExpr("user_id", "true AS is_known")]
    ).repartition("user_id")
    ranks = expr("map_from_entries(collect_list(entry)) AS ranks")
    joined = recs.join(
        history.groupBy("user_id").agg(ranks, F.max("is_known").alias("is_known")),
        "user_id",
        "left",
    )
    previous_rank = "try_element_at(ranks, movie_id) AS previous_rank"
    return joined.selectExpr(
        "user_id",
        "rank",
        "movie_id",
        "pred",
        previous_rank,
        "is_known IS NULL AS is_new_user",
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie as ``verdict``.

    Null timestamps sort as oldest, and ties are broken by the highest ``rating_id``.
    """
    latest = F.max(struct("rated_at", "rating_id", "rating"))
    return stage(
        ratings.groupBy(*USER_MOVIE_KEY).agg(latest.getField("rating").alias("verdict"))
    )


def summarize_outcomes_by_rank(recs: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Compute, per rank, the recommendation count, the number rated, and the mean prediction and rating of those.

    ``mean_other`` is the mean rating that the same users gave to movies outside their recommendations.
    """
    served_user_ratings = skew_aware_semi_join(
        latest_ratings, recs.filter("rank = 1"), "user_id"
    )
    mean_other = (
        served_user_ratings.join(recs, USER_MOVIE_KEY, "left_anti")
        .agg(avg("verdict"))
        .first()[0]
    )
    return (
        recs.join(latest_ratings, USER_MOVIE_KEY, "left")
        .groupBy("rank")
        .agg(
            expr("count(*) AS n_listed"),
            expr("count(verdict) AS n_rated"),
            expr("count(verdict) / count(*) AS rated_share"),
            expr("avg(pred) FILTER (WHERE verdict IS NOT NULL) AS mean_pred"),
            expr("avg(verdict) AS mean_verdict"),
            double(mean_other).alias("mean_other"),
        )
    )
