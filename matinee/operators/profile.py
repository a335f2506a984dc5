"""Profile the ratings: aggregates by movie, user, genres and movie age, rankings and summaries.

Ratings are always aggregated before movie attributes are joined, so a hot movie is reduced to a
single row and cannot skew the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxx,
    shiftright,
)

from matinee.operators.facts import with_release_year, with_movie_age
from matinee.operators.joins import repartition_with_salt, union_by_name
from matinee.operators.ranking import top_with_ties
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

# Rating counts that must be exceeded for a movie to count as popular and a genre combination to be ranked.
POPULAR_MOVIE_THRESHOLD = 1000
RANKED_GENRE_THRESHOLD = 500
# Top-N limits for genre rankings and movie lists.
GENRES_PER_SIDE = 5
LIST_LENGTH = 10


def aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_ratings``, ``rating_sum`` and ``mean_rating`` per key."""
    totals = ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )
    return _with_mean_rating(totals)


def roll_up(totals: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Roll up totals to a coarser key."""
    sums = [F.sum(name).alias(name) for name in ("n_ratings", "rating_sum")]
    return _with_mean_rating(totals.groupBy(key).agg(*sums, *extra_aggs))


def _with_mean_rating(totals: DataFrame) -> DataFrame:
    return totals.withColumn("mean_rating", expr("rating_sum / n_ratings"))


def catalog(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return every rated movie with its attributes, rating count and mean rating."""
    enriched = aggregate_ratings(ratings, "movie_id").join(
        with_release_year(movies), "movie_id", "left"
    )
    return enriched.select(
        "movie_id", "title", "genres", "release_year", "n_ratings", "mean_rating"
    )


def aggregate_by_user(ratings: DataFrame) -> DataFrame:
    """Compute totals per user, including the distinct movie count ``n_movies``."""
    pairs = aggregate_ratings(ratings, "user_id", "movie_id")
    return roll_up(pairs, "user_id", count("*").alias("n_movies"))


def aggregate_by_genres(by_movie: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Roll up per-movie totals by the full ``genres`` string, adding ``n_movies``."""
    return roll_up(
        by_movie.join(movie_features, "movie_id", "left"),
        "genres",
        count("*").alias("n_movies"),
    )


def aggregate_by_age(
    by_movie_and_year: DataFrame, movie_features: DataFrame
) -> DataFrame:
    """Roll up totals per movie and rating year to ``year_diff``."""
    return roll_up(
        with_movie_age(by_movie_and_year.join(movie_features, "movie_id", "left")),
        "year_diff",
    )


def aggregate_by_dimension(
    ratings: DataFrame, movie_features: DataFrame
) -> dict[str, DataFrame]:
    """Return totals for the ``movie``, ``user`` and ``genres`` dimensions."""
    by_movie = aggregate_ratings(ratings, "movie_id")
    by_user = aggregate_ratings(ratings, "user_id")
    return {
        "movie": by_movie,
        "user": by_user,
        "genres": aggregate_by_genres(by_movie, movie_features),
    }


def union_dimensions(value: str, **totals: DataFrame) -> DataFrame:
    """Union one column of several aggregate tables, with each table's name as ``dimension``."""
    return union_by_name(
        df.select(lit(name).alias("dimension"), value) for name, df in totals.items()
    )


def filter_by_support(totals: DataFrame, threshold: int) -> DataFrame:
    """Keep the keys with strictly more than ``threshold`` ratings."""
    return totals.filter(col("n_ratings") > threshold)


def get_top_rated(
    totals: DataFrame, threshold: int = POPULAR_MOVIE_THRESHOLD, n: int = LIST_LENGTH
) -> DataFrame:
    """Add ``rank`` by mean rating to keys with over ``threshold`` ratings and return the top ``n``, including ties."""
    return top_with_ties(
        stage(filter_by_support(totals, threshold)), col("mean_rating"), n
    )


def get_top_and_bottom_rated(
    totals: DataFrame, threshold: int = RANKED_GENRE_THRESHOLD, n: int = GENRES_PER_SIDE
) -> DataFrame:
    """Rank like :func:`get_top_rated` in both directions, with ``side`` set to ``top`` or ``bottom``."""
    sides = stage(filter_by_support(totals, threshold)).selectExpr(
        "explode(array('top', 'bottom')) AS side", "*"
    )
    return top_with_ties(
        sides, expr("if(side = 'top', mean_rating, -mean_rating)"), n, ["side"]
    )


def fit_trend_line(by_age: DataFrame) -> DataFrame:
    """Fit a least-squares line to mean rating by movie age, with the standard error of each fitted value.

    Ages are weighted equally. The unpartitioned window stays small: it holds one row per age in years.
    """
    regression = by_age.filter("year_diff IS NOT NULL").withColumns(
        {
            name: aggregate.over(Window.partitionBy())
            for name, aggregate in {
                "n_points": count("*"),
                "mean_age": avg("year_diff"),
                "age_spread": regr_sxx("mean_rating", "year_diff"),
                "slope": regr_slope("mean_rating", "year_diff"),
                "intercept": regr_intercept("mean_rating", "year_diff"),
            }.items()
        }
    )
    variance = "sum(pow(mean_rating - fitted, 2)) OVER () / (n_points - 2)"
    leverage = "1 / n_points + pow(year_diff - mean_age, 2) / age_spread"
    return regression.withColumn(
        "fitted", expr("intercept + slope * year_diff")
    ).selectExpr(
        "year_diff",
        "mean_rating",
        "slope",
        "intercept",
        "fitted",
        f"if(n_points > 2, sqrt({variance} * ({leverage})), NULL) AS std_error",
    )


def summarize_ratings(ratings: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Return one row with the size, sparsity and value ranges of the ratings. All counts are exact."""
    by_movie = ratings.groupBy("movie_id").agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.min("rating").alias("least"),
        F.max("rating").alias("greatest"),
        F.min("rated_at").alias("earliest"),
        F.max("rated_at").alias("latest"),
    )
    movie_stats = by_movie.join(movie_features, "movie_id", "left").selectExpr(
        "coalesce(sum(n), 0) AS n_ratings",
        "count(*) AS n_movies",
        "count(DISTINCT genres) AS n_genres",
        "sum(total) / sum(n) AS mean_rating",
        "min(least) AS min_rating",
        "max(greatest) AS max_rating",
        "min(earliest) AS first_rated_at",
        "max(latest) AS last_rated_at",
    )
    pairs = repartition_with_salt(
        ratings.select("user_id", "movie_id"), "user_id", "movie_id"
    ).distinct()
    by_user = (
        pairs.groupBy("user_id", "_salt")
        .count()
        .groupBy("user_id")
        .agg(F.sum("count").alias("n_movies"))
    )
    user_stats = by_user.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(n_movies), 0) AS n_pairs",
        "max(user_id) AS max_user_id",
    )
    partial_stats = union_by_name([movie_stats, user_stats])
    stats = partial_stats.selectExpr(
        *[f"max({name}) AS {name}" for name in partial_stats.columns]
    )
    return stats.selectExpr(
        "n_ratings",
        "n_users",
        "n_movies",
        "n_pairs",
        "n_genres",
        "1 - try_divide(n_pairs, double(n_users) * n_movies) AS unrated_share",
        "mean_rating",
        "min_rating",
        "max_rating",
        "max_user_id",
        "first_rated_at",
        "last_rated_at",
    )


def describe_facts(**tables: DataFrame) -> DataFrame:
    """Compute control totals per ``table_name`` that fingerprint each table of enriched ratings."""
    combined = union_by_name(
        facts.selectExpr(
            f"'{name}' AS table_name",
            "user_id",
            "movie_id",
            "rating",
            "rated_at",
            "char_length(title) AS title_length",
            "genres IS NULL AS lacks_genres",
        )
        for name, facts in tables.items()
    )
    additive_metrics = {
        "n_rows": "count(*)",
        "n_untitled": "count_if(title_length IS NULL)",
        "n_null_genres": "count_if(lacks_genres)",
        "title_chars": "sum(title_length)",
        "rating_sum": "sum(rating)",
    }
    movie_stats = combined.groupBy("table_name", "movie_id").agg(
        *[expr(f"{agg_sql} AS {name}") for name, agg_sql in additive_metrics.items()],
        F.max("rated_at").alias("rated_at"),
    )
    # Count distinct users with 64-bit bitmaps of adjacent ids, which shuffles fewer rows than the raw ids would.
    user_buckets = combined.groupBy(
        "table_name", shiftright("user_id", 6).alias("word")
    )
    user_counts = user_buckets.agg(
        expr("bit_count(bit_or(shiftleft(1L, int(user_id & 63)))) AS n_users")
    ).drop("word")
    table_names = small_frame(
        combined.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return (
        union_by_name([table_names, movie_stats, user_counts])
        .groupBy("table_name")
        .agg(
            expr("coalesce(sum(n_users), 0) AS n_users"),
            count("movie_id").alias("n_movies"),
            *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in additive_metrics],
            F.max("rated_at").alias("last_rated_at"),
        )
    )
