"""DuckDB reference queries for the exploration jobs."""

from matinee.plans.shared_sql import FACTS_CTE, HOLDOUT_CTE, build_statement

_DIMENSION_KEYS = {"movie": "movie_id", "user": "user_id", "genres": "genres"}


def _histogram_sql(
    table: str, value_expr: str, dimensions: tuple[str, ...], center_expr: str
) -> str:
    points_sql = " UNION ALL ".join(
        f"SELECT '{dimension}' AS dimension, {value_expr} AS x FROM {table} GROUP BY {_DIMENSION_KEYS[dimension]}"
        for dimension in dimensions
    )
    return f"""(
    WITH points AS MATERIALIZED ({points_sql}),
    bins AS (
        SELECT dimension, bin::INTEGER AS bin, width, low + bin * width AS midpoint
        FROM (SELECT *, unnest(range(CASE WHEN width = 0 THEN 1 ELSE 30 END)) AS bin
              FROM (SELECT dimension, min(x) AS low, (max(x) - min(x)) / 29 AS width
                    FROM points GROUP BY dimension)))
    SELECT bins.dimension, bin, {center_expr} AS center, count(x) AS n_groups
    FROM bins LEFT JOIN points ON points.dimension = bins.dimension
         AND (width = 0 OR x - 1e-9 > midpoint - width / 2 AND x - 1e-9 <= midpoint + width / 2)
    GROUP BY ALL)"""


def _activity_histogram_sql(table: str) -> str:
    return _histogram_sql(
        table, "log10(count(*))", ("movie", "user", "genres"), "pow(10, midpoint)"
    )


def _mean_histogram_sql(table: str) -> str:
    return _histogram_sql(table, "avg(rating)", ("movie", "user"), "midpoint")


def _genre_ranking_sql(table: str) -> str:
    rankings_sql = " UNION ALL ".join(
        f"""
    SELECT '{side}' AS side, genres, rank() OVER (ORDER BY avg(rating) {sort_order})::INTEGER AS rank,
           count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM {table} GROUP BY genres HAVING count(*) > 500"""
        for side, sort_order in {"top": "DESC", "bottom": "ASC"}.items()
    )
    return f"(SELECT * FROM ({rankings_sql}) WHERE rank <= 5)"


def _ages(table: str) -> str:
    return f"""
ages AS (SELECT year_diff, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {table} GROUP BY year_diff),
centred AS (
    SELECT year_diff, mean_rating, year_diff - avg(year_diff) OVER () AS dx, count(*) OVER () AS k
    FROM ages WHERE year_diff IS NOT NULL),
sloped AS (
    SELECT *, sum(dx * dx) OVER () AS sxx, sum(dx * mean_rating) OVER () / nullif(sxx, 0) AS slope FROM centred),
line AS (
    SELECT *, avg(mean_rating - slope * year_diff) OVER () AS intercept, intercept + slope * year_diff AS fitted
    FROM sloped)"""


DATASET_SUMMARY = build_statement(
    FACTS_CTE,
    """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT (user_id, movie_id)) AS n_pairs, count(DISTINCT genres) AS n_genres,
       1 - n_pairs / nullif(n_users::DOUBLE * n_movies, 0) AS unrated_share,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       max(user_id) AS max_user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM facts""",
)

CATALOG = """
catalog AS (
    SELECT movie_id, title, genres, release_year, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM facts GROUP BY ALL),
top_rated AS (
    SELECT movie_id, title, rank() OVER (ORDER BY mean_rating DESC)::INTEGER AS rank, n_ratings, mean_rating
    FROM catalog WHERE n_ratings > 1000 QUALIFY rank <= 10)"""

MOVIE_CATALOG = build_statement(FACTS_CTE, CATALOG, "SELECT * FROM catalog")

TOP_RATED_MOVIES = build_statement(FACTS_CTE, CATALOG, "SELECT * FROM top_rated")

_RATING_STATS = "count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating"

USER_RATING_STATS = build_statement(
    FACTS_CTE, f"SELECT user_id, {_RATING_STATS} FROM facts GROUP BY user_id"
)

GENRE_RATING_STATS = build_statement(
    FACTS_CTE, f"SELECT genres, {_RATING_STATS} FROM facts GROUP BY genres"
)

ACTIVITY_HISTOGRAM = build_statement(
    FACTS_CTE, f"SELECT * FROM {_activity_histogram_sql('facts')}"
)

MEAN_RATING_HISTOGRAM = build_statement(
    FACTS_CTE, f"SELECT * FROM {_mean_histogram_sql('facts')}"
)

TOP_AND_BOTTOM_GENRES = build_statement(
    FACTS_CTE, f"SELECT * FROM {_genre_ranking_sql('facts')}"
)

RATING_BY_AGE = build_statement(FACTS_CTE, _ages("facts"), "SELECT * FROM ages")

RATING_AGE_TREND = build_statement(
    FACTS_CTE,
    _ages("facts"),
    """
SELECT year_diff, mean_rating, slope, intercept, fitted,
       CASE WHEN k > 2
            THEN sqrt(sum(pow(mean_rating - fitted, 2)) OVER () / (k - 2) * (1 / k + dx * dx / sxx))
       END AS std_error
FROM line""",
)

EXPLORATION_REPORT = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    _ages("dev"),
    f"""
SELECT 'activity_' || dimension AS section, bin::VARCHAR AS label, n_groups AS n, center AS value
FROM {_activity_histogram_sql("dev")}
UNION ALL SELECT 'mean_' || dimension, bin::VARCHAR, n_groups, center FROM {_mean_histogram_sql("dev")}
UNION ALL SELECT side, genres, n_ratings, mean_rating FROM {_genre_ranking_sql("dev")}
UNION ALL SELECT 'age', year_diff::VARCHAR, n_ratings, mean_rating FROM ages
UNION ALL SELECT 'trend', 'slope', count(*), min(slope) FROM line
UNION ALL SELECT 'trend', 'intercept', count(*), min(intercept) FROM line""",
)
