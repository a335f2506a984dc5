"""DuckDB reference queries for each streaming job's output after all input has been processed."""

from matinee.plans.ingest_sql import CHECKED_LINES
from matinee.plans.recommending_sql import FOLDED_IN, UNRATED_LISTS
from matinee.plans.shared_sql import (
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    enriched_ratings_cte,
    fitted_model_cte,
    model_input_sql,
    rmse_sql,
    build_statement,
    to_utc_sql,
)

_FEED = enriched_ratings_cte("feed", "(SELECT DISTINCT * FROM rating_feed)")
_FIXED_MODEL = fitted_model_cte("model", model_input_sql("facts", "new_rows"))

STREAM_INGEST_LINES = build_statement(
    CHECKED_LINES,
    f"""
SELECT 'accepted' AS outcome, year({to_utc_sql("rated_at")})::INTEGER AS rating_year, count(*) AS n_lines,
       sum(rating) AS rating_sum
FROM accepted GROUP BY rating_year
UNION ALL SELECT reason, NULL, count(*), NULL FROM checked_lines WHERE reason IS NOT NULL GROUP BY reason""",
)

STREAM_RATING_FACTS = build_statement(
    _FEED,
    """
SELECT rating_id, user_id, movie_id, rating, rated_at, title, genres, year_diff,
       floor((epoch_us(received_at) - epoch_us(rated_at)) / 1e6)::BIGINT AS delay_seconds
FROM feed""",
)

STREAM_UPSERT_CURRENT_RATINGS = build_statement(
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    f"""
SELECT user_id, movie_id, rating_id, rating, rated_at, CASE WHEN learns THEN 'history' ELSE 'feed' END AS origin
FROM ({model_input_sql("facts", "new_rows")})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC) = 1""",
)

STREAM_DAILY_ACTIVITY = build_statement(
    _FEED,
    f"""
SELECT {to_utc_sql("rated_at")}::DATE AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
       count(*) FILTER ({to_utc_sql("received_at")}::DATE > {to_utc_sql("rated_at")}::DATE) AS n_late
FROM feed GROUP BY day""",
)

STREAM_MOVIE_EFFECTS = build_statement(
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    f"""
SELECT movie_id, count(*) FILTER (learns) AS n_history, count(*) FILTER (NOT learns) AS n_new, mu,
       sum(rating - mu) / (count(*) + 2) AS effect
FROM (SELECT *, avg(rating) OVER () AS mu FROM ({model_input_sql("facts", "new_rows")})) GROUP BY movie_id, mu""",
)

STREAM_USER_EFFECTS = build_statement(
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    _FIXED_MODEL,
    """
SELECT user_id, count(*) FILTER (learns) AS n_history, count(*) FILTER (NOT learns) AS n_new,
       sum(rating - mu - coalesce(movie_effect, 0)) / (count(*) + 5.25) AS effect
FROM model GROUP BY user_id HAVING n_new > 0""",
)

STREAM_ERROR_MONITOR = build_statement(
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    _FIXED_MODEL,
    f"""
SELECT {to_utc_sql("received_at")}::DATE AS day, count(*) AS n, count(*) FILTER (user_n = 0 OR movie_n = 0) AS n_cold,
       avg(pred - rating) AS bias, {rmse_sql("pred")} AS rmse
FROM model WHERE NOT learns GROUP BY day""",
)

STREAM_SHEET_RECOMMENDATIONS = build_statement(
    FOLDED_IN, UNRATED_LISTS, "SELECT * EXCLUDE (title) FROM unrated_lists"
)
