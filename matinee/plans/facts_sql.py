"""DuckDB reference queries for the rating fact jobs."""

from matinee.plans.shared_sql import FACTS_CTE, SPLITS_CTE, build_statement, to_utc_sql

RATING_FACTS = build_statement(FACTS_CTE, "SELECT * FROM facts")

PREVIEW_FACTS = build_statement(
    FACTS_CTE, "SELECT * FROM facts ORDER BY rating_id LIMIT 10"
)

SNAPSHOT_TABLES = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    "preview AS (SELECT * FROM facts ORDER BY rating_id LIMIT 10)",
    " UNION ALL ".join(
        f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, count(*) - count(genres) AS n_null_genres,
       coalesce(sum(length(title)), 0)::BIGINT AS title_chars, coalesce(sum(rating), 0) AS rating_sum,
       max(rated_at) AS last_rated_at
FROM {table}""" for table in ("facts", "preview", "dev", "validation", "train", "test")
    ),
)

_PROBLEMS = {
    "missing_rating": "rating IS NULL OR NOT isfinite(rating)",
    "off_scale": "isfinite(rating) AND rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)",
    "missing_time": "rated_at IS NULL",
    "unlisted_movie": "NOT is_listed",
    "no_release_year": "is_listed AND release_year IS NULL",
    "before_release": f"year({to_utc_sql('rated_at')}) < release_year",
    "repeated_pair": "place_in_pair > 1",
    "repeated_row": "place_among_copies > 1",
}

AUDIT_RATINGS = build_statement(
    r"""
checked AS MATERIALIZED (
    SELECT r.*, m.movie_id IS NOT NULL AS is_listed,
           try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER) AS release_year,
           row_number() OVER (PARTITION BY user_id, r.movie_id ORDER BY rating_id) AS place_in_pair,
           row_number() OVER (PARTITION BY user_id, r.movie_id, rating, rated_at ORDER BY rating_id)
               AS place_among_copies
    FROM ratings r LEFT JOIN movies m ON m.movie_id = r.movie_id)""",
    " UNION ALL ".join(f"""
SELECT '{problem}' AS problem, count(*) FILTER ({predicate}) AS n_rows,
       n_rows / nullif(count(*), 0) AS share, min(rating_id) FILTER ({predicate}) AS first_rating_id
FROM checked""" for problem, predicate in _PROBLEMS.items()),
)
