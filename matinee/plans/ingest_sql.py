"""DuckDB reference queries for the ingest jobs."""

from matinee.plans.shared_sql import build_statement

CHECKED_LINES = r"""
checked_lines AS (
    SELECT line_no, line, [trim(field, ' ') FOR field IN string_split(line, '::')] AS fields,
           CASE WHEN len(fields) <> 4 THEN 'fields'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'user'
                WHEN NOT regexp_full_match(fields[2], '[0-9]{1,18}') THEN 'movie'
                WHEN NOT regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?') THEN 'rating'
                WHEN try_cast(fields[3] AS DOUBLE) * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'scale'
                WHEN NOT regexp_full_match(fields[4], '[0-9]{1,10}') THEN 'time' END AS reason
    FROM rating_lines),
accepted AS (
    SELECT line_no AS rating_id, try_cast(fields[1] AS BIGINT) AS user_id,
           try_cast(fields[2] AS BIGINT) AS movie_id, try_cast(fields[3] AS DOUBLE) AS rating,
           to_timestamp(try_cast(fields[4] AS BIGINT)) AS rated_at
    FROM checked_lines WHERE reason IS NULL)"""

SPLIT_MOVIE_LINES = """
split_lines AS (
    SELECT line_no, string_split(line, '::') AS fields,
           CASE WHEN regexp_full_match(fields[1], ' *[0-9]{1,18} *')
                THEN try_cast(fields[1] AS BIGINT) END AS movie_id,
           coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM movie_lines),
release_movies AS (
    SELECT movie_id, title, genres FROM split_lines WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1)"""

SHEET_NUMBERS = r"""
sheets AS (
    SELECT sheet_id, row_no, movie_id, title, trim(s.rating, ' ') AS cell,
           CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN try_cast(cell AS DOUBLE) END AS rating
    FROM rating_sheets s)"""

READ_RATINGS = build_statement(
    CHECKED_LINES, "SELECT * EXCLUDE (rating_id) FROM accepted"
)

REJECTED_RATING_LINES = build_statement(
    CHECKED_LINES,
    "SELECT line_no, line, reason FROM checked_lines WHERE reason IS NOT NULL",
)

READ_MOVIES = build_statement(
    SPLIT_MOVIE_LINES, "SELECT movie_id, title, genres FROM split_lines"
)

READ_RATING_SHEETS = build_statement(
    SHEET_NUMBERS,
    """
SELECT sheet_id, row_no, movie_id, rating,
       CASE WHEN coalesce(cell, '') = '' THEN 'blank' WHEN rating IS NULL THEN 'unreadable'
            WHEN rating * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) THEN 'rated' ELSE 'off_scale' END AS status
FROM sheets""",
)

INGEST_RELEASE = build_statement(
    CHECKED_LINES,
    SPLIT_MOVIE_LINES,
    "SELECT * FROM accepted LEFT JOIN release_movies USING (movie_id)",
)

MERGE_MOVIE_RELEASE = build_statement(
    SPLIT_MOVIE_LINES,
    """
SELECT new.*, CASE WHEN old.movie_id IS NULL THEN 'inserted'
                   WHEN old.title = new.title AND old.genres = new.genres THEN 'unchanged'
                   ELSE 'updated' END AS change
FROM release_movies new LEFT JOIN movies old ON old.movie_id = new.movie_id
UNION ALL
SELECT *, 'kept' FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM release_movies)""",
)

MERGE_RATING_RELEASE = build_statement(
    CHECKED_LINES,
    """
added AS (
    SELECT user_id, movie_id, rating, rated_at FROM accepted
    EXCEPT SELECT user_id, movie_id, rating, rated_at FROM ratings)""",
    """
SELECT movie_id, count(*) FILTER (kind = 'stored') AS n_before, count(*) FILTER (kind = 'added') AS n_added,
       count(*) FILTER (kind = 'line') - n_added AS n_skipped, n_before + n_added AS n_after,
       avg(rating) FILTER (kind <> 'line' AND isfinite(rating)) AS mean_rating
FROM (SELECT movie_id, rating, 'stored' AS kind FROM ratings
      UNION ALL SELECT movie_id, rating, 'added' FROM added
      UNION ALL SELECT movie_id, rating, 'line' FROM accepted)
GROUP BY movie_id""",
)
