"""DuckDB reference queries for the splitting and sampling jobs."""

from matinee.plans.shared_sql import (
    FACTS_CTE,
    HOLDOUT_CTE,
    SPLITS_CTE,
    stratified_split_cte,
    build_statement,
)

STRATIFIED_SPLIT = build_statement(
    FACTS_CTE,
    stratified_split_cte("draw", "facts", 5, 2),
    "SELECT rating_id, rating, stratum, drawn AS held_out FROM draw",
)

HOLDOUT_SPLIT = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    "SELECT rating_id, user_id, movie_id, rating, split FROM holdout",
)

TRAIN_TEST_SPLIT = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    "SELECT rating_id, user_id, movie_id, rating, split FROM train_test",
)

UNCOVERED_HOLDOUT_ROWS = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    """
SELECT rating_id, user_id, movie_id, rating,
       CASE WHEN movie_known THEN 'user' WHEN user_known THEN 'movie' ELSE 'both' END AS missing
FROM first_draw WHERE drawn AND NOT (user_known AND movie_known)""",
)

SPLIT_BALANCE = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    """
counted AS (
    SELECT split, rating, sum(n)::BIGINT AS n_ratings
    FROM (SELECT split, rating, 1 AS n FROM train_test
          UNION ALL SELECT 'validation', rating, 1 FROM validation
          UNION ALL SELECT unnest(['train', 'test', 'discarded', 'validation']), rating, 0 FROM facts)
    GROUP BY ALL)""",
    """
SELECT *, n_ratings / nullif(sum(n_ratings) OVER (PARTITION BY split), 0) AS share,
       sum(n_ratings) OVER (PARTITION BY rating) / sum(n_ratings) OVER () AS overall_share
FROM counted""",
)

SAMPLE_RATINGS = build_statement(
    FACTS_CTE,
    "SELECT rating_id, rating, year_diff FROM facts ORDER BY md5('4:' || rating_id) LIMIT 100000",
)
