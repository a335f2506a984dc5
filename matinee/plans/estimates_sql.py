"""DuckDB reference queries for the approximate jobs that are deterministic (seeded or computed exactly)."""

from matinee.plans.shared_sql import FACTS_CTE, build_statement

SAMPLED_RATING_BY_AGE = build_statement(
    FACTS_CTE,
    """
SELECT year_diff, count(*) AS n_sampled, avg(rating) AS mean_rating
FROM (SELECT * FROM facts ORDER BY md5('4:' || rating_id) LIMIT 1000000)
GROUP BY year_diff""",
)

APPROX_MOST_RATED_MOVIES = build_statement(
    FACTS_CTE,
    """
SELECT movie_id, count(*) AS n_ratings, (SELECT count(*) FROM facts) AS n_total
FROM facts GROUP BY movie_id HAVING count(*) > 0.001::DOUBLE * (SELECT count(*) FROM facts)""",
)
