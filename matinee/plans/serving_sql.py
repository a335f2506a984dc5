"""DuckDB reference queries for the serving jobs."""

from matinee.plans.ingest_sql import CHECKED_LINES, MERGE_MOVIE_RELEASE
from matinee.plans.recommending_sql import user_lists
from matinee.plans.shared_sql import (
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    SPLITS_CTE,
    DEFAULT_PENALTIES,
    TERM_KEYS,
    TUNED_PENALTIES,
    TUNING_CTE,
    enriched_ratings_cte,
    fitted_model_cte,
    model_input_sql,
    rmse_sql,
    build_statement,
)

_VALUES = "user_id, movie_id, rating, rated_at"


def _model_evaluation_sql(model_name: str, penalties: tuple[str, ...]) -> str:
    penalty_columns = ", ".join(
        f"{penalty}::DOUBLE AS penalty_{term}"
        for term, penalty in zip(TERM_KEYS, penalties)
    )
    return f"""
    SELECT '{model_name}' AS model, {penalty_columns}, count(*) FILTER (NOT learns) AS n_judged,
           {rmse_sql("pred", "NOT learns")} AS rmse
    FROM {model_name}"""


PROMOTE_TUNED_MODEL = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    TUNING_CTE,
    NEW_FEED_ROWS_CTE,
    fitted_model_cte("standing", model_input_sql("facts", "new_rows")),
    fitted_model_cte("tuned", model_input_sql("facts", "new_rows"), TUNED_PENALTIES),
    f"judged AS ({_model_evaluation_sql('standing', DEFAULT_PENALTIES)} UNION ALL {_model_evaluation_sql('tuned', TUNED_PENALTIES)})",
    """
SELECT *, (model = 'tuned') = coalesce(sum(if(model = 'tuned', -rmse, rmse)) OVER () > 1e-9, false) AS is_served
FROM judged""",
)

REFRESH_AFTER_RELEASE = build_statement(
    CHECKED_LINES,
    f"merged_movies AS ({MERGE_MOVIE_RELEASE})",
    f"""
merged_ratings AS (
    SELECT {_VALUES} FROM ratings UNION ALL (SELECT {_VALUES} FROM accepted EXCEPT SELECT {_VALUES} FROM ratings))""",
    f"old_lists AS ({user_lists()})",
    f"new_lists AS ({user_lists(enriched_ratings_cte('facts', 'merged_ratings', 'merged_movies'))})",
    """
SELECT user_id, new_lists.rank, movie_id, new_lists.pred, old_lists.rank AS previous_rank,
       user_id NOT IN (SELECT user_id FROM ratings WHERE isfinite(rating)) AS is_new_user
FROM new_lists LEFT JOIN old_lists USING (user_id, movie_id)""",
)

RECOMMENDATION_OUTCOMES = build_statement(
    NEW_FEED_ROWS_CTE,
    f"lists AS MATERIALIZED ({user_lists()})",
    """
verdicts AS (
    SELECT user_id, movie_id, first(rating ORDER BY rated_at DESC NULLS LAST, rating_id DESC) AS verdict
    FROM new_rows GROUP BY ALL)""",
    """
SELECT rank, count(*) AS n_listed, count(verdict) AS n_rated, n_rated / n_listed AS rated_share,
       avg(pred) FILTER (verdict IS NOT NULL) AS mean_pred, avg(verdict) AS mean_verdict,
       (SELECT avg(verdict) FROM verdicts ANTI JOIN lists USING (user_id, movie_id)
        WHERE user_id IN (SELECT user_id FROM lists)) AS mean_other
FROM lists LEFT JOIN verdicts USING (user_id, movie_id) GROUP BY rank""",
)
