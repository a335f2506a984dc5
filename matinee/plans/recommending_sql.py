"""DuckDB reference queries for the scoring and recommendation jobs."""

from matinee.plans.exploration_sql import CATALOG
from matinee.plans.ingest_sql import SHEET_NUMBERS
from matinee.plans.shared_sql import (
    FACTS_CTE,
    clamp_sql,
    enriched_ratings_cte,
    fitted_model_cte,
    model_input_sql,
    levels,
    rmse_sql,
    build_statement,
)

NEW_USERS = f"""{FACTS_CTE}, {CATALOG}, {SHEET_NUMBERS},
new_users AS (
    SELECT sheet_id, row_no,
           (SELECT coalesce(max(user_id), 0) FROM ratings) + sheet_id
               + (SELECT greatest(1 - min(sheet_id), 0) FROM sheets) AS user_id,
           movie_id, sheets.title, rating, genres, release_year, 2021 - release_year AS year_diff
    FROM sheets LEFT JOIN catalog USING (movie_id))"""

_SHEET_INPUT = "SELECT *, rating IS NOT NULL AS learns FROM new_users"
_REFIT = f"""{NEW_USERS},
{fitted_model_cte("refit", f"{model_input_sql('facts')} UNION ALL BY NAME {_SHEET_INPUT}")},
scored AS (SELECT * FROM refit WHERE sheet_id IS NOT NULL)"""

_RANK = "rank() OVER (PARTITION BY sheet_id ORDER BY round(pred, 9) DESC)::INTEGER"
_LISTS = f"""
lists AS (
    SELECT sheet_id, row_no, movie_id, title, rating, pred, {_RANK} AS rank,
           sqrt(avg(pow(rating - score, 2)) OVER (PARTITION BY sheet_id)) AS user_rmse
    FROM scored QUALIFY rank <= 10)"""

UNRATED_LISTS = f"""
unrated_lists AS (
    SELECT *, {_RANK} AS rank
    FROM (SELECT sheet_id, movie_id, first(title ORDER BY row_no) AS title, min(pred) AS pred
          FROM scored WHERE movie_id IS NOT NULL GROUP BY ALL HAVING count(rating) = 0)
    QUALIFY rank <= 10)"""

FOLDED_IN = f"""{NEW_USERS},
{fitted_model_cte("model", model_input_sql("facts", "new_users"))},
scored AS (
    SELECT *, {clamp_sql("score + user_effect")} AS pred
    FROM (SELECT * EXCLUDE (user_effect, pred),
                 coalesce(sum(rating - mu - coalesce(movie_effect, 0)) OVER sheet, 0)
                     / (count(rating) OVER sheet + 5.25) AS user_effect
          FROM model WHERE NOT learns WINDOW sheet AS (PARTITION BY sheet_id)))"""

EXPORT_RATING_SHEET = build_statement(
    FACTS_CTE,
    CATALOG,
    "SELECT movie_id, title, NULL::DOUBLE AS rating FROM catalog WHERE n_ratings > 1000",
)

PREPARE_NEW_USERS = build_statement(NEW_USERS, "SELECT * FROM new_users")

APPEND_NEW_USER_RATINGS = build_statement(
    NEW_USERS,
    """
SELECT rating_id, sheet_id, row_no, user_id, movie_id, rating, rated_at, genres, rating_year, year_diff
FROM (FROM facts UNION ALL BY NAME SELECT *, 2021 AS rating_year FROM new_users WHERE rating IS NOT NULL)""",
)

REFIT_WITH_NEW_USERS = build_statement(
    _REFIT,
    f"""
SELECT term, level, count(*) AS n, count(sheet_id) AS n_new, min(effect) AS effect
FROM ({levels("refit")}) GROUP BY ALL""",
)

NEW_USER_RMSE = build_statement(
    _REFIT,
    f"""
SELECT sheet_id, user_id, count(*) AS n_rows, count(rating) AS n_rated, {rmse_sql("score")} AS rmse
FROM scored GROUP BY ALL""",
)

RECOMMEND = build_statement(_REFIT, _LISTS, "SELECT * FROM lists")

RECOMMEND_FAMILIAR_AGES = build_statement(
    NEW_USERS,
    fitted_model_cte(
        "refit",
        f"SELECT * EXCLUDE (year_diff), true AS learns FROM facts UNION ALL BY NAME {_SHEET_INPUT}",
    ),
    "scored AS (FROM refit WHERE sheet_id IS NOT NULL AND year_diff_n > 0)",
    _LISTS,
    "SELECT * FROM lists",
)

RECOMMEND_UNRATED = build_statement(
    _REFIT, UNRATED_LISTS, "SELECT * FROM unrated_lists"
)

SCORE_SHEETS_WITHOUT_REFIT = build_statement(
    FOLDED_IN,
    "SELECT sheet_id, row_no, movie_id, rating, user_effect, pred FROM scored",
)

SCORE_REQUESTS = build_statement(
    FACTS_CTE,
    enriched_ratings_cte(
        "requests",
        "(SELECT *, asked_at AS rated_at, 0::DOUBLE AS rating FROM rating_requests)",
    ),
    fitted_model_cte("model", model_input_sql("facts", "requests")),
    """
SELECT request_id, user_id, movie_id, year_diff, user_n > 0 AS known_user, movie_n > 0 AS known_movie, pred
FROM model WHERE NOT learns""",
)


def user_lists(facts: str = FACTS_CTE) -> str:
    """Build the query for the top 10 recommendations of each user in the ``facts`` CTE."""
    return build_statement(
        facts,
        CATALOG,
        """
unrated AS (
    SELECT user_id, unnest((SELECT list(movie_id) FROM catalog WHERE n_ratings > 1000)) AS movie_id
    FROM (SELECT DISTINCT user_id FROM facts)
    EXCEPT SELECT user_id, movie_id FROM facts),
candidates AS (
    SELECT user_id, movie_id, genres, 2021 - release_year AS year_diff FROM unrated JOIN catalog USING (movie_id))""",
        fitted_model_cte("model", model_input_sql("facts", "candidates")),
        """
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INTEGER AS rank,
       movie_id, pred
FROM model WHERE NOT learns QUALIFY rank <= 10""",
    )


RECOMMEND_EXISTING_USERS = user_lists()

_OFFERS = """
offers AS (
    SELECT sheet_id, movie_id, min(rank) AS best_rank
    FROM (SELECT DISTINCT sheet_id, movie_id FROM sheets) LEFT JOIN lists USING (sheet_id, movie_id)
    GROUP BY ALL)"""

RECOMMENDATION_OVERLAP = build_statement(
    _REFIT,
    _LISTS,
    _OFFERS,
    """
SELECT sheet_id, count(best_rank) AS n_recommended,
       count(best_rank) FILTER (movie_id IN (SELECT movie_id FROM top_rated)) AS n_overall_top,
       count(best_rank) FILTER (mean_rating IS NOT NULL AND plain_rank <= 10) AS n_sheet_top,
       n_sheet_top / nullif(n_recommended, 0) AS generic_share
FROM (SELECT *, rank() OVER (PARTITION BY sheet_id ORDER BY mean_rating DESC NULLS LAST) AS plain_rank
      FROM offers LEFT JOIN catalog USING (movie_id))
GROUP BY sheet_id""",
)

RECOMMENDATION_EXPOSURE = build_statement(
    _REFIT,
    _LISTS,
    _OFFERS,
    """
SELECT movie_id, count(*) AS n_offered, count(best_rank) AS n_recommended,
       n_recommended / n_offered AS recommended_share, min(best_rank) AS best_rank,
       coalesce(min(n_ratings), 0) AS n_history
FROM offers LEFT JOIN catalog USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY movie_id""",
)
