"""DuckDB reference queries for the evaluation jobs."""

from matinee.plans.shared_sql import (
    FACTS_CTE,
    HOLDOUT_CTE,
    NO_PENALTIES,
    SPLITS_CTE,
    TERM_KEYS,
    TUNED_PENALTIES,
    TUNING_CTE,
    fitted_model_cte,
    model_input_sql,
    rmse_sql,
    build_statement,
    support_bucket_sql,
    sample_key_sql,
)

_GUESS = f"({sample_key_sql(3)} % 10 + 1) / 2"
PLAIN_FIT = fitted_model_cte("plain", model_input_sql("train", "test"), NO_PENALTIES)
_STANDING_FIT = fitted_model_cte("model", model_input_sql("dev", "validation"))
TUNED_FIT = fitted_model_cte("tuned", model_input_sql("train", "test"), TUNED_PENALTIES)
FINAL_FIT = fitted_model_cte(
    "final", model_input_sql("dev", "validation"), TUNED_PENALTIES
)
CHOSEN_PENALTIES = ", ".join(
    f"(SELECT penalty FROM best_{term}) AS penalty_{term}" for term in TERM_KEYS
)


def _test_rmse_sql(model: str, prediction: str) -> str:
    return f"(SELECT {rmse_sql(prediction, 'NOT learns')} FROM {model})"


def _prediction_sql(n_terms: int) -> str:
    return " + ".join(
        ["mu", *(f"coalesce({term}_effect, 0)" for term in list(TERM_KEYS)[:n_terms])]
    )


BASELINE_ERRORS = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    " UNION ALL ".join(
        f"SELECT '{method}' AS method, count(*) AS n_test, avg({pred}) AS mean_pred, {rmse_sql(pred)} AS rmse FROM test"
        for method, pred in {
            "Random": _GUESS,
            "Mean": "(SELECT avg(rating) FROM train)",
        }.items()
    ),
)

_PLAIN_PREDICTIONS = """
predictions AS (
    SELECT rating_id, rating, rating_year, mu + movie_effect AS pred_movie, pred_movie + user_effect AS pred_user,
           pred_user + genres_effect AS pred_genres, pred_genres + year_diff_effect AS pred_full
    FROM plain WHERE NOT learns)"""

PREDICT_TEST_RATINGS = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    PLAIN_FIT,
    _PLAIN_PREDICTIONS,
    "SELECT * EXCLUDE (rating_year) FROM predictions",
)

STRICT_PREDICTION_RMSE = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    PLAIN_FIT,
    _PLAIN_PREDICTIONS,
    f"""
SELECT rating_year, count(*) AS n, count(*) - count(pred_full) AS n_missing,
       CASE WHEN n_missing = 0 THEN {rmse_sql("pred_full")} END AS rmse, {rmse_sql("pred_full")} AS rmse_predicted
FROM predictions GROUP BY rating_year""",
)

_LABELS = [
    " + ".join(["Movie", "User", "Genre", "Time"][:n]) + " Effect" for n in range(1, 5)
]
_SCOREBOARD_ROWS = [
    ("Random", _test_rmse_sql("plain", _GUESS)),
    ("Mean", _test_rmse_sql("plain", "mu")),
    *(
        (label, _test_rmse_sql("plain", _prediction_sql(n)))
        for n, label in enumerate(_LABELS, 1)
    ),
    *(
        (f"{label} Reg", _test_rmse_sql("tuned", _prediction_sql(n)))
        for n, label in enumerate(_LABELS, 1)
    ),
    ("All Reg + Correction", _test_rmse_sql("tuned", "pred")),
]
SCOREBOARD = " UNION ALL ".join(
    f"SELECT {position} AS position, '{method}' AS method, {rmse_expr} AS rmse"
    for position, (method, rmse_expr) in enumerate(_SCOREBOARD_ROWS, 1)
)
GAINS = " UNION ALL ".join(
    f"""
SELECT *, 100 * (1 - rmse_regularized / nullif(rmse_plain, 0)) AS gain_percent
FROM (SELECT {n} AS n_effects, {_test_rmse_sql("plain", _prediction_sql(n))} AS rmse_plain,
             {_test_rmse_sql("tuned", _prediction_sql(n))} AS rmse_regularized)"""
    for n in range(1, 5)
)
CORRECTIONS = " UNION ALL ".join(
    f"""
SELECT '{variant}' AS variant, count(*) AS n_test, min({pred}) AS min_pred, max({pred}) AS max_pred,
       {rmse_sql(pred)} AS rmse
FROM tuned WHERE NOT learns"""
    for variant, pred in {
        "raw": "score",
        "clamped": "pred",
        "rounded": "round_even(pred * 2, 0) / 2",
    }.items()
)

MODEL_SCOREBOARD = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    TUNING_CTE,
    PLAIN_FIT,
    TUNED_FIT,
    f"""
SELECT *, CASE WHEN position <> 7 THEN 100 * (1 - rmse / nullif(lag(rmse) OVER (ORDER BY position), 0))
          END AS improvement
FROM ({SCOREBOARD})""",
)

REGULARIZATION_GAIN = build_statement(
    FACTS_CTE, SPLITS_CTE, TUNING_CTE, PLAIN_FIT, TUNED_FIT, GAINS
)

POSTPROCESS_ERRORS = build_statement(
    FACTS_CTE, SPLITS_CTE, TUNING_CTE, TUNED_FIT, CORRECTIONS
)

VALIDATE_MODEL = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    TUNING_CTE,
    FINAL_FIT,
    f"""
SELECT count(*) FILTER (learns) AS n_dev, count(*) FILTER (NOT learns) AS n_validation, {CHOSEN_PENALTIES},
       min(mu) AS mu, {rmse_sql("pred", "NOT learns")} AS rmse
FROM final""",
)

_ERRORS = f"count(*) AS n, avg(pred - rating) AS bias, {rmse_sql('pred')} AS rmse"

ERROR_BY_SUPPORT = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    _STANDING_FIT,
    " UNION ALL ".join(f"""
SELECT '{term}' AS dimension, {support_bucket_sql(f"{term}_n")} AS support, {_ERRORS}
FROM model WHERE NOT learns GROUP BY support""" for term in ("movie", "user")),
)

ERROR_BY_GENRE = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    _STANDING_FIT,
    f"SELECT genres, {_ERRORS}, {rmse_sql('mu')} AS rmse_mean_only FROM model WHERE NOT learns GROUP BY genres",
)

PREDICTION_CALIBRATION = build_statement(
    FACTS_CTE,
    HOLDOUT_CTE,
    _STANDING_FIT,
    """
SELECT predicted_stars, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
       count(*) FILTER (rating = predicted_stars) / count(*) AS exact_share
FROM (SELECT *, round_even(pred * 2, 0) / 2 AS predicted_stars FROM model WHERE NOT learns)
GROUP BY predicted_stars""",
)

TERM_SIGNIFICANCE = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    fitted_model_cte("model", model_input_sql("train", "test")),
    " UNION ALL ".join(f"""
SELECT '{term}' AS term, count(*) AS n_users, min(overall) AS mse_gain,
       sqrt(sum(pow(gain - n * overall, 2)) * n_users / nullif(n_users - 1, 0)) / sum(n) AS std_error,
       mse_gain / nullif(std_error, 0) AS z_score
FROM (SELECT *, sum(gain) OVER () / sum(n) OVER () AS overall
      FROM (SELECT count(*) AS n,
                   sum(pow(rating - ({_prediction_sql(i)}), 2) - pow(rating - ({_prediction_sql(i + 1)}), 2)) AS gain
            FROM model WHERE NOT learns GROUP BY user_id))
HAVING n_users > 0""" for i, term in enumerate(TERM_KEYS)),
)

_COVERED = "NOT learns AND movie_n > 0 AND user_n > 0"

CROSS_VALIDATE_MODEL = build_statement(
    FACTS_CTE,
    fitted_model_cte(
        "folds",
        f"SELECT *, {sample_key_sql(2)} % 5 <> fold AS learns FROM (SELECT *, unnest(range(5)) AS fold FROM facts)",
        per="fold",
    ),
    f"""
SELECT fold::INTEGER AS fold, count(*) FILTER (learns) AS n_train, count(*) FILTER ({_COVERED}) AS n_test,
       count(*) - n_train - n_test AS n_discarded, {rmse_sql("pred", _COVERED)} AS rmse
FROM folds GROUP BY fold""",
)

BACKTEST_BY_YEAR = build_statement(
    FACTS_CTE,
    fitted_model_cte(
        "years",
        """SELECT *, rating_year < tested AS learns
           FROM facts JOIN (SELECT DISTINCT rating_year AS tested FROM facts) ON rating_year <= tested""",
        per="tested",
    ),
    f"""
SELECT tested AS rating_year, count(*) FILTER (learns) AS n_train, count(*) FILTER (NOT learns) AS n_test,
       count(*) FILTER (user_n = 0) AS n_new_user, count(*) FILTER (movie_n = 0) AS n_new_movie,
       {rmse_sql("pred", "NOT learns")} AS rmse, {rmse_sql("mu", "NOT learns")} AS rmse_mean_only
FROM years GROUP BY tested HAVING n_train > 0""",
)
