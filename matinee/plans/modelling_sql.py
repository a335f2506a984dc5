"""DuckDB reference queries for the modelling jobs."""

from matinee.plans.shared_sql import (
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    NO_PENALTIES,
    SPLITS_CTE,
    DEFAULT_PENALTIES,
    TERM_KEYS,
    TUNING_CTE,
    effects,
    fitted_model_cte,
    model_input_sql,
    rmse_sql,
    build_statement,
    support_bucket_sql,
)

_PLAIN_MODEL = fitted_model_cte("plain", model_input_sql("facts"), NO_PENALTIES)
_MODEL = fitted_model_cte("model", model_input_sql("facts"))


def _unregularized_effects_sql(term: str) -> str:
    query = f"SELECT {TERM_KEYS[term]}, count(*) AS n, min({term}_effect) AS effect FROM plain GROUP BY 1"
    return build_statement(FACTS_CTE, _PLAIN_MODEL, query)


MOVIE_EFFECT = _unregularized_effects_sql("movie")
USER_EFFECT = _unregularized_effects_sql("user")
GENRE_EFFECT = _unregularized_effects_sql("genres")
TIME_EFFECT = _unregularized_effects_sql("year_diff")

FIT_MODEL = build_statement(FACTS_CTE, _MODEL, effects("model"))

EFFECT_SHRINKAGE = build_statement(
    FACTS_CTE,
    _PLAIN_MODEL,
    _MODEL,
    f"""
SELECT p.term, {support_bucket_sql("p.n")} AS support, count(*) AS n_keys, avg(abs(p.effect)) AS mean_abs_plain,
       avg(abs(r.effect)) AS mean_abs_regularized, max(abs(p.effect - r.effect)) AS max_abs_change
FROM ({effects("plain")}) p JOIN ({effects("model")}) r ON p.term = r.term AND p.level IS NOT DISTINCT FROM r.level
WHERE p.term <> 'mean' GROUP BY ALL""",
)

TUNE_PENALTIES = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    TUNING_CTE,
    " UNION ALL ".join(
        f"SELECT {step} AS step, * FROM best_{term}"
        for step, term in enumerate(TERM_KEYS, 1)
    ),
)

PENALTY_CURVES = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    TUNING_CTE,
    " UNION ALL ".join(
        f"SELECT *, penalty IS NOT DISTINCT FROM (SELECT penalty FROM best_{term}) AS is_best FROM curve_{term}"
        for term in TERM_KEYS
    ),
)

REFIT_AFTER_FEED = build_statement(
    FACTS_CTE,
    NEW_FEED_ROWS_CTE,
    _MODEL,
    fitted_model_cte(
        "refit", model_input_sql("(FROM facts UNION ALL BY NAME FROM new_rows)")
    ),
    f"""
SELECT new.term, count(*) AS n_keys, count(*) - count(old.effect) AS n_added,
       avg(abs(new.effect - old.effect)) AS mean_abs_change, max(abs(new.effect - old.effect)) AS max_abs_change
FROM ({effects("refit")}) new
LEFT JOIN ({effects("model")}) old ON new.term = old.term AND new.level IS NOT DISTINCT FROM old.level
GROUP BY ALL""",
)

_FULL_SCORE = " + ".join(["mu", *(f"{term}_effect" for term in TERM_KEYS)])


def _backfit_pass_cte(pass_no: int) -> str:
    query = f"SELECT * REPLACE (0 AS change) FROM pass_{pass_no - 1}"
    for (term, key), penalty in zip(TERM_KEYS.items(), DEFAULT_PENALTIES):
        query = f"""
    SELECT * EXCLUDE (refitted)
           REPLACE (refitted AS {term}_effect, greatest(change, abs(refitted - {term}_effect)) AS change)
    FROM (SELECT *, coalesce(sum(rating - ({_FULL_SCORE}) + {term}_effect) FILTER (learns) OVER same_key, 0)
                    / (count(*) FILTER (learns) OVER same_key + {penalty}) AS refitted
          FROM ({query}) WINDOW same_key AS (PARTITION BY {key}))"""
    return f"pass_{pass_no} AS MATERIALIZED ({query})"


BACKFIT_ERROR_PATH = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    f"""
pass_0 AS (
    SELECT {", ".join(TERM_KEYS.values())}, rating, learns, avg(rating) FILTER (learns) OVER () AS mu,
           {", ".join(f"0::DOUBLE AS {term}_effect" for term in TERM_KEYS)}, 0::DOUBLE AS change
    FROM ({model_input_sql("train", "test")}))""",
    *(_backfit_pass_cte(pass_no) for pass_no in range(1, 11)),
    " UNION ALL ".join(f"""
SELECT {pass_no} AS pass_no, {rmse_sql(_FULL_SCORE, "learns")} AS train_rmse,
       {rmse_sql(_FULL_SCORE, "NOT learns")} AS test_rmse, max(change) AS max_change
FROM pass_{pass_no}""" for pass_no in range(1, 11)),
)
