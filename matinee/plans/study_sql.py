"""DuckDB reference queries for the end-to-end studies."""

from matinee.plans.evaluation_sql import (
    CHOSEN_PENALTIES,
    CORRECTIONS,
    FINAL_FIT,
    GAINS,
    PLAIN_FIT,
    SCOREBOARD,
    TUNED_FIT,
)
from matinee.plans.ingest_sql import CHECKED_LINES, SPLIT_MOVIE_LINES
from matinee.plans.shared_sql import (
    FACTS_CTE,
    SPLITS_CTE,
    TRAIN_TEST_CTE,
    TUNING_CTE,
    enriched_ratings_cte,
    held_out,
    rmse_sql,
    build_statement,
    build_tuning_cte,
)

RELEASE_TO_VALIDATION_ERROR = build_statement(
    CHECKED_LINES,
    SPLIT_MOVIE_LINES,
    enriched_ratings_cte("facts", "accepted", "release_movies"),
    SPLITS_CTE,
    TUNING_CTE,
    TUNED_FIT,
    FINAL_FIT,
    f"""
SELECT count(*) AS n_lines, count(reason) AS n_rejected,
       (SELECT count(*) FROM dev) AS n_dev, (SELECT count(*) FROM validation) AS n_validation,
       (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
       {CHOSEN_PENALTIES},
       (SELECT {rmse_sql("pred", "NOT learns")} FROM tuned) AS test_rmse,
       (SELECT {rmse_sql("pred", "NOT learns")} FROM final) AS validation_rmse
FROM checked_lines""",
)

STUDY_ON_STORED_SPLIT = build_statement(
    FACTS_CTE,
    held_out(7),
    TRAIN_TEST_CTE,
    TUNING_CTE,
    TUNED_FIT,
    FINAL_FIT,
    f"""
SELECT (SELECT count(*) FROM dev) AS n_dev, (SELECT count(*) FROM validation) AS n_validation,
       (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test, 0::BIGINT AS n_leaked,
       {CHOSEN_PENALTIES},
       (SELECT {rmse_sql("pred", "NOT learns")} FROM tuned) AS test_rmse,
       (SELECT {rmse_sql("pred", "NOT learns")} FROM final) AS validation_rmse""",
)

TUNE_ONCE_THEN_REPORT = build_statement(
    FACTS_CTE,
    SPLITS_CTE,
    build_tuning_cte("[2 ** exponent FOR exponent IN range(11)]"),
    PLAIN_FIT,
    TUNED_FIT,
    FINAL_FIT,
    f"""
SELECT 'penalties' AS report, term AS label, penalty AS value
FROM (FROM best_movie UNION ALL FROM best_user UNION ALL FROM best_genres UNION ALL FROM best_year_diff)
UNION ALL SELECT 'scoreboard', method, rmse FROM ({SCOREBOARD})
UNION ALL SELECT 'gain', n_effects::VARCHAR, gain_percent FROM ({GAINS})
UNION ALL SELECT 'postprocess', variant, rmse FROM ({CORRECTIONS})
UNION ALL SELECT 'validation', 'rmse', {rmse_sql("pred", "NOT learns")} FROM final""",
)
