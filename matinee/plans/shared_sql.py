"""Building blocks of the ``*_sql`` modules, which state in DuckDB SQL what the jobs return.

The statements work row by row, with none of the jobs' shortcuts, so that the tests can hold the two
against each other. They expect one view per input table.
"""

from collections.abc import Sequence

TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year_diff": "year_diff",
}
DEFAULT_PENALTIES = ("2", "5.25", "4", "340")
NO_PENALTIES = ("0", "0", "0", "0")
TUNED_PENALTIES = tuple(
    f"(SELECT coalesce(penalty, {default}) FROM best_{term})"
    for term, default in zip(TERM_KEYS, DEFAULT_PENALTIES)
)


def build_statement(*parts: str) -> str:
    """Join common table expressions and a final query."""
    *tables, query = (part.strip() for part in parts)
    return "WITH " + ",\n".join(tables) + "\n" + query


def clamp_sql(value: str) -> str:
    """A value limited to the star scale."""
    return f"CASE WHEN {value} > 5 THEN 5 WHEN {value} < 0.5 THEN 0.5 ELSE {value} END"


def rmse_sql(prediction: str, where: str = "true") -> str:
    """The root mean squared error of a prediction."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)) FILTER ({where}))"


def to_utc_sql(instant: str) -> str:
    """An instant as a UTC wall-clock time."""
    return f"make_timestamp(epoch_us({instant}))"


def sample_key_sql(seed: int) -> str:
    """The number in the first eight hex digits of a rating's digest."""
    return f"('0x' || left(md5('{seed}:' || rating_id), 8))::BIGINT"


def support_bucket_sql(count: str) -> str:
    """The greatest power of ten that does not exceed a count."""
    return f"pow(10, length({count}::VARCHAR) - 1)::BIGINT"


def enriched_ratings_cte(name: str, ratings: str, movies: str = "movies") -> str:
    """The finite ratings of a table, with title, genres, years and age."""
    return rf"""
{name} AS MATERIALIZED (
    SELECT r.*, title, genres,
           try_cast(regexp_extract(title, '\(([0-9]{{4}})\)', 1) AS INTEGER) AS release_year,
           year({to_utc_sql("rated_at")})::INTEGER AS rating_year,
           rating_year - release_year AS year_diff
    FROM {ratings} r LEFT JOIN {movies} USING (movie_id)
    WHERE isfinite(rating))"""


def stratified_split_cte(name: str, rows: str, one_in: int, seed: int) -> str:
    """``rows`` with their ``stratum``, whether they are ``drawn``, and what the undrawn rows know."""
    return f"""
{name}_breaks AS (
    SELECT DISTINCT value FROM (SELECT unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS value FROM {rows})
    WHERE value > (SELECT min(rating) FROM {rows})),
{name}_strata AS (
    SELECT *, (SELECT count(*) FROM {name}_breaks WHERE value < rating)::INTEGER AS stratum FROM {rows}),
{name} AS MATERIALIZED (
    SELECT *, bool_or(NOT drawn) OVER (PARTITION BY user_id) AS user_known,
              bool_or(NOT drawn) OVER (PARTITION BY movie_id) AS movie_known
    FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id))
                    <= (count(*) OVER (PARTITION BY stratum) + {one_in - 1}) // {one_in} AS drawn
          FROM {name}_strata))"""


def fitted_model_cte(
    name: str,
    rows: str,
    penalties: Sequence[str] = DEFAULT_PENALTIES,
    per: str = "true",
) -> str:
    """``rows`` with the mean and effects of the model of those among them for which ``learns`` holds."""
    query = f"SELECT *, avg(rating) FILTER (learns) OVER (PARTITION BY {per}) AS mu FROM ({rows})"
    score = "mu"
    for (term, key), penalty in zip(TERM_KEYS.items(), penalties):
        query = f"""
    SELECT *, count(*) FILTER (learns) OVER (PARTITION BY {per}, {key}) AS {term}_n,
           sum(rating - ({score})) FILTER (learns) OVER (PARTITION BY {per}, {key})
               / ({term}_n + {penalty}) AS {term}_effect
    FROM ({query})"""
        score += f" + coalesce({term}_effect, 0)"
    return f"{name} AS MATERIALIZED (SELECT *, {score} AS score, {clamp_sql('score')} AS pred FROM ({query}))"


def model_input_sql(known: str, scored: str | None = None) -> str:
    """Input for :func:`fitted`: rows to learn from, and rows that are only scored."""
    rows = f"SELECT *, true AS learns FROM {known}"
    return (
        f"{rows} UNION ALL BY NAME SELECT *, false AS learns FROM {scored}"
        if scored
        else rows
    )


def levels(model: str) -> str:
    """Each training row of a fitted table once per term, with that ``term``, ``level`` and ``effect``."""
    terms = [("mean", "'all'", "mu")]
    terms += [
        (term, f"{key}::VARCHAR", f"{term}_effect") for term, key in TERM_KEYS.items()
    ]
    return " UNION ALL ".join(
        f"SELECT '{term}' AS term, {level} AS level, {effect} AS effect, * FROM {model} WHERE learns"
        for term, level, effect in terms
    )


def effects(model: str) -> str:
    """One row of ``term``, ``level``, ``n`` and ``effect`` per key of a fitted table."""
    return f"SELECT term, level, count(*) AS n, min(effect) AS effect FROM ({levels(model)}) GROUP BY ALL"


def _tuning_step_cte(term: str, key: str, rows: str, grid: str | None) -> str:
    grid = grid or (
        "range(300, 401, 10)"
        if term == "year_diff"
        else "[step / 4 FOR step IN range(41)]"
    )
    return f"""
totals_{term} AS MATERIALIZED (
    SELECT *, count(*) FILTER (learns) OVER (PARTITION BY {key}) AS n,
              sum(residual) FILTER (learns) OVER (PARTITION BY {key}) AS total
    FROM {rows}),
curve_{term} AS MATERIALIZED (
    SELECT '{term}' AS term, penalty, sqrt(favg(pow(residual - coalesce(total / (n + penalty), 0), 2))) AS rmse
    FROM (SELECT *, unnest({grid})::DOUBLE AS penalty FROM totals_{term} WHERE NOT learns
          UNION ALL BY NAME SELECT unnest({grid})::DOUBLE AS penalty)
    GROUP BY penalty),
best_{term} AS MATERIALIZED (
    SELECT '{term}' AS term, min(penalty) AS penalty, min(rmse) AS rmse
    FROM curve_{term} WHERE rmse = (SELECT min(rmse) FROM curve_{term})),
after_{term} AS (
    SELECT * EXCLUDE (n, total)
           REPLACE (residual - coalesce(total / (n + (SELECT penalty FROM best_{term})), 0) AS residual)
    FROM totals_{term})"""


FACTS_CTE = enriched_ratings_cte("facts", "ratings")

_SPLIT_COLUMNS = "stratum, drawn, user_known, movie_known"


def held_out(seed: int) -> str:
    """The ``dev`` and ``validation`` rows of the facts."""
    return f"""
{stratified_split_cte("first_draw", "facts", 10, seed)},
holdout AS (
    SELECT * EXCLUDE ({_SPLIT_COLUMNS}),
           CASE WHEN drawn AND user_known AND movie_known THEN 'validation' ELSE 'dev' END AS split
    FROM first_draw),
dev AS (SELECT * EXCLUDE (split) FROM holdout WHERE split = 'dev'),
validation AS (SELECT * EXCLUDE (split) FROM holdout WHERE split = 'validation')"""


HOLDOUT_CTE = held_out(1)

TRAIN_TEST_CTE = f"""
{stratified_split_cte("second_draw", "dev", 5, 2)},
train_test AS (
    SELECT * EXCLUDE ({_SPLIT_COLUMNS}),
           CASE WHEN NOT drawn THEN 'train' WHEN user_known AND movie_known THEN 'test'
                ELSE 'discarded' END AS split
    FROM second_draw),
train AS (SELECT * EXCLUDE (split) FROM train_test WHERE split = 'train'),
test AS (SELECT * EXCLUDE (split) FROM train_test WHERE split = 'test')"""

SPLITS_CTE = f"{HOLDOUT_CTE}, {TRAIN_TEST_CTE}"


def build_tuning_cte(grid: str | None = None) -> str:
    """The ``best_<term>`` of the default grids, or of one list of penalties for all terms."""
    start = f"""after_mean AS (
    SELECT *, rating - avg(rating) FILTER (learns) OVER () AS residual FROM ({model_input_sql("train", "test")}))"""
    steps = zip(["mean", *TERM_KEYS], TERM_KEYS.items())
    return ",".join(
        [
            start,
            *(
                _tuning_step_cte(term, key, f"after_{earlier}", grid)
                for earlier, (term, key) in steps
            ),
        ]
    )


TUNING_CTE = build_tuning_cte()

NEW_FEED_ROWS_CTE = enriched_ratings_cte(
    "new_rows",
    "(SELECT DISTINCT * FROM rating_feed WHERE rating_id NOT IN (SELECT rating_id FROM ratings))",
)
