"""Row-by-row Python reference implementation of the additive model, used to verify the Spark code."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from math import sqrt
from statistics import fmean

from matinee.plans.shared_sql import FACTS_CTE, SPLITS_CTE, build_statement
from tests.support import to_records, run_sql

KEYS = ("movie_id", "user_id", "genres", "year_diff")
DEFAULT_PENALTIES = (2, 5.25, 4, 340)


def load_enriched_rows(table: str, data_dir: str) -> list[dict]:
    """Load the enriched rows of ``facts`` or one of the splits."""
    return to_records(
        run_sql(
            build_statement(FACTS_CTE, SPLITS_CTE, f"SELECT * FROM {table}"), data_dir
        )
    )


def group_rows_by(rows: Sequence[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by the ``key`` column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def fit_reference_model(
    rows: Sequence[dict], penalties: Sequence[float] = DEFAULT_PENALTIES
) -> Callable[[dict], float]:
    """Fit the additive model on ``rows`` and return its unclamped prediction function."""
    mean = fmean(row["rating"] for row in rows)
    residuals = [row["rating"] - mean for row in rows]
    effects = {}
    for key, penalty in zip(KEYS, penalties):
        by_level = defaultdict(list)
        for row, residual in zip(rows, residuals):
            by_level[row[key]].append(residual)
        effects[key] = {
            level: sum(values) / (len(values) + penalty)
            for level, values in by_level.items()
        }
        residuals = [
            residual - effects[key][row[key]] for row, residual in zip(rows, residuals)
        ]
    return lambda row: mean + sum(effects[key].get(row[key], 0.0) for key in KEYS)


def clamp_predictions(predict: Callable[[dict], float]) -> Callable[[dict], float]:
    """Wrap a prediction function to clamp its output to the rating scale."""
    return lambda row: min(max(predict(row), 0.5), 5.0)


def compute_rmse(predict: Callable[[dict], float], rows: Sequence[dict]) -> float:
    """Return the root mean squared error of a prediction function on ``rows``."""
    return sqrt(fmean((row["rating"] - predict(row)) ** 2 for row in rows))
