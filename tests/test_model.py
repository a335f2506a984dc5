"""Tests for fitting and tuning the additive model, against hand-computed and brute-force results."""

from itertools import product

import pyarrow as pa
import pytest

from matinee.operators import joint_tuning, kernels
from matinee.operators.fitting import fit
from matinee.operators.model import (
    NO_PENALTIES,
    DEFAULT_PENALTIES,
    TERM_KEYS,
    Penalties,
)
from matinee.plans import recommending
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import Dataset
from tests import brute_force
from tests.support import parse_utc, to_records, to_sorted_tuples, write_tables

SMALL_PENALTY_GRIDS = {
    "movie": [0, 2, 30],
    "user": [0.5, 5.25, 9],
    "genres": [4, 900],
    "year_diff": [10, 340],
}


@pytest.fixture(scope="module")
def hand_dir(tmp_path_factory):
    """Write eight ratings and one rating sheet, a dataset small enough to fit the model by hand."""
    movies = [
        (10, "Alpha, The (1995)", "Comedy|Drama"),
        (20, "2001: Beta (1968)", "Sci-Fi"),
        (30, '"Gamma" Tale (Le Conte) (1999)', "Comedy|Drama"),
        (40, "Delta (2001)", "Drama"),
    ]
    ratings = [
        (1, 1, 10, 5.0, parse_utc("1999-12-31T23:59:59")),
        (2, 1, 20, 3.0, parse_utc("2000-01-01")),
        (3, 1, 30, 4.0, parse_utc("2000-06-03")),
        (4, 2, 10, 4.0, parse_utc("2000-06-03")),
        (5, 2, 20, 1.0, parse_utc("2000-06-03")),
        (6, 3, 10, 4.5, parse_utc("2000-06-03")),
        (7, 3, 30, 2.5, parse_utc("2003-04-10")),
        (8, 3, 40, 4.0, parse_utc("2000-06-03")),
    ]
    sheet = [
        (1, 1, 10, "A", "5"),
        (1, 2, 20, "B", "2"),
        (1, 3, 30, "C", None),
        (1, 4, 40, "D", ""),
    ]
    return write_tables(
        tmp_path_factory.mktemp("hand"),
        movies=movies,
        ratings=ratings,
        rating_sheets=sheet,
    )


@pytest.fixture(scope="module")
def odd_splits(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    splits = Workspace(spark, odd_dir).splits()
    return splits.train, splits.test, dataset.traits()


@pytest.fixture(scope="module")
def true_error(odd_dir):
    train = brute_force.load_enriched_rows("train", odd_dir)
    test = brute_force.load_enriched_rows("test", odd_dir)
    return lambda penalties: brute_force.compute_rmse(
        brute_force.fit_reference_model(train, penalties), test
    )


@pytest.mark.parametrize(
    ("penalties", "expected"),
    [
        (
            NO_PENALTIES,
            [
                {10: 1.0, 20: -1.5, 30: -0.25, 40: 0.5},
                {1: 0.75, 2: -0.75, 3: -0.25},
                {"Comedy|Drama": -0.05, "Drama": 0.25, "Sci-Fi": 0},
                {-1: 0, 1: 0.05, 4: -0.325, 5: 0.3, 32: 0},
            ],
        ),
        (
            DEFAULT_PENALTIES,
            [
                {10: 0.6, 20: -0.75, 30: -0.125, 40: 0.166667},
                {1: 0.215152, 2: -0.255172, 3: -0.017172},
                {"Comedy|Drama": 0.089913, "Drama": 0.070101, "Sci-Fi": -0.243330},
                {-1: 0.000822, 1: 0.000938, 4: -0.001032, 5: 0.001148, 32: -0.002846},
            ],
        ),
    ],
)
def test_effects_match_hand_computed_values(spark, hand_dir, penalties, expected):
    dataset = Dataset(spark, hand_dir)
    model = fit(dataset.ratings(), dataset.traits(), penalties)
    assert (model.mean, model.n) == (3.5, 8)
    for (term, key), effects in zip(TERM_KEYS.items(), expected):
        assert dict(
            model.effects[term].select(key, "effect").collect()
        ) == pytest.approx(effects, abs=1e-6)


def test_sheet_recommendations_match_hand_computed_values(spark, hand_dir):
    rows = recommending.recommend(spark, hand_dir, year=2003).collect()
    assert [row.movie_id for row in rows] == [10, 40, 30, 20]
    assert [row.pred for row in rows] == pytest.approx(
        [4.384987, 3.761094, 3.506629, 2.365234], abs=1e-6
    )
    assert rows[0].user_rmse == pytest.approx(0.505785, abs=1e-6)


def test_familiar_ages_excludes_movie_ages_not_rated_in_sheet(spark, hand_dir):
    rows = recommending.recommend_familiar_ages(spark, hand_dir, year=2003).collect()
    assert {row.movie_id: row.pred for row in rows} == pytest.approx(
        {10: 4.384987, 20: 2.365234}, abs=1e-6
    )


@pytest.mark.parametrize("rows_per_piece", [25, joint_tuning.ROWS_PER_PIECE])
def test_error_surface_matches_separate_fits(
    odd_splits, true_error, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(joint_tuning, "ROWS_PER_PIECE", rows_per_piece)
    penalty_grid = [
        Penalties(*values) for values in product([0, 3], [0, 7], [0, 40], [0, 340])
    ]
    actual = joint_tuning.ErrorSurface(*odd_splits).errors(penalty_grid)
    assert actual == pytest.approx(
        {penalties: true_error(penalties) for penalties in penalty_grid}, abs=1e-11
    )


def test_block_totals_are_aggregated_per_genre_and_per_age_not_per_cell():
    common_fields = {"held": False, "centred": 1.0, "movie_total": 0.0, "movie_n": 1}
    rows = [
        {"user_id": key, "genre": key % 20, "year_diff": key // 20} | common_fields
        for key in range(400)
    ]
    empty_user_effects = pa.schema(
        [("user_id", pa.int64()), ("effects", pa.list_(pa.float64()))]
    ).empty_table()
    cells = to_records(
        kernels.cell_totals_after_users(
            pa.Table.from_pylist(rows), empty_user_effects, [(0.0, 1.0)]
        )
    )
    cells_with_totals = [cell for cell in cells if cell["totals"]]
    assert len(cells_with_totals) == 41 and sum(cell["n"] for cell in cells) == 400
    for key in ("genre", "age"):
        groups = brute_force.group_rows_by(cells_with_totals, key).values()
        assert {sum(cell["totals"][0] for cell in group) for group in groups} == {10}
