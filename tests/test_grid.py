"""Tests that fits on a ratings grid are independent of the block count, including with hot and null keys."""

import random
import re
from contextlib import closing

import numpy as np
import pytest

from matinee.operators import grid, kernels
from matinee.operators.factorization import FactorizationSettings, factorize
from matinee.sources.small import small_frame


def make_skewed_pairs(n_rows: int) -> list[tuple]:
    """Generate (user, movie) pairs. Each column has some nulls and one hot key with about a third of the rows."""
    rng = random.Random(3)
    return [
        tuple(rng.choice([7, *rng.choices([None, *range(n)], k=2)]) for n in (60, 25))
        for _ in range(n_rows)
    ]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(grid, "MIN_BLOCK_ROWS", 750)
    monkeypatch.setattr(grid, "USER_BLOCK_ROWS", 750)
    monkeypatch.setattr(grid, "MOVIE_BLOCK_ROWS", 750)


@pytest.fixture(scope="module")
def residuals() -> list[tuple]:
    return [
        (user, movie, np.sin(user or 0) * np.cos(movie or 0))
        for user, movie in make_skewed_pairs(3000)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [],
        [3, 3],
        [-(2**63), 2**63 - 1],
        [0.5, 4.0],
        [-1.234567, 2.0],
        [np.pi, 1e300],
        np.sin(range(300)),
    ],
)
def test_pack_unpack_round_trip_is_lossless(values):
    assert kernels.unpack(kernels.pack(np.array(values))).tolist() == list(values)


@pytest.mark.usefixtures("small_blocks")
def test_hot_keys_are_split_across_blocks(spark, residuals):
    with closing(
        grid.Grid(
            small_frame(
                spark, residuals, "user_id long, movie_id long, residual double"
            )
        )
    ) as rating_grid:
        tiles = rating_grid._by_user.collect()
    for block_col in grid.PLACE:
        sizes = np.bincount(
            [tile[block_col] for tile in tiles],
            [len(kernels.unpack(tile.user_at)) for tile in tiles],
        )
        assert sizes.sum() == len(residuals) and sizes.max() < 0.42 * len(residuals)


@pytest.mark.usefixtures("small_blocks")
def test_blockwise_factors_solve_global_normal_equations(spark, residuals):
    settings = FactorizationSettings(length=2, tolerance=0.9)
    model = factorize(
        small_frame(spark, residuals, "user_id long, movie_id long, residual double"),
        settings,
    )
    users, movies = (
        {key: (n, vector) for key, n, vector in factors_df.collect()}
        for factors_df in (model.users, model.movies)
    )
    assert (users.keys(), movies.keys()) == (
        {row[0] for row in residuals},
        {row[1] for row in residuals},
    )
    assert all(
        n == sum(row[0] == user and row[1] is not None for row in residuals)
        for user, (n, _) in users.items()
    )
    for movie, (n, vector) in movies.items():
        samples = [
            (users[user][1], residual)
            for user, rated_movie, residual in residuals
            if rated_movie == movie and user is not None
        ]
        user_factors, targets = map(np.array, zip(*samples))
        expected = np.linalg.solve(
            user_factors.T @ user_factors + settings.penalty * np.eye(2),
            user_factors.T @ targets,
        )
        assert n == len(samples) and vector == pytest.approx(expected, abs=1e-6)


@pytest.mark.usefixtures("small_blocks")
def test_building_grid_shuffles_rows_only_once(spark, residuals):
    with closing(
        grid.Grid(
            small_frame(
                spark, residuals, "user_id long, movie_id long, residual double"
            )
        )
    ) as rating_grid:
        plan = (
            rating_grid._by_user.select("values")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert len(set(re.findall(r"Exchange .*?(user_block#\d+)", plan))) == 1


def test_hot_keys_in_large_input_are_detected_from_a_sample(spark, monkeypatch):
    sample_sizes, is_frequent = [], grid.is_frequent
    monkeypatch.setattr(
        grid,
        "is_frequent",
        lambda df, key: sample_sizes.append(df.count()) or is_frequent(df, key),
    )
    monkeypatch.setattr(grid, "TALLIED_ROWS", 5000)
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, id, 7) AS user_id", "id % 99 AS movie_id", "1D AS residual"
    )
    with closing(grid.Grid(skewed_df)) as rating_grid:
        assert (
            rating_grid._crowded == {"movie_id": [], "user_id": [7]}
            and max(sample_sizes) < 6000
        )
