"""Test block-partitioned fitting of the additive model on ratings with skewed and null keys."""

import random

import pytest

from matinee.operators import backfit, factorization, fitting, grid, resampling
from matinee.operators.model import TERMS
from matinee.plans import serving
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame
from tests.support import assert_same_rows, to_sorted_tuples, write_tables
from tests.test_grid import make_skewed_pairs


@pytest.fixture(scope="module")
def ratings(spark):
    rng = random.Random(4)
    years = [None, 1999, 2005, 2010]
    rows = [
        (*pair, rng.randint(1, 10) / 2, rng.choice(years), rng.random() < 0.2)
        for pair in make_skewed_pairs(3000)
    ]
    return small_frame(
        spark,
        rows,
        "user_id long, movie_id long, rating double, rating_year int, held boolean",
    )


@pytest.fixture(scope="module")
def traits(spark):
    rows = [
        (
            movie_id,
            [None, "A", "B"][movie_id % 3],
            [None, 1980, 1990, 2006][movie_id % 4],
        )
        for movie_id in range(22)
    ]
    return small_frame(spark, rows, "movie_id long, genres string, release_year int")


@pytest.fixture
def layouts(monkeypatch) -> list:
    """Force small blocks and record the input DataFrame each time a grid is partitioned."""
    inputs = []
    monkeypatch.setattr(grid, "MIN_BLOCK_ROWS", 750)
    original = grid.Grid._plan_blocks
    monkeypatch.setattr(
        grid.Grid,
        "_plan_blocks",
        lambda self, df: inputs.append(df) or original(self, df),
    )
    return inputs


def test_fit_until_converged_partitions_once_and_fits_hot_users_on_all_their_ratings(
    ratings, traits, layouts
):
    model = backfit.fit_until_converged(ratings, traits, tolerance=5.0)
    genre_effects = {
        row.genres: row.effect for row in model.effects["genres"].collect()
    }
    offsets = {
        row.movie_id: row.effect + genre_effects[row.genres]
        for row in model.effects["movie"].collect()
    }
    residuals_by_user = {}
    for row in ratings.collect():
        residuals_by_user.setdefault(row.user_id, []).append(
            row.rating - model.mean - offsets[row.movie_id]
        )
    expected = [
        {
            "user_id": user_id,
            "n": len(residuals),
            "effect": sum(residuals) / (len(residuals) + 5.25),
        }
        for user_id, residuals in residuals_by_user.items()
    ]
    assert_same_rows(model.effects["user"], expected)
    assert len(layouts) == 1 and tuple(model.effects) == TERMS


def test_error_history_partitions_once_and_starts_with_single_pass_fit(
    ratings, traits, layouts
):
    train = ratings.filter("NOT held")
    test = ratings.filter("held")
    first_pass, second_pass = backfit.compute_error_history(
        train, test, traits, n_passes=2
    ).collect()
    model = fitting.fit(train, traits)
    scored = model.with_effects(ratings).withColumn(
        "error", (model.score() - ratings.rating) ** 2
    )
    mse_by_split = dict(scored.groupBy("held").avg("error").collect())
    assert (first_pass.train_rmse**2, first_pass.test_rmse**2) == pytest.approx(
        (mse_by_split[False], mse_by_split[True]), abs=1e-11
    )
    assert len(layouts) == 1 and second_pass.max_change < first_pass.max_change


def test_scoring_joins_accumulate_effects_in_one_column(ratings, traits):
    variant_fit = fitting.MultiVariantFit(ratings, traits, [fitting.ModelVariant()])
    scored = variant_fit.score_by(ratings, ratings.held.cast("int") * 0)
    assert not [name for name in scored.columns if name.endswith("_effect")]
    assert all(
        row.has_movie and row.has_user == (row.user_id is not None)
        for row in scored.collect()
    )


def test_large_input_uses_grid_and_matches_join_based_totals(
    ratings, traits, layouts, monkeypatch
):
    variants = [
        fitting.ModelVariant(learns_from="NOT held", measured_on="held"),
        fitting.ModelVariant((0, 0, 0, 0), "held"),
    ]
    join_fit = fitting.MultiVariantFit(ratings, traits, variants)
    monkeypatch.setattr(fitting, "MIN_GRID_ROWS", 1000)
    grid_fit = fitting.MultiVariantFit(ratings, traits, variants)
    assert len(layouts) == 1
    for term in TERMS:
        assert_same_rows(grid_fit._totals[term], join_fit._totals[term])


def test_large_input_computes_residuals_on_grid_and_matches_join_based_factors(
    ratings, traits, layouts, monkeypatch
):
    train = ratings.filter(
        "(movie_id = 3 OR user_id = 5 OR rating_year = 2010) IS NOT TRUE"
    )
    model = fitting.fit(train, traits)
    settings = factorization.FactorizationSettings(length=2, penalty=2.0, tolerance=0.9)
    join_factors = factorization.factorize(
        factorization.prepare_residuals(model, ratings), settings
    )
    monkeypatch.setattr(fitting, "MIN_GRID_ROWS", 1000)
    grid_factors = factorization.factorize(
        factorization.prepare_residuals(model, ratings), settings
    )
    assert ["residual" in df.columns for df in layouts] == [True, False]
    assert to_sorted_tuples(grid_factors.describe()) == to_sorted_tuples(
        join_factors.describe()
    )


@pytest.fixture
def large_history(tmp_path, monkeypatch):
    """Return a small data directory, lowering the row threshold so its ratings are fitted on a grid."""
    monkeypatch.setattr(fitting, "MIN_GRID_ROWS", 10)
    return write_tables(
        tmp_path, ratings=[(i, i % 3, i % 4, 1.0 + i % 5, None) for i in range(60)]
    )


def test_backfit_passes_do_not_restage_or_shuffle_movie_slots(
    ratings, traits, setting, monkeypatch
):
    staged_columns = []
    plans = []
    original_stage = backfit.stage
    original_errors = backfit._Backfitter.errors

    def spy(fitter):
        plans.append(fitter._movies._jdf.queryExecution().executedPlan().toString())
        return original_errors(fitter)

    monkeypatch.setattr(
        backfit,
        "stage",
        lambda df: staged_columns.extend(df.columns) or original_stage(df),
    )
    monkeypatch.setattr(backfit._Backfitter, "errors", spy)
    with setting("spark.sql.shuffle.partitions", "37"):
        backfit.compute_error_history(
            ratings.filter("NOT held"), ratings.filter("held"), traits, n_passes=2
        )
    assert staged_columns.count("slots") == 1
    assert all("InMemoryTableScan" in plan.partition("Exchange")[0] for plan in plans)


def test_large_input_cross_validation_reuses_training_grid(
    ratings, traits, layouts, monkeypatch
):
    rare_key_exprs = [
        f"if(rating_id % {n} = 0, 100 + rating_id, {key}) AS {key}"
        for key, n in zip(grid.KEYS, (37, 41))
    ]
    ratings_with_ids = stage(
        ratings.selectExpr("*", "monotonically_increasing_id() AS rating_id")
    )
    df = ratings_with_ids.selectExpr(
        "rating_id", *rare_key_exprs, "rating * 3 - 4 AS rating", "rating_year"
    )
    join_result = resampling.cross_validate(df, traits).toArrow()
    monkeypatch.setattr(fitting, "MIN_GRID_ROWS", 1000)
    monkeypatch.delattr(fitting.MultiVariantFit, "score_by")
    assert_same_rows(resampling.cross_validate(df, traits), join_result)
    assert len(layouts) == 1


def test_champion_and_challenger_share_one_partitioning_of_history(
    spark, large_history, layouts
):
    promotion_result = serving.promote_tuned_model(spark, large_history)
    assert to_sorted_tuples(promotion_result.select("model", "is_served")) == [
        ("standing", True),
        ("tuned", False),
    ]
    assert [
        any("ratings.parquet" in file for file in df.inputFiles()) for df in layouts
    ] == [True, False]
