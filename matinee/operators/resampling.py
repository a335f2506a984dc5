"""Evaluate model error with k-fold cross-validation and yearly backtesting."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit

from matinee.functions import lottery
from matinee.functions.metrics import rmse
from matinee.functions.stars import clamp
from matinee.operators.fitting import (
    MAX_VARIANTS,
    MODEL_INPUT,
    MultiVariantFit,
    ModelVariant,
    shared_grid_scope,
)
from matinee.operators.joins import repartition_small_scan, union_by_name
from matinee.operators.model import DEFAULT_PENALTIES, Penalties
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

# Five folds match the ratio of the 80/20 train/test split, and use the same seed.
N_FOLDS = 5
FOLD_SEED = 2


def cross_validate(
    ratings: DataFrame,
    movie_features: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
    n_folds: int = N_FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Compute each fold's RMSE using a model trained on the other folds. All folds are fitted at once.

    As in a single split, test rows whose user or movie is absent from the training folds are discarded.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    fold = (lottery.sampling_key(seed) % n_folds).cast("int")
    staged = stage(
        repartition_small_scan(ratings, "rating_id").select(
            *MODEL_INPUT, fold.alias("fold")
        )
    )
    variants = [
        ModelVariant(penalties, f"fold != {fold_id}") for fold_id in range(n_folds)
    ]
    with shared_grid_scope(staged, variants):
        models = MultiVariantFit(staged, movie_features, variants)
        errors = models.left_out_errors(col("fold"))
    errors = errors.selectExpr(
        "variant AS fold", "n_covered AS n_test", "n - n_covered AS n_discarded", "rmse"
    )
    folds = small_frame(
        ratings.sparkSession, enumerate(models.sizes), "fold int, n_train long"
    )
    return (
        folds.join(errors, "fold", "left")
        .fillna(0, ["n_test", "n_discarded"])
        .orderBy("fold")
    )


def backtest(
    ratings: DataFrame,
    movie_features: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> DataFrame:
    """Compute each year's RMSE using a model trained on all earlier years. Years are fitted together in batches."""
    dated = repartition_small_scan(
        ratings.filter("rating_year IS NOT NULL"), "rating_id"
    )
    staged = stage(dated.select(*MODEL_INPUT))
    years = sorted(
        year for (year,) in staged.select("rating_year").distinct().collect()
    )
    schema = (
        "rating_year int, n_train long, n_test long, n_new_user long, n_new_movie long, "
        "rmse double, rmse_mean_only double"
    )
    reports = [small_frame(ratings.sparkSession, [], schema)]
    for batch in batched(years[1:], MAX_VARIANTS):
        models = MultiVariantFit(
            staged,
            movie_features,
            [ModelVariant(penalties, f"rating_year < {year}") for year in batch],
        )
        year = col("rating_year")
        variant = (array_position(lit(list(batch)), year) - 1).cast("int")
        reports.append(
            models.score_by(staged.filter(year.isin(*batch)), variant)
            .groupBy("rating_year", "n_train")
            .agg(
                count("*").alias("n_test"),
                count_if(~col("has_user")).alias("n_new_user"),
                count_if(~col("has_movie")).alias("n_new_movie"),
                rmse(clamp(col("score"))).alias("rmse"),
                rmse(col("mean")).alias("rmse_mean_only"),
            )
        )
    return union_by_name(reports).orderBy("rating_year")
