"""Jobs that evaluate the additive model on held-out ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from matinee.functions.literals import double
from matinee.functions.metrics import rmse, strict_rmse
from matinee.operators import evaluation, resampling
from matinee.operators.evaluation import GUESS_SEED
from matinee.operators.fitting import fit
from matinee.operators.model import NO_PENALTIES, DEFAULT_PENALTIES, TERMS, Penalties
from matinee.operators.resampling import FOLD_SEED, N_FOLDS
from matinee.operators.splits import Splits
from matinee.operators.tuning import Grids, Tuning, measure, plain_and_tuned, tune
from matinee.plans.workspace import PENALTIES, Workspace
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import scratch_scope, stage_result

SCOREBOARD = "scoreboard"
# Prediction columns using the first one, two, three and four model terms.
PARTIAL_PREDICTIONS = ("pred_movie", "pred_user", "pred_genres", "pred_full")


def baseline_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = GUESS_SEED,
) -> DataFrame:
    """Compute the test RMSE of the random and training-mean baselines."""
    splits = Workspace(spark, data_dir, output_dir).splits()
    mean = splits.train.agg(avg("rating")).first()[0]
    metrics = evaluation.compare_predictors(
        splits.test, evaluation.baselines(mean, seed)
    )
    return metrics.selectExpr("predictor AS method", "n_test", "mean_pred", "rmse")


def _unregularized_test_predictions(workspace: Workspace) -> DataFrame:
    splits = workspace.splits()
    model = fit(splits.train, workspace.data.traits(), NO_PENALTIES)
    predictions = {
        name: model.score(TERMS[:n_terms], strict=True)
        for n_terms, name in enumerate(PARTIAL_PREDICTIONS, start=1)
    }
    return model.with_effects(splits.test).withColumns(predictions)


def predict_test_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each test rating with one to four unregularized effects; keys unseen in training yield null."""
    predictions = _unregularized_test_predictions(
        Workspace(spark, data_dir, output_dir)
    )
    return predictions.select("rating_id", "rating", *PARTIAL_PREDICTIONS)


def strict_prediction_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the test RMSE per rating year without silently skipping null predictions.

    ``rmse`` is null for a year with any null prediction; ``rmse_predicted`` covers only the non-null ones.
    """
    prediction = col("pred_full")
    return (
        _unregularized_test_predictions(Workspace(spark, data_dir, output_dir))
        .groupBy("rating_year")
        .agg(
            count("*").alias("n"),
            count_if(prediction.isNull()).alias("n_missing"),
            strict_rmse(prediction).alias("rmse"),
            rmse(prediction).alias("rmse_predicted"),
        )
    )


def _load_stored_penalties(
    workspace: Workspace, grids: Grids | None
) -> dict[str, float | None]:
    """Return the penalties stored for the current split, or an empty dict if ``grids`` is given."""
    return {} if grids else workspace.current_penalties()


def _evaluate_unregularized_and_tuned(
    workspace: Workspace, splits: Splits, grids: Grids | None
) -> list[Tuning]:
    inputs = splits.train, splits.test, workspace.data.traits()
    penalties = _load_stored_penalties(workspace, grids)
    return (
        measure(*inputs, NO_PENALTIES, Penalties.where_chosen(penalties))
        if penalties
        else plain_and_tuned(*inputs, grids)
    )


def model_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grids: Grids | None = None,
) -> DataFrame:
    """Compare eleven predictors by test RMSE, from the random baseline to the tuned and clamped model.

    ``improvement`` is the percent reduction in RMSE from the previous row. It is null for the first regularized
    model, because that sequence restarts from the movie effect alone.

    This job and the next three reuse the penalties that ``tune_penalties`` stored in ``output_dir`` for the
    current split. If there are none, or ``grids`` is given, they run their own tuning.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with scratch_scope(spark):
        splits = workspace.splits()
        scoreboard = evaluation.scoreboard(
            *_evaluate_unregularized_and_tuned(workspace, splits, grids), splits.test
        )
        lineage = workspace.split_origin() | workspace.store.editions(PENALTIES)
        return workspace.store.save(SCOREBOARD, scoreboard, origin=lineage).orderBy(
            "position"
        )


def regularization_gain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grids: Grids | None = None,
) -> DataFrame:
    """Measure how much the tuned penalties reduce the test RMSE of models with one to four effects."""
    workspace = Workspace(spark, data_dir, output_dir)
    return evaluation.gains_by_depth(
        *_evaluate_unregularized_and_tuned(workspace, workspace.splits(), grids)
    )


def postprocess_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grids: Grids | None = None,
) -> DataFrame:
    """Compare the tuned model's test RMSE with and without clamping and rounding to half stars.

    ``variant`` is ``raw``, ``clamped`` to the star scale, or clamped and ``rounded``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    splits = workspace.splits()
    movie_features = workspace.data.traits()
    if penalties := _load_stored_penalties(workspace, grids):
        model = fit(splits.train, movie_features, Penalties.where_chosen(penalties))
    else:
        model = tune(splits.train, splits.test, movie_features, grids).model
    variants = evaluation.corrections(model.score())
    metrics = evaluation.compare_predictors(model.with_effects(splits.test), variants)
    return metrics.selectExpr(
        "predictor AS variant", "n_test", "min_pred", "max_pred", "rmse"
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    grids: Grids | None = None,
) -> DataFrame:
    """Tune, refit on all development ratings, and report the RMSE on the held-out validation set.

    Penalties that ``tune_penalties`` selected for the current split are reused unless ``grids`` is given. If the
    test set is empty, none are selected: they are reported as null and the fit uses the defaults.
    """
    workspace = Workspace(spark, data_dir, output_dir)

    def validate() -> DataFrame:
        splits = workspace.splits()
        movie_features = workspace.data.traits()
        penalties = (
            _load_stored_penalties(workspace, grids)
            or tune(splits.train, splits.test, movie_features, grids).chosen
        )
        model = fit(splits.dev, movie_features, Penalties.where_chosen(penalties))
        return evaluation.validation_error(model, splits.validation, penalties)

    return stage_result(spark, validate)


def predict_validation_ratings(
    workspace: Workspace, penalties: Penalties = DEFAULT_PENALTIES
) -> DataFrame:
    """Fit on the development set and return the validation rows with the model's effects, ``pred`` and ``mean``."""
    splits = workspace.holdout()
    model = fit(splits.dev, workspace.data.traits(), penalties)
    return model.predict(splits.validation).withColumn("mean", double(model.mean))


def error_by_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> DataFrame:
    """Break down the validation error by the number of training ratings per movie and per user.

    ``support`` is that count's order of magnitude, and ``bias`` is the mean of prediction minus rating.
    """
    return evaluation.errors_by_support(
        predict_validation_ratings(Workspace(spark, data_dir, output_dir), penalties)
    )


def error_by_genre(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> DataFrame:
    """Compute the validation error per genre combination, alongside that of the mean baseline."""
    predictions = predict_validation_ratings(
        Workspace(spark, data_dir, output_dir), penalties
    )
    return evaluation.errors_by(
        predictions, ["genres"], rmse(col("mean")).alias("rmse_mean_only")
    )


def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> DataFrame:
    """Measure calibration by comparing predicted and actual validation ratings per half-star prediction bucket."""
    return evaluation.calibration(
        predict_validation_ratings(Workspace(spark, data_dir, output_dir), penalties)
    )


def term_significance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> DataFrame:
    """Test whether each term's improvement on the test set is statistically significant.

    ``mse_gain`` is the reduction in mean squared error. A ``z_score`` above about 2 suggests a significant gain.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    splits = workspace.splits()
    return evaluation.term_gains(
        fit(splits.train, workspace.data.traits(), penalties), splits.test
    )


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Penalties = DEFAULT_PENALTIES,
    n_folds: int = N_FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Run k-fold cross-validation to measure how much the error depends on the split.

    As with a single split, test rows whose user or movie is absent from the training folds are discarded.
    """
    dataset = Dataset(spark, data_dir)
    return resampling.cross_validate(
        dataset.ratings(), dataset.traits(), penalties, n_folds, seed
    )


def backtest_by_year(
    spark: SparkSession, data_dir: str, *, penalties: Penalties = DEFAULT_PENALTIES
) -> DataFrame:
    """Backtest the model on each year's ratings, training only on earlier years.

    Unlike a random split, this does not leak future data into training. Cold-start users and movies are
    counted and predicted without an effect of their own.
    """
    dataset = Dataset(spark, data_dir)
    return resampling.backtest(dataset.ratings(), dataset.traits(), penalties)
