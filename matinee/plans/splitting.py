"""Jobs that produce deterministic, exact-size splits and samples of the ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import splits
from matinee.operators.facts import with_movie_features
from matinee.operators.sampling import (
    SplitSpec,
    draw_sample,
    stage_with_sample_keys,
    mark_stratified_holdout,
)
from matinee.operators.splits import TEST_SPLIT_SPEC, VALIDATION_SPLIT_SPEC
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import Dataset

SPLIT_COLUMNS = ["rating_id", "user_id", "movie_id", "rating"]
# Sample size and seed for the scatter plot.
SCATTER_SAMPLE_SIZE = 100_000
SAMPLE_SEED = 4


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = TEST_SPLIT_SPEC.share,
    seed: int = TEST_SPLIT_SPEC.seed,
) -> DataFrame:
    """Hold out an exact share of each rating quartile, without checking user or movie coverage.

    Each stratum holds out its share, rounded up, taking the rows with the smallest MD5 hash of
    ``<seed>:<rating_id>``. Both splits therefore have the same rating distribution, regardless of input order.
    """
    ratings = stage_with_sample_keys(
        Dataset(spark, data_dir).ratings().select("rating_id", "rating"), seed
    )
    return mark_stratified_holdout(ratings, SplitSpec(share, seed)).select(
        "rating_id", "rating", "stratum", "held_out"
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = VALIDATION_SPLIT_SPEC.share,
    seed: int = VALIDATION_SPLIT_SPEC.seed,
) -> DataFrame:
    """Hold out a final validation set whose users and movies all appear in the development set.

    Rows are sampled as in ``stratified_split``. A sampled row whose user or movie is missing from the remaining
    rows cannot be predicted and is returned to ``dev``; the other sampled rows form ``validation``. Every job that
    needs a split and shares this ``output_dir`` uses these stored rows.
    """
    holdout = Workspace(spark, data_dir, output_dir).store_holdout(
        SplitSpec(share, seed)
    )
    return splits.label_splits(dev=holdout.dev, validation=holdout.validation).select(
        *SPLIT_COLUMNS, "split"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = TEST_SPLIT_SPEC.share,
    seed: int = TEST_SPLIT_SPEC.seed,
) -> DataFrame:
    """Split the development set for tuning, discarding test rows whose user or movie is not in the training set.

    ``split`` is ``train``, ``test`` or ``discarded``. Uses the development set that ``holdout_split`` stored
    in the same output location, falling back to the default one.
    """
    subsets = Workspace(spark, data_dir, output_dir).store_train_test(
        SplitSpec(share, seed)
    )
    labelled = splits.label_splits(
        train=subsets.train, test=subsets.test, discarded=subsets.discarded
    )
    return labelled.select(*SPLIT_COLUMNS, "split")


def uncovered_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows sampled for validation whose user or movie is missing from the remaining ratings.

    These are the rows that ``holdout_split`` returns to ``dev``. ``missing`` is ``user``, ``movie`` or
    ``both``.
    """
    return splits.split_with_coverage(
        Dataset(spark, data_dir).ratings().select(SPLIT_COLUMNS), VALIDATION_SPLIT_SPEC
    ).uncovered


def split_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each rating level's share of each split with its share of all ratings.

    The splits are stratified by quartile only; this shows that individual rating levels are balanced as well.
    """
    subsets = Workspace(spark, data_dir, output_dir).splits()
    return splits.compute_rating_level_shares(
        train=subsets.train,
        test=subsets.test,
        discarded=subsets.discarded,
        validation=subsets.validation,
    )


def sample_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = SCATTER_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample exactly ``size`` ratings and add the movie's age, for a scatter plot."""
    dataset = Dataset(spark, data_dir)
    ratings = dataset.ratings().select("rating_id", "movie_id", "rating", "rating_year")
    return with_movie_features(
        draw_sample(ratings, size, seed), dataset.traits()
    ).select("rating_id", "rating", "year_diff")
