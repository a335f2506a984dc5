"""Holdout splits in which every held-out user and movie also appears in the remaining rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, try_divide

from matinee.operators.joins import skew_aware_join, union_by_name
from matinee.operators.sampling import (
    SplitSpec,
    stage_with_sample_keys,
    mark_stratified_holdout,
)
from matinee.sources.scratch import stage

# Hold out 10% of the ratings for validation, then 20% of the remainder for testing.
VALIDATION_SPLIT_SPEC = SplitSpec(share=0.1, seed=1)
TEST_SPLIT_SPEC = SplitSpec(share=0.2, seed=2)


@dataclass(frozen=True)
class Division:
    """The result of a single split. Every row is in exactly one of the three DataFrames."""

    undrawn: DataFrame
    covered: DataFrame
    """Sampled rows whose user and movie each appear in the unsampled rows."""
    uncovered: DataFrame
    """Sampled cold-start rows, with ``missing`` set to ``user``, ``movie`` or ``both``."""

    @property
    def remainder(self) -> DataFrame:
        """All rows except the covered ones."""
        return self.undrawn.unionByName(self.uncovered.drop("missing"))

    def select(self, columns: list[str]) -> "Division":
        """Return the same split projected to the given columns."""
        return Division(
            self.undrawn.select(columns),
            self.covered.select(columns),
            self.uncovered.select(*columns, "missing"),
        )


@dataclass(frozen=True)
class Holdout:
    """A development set for building the model and a validation set for its final evaluation."""

    dev: DataFrame
    validation: DataFrame


@dataclass(frozen=True)
class Splits(Holdout):
    """A holdout whose ``dev`` set is further split into train, test and discarded rows."""

    train: DataFrame
    test: DataFrame
    discarded: DataFrame

    def kept(self) -> dict[str, DataFrame]:
        """Return the four splits to store, keyed by name."""
        return {
            "dev": self.dev,
            "validation": self.validation,
            "train": self.train,
            "test": self.test,
        }


def split_with_coverage(ratings: DataFrame, spec: SplitSpec) -> Division:
    """Sample a fraction of each rating quartile and separate out sampled rows with a cold-start user or movie."""
    return _split_keyed_ratings(
        stage_with_sample_keys(ratings, spec.seed), spec
    ).select(ratings.columns)


def split_holdout(
    ratings: DataFrame, spec: SplitSpec = VALIDATION_SPLIT_SPEC
) -> Holdout:
    """Hold out a validation set. Sampled cold-start rows go back to ``dev``, so no rows are lost."""
    division = split_with_coverage(ratings, spec)
    return Holdout(dev=division.remainder, validation=division.covered)


def split(
    ratings: DataFrame,
    validation_draw: SplitSpec = VALIDATION_SPLIT_SPEC,
    test_draw: SplitSpec = TEST_SPLIT_SPEC,
) -> Splits:
    """Hold out a validation set, then a test set from the remainder. Cold-start test rows are discarded."""
    outer = _split_keyed_ratings(
        stage_with_sample_keys(ratings, validation_draw.seed, test_draw.seed),
        validation_draw,
    )
    inner = _split_keyed_ratings(outer.remainder, test_draw).select(ratings.columns)
    outer = outer.select(ratings.columns)
    return _build_splits(Holdout(dev=outer.remainder, validation=outer.covered), inner)


def split_dev(holdout: Holdout, spec: SplitSpec = TEST_SPLIT_SPEC) -> Splits:
    """Apply the train/test step of :func:`split` to an existing holdout."""
    return _build_splits(holdout, split_with_coverage(holdout.dev, spec))


def _build_splits(holdout: Holdout, dev_split: Division) -> Splits:
    discarded = dev_split.uncovered.drop("missing")
    return Splits(
        holdout.dev,
        holdout.validation,
        train=dev_split.undrawn,
        test=dev_split.covered,
        discarded=discarded,
    )


def label_splits(**splits: DataFrame) -> DataFrame:
    """Union the splits, adding each one's name as the ``split`` column."""
    return union_by_name(
        df.withColumn("split", lit(name)) for name, df in splits.items()
    )


def compute_rating_level_shares(**splits: DataFrame) -> DataFrame:
    """Compute each rating level's row count and share per split, along with its overall share."""
    counts = stage(
        label_splits(**splits)
        .groupBy("rating")
        .pivot("split", list(splits))
        .count()
        .fillna(0)
    )
    split_sizes = (
        counts.agg(*[F.sum(name).alias(name) for name in splits])
        .fillna(0)
        .first()
        .asDict()
    )
    overall_share = try_divide(expr(" + ".join(splits)), lit(sum(split_sizes.values())))
    split_size = create_map(
        *[lit(item) for pair in split_sizes.items() for item in pair]
    )[col("split")]
    return (
        counts.withColumn("overall_share", overall_share)
        .unpivot(["rating", "overall_share"], list(splits), "split", "n_ratings")
        .withColumn("share", try_divide("n_ratings", split_size))
        .select("split", "rating", "n_ratings", "share", "overall_share")
    )


def _split_keyed_ratings(ratings: DataFrame, spec: SplitSpec) -> Division:
    """Split keyed ratings, joining and staging only the sampled rows; the rest remain a filter on ``ratings``."""
    marked = mark_stratified_holdout(ratings, spec)
    holdout_only_ids = stage(_find_holdout_only_ids(marked))
    cold_start_users = holdout_only_ids.filter("is_user").selectExpr(
        "id AS user_id", "true AS user_lost"
    )
    cold_start_movies = holdout_only_ids.filter("NOT is_user").selectExpr(
        "id AS movie_id", "true AS movie_lost"
    )

    sampled = marked.filter("held_out")
    joined = skew_aware_join(
        skew_aware_join(sampled, cold_start_users, "user_id"),
        cold_start_movies,
        "movie_id",
        probe=sampled,
    )
    missing_sql = (
        "CASE WHEN user_lost AND movie_lost THEN 'both' "
        "WHEN user_lost THEN 'user' WHEN movie_lost THEN 'movie' END AS missing"
    )
    labelled = stage(joined.select(*ratings.columns, expr(missing_sql)))
    return Division(
        undrawn=marked.filter("NOT held_out").select(ratings.columns),
        covered=labelled.filter("missing IS NULL").drop("missing"),
        uncovered=labelled.filter("missing IS NOT NULL"),
    )


def _find_holdout_only_ids(df: DataFrame) -> DataFrame:
    """Return the ``id`` of each user and movie whose rows are all ``held_out``.

    Ids are packed into 64-bit bitmaps, so each task holds and shuffles up to 64 times fewer groups.
    """
    keys = df.selectExpr(
        "held_out", "stack(2, true, user_id, false, movie_id) AS (is_user, id)"
    )
    bits = keys.selectExpr(
        "*", "shiftright(id, 6) AS word", "shiftleft(1L, int(id & 63)) AS bit"
    )
    holdout_only_mask = expr("bit_or(bit) & ~bit_or(if(held_out, 0L, bit)) AS lost")
    bitmaps = bits.groupBy("is_user", "word").agg(holdout_only_mask).filter("lost != 0")
    set_bits = bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS place").filter(
        "bit_get(lost, place) = 1"
    )
    return set_bits.selectExpr("is_user", "shiftleft(word, 6) + place AS id")
