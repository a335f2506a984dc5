"""Cold-start recommendations for new users, whose only data is a partially rated sheet of movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    try_divide,
    when,
)

from matinee.functions.literals import double
from matinee.functions.metrics import rmse
from matinee.functions.stars import clamp
from matinee.operators.fitting import MODEL_INPUT, fit
from matinee.operators.joins import skew_aware_join, union_by_name
from matinee.operators.model import DEFAULT_PENALTIES, Penalties, RatingModel
from matinee.operators.parsing import parse_sheet_cells
from matinee.operators.profile import LIST_LENGTH
from matinee.operators.ranking import top_with_ties
from matinee.sources.scratch import stage

# The year in which sheets are filled in and recommendations are made.
CURRENT_YEAR = 2021
# Predictions are rounded to this many decimals for ranking, so that summation order cannot break a tie.
RANKING_DECIMALS = 9


def with_sheet_rating_year(sheets: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Parse the ``rating`` of each sheet row and set ``rating_year`` to the given year."""
    return parse_sheet_cells(sheets).withColumn("rating_year", lit(year))


def with_new_user_ids(sheets: DataFrame, all_ratings: DataFrame) -> DataFrame:
    """Assign each sheet a ``user_id`` equal to the maximum existing user id plus its ``sheet_id``.

    If any ``sheet_id`` is below 1, the offset is increased so that all new ids still exceed that maximum.
    """
    ids = union_by_name([all_ratings.select("user_id"), sheets.select("sheet_id")])
    offset = ids.selectExpr(
        "coalesce(max(user_id), 0) + greatest(1 - min(sheet_id), 0)"
    ).first()[0]
    return sheets.withColumn("user_id", col("sheet_id") + offset)


def get_rated_movie_features(
    ratings: DataFrame, movie_features: DataFrame
) -> DataFrame:
    """Return the features of movies with historical ratings. Other movies on a sheet get no features."""
    return stage(movie_features.join(ratings.select("movie_id").distinct(), "movie_id"))


def filter_rated_rows(sheets: DataFrame) -> DataFrame:
    """Return the sheet rows with a non-null rating."""
    return sheets.filter("rating IS NOT NULL")


def refit_with_sheets(
    ratings: DataFrame,
    movie_features: DataFrame,
    sheets: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
) -> RatingModel:
    """Refit the full model on the historical ratings and the rated rows of all sheets."""
    train = union_by_name(
        df.select(*MODEL_INPUT) for df in (ratings, filter_rated_rows(sheets))
    )
    return fit(train, get_rated_movie_features(ratings, movie_features), penalties)


def score_refitted(
    model: RatingModel, sheets: DataFrame, known_ages_only: bool = False
) -> DataFrame:
    """Add ``score`` and its clamped form ``pred``, using a model that was fitted with the sheets.

    With ``known_ages_only``, both are null for rows whose movie age was unseen in training.
    """
    score = (
        when(isnotnull("year_diff_effect"), model.score())
        if known_ages_only
        else model.score()
    )
    scored = model.with_effects(sheets).select(*sheets.columns, score.alias("score"))
    return scored.withColumn("pred", clamp(col("score")))


def score_folded_in(model: RatingModel, sheets: DataFrame) -> DataFrame:
    """Add ``user_effect``, ``score`` and ``pred`` by fold-in, fitting only each sheet's user effect."""
    with_effects = stage(model.with_movie_effects(sheets))
    residual = col("rating") - model.score(("movie",))
    effect = F.sum(residual) / (count("*") + double(model.penalties["user"]))
    user_effects = stage(
        filter_rated_rows(with_effects)
        .groupBy("sheet_id")
        .agg(effect.alias("user_effect"))
    )
    scored = skew_aware_join(with_effects, user_effects, "sheet_id").fillna(
        {"user_effect": 0.0}
    )
    return scored.select(
        *sheets.columns,
        "user_effect",
        model.score().alias("score"),
        clamp(model.score()).alias("pred")
    )


def compute_sheet_errors(scored: DataFrame) -> DataFrame:
    """Compute each sheet's row count, rated row count, and RMSE of the unclamped scores on rated rows."""
    return scored.groupBy("sheet_id", "user_id").agg(
        count("*").alias("n_rows"),
        count("rating").alias("n_rated"),
        rmse(col("score")).alias("rmse"),
    )


def top_n_per_sheet(scored: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each sheet's top ``n`` rows by ``pred`` with their ``rank``, including ties. Expects staged input."""
    return top_with_ties(
        scored, floor(col("pred") * 10**RANKING_DECIMALS + 0.5), n, ["sheet_id"]
    )


def get_unrated_movies(scored: DataFrame) -> DataFrame:
    """Return each sheet's distinct movies that have no rating on it, with their first title and their scores."""
    movies = (
        scored.filter("movie_id IS NOT NULL")
        .groupBy("sheet_id", "movie_id")
        .agg(
            min_by("title", "row_no").alias("title"),
            F.max("score").alias("score"),
            F.max("pred").alias("pred"),
            count("rating").alias("n_rated"),
        )
    )
    return movies.filter("n_rated = 0").drop("n_rated")


def compute_list_overlap(
    sheets: DataFrame,
    recs: DataFrame,
    movie_stats: DataFrame,
    overall_top: DataFrame,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Count, per sheet, the recommended movies that also appear in the baseline rankings by mean rating."""
    candidates = _sheet_movies_with_rank(sheets, recs)
    mean_ratings = movie_stats.select("movie_id", "mean_rating")
    candidates = stage(
        skew_aware_join(candidates, mean_ratings, "movie_id", probe=sheets)
    )
    is_recommended = isnotnull("movie_id") & isnotnull("rank")
    baseline_top = top_with_ties(
        candidates.select(
            "sheet_id", "mean_rating", is_recommended.alias("in_sheet_top")
        ),
        col("mean_rating"),
        n,
        ["sheet_id"],
    )
    overall_top_flags = stage(
        overall_top.select("movie_id", lit(True).alias("is_favourite"))
    )
    flags = skew_aware_join(candidates, overall_top_flags, "movie_id").select(
        "sheet_id", is_recommended.alias("is_recommended"), "is_favourite"
    )
    counts = (
        union_by_name([flags, baseline_top])
        .groupBy("sheet_id")
        .agg(
            expr("count_if(is_recommended) AS n_recommended"),
            expr("count_if(is_recommended AND is_favourite) AS n_overall_top"),
            expr("count_if(in_sheet_top) AS n_sheet_top"),
        )
    )
    return counts.withColumn(
        "generic_share", try_divide("n_sheet_top", "n_recommended")
    )


def compute_exposure(
    sheets: DataFrame, recs: DataFrame, movie_stats: DataFrame
) -> DataFrame:
    """Count, per movie, the sheets it appears on and the sheets it is recommended for."""
    movies = (
        _sheet_movies_with_rank(sheets, recs)
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_offered"),
            count("rank").alias("n_recommended"),
            F.min("rank").alias("best_rank"),
        )
    )
    return movies.join(movie_stats, "movie_id", "left").selectExpr(
        "movie_id",
        "n_offered",
        "n_recommended",
        "n_recommended / n_offered AS recommended_share",
        "best_rank",
        "coalesce(n_ratings, 0) AS n_history",
    )


def _sheet_movies_with_rank(sheets: DataFrame, recs: DataFrame) -> DataFrame:
    """Return each sheet's distinct movies with their best ``rank``, which is null if not recommended."""
    combined = union_by_name(
        [
            sheets.select("sheet_id", "movie_id"),
            recs.select("sheet_id", "movie_id", "rank"),
        ]
    )
    return combined.groupBy("sheet_id", "movie_id").agg(F.min("rank").alias("rank"))
