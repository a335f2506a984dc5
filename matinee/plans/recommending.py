"""Jobs that score and recommend movies for new and existing users with the additive model.

Every new-user job accepts ``sheets_path`` to override the rating sheets in the data directory. It can point
to a table ending in ``.parquet`` or to CSV files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from matinee.functions.dates import utc_year
from matinee.functions.literals import double
from matinee.operators import newcomers, profile, shortlists
from matinee.operators.facts import with_movie_features
from matinee.operators.joins import left_join, skew_aware_join, union_by_name
from matinee.operators.model import DEFAULT_PENALTIES, TERM_KEYS, Penalties
from matinee.operators.newcomers import CURRENT_YEAR
from matinee.operators.profile import LIST_LENGTH, POPULAR_MOVIE_THRESHOLD
from matinee.operators.sheet_lists import SheetRecommender
from matinee.plans.workspace import MODEL, Workspace
from matinee.session import map_concurrently
from matinee.sources.dataset import Dataset
from matinee.sources.raw_files import write_sheet
from matinee.sources.scratch import scratch_scope, stage
from matinee.sources.store import Bundle, Store

BLANK_SHEET = "blank_sheet"
REQUEST_PREDICTIONS = "request_predictions"
USER_LISTS = "user_lists"
SHEET_ANSWERS = "sheet_answers"
RECOMMENDERS = {
    "recommend": SheetRecommender.best,
    "recommend_unrated": SheetRecommender.unrated,
    "recommend_familiar_ages": SheetRecommender.of_familiar_ages,
    "recommend_each_sheet_alone": SheetRecommender.each_alone,
}


def export_rating_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Export a blank CSV rating sheet of popular movies for a new user to fill in.

    A movie is popular if it has strictly more than ``more_than`` ratings. A large sheet is written as several
    part files; a filled-in copy of their directory is read back as one sheet.
    """
    data = Dataset(spark, data_dir)
    popular_movies = profile.filter_by_support(
        profile.catalog(data.ratings(), data.table("movies")), more_than
    )
    sheet = stage(
        popular_movies.select("movie_id", "title", double(None).alias("rating"))
    )
    write_sheet(
        sheet.orderBy("movie_id"), Store(spark, output_dir).new_path(BLANK_SHEET)
    )
    return sheet


def _build_recommender(
    data: Dataset, year: int, penalties: Penalties = DEFAULT_PENALTIES
) -> SheetRecommender:
    return SheetRecommender(
        data.table("ratings"),
        data.traits(),
        data.table("rating_sheets"),
        year,
        penalties,
    )


def prepare_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Assign a new user id to each submitted sheet and add the model features to its rows.

    The id is the maximum existing user id plus ``sheet_id``. Movies are joined by id, never by the title on
    the sheet, and only movies with a rating history get genres and a release year.
    """
    data = Dataset(spark, data_dir, sheets_path)
    enriched = with_movie_features(
        _build_recommender(data, year).sheets,
        newcomers.get_rated_movie_features(data.ratings(), data.traits()),
    )
    return enriched.select(
        "sheet_id",
        "row_no",
        "user_id",
        "movie_id",
        "title",
        "rating",
        "genres",
        "release_year",
        "year_diff",
    )


def append_new_user_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Return the union of the rating history and the rated sheet rows, without modifying the stored history."""
    data = Dataset(spark, data_dir, sheets_path)
    new_ratings = newcomers.filter_rated_rows(
        prepare_new_users(spark, data_dir, year=year, sheets_path=sheets_path)
    )
    all_ratings = union_by_name(
        [
            with_movie_features(data.ratings(), data.traits()),
            new_ratings.withColumn("rating_year", lit(year)),
        ]
    )
    return all_ratings.select(
        "rating_id",
        "sheet_id",
        "row_no",
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "genres",
        "rating_year",
        "year_diff",
    )


def refit_with_new_users(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    penalties: Penalties = DEFAULT_PENALTIES,
    sheets_path: str | None = None,
) -> DataFrame:
    """Refit the mean and all effects with the sheet ratings included; ``n_new`` counts those ratings per key."""
    data = Dataset(spark, data_dir, sheets_path)
    sheets = _build_recommender(data, year).sheets
    model = newcomers.refit_with_sheets(
        data.ratings(), data.traits(), sheets, penalties
    )
    term_levels_sql = ", ".join(
        f"'{term}', string({key})" for term, key in TERM_KEYS.items()
    )
    new_rating_counts = (
        model.with_movie_effects(newcomers.filter_rated_rows(sheets))
        .selectExpr(f"explode(map('mean', 'all', {term_levels_sql})) AS (term, level)")
        .groupBy("term", "level")
        .count()
    )
    effects_with_counts = left_join(
        model.describe(), new_rating_counts, "term", "level", null_safe=True
    )
    return effects_with_counts.selectExpr(
        "term", "level", "n", "coalesce(count, 0) AS n_new", "effect"
    )


def new_user_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Compute the refitted model's RMSE on each new user's own ratings.

    This is an in-sample error, so it is optimistic. The scores are not clamped.
    """
    return _build_recommender(Dataset(spark, data_dir, sheets_path), year).errors


def _format_recommendations(lists: DataFrame) -> DataFrame:
    return lists.select(
        "sheet_id", "row_no", "movie_id", "title", "rating", "pred", "rank", "user_rmse"
    ).orderBy("sheet_id", desc("pred"), "row_no")


def recommend(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    penalties: Penalties = DEFAULT_PENALTIES,
    sheets_path: str | None = None,
) -> DataFrame:
    """Return each new user's top ``n`` sheet rows by descending prediction, with the RMSE on their ratings.

    All sheets share one refit.
    """
    return _format_recommendations(
        _build_recommender(Dataset(spark, data_dir, sheets_path), year, penalties).best(
            n
        )
    )


def recommend_familiar_ages(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Like ``recommend``, but fit the movie age effects on the sheet ratings only.

    Historical ratings are treated as undated in the refit, and rows whose age has no fitted effect are dropped.
    A movie is therefore only recommended if its age is unknown or some new user has rated a movie of that age.
    """
    return _format_recommendations(
        _build_recommender(
            Dataset(spark, data_dir, sheets_path), year
        ).of_familiar_ages(n)
    )


def recommend_unrated(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Return the top ``n`` unrated movies on each new user's sheet."""
    recommendations = _build_recommender(
        Dataset(spark, data_dir, sheets_path), year
    ).unrated(n)
    return recommendations.select("sheet_id", "movie_id", "title", "pred", "rank")


def recommend_each_sheet_alone(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    penalties: Penalties = DEFAULT_PENALTIES,
    sheets_path: str | None = None,
) -> DataFrame:
    """Recommend movies to all new users in one batch, as if the model were refitted separately for each sheet."""
    recommendations = _build_recommender(
        Dataset(spark, data_dir, sheets_path), year, penalties
    ).each_alone(n)
    return recommendations.select(
        "sheet_id", "row_no", "movie_id", "rating", "pred", "rank"
    )


def recommend_from_sheet_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sheets_path: str | None = None,
    recommenders: Sequence[str] = tuple(RECOMMENDERS),
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Run each of the named recommenders on the submitted rating sheets.

    Recommendations are saved with their titles, sorted by descending prediction. The result has one row per
    recommender, sheet and movie, with its occurrence count (``n_entries``) and the sheet's ``new_user_rmse`` metrics.
    """
    if not recommenders or not set(recommenders) <= set(RECOMMENDERS):
        raise ValueError(
            f"Choose one or more of the recommenders {', '.join(RECOMMENDERS)}."
        )
    workspace = Workspace(spark, data_dir, output_dir, sheets_path)

    def build_recommendation_bundle() -> Bundle:
        sheets = stage(workspace.data.table("rating_sheets"))
        recommender = SheetRecommender(
            workspace.data.table("ratings"), workspace.data.traits(), sheets, year
        )
        errors = recommender.errors

        def run_recommender(name: str) -> DataFrame:
            recommendations = RECOMMENDERS[name](recommender, n)
            return recommendations.select(
                lit(name).alias("recommender"),
                "sheet_id",
                "movie_id",
                "title",
                "pred",
                "rank",
            )

        recommendations = union_by_name(
            map_concurrently(spark, run_recommender, dict.fromkeys(recommenders))
        )
        sorted_recommendations = recommendations.orderBy(
            "recommender", "sheet_id", desc("pred"), "movie_id", "title"
        )
        return Bundle(
            {"lists": sorted_recommendations, "errors": errors}, {"n": n, "year": year}
        )

    saved_tables = workspace.store.build_bundle(
        SHEET_ANSWERS, build_recommendation_bundle
    ).tables
    entries = (
        saved_tables["lists"]
        .groupBy("recommender", "sheet_id", "movie_id")
        .agg(
            F.max("pred").alias("pred"),
            F.min("rank").alias("rank"),
            count("*").alias("n_entries"),
        )
    )
    sheet_metrics = saved_tables["errors"].selectExpr(
        "sheet_id", "n_rows", "n_rated", "rmse AS user_rmse"
    )
    return skew_aware_join(
        entries, sheet_metrics, "sheet_id", probe=saved_tables["lists"]
    )


def score_sheets_without_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Score every sheet row with the stored model, estimating only each new user's effect (fold-in).

    This is far cheaper than a refit, and each sheet is scored independently.
    """
    workspace = Workspace(spark, data_dir, output_dir, sheets_path)
    sheets = newcomers.with_sheet_rating_year(
        workspace.data.table("rating_sheets").drop("title"), year
    )
    scored = newcomers.score_folded_in(workspace.model(), sheets)
    return scored.select(
        "sheet_id", "row_no", "movie_id", "rating", "user_effect", "pred"
    )


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the rating for every requested user-movie pair with the stored model.

    An unknown user or movie contributes a zero effect and has ``known_user`` or ``known_movie`` set to false.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    requests = workspace.data.table("rating_requests").withColumn(
        "rating_year", utc_year("asked_at")
    )
    predictions = (
        workspace.model()
        .predict(requests, workspace.current_traits())
        .selectExpr(
            "request_id",
            "user_id",
            "movie_id",
            "year_diff",
            "user_n IS NOT NULL AS known_user",
            "movie_n IS NOT NULL AS known_movie",
            "pred",
        )
    )
    return workspace.store.save(REQUEST_PREDICTIONS, predictions)


def recommend_existing_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Save the top ``n`` popular movies that each existing user has not rated.

    Movies are ranked by unclamped score, with ties broken by id. If the history or the catalog has
    changed since the stored model was fitted, the model is refitted first.
    """
    return load_or_build_user_lists(
        Workspace(spark, data_dir, output_dir), n, year, more_than
    )


def load_or_build_user_lists(
    workspace: Workspace, n: int, year: int, more_than: int
) -> DataFrame:
    """Load the recommendations for the current model and parameters, building and saving them if missing."""
    model = workspace.current_model()
    lineage = workspace.store.editions(MODEL) | {
        "n": n,
        "year": year,
        "more_than": more_than,
    }
    if workspace.store.has(USER_LISTS, lineage):
        return workspace.store.load(USER_LISTS)
    with scratch_scope(workspace.spark):
        candidates = shortlists.score_well_known(model, more_than, year)
        recommendations = shortlists.best_unrated(
            model, workspace.current_ratings(), candidates, n
        )
        return workspace.store.save(USER_LISTS, recommendations, origin=lineage)


def _score_and_rank_sheets(
    data: Dataset, n: int, year: int
) -> tuple[DataFrame, DataFrame]:
    scored = _build_recommender(data, year).scored.select(
        "sheet_id", "movie_id", "pred"
    )
    return scored, newcomers.top_n_per_sheet(scored, n)


def recommendation_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
    sheets_path: str | None = None,
) -> DataFrame:
    """Measure how generic each new user's recommendations are by their overlap with the top-rated movies.

    ``n_overall_top`` counts the recommended movies that are top-rated overall, and ``n_sheet_top`` those that
    are top-rated among the sheet's movies. ``generic_share`` is ``n_sheet_top`` divided by the list length.
    """
    data = Dataset(spark, data_dir, sheets_path)
    by_movie = stage(profile.aggregate_ratings(data.ratings(), "movie_id"))
    overall_top = profile.get_top_rated(by_movie, more_than, n)
    return newcomers.compute_list_overlap(
        *_score_and_rank_sheets(data, n, year), by_movie, overall_top, n
    )


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    sheets_path: str | None = None,
) -> DataFrame:
    """Measure how often each movie is recommended to new users, including candidates that are never recommended."""
    data = Dataset(spark, data_dir, sheets_path)
    by_movie = profile.aggregate_ratings(data.ratings(), "movie_id")
    return newcomers.compute_exposure(*_score_and_rank_sheets(data, n, year), by_movie)
