"""Serving jobs: promote a model, refresh recommendations and evaluate their outcomes."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from matinee.functions.metrics import rmse
from matinee.operators import merging, outcomes
from matinee.operators.facts import RATING_COLUMNS, filter_usable_ratings
from matinee.operators.fitting import shared_grid_scope
from matinee.operators.joins import union_by_name
from matinee.operators.model import DEFAULT_PENALTIES, TERMS, Penalties, RatingModel
from matinee.operators.newcomers import CURRENT_YEAR
from matinee.operators.profile import LIST_LENGTH, POPULAR_MOVIE_THRESHOLD
from matinee.plans import ingest
from matinee.plans.modelling import tune_penalties
from matinee.plans.recommending import USER_LISTS, load_or_build_user_lists
from matinee.plans.workspace import MODEL, Workspace
from matinee.session import map_concurrently
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import scratch_scope, stage
from matinee.sources.small import small_frame

BEFORE_RELEASE = "before_release"
PROMOTION = "promotion"
# The two candidate models for serving, mapped to their names in the store.
CANDIDATES = {"standing": "standing_model", "tuned": "tuned_model"}
MIN_GAIN = 1e-9


def promote_tuned_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed_dir: str | None = None,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Refit on the history with the tuned penalties, and promote that model only if it predicts new ratings better.

    The baseline (``standing``) model uses the default penalties and is served unless its RMSE is higher by more
    than ``min_gain``. Both are evaluated on the new ratings in the feed at ``feed_dir`` (default: ``data_dir``),
    which are excluded from training. Tuning runs first if no penalties are stored for the current split. The
    currently served model stays in use until the comparison completes, and a rerun on the same input files reuses
    completed results.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    with shared_grid_scope(workspace.data.ratings()):
        models = {
            "standing": workspace.candidate(CANDIDATES["standing"], DEFAULT_PENALTIES)
        }
        if not workspace.store.has(MODEL):
            workspace.serve(CANDIDATES["standing"])
        if not workspace.current_penalties():
            tune_penalties(spark, data_dir, workspace.store.root)
        models["tuned"] = workspace.candidate(
            CANDIDATES["tuned"], Penalties.where_chosen(workspace.chosen_penalties())
        )

    with scratch_scope(spark):
        new_ratings = stage(
            _get_new_feed_ratings(workspace.data, Dataset(spark, feed_dir or data_dir))
        )

        def evaluate_model(model: RatingModel) -> Row:
            return (
                model.predict(new_ratings, workspace.data.traits())
                .agg(count("*"), rmse(col("pred")))
                .first()
            )

        metrics = dict(
            zip(models, map_concurrently(spark, evaluate_model, models.values()))
        )
    (_, baseline_rmse), (_, tuned_rmse) = metrics.values()
    winner = (
        "tuned"
        if tuned_rmse is not None and baseline_rmse - tuned_rmse > min_gain
        else "standing"
    )
    workspace.serve(CANDIDATES[winner])

    rows = [
        (name, *map(model.penalties.get, TERMS), *metrics[name], name == winner)
        for name, model in models.items()
    ]
    penalty_fields = ", ".join(f"penalty_{term} double" for term in TERMS)
    report = small_frame(
        spark,
        rows,
        f"model string, {penalty_fields}, n_judged long, rmse double, is_served boolean",
    )
    return workspace.store.save(
        PROMOTION, report, origin=workspace.store.editions(MODEL, *CANDIDATES.values())
    )


def _get_new_feed_ratings(history: Dataset, feed: Dataset) -> DataFrame:
    """Return the feed's usable ratings, deduplicated, whose IDs are not in the history."""
    feed_ratings = stage(
        filter_usable_ratings(feed.table("rating_feed"))
        .select(*RATING_COLUMNS, "rating_year")
        .distinct()
    )
    return merging.without_known_ids(
        feed_ratings, merging.index_ids(history.table("ratings"))
    )


def refresh_after_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    release_dir: str | None = None,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Merge a release's movies and ratings, refit the model, refresh all recommendations and report rank changes.

    The release is read from ``release_dir`` (default: ``data_dir``). ``previous_rank`` is a movie's rank in the
    user's recommendations before the release, even on a rerun. The previous model and recommendations stay in use
    until the new ones are complete.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store
    release = Dataset(spark, release_dir or data_dir)

    def snapshot_served_versions() -> dict:
        workspace.history()
        workspace.catalog()
        workspace.current_model()
        if not store.has(USER_LISTS):
            load_or_build_user_lists(workspace, n, year, more_than)
        return store.editions(MODEL, USER_LISTS)

    release_lines = union_by_name(
        release.table(name) for name in ("movie_lines", "rating_lines")
    )
    previous_versions = workspace.before_delivery(
        BEFORE_RELEASE, release_lines, snapshot_served_versions
    )
    with scratch_scope(spark):
        ingest.merge_movies(workspace, release)
        ingest.merge_ratings(workspace, release)
    recommendations = load_or_build_user_lists(workspace, n, year, more_than)
    known_users = workspace.model(previous_versions[MODEL]).effects["user"]
    return outcomes.compute_rank_changes(
        recommendations,
        store.load(USER_LISTS, previous_versions[USER_LISTS]),
        known_users,
    )


def recommendation_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
) -> DataFrame:
    """Report, for each rank, how often and how highly users rated the recommended movie in the feed.

    Recommendations are built from the history only, to avoid leakage from later ratings. Only a user's latest new
    rating of each movie counts. ``mean_other`` is the mean of those ratings for movies not recommended to the user.
    """
    workspace = Workspace(spark, data_dir)
    new_ratings = _get_new_feed_ratings(workspace.data, workspace.data)
    return outcomes.summarize_outcomes_by_rank(
        load_or_build_user_lists(workspace, n, year, more_than),
        outcomes.get_latest_ratings(new_ratings),
    )
