"""Incrementally update model effects between full refits and monitor prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from matinee.functions.dates import utc_date
from matinee.functions.literals import double_sql
from matinee.operators.fitting import fit
from matinee.operators.joins import skew_aware_join
from matinee.operators.model import DEFAULT_PENALTIES, RatingModel
from matinee.operators.profile import aggregate_ratings
from matinee.plans.workspace import Workspace
from matinee.sources.ledger import LogStructuredTable, make_sum_merge
from matinee.sources.store import Store
from matinee.streaming.feed import stream_new_ratings
from matinee.streaming.runner import AVAILABLE_NOW, TriggerSettings

LIVE_MOVIES = "live_movies"
LIVE_USERS = "live_users"
LIVE_USERS_BASE = "live_users_base"
DAILY_ERRORS = "daily_errors"


def _movie_totals_table(store: Store) -> LogStructuredTable:
    schema = "movie_id long, n_history long, n_new long, rating_sum double"
    return LogStructuredTable(store, LIVE_MOVIES, schema, make_sum_merge("movie_id"))


def live_movie_effects(
    store: Store, penalty: float = DEFAULT_PENALTIES.movie
) -> DataFrame:
    """Return the global mean and each movie's effect as of the latest batch.

    Only totals are stored, because each new rating changes the mean and therefore every effect.
    """
    totals_df = (
        _movie_totals_table(store).read().withColumn("n", expr("n_history + n_new"))
    )
    mean_sql = double_sql(totals_df.selectExpr("sum(rating_sum) / sum(n)").first()[0])
    effect_sql = f"(rating_sum - n * {mean_sql}) / (n + {double_sql(penalty)})"
    return totals_df.selectExpr(
        "movie_id", "n_history", "n_new", f"{mean_sql} AS mu", f"{effect_sql} AS effect"
    )


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the global mean and each movie's regularized effect as ratings arrive."""
    workspace = Workspace(spark, data_dir, output_dir)
    totals_table = _movie_totals_table(workspace.store)

    def aggregate_by_movie(df: DataFrame, count_col: str, zero_col: str) -> DataFrame:
        totals_df = aggregate_ratings(df, "movie_id")
        return totals_df.selectExpr(
            "movie_id", f"n_ratings AS {count_col}", f"0L AS {zero_col}", "rating_sum"
        )

    totals_table.post(
        0, lambda: aggregate_by_movie(workspace.data.ratings(), "n_history", "n_new")
    )
    stream_new_ratings(
        workspace,
        totals_table,
        lambda df: aggregate_by_movie(df, "n_new", "n_history"),
        pace,
    )
    return live_movie_effects(workspace.store)


def _merge_user_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("user_id").agg(
        *[F.max(column).alias(column) for column in ("n_history", "history_total")],
        *[F.sum(column).alias(column) for column in ("n_new", "new_total")],
    )


def _user_totals_table(store: Store) -> LogStructuredTable:
    schema = "user_id long, n_history long, history_total double, n_new long, new_total double"
    return LogStructuredTable(store, LIVE_USERS, schema, _merge_user_totals)


def live_user_effects(
    store: Store, penalty: float = DEFAULT_PENALTIES.user
) -> DataFrame:
    """Return the effect for each user with ratings in the feed, as of the latest batch."""
    effect_sql = f"(history_total + new_total) / (n_history + n_new + {double_sql(penalty)}) AS effect"
    return (
        _user_totals_table(store)
        .read()
        .selectExpr("user_id", "n_history", "n_new", effect_sql)
    )


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the effects of active users, holding the historical mean and movie effects fixed."""
    workspace = Workspace(spark, data_dir, output_dir)
    base_model = RatingModel.from_bundle(
        workspace.store.load_or_build_bundle(
            LIVE_USERS_BASE,
            lambda: fit(workspace.data.ratings(), None, last_term="user").to_bundle(),
        )
    )
    history_total_sql = f"effect * (n + {double_sql(base_model.penalties['user'])})"

    def aggregate_user_residuals(df: DataFrame) -> DataFrame:
        residual = col("rating") - base_model.score(("movie",))
        new_totals_df = (
            skew_aware_join(df, base_model.term_table("movie"), "movie_id")
            .groupBy("user_id")
            .agg(count("*").alias("n_new"), F.sum(residual).alias("new_total"))
        )
        base_effects_df = base_model.effects["user"].join(
            new_totals_df, "user_id", "left_semi"
        )
        return new_totals_df.join(base_effects_df, "user_id", "left").selectExpr(
            "user_id",
            "coalesce(n, 0) AS n_history",
            f"coalesce({history_total_sql}, 0) AS history_total",
            "n_new",
            "new_total",
        )

    stream_new_ratings(
        workspace, _user_totals_table(workspace.store), aggregate_user_residuals, pace
    )
    return live_user_effects(workspace.store)


def _error_totals_table(store: Store) -> LogStructuredTable:
    schema = "day date, n long, n_cold long, error_sum double, square_sum double"
    return LogStructuredTable(store, DAILY_ERRORS, schema, make_sum_merge("day"))


def daily_errors(store: Store) -> DataFrame:
    """Return the model's bias and RMSE by arrival date, as of the latest batch."""
    return (
        _error_totals_table(store)
        .read()
        .selectExpr(
            "day",
            "n",
            "n_cold",
            "error_sum / n AS bias",
            "sqrt(square_sum / n) AS rmse",
        )
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming ratings with the stored model and track its daily error to show when to refit.

    Errors are grouped by arrival date. ``n_cold`` counts cold-start ratings, whose user or movie is unknown
    to the model. The model is pinned to the version stored when the stream first started.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    model = workspace.pinned_model(f"{DAILY_ERRORS}/model")
    movie_features_df = workspace.data.traits()

    def aggregate_daily_errors(df: DataFrame) -> DataFrame:
        return (
            model.predict(df, movie_features_df)
            .groupBy(utc_date("received_at").alias("day"))
            .agg(
                expr("count(*) AS n"),
                expr("count_if(user_n IS NULL OR movie_n IS NULL) AS n_cold"),
                expr("sum(pred - rating) AS error_sum"),
                expr("sum(pow(pred - rating, 2)) AS square_sum"),
            )
        )

    stream_new_ratings(
        workspace, _error_totals_table(workspace.store), aggregate_daily_errors, pace
    )
    return daily_errors(workspace.store)
