"""Tables maintained from the live rating feed: enriched facts, current ratings and daily activity."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from matinee.functions.dates import utc_date, whole_seconds_between
from matinee.operators.facts import RATING_COLUMNS, enrich, filter_usable_ratings
from matinee.operators.merging import index_ids, without_known_ids
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import SCHEMAS
from matinee.sources.ledger import LogStructuredTable, make_sum_merge
from matinee.sources.scratch import stage
from matinee.sources.store import Store
from matinee.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream

HISTORY_IDS = "history_ids"
FEED_FACTS = "feed_facts"
CURRENT_RATINGS = "current_ratings"
DAILY_ACTIVITY = "daily_activity"


def _read_usable_feed(workspace: Workspace, pace: TriggerSettings) -> DataFrame:
    return filter_usable_ratings(
        workspace.data.stream("rating_feed", pace.files_per_batch)
    )


def stream_new_ratings(
    workspace: Workspace,
    table: LogStructuredTable,
    transform: Callable[[DataFrame], DataFrame],
    pace: TriggerSettings,
) -> None:
    """Apply ``transform`` to each micro-batch of new ratings and commit the result to ``table``.

    Ratings are deduplicated by ``rating_id``, both within the feed and against historical ratings.
    """
    history_ids_df = workspace.store.load_or_build(
        HISTORY_IDS, lambda: index_ids(workspace.data.table("ratings"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.post(
            batch_id,
            lambda: transform(stage(without_known_ids(batch_df, history_ids_df))),
        )

    run_stream(
        _read_usable_feed(workspace, pace),
        workspace.store,
        table.name,
        write_batch,
        pace,
        once_per=["rating_id"],
    )


def feed_facts(store: Store) -> LogStructuredTable:
    """Return the table of enriched feed ratings."""
    schema = f"{SCHEMAS['ratings']}, title string, genres string, year_diff int, delay_seconds long"
    return LogStructuredTable(store, FEED_FACTS, schema)


def stream_rating_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and enrich ratings from the live feed, then append them to the fact table.

    ``delay_seconds`` is the lag from event time to arrival time. It can be negative if the source clock
    runs ahead.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    facts_table = feed_facts(workspace.store)
    movies_df = workspace.data.table("movies")
    delay = whole_seconds_between("rated_at", "received_at").alias("delay_seconds")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = [*RATING_COLUMNS, "title", "genres", "year_diff", delay]
        facts_table.post(batch_id, lambda: enrich(batch_df, movies_df).select(columns))

    run_stream(
        _read_usable_feed(workspace, pace),
        workspace.store,
        FEED_FACTS,
        write_batch,
        pace,
        once_per=["rating_id"],
    )
    return facts_table.read()


def _get_latest_per_user_movie(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. Null timestamps rank oldest; the highest ID breaks ties."""
    latest = F.max(struct("rated_at", "rating_id", "rating", "origin")).alias("latest")
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(latest)
        .select(
            "user_id",
            "movie_id",
            "latest.rating_id",
            "latest.rating",
            "latest.rated_at",
            "latest.origin",
        )
    )


def current_ratings(store: Store) -> LogStructuredTable:
    """Return the table holding the latest rating per user and movie."""
    schema = "user_id long, movie_id long, rating_id long, rating double, rated_at timestamp, origin string"
    return LogStructuredTable(
        store,
        CURRENT_RATINGS,
        schema,
        _get_latest_per_user_movie,
        keys=["user_id", "movie_id"],
    )


def stream_upsert_current_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest rating per user and movie. Late-arriving rows never overwrite newer ratings."""
    workspace = Workspace(spark, data_dir, output_dir)
    ratings_table = current_ratings(workspace.store)

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(*RATING_COLUMNS, lit(origin).alias("origin"))

    ratings_table.post(0, lambda: with_origin(workspace.data.ratings(), "history"))
    stream_new_ratings(
        workspace, ratings_table, lambda df: with_origin(df, "feed"), pace
    )
    return ratings_table.read()


def _daily_totals_table(store: Store) -> LogStructuredTable:
    schema = "day date, n_ratings long, n_users long, n_movies long, rating_sum double, n_late long"
    return LogStructuredTable(store, DAILY_ACTIVITY, schema, make_sum_merge("day"))


def daily_activity(store: Store) -> DataFrame:
    """Return daily activity metrics as of the latest batch."""
    return (
        _daily_totals_table(store)
        .read()
        .selectExpr(
            "day",
            "n_ratings",
            "n_users",
            "n_movies",
            "rating_sum / n_ratings AS mean_rating",
            "n_late",
        )
    )


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily counts and mean ratings by event date, including late-arriving ratings.

    Rating, user and movie IDs are deduplicated per day. This makes exact distinct counts additive
    across batches and distributes the state by ID instead of concentrating it by day.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    totals_table = _daily_totals_table(workspace.store)
    unpivoted_df = _read_usable_feed(workspace, pace).select(
        utc_date("rated_at").alias("day"),
        expr(
            "stack(3, 'rating', rating_id, 'user', user_id, 'movie', movie_id) AS (kind, id)"
        ),
        "rating",
        (utc_date("received_at") > utc_date("rated_at")).alias("is_late"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy("day").agg(
            expr("count_if(kind = 'rating') AS n_ratings"),
            expr("count_if(kind = 'user') AS n_users"),
            expr("count_if(kind = 'movie') AS n_movies"),
            expr("sum(if(kind = 'rating', rating, 0)) AS rating_sum"),
            expr("count_if(kind = 'rating' AND is_late) AS n_late"),
        )
        totals_table.post(batch_id, lambda: increments_df)

    run_stream(
        unpivoted_df,
        workspace.store,
        DAILY_ACTIVITY,
        write_batch,
        pace,
        once_per=["day", "kind", "id"],
    )
    return daily_activity(workspace.store)
