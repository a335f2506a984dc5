"""Streaming ingestion of raw rating lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from matinee.functions.dates import utc_year
from matinee.operators.joins import union_by_name
from matinee.operators.parsing import parse_rating_lines
from matinee.sources.dataset import Dataset
from matinee.sources.ledger import LogStructuredTable
from matinee.sources.store import Store
from matinee.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream

STREAMED_RATINGS = "streamed_ratings"
STREAMED_QUARANTINE = "streamed_quarantine"


def streamed_ratings(store: Store) -> LogStructuredTable:
    """Return the table of accepted lines, parsed into typed columns."""
    schema = (
        "line_no long, user_id long, movie_id long, rating double, rated_at timestamp"
    )
    return LogStructuredTable(store, STREAMED_RATINGS, schema)


def streamed_quarantine(store: Store) -> LogStructuredTable:
    """Return the quarantine table of rejected lines and their rejection reasons."""
    return LogStructuredTable(
        store, STREAMED_QUARANTINE, "line_no long, line string, reason string"
    )


def stream_ingest_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerSettings = AVAILABLE_NOW
) -> DataFrame:
    """Append incoming lines to the ratings or quarantine table, and return totals by outcome and year."""
    store = Store(spark, output_dir)
    ratings_table = streamed_ratings(store)
    quarantine_table = streamed_quarantine(store)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch_df)
        ratings_table.post(batch_id, lambda: parsed.accepted)
        quarantine_table.post(batch_id, lambda: parsed.rejected)

    lines_df = Dataset(spark, data_dir).stream("rating_lines", pace.files_per_batch)
    run_stream(lines_df, store, STREAMED_RATINGS, write_batch, pace)

    accepted_df = ratings_table.read().select(
        lit("accepted").alias("outcome"),
        utc_year("rated_at").alias("rating_year"),
        "rating",
    )
    return (
        union_by_name(
            [accepted_df, quarantine_table.read().selectExpr("reason AS outcome")]
        )
        .groupBy("outcome", "rating_year")
        .agg(count("*").alias("n_lines"), F.sum("rating").alias("rating_sum"))
    )
