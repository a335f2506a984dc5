"""Incremental recommendations for new users from a stream of rating sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from matinee.functions.literals import double
from matinee.operators import newcomers
from matinee.operators.joins import skew_aware_semi_join, skew_aware_join, union_by_name
from matinee.operators.newcomers import CURRENT_YEAR
from matinee.operators.profile import LIST_LENGTH
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import SCHEMAS
from matinee.sources.ledger import LogStructuredTable
from matinee.sources.scratch import stage
from matinee.sources.store import Store
from matinee.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream

SHEET_ROWS = "sheet_rows"
SHEET_LISTS = "sheet_lists"
ID_RANGES = 64


def _get_latest_lists(entries: DataFrame) -> DataFrame:
    latest_versions = entries.groupBy("sheet_id").agg(F.max("edition").alias("newest"))
    return (
        skew_aware_join(entries, latest_versions, "sheet_id")
        .filter("edition = newest")
        .drop("newest")
    )


def _list_versions_table(store: Store) -> LogStructuredTable:
    """Return the table of list versions. Each has a null-movie marker row, so empty lists also supersede older ones."""
    schema = "sheet_id long, movie_id long, pred double, rank int, edition long"
    return LogStructuredTable(store, SHEET_LISTS, schema, _get_latest_lists)


def read_current_lists(store: Store) -> DataFrame:
    """Return each sheet's recommendation list as of the latest batch."""
    return (
        _list_versions_table(store)
        .read()
        .filter("movie_id IS NOT NULL")
        .drop("edition")
    )


def _filter_to_sheets(sheet_ids: DataFrame, all_rows: DataFrame) -> DataFrame:
    """Return all rows of the given sheets, using ID range predicates so the scan can skip unrelated row groups."""
    min_id, max_id = sheet_ids.agg(F.min("sheet_id"), F.max("sheet_id")).first()
    bucket = width_bucket(col("sheet_id"), double(min_id), double(max_id), ID_RANGES)
    ranges = (
        sheet_ids.groupBy(bucket).agg(F.min("sheet_id"), F.max("sheet_id")).collect()
    )
    range_predicate = " OR ".join(
        f"sheet_id >= {low}L AND sheet_id <= {high}L" for _, low, high in ranges
    )
    return skew_aware_semi_join(
        all_rows.filter(range_predicate or "false"), sheet_ids, "sheet_id"
    )


def stream_sheet_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = LIST_LENGTH,
    year: int = CURRENT_YEAR,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each new user's top ``n`` unrated movies, recomputing only the sheets updated in each batch.

    The model is pinned to the version that was stored when the stream first started.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    model = workspace.pinned_model(f"{SHEET_LISTS}/model")
    lists_table = _list_versions_table(workspace.store)
    rows_table = LogStructuredTable(
        workspace.store,
        SHEET_ROWS,
        SCHEMAS["rating_sheets"],
        order=["sheet_id", "row_no"],
    )

    def build_list_version(batch_df: DataFrame, version: int) -> DataFrame:
        updated_ids = batch_df.select("sheet_id").distinct()
        ratings = newcomers.with_sheet_rating_year(
            _filter_to_sheets(updated_ids, rows_table.read()), year
        )
        candidates = newcomers.get_unrated_movies(
            newcomers.score_folded_in(model, ratings)
        )
        top_movies = newcomers.top_n_per_sheet(
            stage(candidates.select("sheet_id", "movie_id", "pred")), n
        )
        return union_by_name([top_movies, updated_ids]).withColumn(
            "edition", lit(version).cast("long")
        )

    def process_batch(batch_df: DataFrame, entry_number: int) -> None:
        rows_table.post(entry_number, lambda: batch_df)
        lists_table.post(
            entry_number, lambda: build_list_version(batch_df, entry_number)
        )

    run_stream(
        workspace.data.stream("rating_sheets", pace.files_per_batch),
        workspace.store,
        SHEET_LISTS,
        process_batch,
        pace,
    )
    return read_current_lists(workspace.store)
