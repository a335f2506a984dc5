"""Jobs that ingest raw files and merge them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee.operators import merging, parsing
from matinee.operators.facts import RATING_COLUMNS, preview_ratings
from matinee.operators.joins import skew_aware_join
from matinee.operators.profile import describe_facts
from matinee.plans.workspace import CATALOG, Workspace
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import stage

RELEASE_FACTS = "release_facts"
RELEASE_PREVIEW = "release_preview"
RELEASE_MOVIES = "release_movies"
RATING_QUARANTINE = "rejected_rating_lines"
MOVIE_QUARANTINE = "rejected_movie_lines"


def read_ratings(
    spark: SparkSession, data_dir: str, *, line_end: str | None = None
) -> DataFrame:
    """Parse the valid lines of a release's ratings file into typed columns.

    A valid line is ``user::movie::rating::seconds``, with unsigned ids of up to 18 digits, a rating on the
    star scale and a Unix timestamp of up to ten digits. Spaces around fields are trimmed, and duplicate
    lines are kept.
    """
    lines = Dataset(spark, data_dir).lines("rating_lines", line_end)
    return parsing.parse_rating_lines(lines).accepted


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid lines of a ratings file, each with the first check that it fails.

    The checks, in order, are ``fields`` (there must be four), ``user``, ``movie``, ``rating`` (a plain
    decimal), ``scale`` and ``time``. The raw line is preserved so that it can be fixed and
    resubmitted.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    rejected = parsing.parse_rating_lines(workspace.data.table("rating_lines")).rejected
    return workspace.store.save(RATING_QUARANTINE, rejected)


def read_movies(
    spark: SparkSession, data_dir: str, *, line_end: str | None = None
) -> DataFrame:
    """Parse every line of a release's movies file into id, title and genres, preserving the text.

    Lines are split on the first two ``::`` delimiters rather than parsed as CSV, to preserve quotes in
    titles. Missing fields become empty strings, and an unparseable id becomes null.
    """
    lines = Dataset(spark, data_dir).lines("movie_lines", line_end)
    return parsing.split_movie_lines(lines).drop("line")


def read_rating_sheets(
    spark: SparkSession, data_dir: str, *, sheets_path: str | None = None
) -> DataFrame:
    """Read the rating sheets and parse each manually entered cell into a numeric rating and a status.

    The status is ``rated``, ``off_scale`` for a number not on the rating scale, ``blank``, or ``unreadable``
    for cells such as ``3,5`` and ``n/a``. The last two statuses have a null rating.
    """
    return parsing.parse_sheet_cells(
        Dataset(spark, data_dir, sheets_path).table("rating_sheets")
    ).drop("title")


def ingest_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a release's raw ratings and movies files into one table of ratings with title and genres.

    A rating's id is its line number. Movies are deduplicated by id, keeping the first line, and ratings with
    no matching movie get a null title. Invalid lines from either file are quarantined.
    """
    return build_release_facts(Workspace(spark, data_dir, output_dir))


def build_release_facts(workspace: Workspace) -> DataFrame:
    """Save a release's quarantine tables, movies, preview and fact table.

    The fact table is written last, so its completion implies that all the other tables are complete.
    """
    parsed_ratings = parsing.parse_rating_lines(workspace.data.table("rating_lines"))
    parsed_movies = parsing.parse_movie_lines(workspace.data.table("movie_lines"))
    saved_tables = workspace.store.save_all(
        {
            RATING_QUARANTINE: parsed_ratings.rejected,
            MOVIE_QUARANTINE: parsed_movies.rejected,
            RELEASE_MOVIES: parsed_movies.accepted,
        }
    )

    def join_movies(df: DataFrame) -> DataFrame:
        return skew_aware_join(df, saved_tables[RELEASE_MOVIES], "movie_id").select(
            *RATING_COLUMNS, "title", "genres"
        )

    valid_ratings = parsed_ratings.accepted.withColumnRenamed("line_no", "rating_id")
    workspace.store.save(RELEASE_PREVIEW, join_movies(preview_ratings(valid_ratings)))
    return workspace.store.save(RELEASE_FACTS, join_movies(valid_ratings))


def load_or_build_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a release's fact table if it is complete, otherwise build it, and report the action taken."""
    workspace = Workspace(spark, data_dir, output_dir)
    is_complete = workspace.store.has(RELEASE_FACTS)
    if not is_complete:
        build_release_facts(workspace)
    return describe_facts(facts=workspace.store.load(RELEASE_FACTS)).select(
        lit("loaded" if is_complete else "built").alias("action"),
        col("n_rows").alias("n_ratings"),
        "n_users",
        "n_movies",
        "n_untitled",
        "rating_sum",
    )


def merge_movie_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a release's movies file into the stored catalog and return each movie's change type.

    ``change`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` for a movie missing from the release.
    Movies are never deleted, and the old catalog stays readable until the new one is complete.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return merge_movies(workspace, workspace.data)


def merge_movies(workspace: Workspace, release: Dataset) -> DataFrame:
    """Quarantine invalid movie lines and upsert the rest. Write a new catalog version only if it changed."""
    parsed = parsing.parse_movie_lines(release.table("movie_lines"))
    workspace.store.save(MOVIE_QUARANTINE, parsed.rejected)
    merged = stage(merging.upsert_movies(workspace.catalog(), parsed.accepted))
    is_unchanged = merged.filter("change IN ('inserted', 'updated')").isEmpty()
    return merged if is_unchanged else workspace.store.save(CATALOG, merged)


def merge_rating_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a release's ratings file to the stored history, skipping duplicates.

    Only the new rows are written, in a single atomic commit.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    matched = merge_ratings(workspace, workspace.data)
    return merging.merge_report(workspace.history().read(), matched)


def merge_ratings(workspace: Workspace, release: Dataset) -> DataFrame:
    """Quarantine invalid rating lines, append new ratings, and return the match results against the history."""
    parsed = parsing.parse_rating_lines(release.table("rating_lines"))
    workspace.store.save(RATING_QUARANTINE, parsed.rejected)
    existing_ratings = workspace.history().read()
    matched = merging.match_release(existing_ratings, parsed.accepted)
    workspace.append_to_history(merging.rows_to_add(existing_ratings, matched))
    return matched
