"""Jobs that enrich, snapshot and audit the rating history."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import splits
from matinee.operators.audit import audit
from matinee.operators.facts import FACT_COLUMNS, PREVIEW_ROWS, enrich, preview_ratings
from matinee.operators.joins import repartition_small_scan, union_by_name
from matinee.operators.profile import describe_facts
from matinee.sources.dataset import Dataset
from matinee.sources.store import Bundle, Store

SNAPSHOT = "snapshot"


def rating_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every usable rating with the movie's title, genres, release year and age at rating time."""
    data = Dataset(spark, data_dir)
    return enrich(data.ratings(), data.table("movies")).select(FACT_COLUMNS)


def preview_facts(
    spark: SparkSession, data_dir: str, *, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n_rows`` enriched ratings as a preview of the fact table."""
    data = Dataset(spark, data_dir)
    preview = enrich(preview_ratings(data.ratings(), n_rows), data.table("movies"))
    return preview.select(FACT_COLUMNS).orderBy("rating_id")


def snapshot_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the enriched ratings, their preview and the four splits, and return statistics for each table.

    The statistics are computed from the saved tables, so they reveal any data lost during the write.
    """
    snapshot = Store(spark, output_dir).build_bundle(
        SNAPSHOT, lambda: _build_snapshot(Dataset(spark, data_dir))
    )
    return describe_facts(**snapshot.tables).select(
        "table_name",
        "n_rows",
        "n_users",
        "n_movies",
        "n_null_genres",
        "title_chars",
        "rating_sum",
        "last_rated_at",
    )


def _build_snapshot(data: Dataset) -> Bundle:
    """Build the snapshot tables, enriching once for all splits. Sorting by movie helps titles and genres compress."""
    ratings = data.ratings()
    movies = data.table("movies")
    rating_splits = splits.split(
        enrich(
            repartition_small_scan(ratings, "movie_id"), movies
        ).sortWithinPartitions("movie_id")
    )
    tables = {
        "facts": union_by_name([rating_splits.dev, rating_splits.validation]),
        "preview": enrich(preview_ratings(ratings), movies),
    } | rating_splits.kept()
    return Bundle({name: df.select(FACT_COLUMNS) for name, df in tables.items()}, {})


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored ratings that fail each of the model's data quality checks.

    The checks are ``missing_rating``, ``off_scale``, ``missing_time``, ``unlisted_movie``,
    ``no_release_year``, ``before_release``, ``repeated_pair`` and ``repeated_row``. The last two flag duplicates
    after the first occurrence. A rating can fail several checks. ``first_rating_id`` identifies an example.
    """
    data = Dataset(spark, data_dir)
    return audit(data.table("ratings"), data.traits())
