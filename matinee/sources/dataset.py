"""Readers and schemas for the rating service's input tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.facts import select_movie_features, filter_usable_ratings
from matinee.sources import files
from matinee.sources.raw_files import (
    CSV_OPTIONS,
    LINE_SCHEMA,
    read_lines,
    read_numbered_lines,
    read_sheet_files,
)

PARQUET_SUFFIX = ".parquet"
SCHEMAS = {
    "ratings": "rating_id long, user_id long, movie_id long, rating double, rated_at timestamp",
    "movies": "movie_id long, title string, genres string",
    "rating_lines": "line_no long, line string",
    "movie_lines": "line_no long, line string",
    "rating_sheets": "sheet_id long, row_no long, movie_id long, title string, rating string",
    "rating_feed": (
        "rating_id long, user_id long, movie_id long, rating double, rated_at timestamp, "
        "received_at timestamp"
    ),
    "rating_requests": "request_id long, user_id long, movie_id long, asked_at timestamp",
}

# Readers for tables that can also be supplied as a folder of raw files.
RAW_READERS = {
    "rating_lines": read_numbered_lines,
    "movie_lines": read_numbered_lines,
    "rating_sheets": read_sheet_files,
}


class Dataset:
    """An input folder containing one ``<name>.parquet`` file or folder per table.

    Release lines and rating sheets can also be supplied as raw files: text under ``rating_lines/``
    and ``movie_lines/``, and CSV under ``rating_sheets/``. ``sheets_path`` overrides the location of
    the sheets and can point to a table ending in ``.parquet`` or to CSV files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sheets_path: str | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._locations = {"rating_sheets": sheets_path}

    def _location(self, name: str) -> str:
        if override_path := self._locations.get(name):
            return str(override_path).rstrip("/")
        parquet_path = f"{self.folder}/{name}{PARQUET_SUFFIX}"
        is_raw = name in RAW_READERS and not files.exists(self.spark, parquet_path)
        return f"{self.folder}/{name}" if is_raw else parquet_path

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        path = self._location(name)
        if name in RAW_READERS and not path.endswith(PARQUET_SUFFIX):
            return RAW_READERS[name](self.spark, path)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def fingerprint(self, *names: str) -> str | None:
        """Return a hash that changes when any file in the given tables is added, removed or rewritten."""
        return (
            files.fingerprint(self.spark, *map(self._location, names))
            if names
            else None
        )

    def lines(self, name: str, line_sep: str | None = None) -> DataFrame:
        """Read only the ``line`` column, skipping the line-numbering pass for text files."""
        path = self._location(name)
        if path.endswith(PARQUET_SUFFIX):
            return self.table(name).select("line")
        return read_lines(self.spark, path, line_sep)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream that picks up newly added files.

        ``line_no`` is null for text files. CSV files must include ``sheet_id`` and ``row_no``.
        """
        path = self._location(name)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if path.endswith(PARQUET_SUFFIX):
            # File streams require a folder or a glob; the braces turn a single file name into a glob.
            folder, _, file_name = path.rpartition("/")
            return reader.schema(SCHEMAS[name]).parquet(f"{folder}/{{{file_name}}}")
        if name == "rating_sheets":
            return reader.schema(SCHEMAS[name]).options(**CSV_OPTIONS).csv(path)
        return (
            reader.schema(LINE_SCHEMA)
            .text(path)
            .selectExpr("bigint(NULL) AS line_no", "line")
        )

    def ratings(self) -> DataFrame:
        """Return stored ratings with finite values, adding ``rating_year``."""
        return filter_usable_ratings(self.table("ratings"))

    def traits(self) -> DataFrame:
        """Return the ``genres`` and ``release_year`` features for each movie."""
        return select_movie_features(self.table("movies"))
