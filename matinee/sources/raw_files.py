"""Raw file I/O for release text files and the CSV rating sheets that new users fill in."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, row_number

from matinee.operators.joins import skew_aware_join
from matinee.operators.ranking import with_running_totals
from matinee.sources.scratch import stage
from matinee.sources.store import writer_with_success_marker

# Match spreadsheet CSV exports: quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LINE_SCHEMA = "line string"
PART_FILE_PATTERN = "/part-[^/]*$"
SHEET_CSV_SCHEMA = "movie_id long, title string, rating string"


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read UTF-8 text files into a ``line`` column. Accepts any standard line ending by default."""
    return spark.read.schema(LINE_SCHEMA).text(path, lineSep=line_sep)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a 1-based ``line_no`` that runs across all files in name order."""
    lines_df = _with_positions(read_lines(spark, path))
    return lines_df.select(col("position").alias("line_no"), "line")


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV rating sheets at ``path``, keeping ``rating`` as a raw string.

    Either all files start with ``sheet_id`` and ``row_no`` columns, or all are completed copies of the
    blank template. In the latter case, the ``part-`` files in a folder form one sheet, matching the export
    layout, and any other file is a separate sheet. Sheets are numbered from 1 in path order.
    """
    reader = spark.read.options(**CSV_OPTIONS, recursiveFileLookup=True)
    numbered_df = reader.schema(f"sheet_id long, row_no long, {SHEET_CSV_SCHEMA}").csv(
        path
    )
    header = spark.read.text(path, recursiveFileLookup=True).first()
    if not header or "sheet_id" in header.value:
        return numbered_df
    sheets_df = _with_positions(reader.schema(SHEET_CSV_SCHEMA).csv(path))
    return sheets_df.selectExpr(
        "file_no AS sheet_id",
        "position_in_file AS row_no",
        "movie_id",
        "title",
        "rating",
    )


def write_sheet(sheet_df: DataFrame, path: str) -> None:
    """Write a sheet to a new folder as CSV with a header."""
    writer_with_success_marker(sheet_df).options(**CSV_OPTIONS).csv(path)


def _with_positions(scan_df: DataFrame) -> DataFrame:
    """Add 1-based ``file_no``, ``position_in_file`` and global ``position`` columns to a file scan.

    Part files in the same folder count as one file. Tasks read each file split in order, so positions
    come from cumulative row counts per split, without sorting the rows. The scan is staged because a
    rescan could split the files differently after executors are added or removed.
    """
    split_exprs = ["_metadata.file_path AS file", "_metadata.file_block_start AS piece"]
    staged_df = stage(
        scan_df.selectExpr("*", *split_exprs, "monotonically_increasing_id() AS serial")
    )
    window = Window.partitionBy("whole_file").orderBy("file", "piece")
    splits_df = (
        staged_df.groupBy("file", "piece")
        .agg(count("*").alias("n"), F.max("serial").alias("last_serial"))
        .withColumn("whole_file", regexp_replace("file", PART_FILE_PATTERN, ""))
        .withColumns(
            {
                "opens": (row_number().over(window) == 1).cast("long"),
                "in_file": F.sum("n").over(window),
            }
        )
    )
    splits_df = with_running_totals(
        splits_df, ["whole_file", "file", "piece"], ["opens", "n"]
    ).selectExpr(
        "file",
        "piece",
        "opens_so_far AS file_no",
        "n_so_far - last_serial AS shift",
        "in_file - last_serial AS shift_in_file",
    )
    return skew_aware_join(staged_df, stage(splits_df), "file", "piece").selectExpr(
        *scan_df.columns,
        "file_no",
        "serial + shift_in_file AS position_in_file",
        "serial + shift AS position",
    )
