"""Tests for reading raw text files and rating sheets, and exporting the blank rating sheet."""

import csv
import shutil
from pathlib import Path

import pytest

from matinee.plans import ingest, ingest_sql, recommending
from matinee.sources.raw_files import read_numbered_lines, read_sheet_files
from matinee.sources.store import Store
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_utc,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def write_files(folder: Path, **contents: str) -> str:
    folder.mkdir(parents=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_lines_are_numbered_across_file_splits_in_filename_order(
    spark, tmp_path, setting
):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 1001)]
    parts = {"a": lines[:50], "b": lines[50:900], "c": lines[900:]}
    folder = write_files(
        tmp_path / "lines",
        **{name: "\n".join(part) + "\n" for name, part in parts.items()},
    )
    with setting("spark.sql.files.maxPartitionBytes", "700"):
        assert to_sorted_tuples(read_numbered_lines(spark, folder)) == list(
            enumerate(lines, start=1)
        )


def test_ingest_release_gives_same_result_for_text_and_parquet(spark, tmp_path):
    tables = {
        name: list(
            enumerate(
                (
                    line
                    for _, line in build_edge_case_tables()[name]
                    if "\r" not in line
                ),
                start=1,
            )
        )
        for name in ("rating_lines", "movie_lines")
    }
    for name, rows in tables.items():
        write_files(
            tmp_path / "raw" / name,
            delivered="".join(f"{line}\r\n" for _, line in rows),
        )
    expected = run_sql(
        ingest_sql.INGEST_RELEASE, write_tables(tmp_path / "tables", **tables)
    )
    assert_same_rows(ingest.ingest_release(spark, tmp_path / "raw"), expected)


def test_rejected_lines_report_first_failed_validation(spark, tmp_path):
    # These malformed lines are synthetic test data.
    reasons = {
        "": "fields",
        "1::2::3::4::": "fields",
        "x::y::z::t": "user",
        "1::-2::z::t": "movie",
        "1::2::3,5::t": "rating",
        "1::2::4.00000000000000000001::t": "scale",
        "1::2::4::1500000000000": "time",
    }
    data_dir = write_tables(
        tmp_path, rating_lines=enumerate([*reasons, " 01 ::2:: 04.50 ::946684799"])
    )
    assert {
        row.line: row.reason
        for row in ingest.rejected_rating_lines(spark, data_dir).collect()
    } == reasons
    assert to_sorted_tuples(ingest.read_ratings(spark, data_dir)) == [
        (1, 2, 4.5, parse_utc("1999-12-31T23:59:59"))
    ]


def test_each_csv_file_is_one_sheet(spark, tmp_path):
    write_files(
        tmp_path / "rating_sheets",
        ann='movie_id,title,rating\n10,"Alpha, The",4.5\n20,Beta,"3,5"\n,Forgotten,\n',
        bob="movie_id,title,rating\n10,Alpha, 9 \n",
    )
    assert to_sorted_tuples(ingest.read_rating_sheets(spark, tmp_path)) == [
        (1, 1, 10, 4.5, "rated"),
        (1, 2, 20, None, "unreadable"),
        (1, 3, None, None, "blank"),
        (2, 1, 10, 9.0, "off_scale"),
    ]


def test_explicit_sheet_ids_in_csv_are_preserved(spark, tmp_path):
    folder = write_files(
        tmp_path / "sheets",
        all="sheet_id,row_no,movie_id,title,rating\n7,2,10,A,n/a\n9,1,20,B,5\n",
    )
    assert to_sorted_tuples(read_sheet_files(spark, folder)) == [
        (7, 2, 10, "A", "n/a"),
        (9, 1, 20, "B", "5"),
    ]


def test_sheet_with_reordered_columns_is_rejected(spark, tmp_path):
    folder = write_files(tmp_path / "sheets", ann="rating,title,movie_id\n4,Alpha,10\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_sheet_files(spark, folder).collect()


def test_titles_with_special_characters_round_trip_through_blank_sheet(spark, tmp_path):
    titles = {
        1: 'The "Best", Really',
        2: "  padded  ",
        3: "two\nlines \\",
        4: "Ωμέγα 🎞",
        5: None,
        6: "too few",
    }
    ratings = [
        (10 * movie + i, i, movie, 4.0, None)
        for movie in titles
        for i in range(2 if movie == 6 else 3)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        ratings=ratings,
        movies=[(*movie, "") for movie in titles.items()],
    )
    recommending.export_rating_sheet(spark, data_dir, tmp_path / "out", more_than=2)

    path = Store(spark, tmp_path / "out").current_path(recommending.BLANK_SHEET)
    expected = [(movie, titles[movie], None) for movie in range(1, 6)]
    assert (
        to_sorted_tuples(
            read_sheet_files(spark, path).select("movie_id", "title", "rating")
        )
        == expected
    )
    (csv_path,) = Path(path).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["title"] for row in csv.DictReader(csv_file)] == [
            title or "" for _, title, _ in expected
        ]


def test_blank_sheet_with_multiple_part_files_is_read_as_one_sheet(
    spark, odd_dir, tmp_path, setting
):
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        movie_ids = [
            row[0]
            for row in to_sorted_tuples(
                recommending.export_rating_sheet(spark, odd_dir, tmp_path, more_than=20)
            )
        ]
    export_dir = Path(Store(spark, tmp_path).current_path(recommending.BLANK_SHEET))
    assert len(list(export_dir.glob("*.csv"))) > 1
    for user in ("ann", "bob"):
        shutil.copytree(export_dir, tmp_path / "returned" / user)

    for folder, sheet_ids in ((export_dir, [1]), (tmp_path / "returned", [1, 2])):
        actual = ingest.read_rating_sheets(spark, odd_dir, sheets_path=folder).select(
            "sheet_id", "row_no", "movie_id"
        )
        assert to_sorted_tuples(actual) == [
            (sheet_id, *row)
            for sheet_id in sheet_ids
            for row in enumerate(movie_ids, start=1)
        ]


def test_rating_that_overflows_double_is_marked_unreadable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        rating_sheets=[(1, 1, 10, None, "9" * 400), (1, 2, 10, None, "-" + "9" * 400)],
    )
    assert {
        row[3:] for row in to_sorted_tuples(ingest.read_rating_sheets(spark, data_dir))
    } == {(None, "unreadable")}
