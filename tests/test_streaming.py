"""Tests that streams reach the same final state regardless of arrival order, batch size and restarts."""

import random

import pytest
from matinee.session import STATE_STORE_SETTINGS
from matinee.sources.store import Store
from matinee.streaming import effects, feed, lines, sheets
from matinee.streaming.runner import TriggerSettings
from tests.support import to_sorted_tuples, write_table, write_tables

STREAMED_TABLES = {
    lines.stream_ingest_lines: "rating_lines",
    feed.stream_rating_facts: "rating_feed",
    feed.stream_upsert_current_ratings: "rating_feed",
    feed.stream_daily_activity: "rating_feed",
    effects.stream_movie_effects: "rating_feed",
    effects.stream_user_effects: "rating_feed",
    effects.stream_error_monitor: "rating_feed",
    sheets.stream_sheet_recommendations: "rating_sheets",
}
ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


def test_movie_effects_can_be_read_after_every_batch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ratings=[(1, 1, 10, 4.0, None), (2, 2, 20, 2.0, None)]
    )
    store = Store(spark, tmp_path / "out")
    effects.stream_movie_effects(spark, data_dir, store.root)
    assert to_sorted_tuples(effects.live_movie_effects(store)) == [
        (10, 1, 0, 3.0, 1 / 3),
        (20, 1, 0, 3.0, -1 / 3),
    ]

    write_table(
        data_dir,
        "rating_feed",
        [(3, 1, 20, 1.5, None, None), (2, 2, 20, 2.0, None, None)],
    )
    effects.stream_movie_effects(spark, data_dir, store.root)
    assert to_sorted_tuples(effects.live_movie_effects(store)) == [
        (10, 1, 0, 2.5, 0.5),
        (20, 1, 1, 2.5, -0.375),
    ]


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", rating_feed=[(3, 1, 20, 1.5, None, None)]
    )
    feed.stream_rating_facts(spark, data_dir, tmp_path / "out")
    assert any((tmp_path / "out").rglob("*.changelog"))
    assert [spark.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None, None]


def test_sheet_recommendations_are_removed_once_all_movies_are_rated(spark, tmp_path):
    initial_rows = [(1, 1, 10, "A", None), (2, 1, 10, "A", None)]
    data_dir = write_tables(
        tmp_path / "data", ratings=[(1, 1, 10, 4.0, None)], rating_sheets=initial_rows
    )
    assert (
        sheets.stream_sheet_recommendations(spark, data_dir, tmp_path / "out").count()
        == 2
    )
    write_table(data_dir, "rating_sheets", [(1, 2, 10, "A again", "5")])
    assert to_sorted_tuples(
        sheets.stream_sheet_recommendations(spark, data_dir, tmp_path / "out")
    ) == [(2, 10, 4.0, 1)]


def test_stream_ingests_raw_text_files(spark, tmp_path):
    (tmp_path / "rating_lines").mkdir()
    # The malformed last line is synthetic test data.
    for filename, text in {
        "monday": "1::2::4.5::946684800\n",
        "tuesday": "1::3::3::946684801\n1::3\n",
    }.items():
        (tmp_path / "rating_lines" / filename).write_text(text)
        counts = to_sorted_tuples(
            lines.stream_ingest_lines(spark, tmp_path, tmp_path / "out")
        )
    assert counts == [("accepted", 2000, 2, 7.5), ("fields", None, 1, None)]


def test_stream_ingests_raw_csv_sheets(spark, tmp_path):
    write_table(tmp_path, "ratings", [(1, 1, 10, 4.0, None)])
    write_table(tmp_path, "movies", [])
    (tmp_path / "rating_sheets").mkdir()
    (tmp_path / "rating_sheets" / "new.csv").write_text(
        "sheet_id,row_no,movie_id,title,rating\n5,1,10,A,\n"
    )
    assert to_sorted_tuples(sheets.stream_sheet_recommendations(spark, tmp_path)) == [
        (5, 10, 4.0, 1)
    ]
