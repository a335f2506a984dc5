"""Idempotency tests: jobs that write output can be interrupted and rerun without losing or duplicating data."""

from pathlib import Path

import pytest

from matinee.plans import ingest, recommending
from matinee.plans.serving_sql import REFRESH_AFTER_RELEASE
from matinee.plans.workspace import MODEL, Workspace
from matinee.sources.store import SUCCESS_MARKER, Store
from tests.odd_tables import build_edge_case_tables
from tests.support import assert_same_rows, to_sorted_tuples, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_rerunning_ingest_overwrites_tables(spark, odd_dir, tmp_path):
    for _ in range(2):
        ingest.ingest_release(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    facts = to_sorted_tuples(store.load(ingest.RELEASE_FACTS))
    assert len(facts) + store.load(ingest.RATING_QUARANTINE).count() == len(
        build_edge_case_tables()["rating_lines"]
    )
    assert to_sorted_tuples(store.load(ingest.RELEASE_PREVIEW)) == facts[:10]
    assert {row.line for row in store.load(ingest.MOVIE_QUARANTINE).collect()} == {
        "",
        "x::Unreadable::Drama",
    }


def test_complete_table_is_loaded_and_incomplete_table_is_rebuilt(
    spark, odd_dir, tmp_path
):
    built = ingest.load_or_build_facts(spark, odd_dir, tmp_path).first()
    mtimes_before = get_file_mtimes(tmp_path)
    loaded = ingest.load_or_build_facts(
        spark, tmp_path / "no input here", tmp_path
    ).first()
    assert get_file_mtimes(tmp_path) == mtimes_before

    Path(
        Store(spark, tmp_path).current_path(ingest.RELEASE_FACTS), SUCCESS_MARKER
    ).unlink()
    rebuilt = ingest.load_or_build_facts(spark, odd_dir, tmp_path).first()
    assert [built.action, loaded.action, rebuilt.action] == ["built", "loaded", "built"]
    assert built[1:] == loaded[1:] == rebuilt[1:] and built.n_ratings > 0


def test_merge_movie_release_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        to_sorted_tuples(ingest.merge_movie_release(spark, odd_dir, tmp_path))
        for _ in range(2)
    )
    assert {row[-1] for row in first_run} == {
        "inserted",
        "kept",
        "unchanged",
        "updated",
    }
    assert {row[-1] for row in second_run} == {"kept", "unchanged"}
    assert [row[:-1] for row in first_run] == [row[:-1] for row in second_run]


def test_merge_rating_release_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        ingest.merge_rating_release(spark, odd_dir, tmp_path).toPandas()
        for _ in range(2)
    )
    assert first_run.n_added.sum() > 0 and second_run.n_added.sum() == 0
    history_df = Workspace(spark, odd_dir, tmp_path).history().read()
    assert (
        history_df.count()
        == history_df.select("rating_id").distinct().count()
        == first_run.n_after.sum()
    )


def test_scoring_needs_only_stored_model_and_does_not_modify_it(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "out"
    expected = recommending.score_requests(spark, odd_dir, output_dir)
    mtimes_before = get_file_mtimes(output_dir / MODEL)
    no_ratings_dir = write_tables(
        tmp_path / "data", **{**build_edge_case_tables(), "ratings": []}
    )
    assert_same_rows(
        recommending.score_requests(spark, no_ratings_dir, output_dir), expected
    )
    assert (
        recommending.score_sheets_without_refit(spark, no_ratings_dir, output_dir)
        .where("pred IS NULL")
        .isEmpty()
    )
    assert get_file_mtimes(output_dir / MODEL) == mtimes_before
