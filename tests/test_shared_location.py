"""Tests that jobs sharing an output location reuse only up-to-date artifacts."""

import os

import pyarrow.parquet as pq
import pytest

from matinee.operators.factorization import FactorizationSettings
from matinee.plans import recommending
from matinee.plans.workspace import MODEL, Workspace
from matinee.sources.dataset import Dataset
from tests.support import write_table, write_tables

FAST_TASTE_SETTINGS = FactorizationSettings(length=2, tolerance=0.9)
SPLIT_NAMES = ("train", "test", "dev", "validation")


def values(df, column: str) -> set:
    return set(df.select(column).toArrow()[column].to_pylist())


def test_changed_ratings_with_same_file_size_trigger_refit(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ratings=[(1, 1, 10, 5.0, None), (2, 2, 20, 1.0, None)]
    )
    job_args, (ratings_file,) = (spark, data_dir, tmp_path / "out"), (
        data_dir / "ratings.parquet"
    ).iterdir()
    table = pq.read_table(ratings_file)
    file_sizes = set()
    preds = []
    for ratings in ([5.0, 1.0], [1.0, 5.0]):
        pq.write_table(
            table.set_column(3, "rating", [ratings]), ratings_file, compression="none"
        )
        file_sizes.add(ratings_file.stat().st_size)
        preds.append(
            recommending.recommend_existing_users(*job_args, more_than=0)
            .filter("user_id = 1")
            .first()
            .pred
        )
    assert len(file_sizes) == 1 and preds[0] < 3 < preds[1]

    workspace = Workspace(*job_args)
    workspace.current_model()
    assert len(list(workspace.store.versions(MODEL))) == 2


def test_fingerprint_depends_only_on_table_data_files(spark, tmp_path):
    ratings_dir = write_tables(tmp_path) / "ratings.parquet"
    dataset = Dataset(spark, tmp_path)
    fingerprints = [dataset.fingerprint("ratings")]
    (ratings_dir / "_SUCCESS").touch()
    write_table(tmp_path, "movies", [(1, "", "")])
    assert dataset.fingerprint("ratings") == fingerprints[0]

    os.utime(ratings_dir / "part-0000.parquet", (1, 1))
    fingerprints.append(dataset.fingerprint("ratings"))
    write_table(ratings_dir / "year=2020", "ratings", [])
    assert len({*fingerprints, dataset.fingerprint("ratings")}) == 3
