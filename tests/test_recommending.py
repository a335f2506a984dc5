"""Tests that compare the optimized recommenders with brute-force and SQL reference implementations."""

import csv
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators import kernels
from matinee.plans import recommending, recommending_sql
from matinee.plans.recommending_sql import PREPARE_NEW_USERS, RECOMMEND_EXISTING_USERS
from matinee.sources.store import Store
from tests import brute_force
from tests.odd_tables import build_edge_case_tables
from tests.support import (
    assert_same_rows,
    to_records,
    run_sql,
    to_sorted_tuples,
    write_tables,
)


def refit_for_each_sheet(
    data_dir: str, penalties=brute_force.DEFAULT_PENALTIES
) -> list[dict]:
    facts = brute_force.load_enriched_rows("facts", data_dir)
    expected = []
    for rows in brute_force.group_rows_by(
        to_records(run_sql(PREPARE_NEW_USERS, data_dir)), "sheet_id"
    ).values():
        predict = brute_force.fit_reference_model(
            [*facts, *(row for row in rows if row["rating"] is not None)], penalties
        )
        preds = [min(max(predict(row), 0.5), 5.0) for row in rows]
        for row, pred in zip(rows, preds):
            rank = 1 + sum(round(other, 9) > round(pred, 9) for other in preds)
            sheet_fields = {
                name: row[name] for name in ("sheet_id", "row_no", "movie_id", "rating")
            }
            expected.append({**sheet_fields, "pred": pred, "rank": rank})
    return expected


@pytest.mark.parametrize("penalties", [brute_force.DEFAULT_PENALTIES, (0, 0, 0, 0)])
def test_recommend_each_sheet_alone_matches_full_refit_per_sheet(
    spark, odd_dir, penalties
):
    expected = refit_for_each_sheet(odd_dir, penalties)
    actual = recommending.recommend_each_sheet_alone(
        spark, odd_dir, n=len(expected), penalties=penalties
    )
    assert_same_rows(actual, expected)


def test_single_sheet_per_user_refit_matches_full_refit(spark, tmp_path):
    tables = build_edge_case_tables()
    ((longest_sheet_id, _),) = Counter(
        row[0] for row in tables["rating_sheets"]
    ).most_common(1)
    tables["rating_sheets"] = [
        row for row in tables["rating_sheets"] if row[0] == longest_sheet_id
    ]
    expected = refit_for_each_sheet(write_tables(tmp_path, **tables))
    assert_same_rows(
        recommending.recommend_each_sheet_alone(spark, tmp_path, n=len(expected)),
        expected,
    )


@pytest.mark.parametrize("density", [0, 0.01, 0.5])
@pytest.mark.parametrize("terms_per_chunk", [7, kernels.TERMS_PER_CHUNK])
def test_multiply_block_matches_dense_matrix_product(
    monkeypatch, density, terms_per_chunk
):
    monkeypatch.setattr(kernels, "TERMS_PER_CHUNK", terms_per_chunk)
    rng = np.random.default_rng(7)
    left, right = (
        rng.normal(size=(90, 90)) * (rng.random((90, 90)) < fraction)
        for fraction in (0.02, density)
    )
    block = [
        {
            "via": inner_idx,
            "tile": 0,
            "far_end": outer_idx,
            "value": matrix[inner_idx, outer_idx],
            "is_first": is_left,
        }
        for matrix, is_left in ((left.T, True), (right, False))
        for inner_idx, outer_idx in np.argwhere(matrix)
    ]
    actual = np.zeros((90, 90))
    for row_idx, col_idx, values in (
        batch.columns
        for batch in kernels.multiply_block([pa.RecordBatch.from_pylist(block)])
    ):
        actual[row_idx, col_idx] += values
    assert actual == pytest.approx(left @ right)


def make_dense_rating_tables(n_users: int, n_movies: int, n_sheets: int) -> dict:
    pairs = [(user, movie) for user in range(n_users) for movie in range(n_movies)]
    return {
        "ratings": [
            (key, user, movie, 1.0 + (user + movie) % 4, None)
            for key, (user, movie) in enumerate(pairs)
        ],
        "movies": [(movie, "", f"Genre {movie}") for movie in range(n_movies)],
        "rating_sheets": [
            (1 + sheet, 1, sheet % n_movies, None, "4") for sheet in range(n_sheets)
        ],
    }


def test_all_recommenders_match_reference_for_sheets_split_across_files(
    spark, odd_dir, tmp_path
):
    rows = [
        (*row[:3], f'"{row[3]}",\nÅ', row[4])
        for row in build_edge_case_tables()["rating_sheets"]
    ]
    (tmp_path / "in").mkdir()
    for part in range(3):
        with (tmp_path / "in" / f"{part}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [("sheet_id", "row_no", "movie_id", "title", "rating"), *rows[part::3]]
            )
    actual = recommending.recommend_from_sheet_files(
        spark, odd_dir, tmp_path / "out", sheets_path=tmp_path / "in"
    )

    *sql_recommenders, per_sheet_recommender = recommending.RECOMMENDERS
    recommendations = {
        name: to_records(run_sql(getattr(recommending_sql, name.upper()), odd_dir))
        for name in sql_recommenders
    }
    recommendations[per_sheet_recommender] = [
        row for row in refit_for_each_sheet(odd_dir) if row["rank"] <= 10
    ]
    metrics_by_sheet = {
        row[0]: row[2:]
        for row in to_sorted_tuples(run_sql(recommending_sql.NEW_USER_RMSE, odd_dir))
    }
    expected = [
        (
            name,
            sheet_id,
            movie_id,
            entries[0]["pred"],
            entries[0]["rank"],
            len(entries),
            *metrics_by_sheet[sheet_id],
        )
        for name in recommendations
        for sheet_id, sheet_rows in brute_force.group_rows_by(
            recommendations[name], "sheet_id"
        ).items()
        for movie_id, entries in brute_force.group_rows_by(
            sheet_rows, "movie_id"
        ).items()
    ]
    assert_same_rows(actual, [dict(zip(actual.columns, row)) for row in expected])
    stored = (
        Store(spark, tmp_path / "out")
        .load_bundle(recommending.SHEET_ANSWERS)
        .tables["lists"]
        .collect()
    )
    assert stored == sorted(
        stored, key=lambda row: (row.recommender, row.sheet_id, -row.pred)
    )
    assert {row.title for row in stored} <= {row[3] for row in rows}


def test_unknown_recommender_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="recommend_unrated"):
        recommending.recommend_from_sheet_files(spark, odd_dir, recommenders=["best"])


def test_familiar_ages_excludes_unseen_ages_but_keeps_every_sheet(spark, tmp_path):
    tables = {
        "ratings": [(movie, 1, movie, 3.0, None) for movie in (10, 20, 30)],
        "movies": [(10, "A (2000)", ""), (20, "B (2000)", ""), (30, "C (1950)", "")],
        "rating_sheets": [
            (1, 1, 10, None, "4"),
            (2, 1, 20, None, None),
            (2, 2, 30, None, None),
            (2, 3, 99, None, ""),
        ],
    }
    actual = recommending.recommend_familiar_ages(
        spark, write_tables(tmp_path, **tables)
    )
    assert to_sorted_tuples(actual.select("sheet_id", "movie_id")) == [
        (1, 10),
        (2, 20),
        (2, 99),
    ]


def test_non_positive_sheet_ids_do_not_collide_with_existing_user_ids(spark, tmp_path):
    sheets = [(sheet_id, 1, 10, None, None) for sheet_id in (-2, 0, 5)]
    data_dir = write_tables(
        tmp_path, ratings=[(1, 40, 10, None, None)], rating_sheets=sheets
    )
    assert to_sorted_tuples(
        recommending.prepare_new_users(spark, data_dir).select("user_id")
    ) == [(41,), (43,), (48,)]


def test_recommend_existing_users_matches_sql_with_low_popularity_threshold(
    spark, odd_dir
):
    expected = run_sql(
        RECOMMEND_EXISTING_USERS.replace("n_ratings > 1000", "n_ratings > 20"), odd_dir
    )
    assert_same_rows(
        recommending.recommend_existing_users(spark, odd_dir, more_than=20), expected
    )


def test_csv_sheet_recommendations_are_sorted_by_descending_prediction(
    spark, odd_dir, tmp_path
):
    sheet_path = tmp_path / "mine.csv"
    sheet_path.write_text(
        "movie_id,title,rating\n"
        + "".join(f"{i},Movie {i},{'4' * (i < 4)}\n" for i in range(1, 21))
    )
    rows = recommending.recommend(
        spark, odd_dir, n=3, year=2014, sheets_path=sheet_path
    ).collect()
    assert [row.rank for row in rows] == [1, 2, 3]
    assert rows[0].pred > rows[1].pred > rows[2].pred
    assert all(
        row.title == f"Movie {row.movie_id}" and row.row_no == row.movie_id
        for row in rows
    )
