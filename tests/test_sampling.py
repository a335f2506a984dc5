"""Tests for exact-size sampling and the dataset splits built on it."""

from hashlib import md5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy import quantile

from matinee.operators import sampling, splits
from matinee.operators.sampling import (
    SplitSpec,
    take_exact_sample,
    stage_with_sample_keys,
    mark_stratified_holdout,
)
from matinee.plans import splitting
from matinee.plans.workspace import TRAIN_TEST
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame
from matinee.sources.store import Store
from tests.support import to_sorted_tuples


def sort_by_seeded_hash(rating_ids, seed: int) -> list[int]:
    return sorted(
        rating_ids,
        key=lambda rating_id: md5(f"{seed}:{rating_id}".encode()).hexdigest(),
    )


def collect_rating_ids(df) -> set[int]:
    return {row.rating_id for row in df.select("rating_id").collect()}


@pytest.fixture(scope="module")
def lots(spark):
    return stage_with_sample_keys(spark.range(3000).toDF("rating_id"), 4)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 10), min_size=1, max_size=60),
    st.sampled_from([0, 0.1, 0.2, 1]),
    st.integers(-2, 2),
)
def test_holdout_selects_smallest_digests_per_stratum(
    spark, half_stars, fraction, seed
):
    ratings = [count / 2 for count in half_stars]
    boundaries = {
        value for value in quantile(ratings, [0.25, 0.5, 0.75]) if value > min(ratings)
    }
    strata = [sum(value < rating for value in boundaries) for rating in ratings]
    spec, expected = SplitSpec(fraction, seed), set()
    for stratum in set(strata):
        rating_ids = [
            rating_id
            for rating_id, row_stratum in enumerate(strata)
            if row_stratum == stratum
        ]
        expected.update(
            sort_by_seeded_hash(rating_ids, seed)[: spec.quota(len(rating_ids))]
        )

    df = stage_with_sample_keys(
        small_frame(spark, enumerate(ratings), "rating_id long, rating double"), seed
    )
    actual = mark_stratified_holdout(df, spec).select(
        "rating_id", "stratum", "held_out"
    )
    assert to_sorted_tuples(actual) == [
        (rating_id, stratum, rating_id in expected)
        for rating_id, stratum in enumerate(strata)
    ]


def test_quotas_have_no_floating_point_error():
    assert [
        SplitSpec(0.07, 1).quota(100),
        SplitSpec(0.1, 1).quota(31),
        SplitSpec(0.2, 1).quota(10**17 + 1),
    ] == [7, 4, 2 * 10**16 + 1]


@pytest.mark.parametrize("size", [0, 1, 777, 3000, 5000])
def test_exact_sample_returns_first_rows_in_seeded_hash_order(lots, size):
    assert collect_rating_ids(take_exact_sample(lots, size, 4)) == set(
        sort_by_seeded_hash(range(3000), 4)[:size]
    )


@pytest.mark.parametrize(
    ("size", "deviations"), [(0, 4), (400, 4), (400, 0.01), (150, 0.01), (3000, 4)]
)
def test_draw_sample_is_exact_and_bounds_staged_row_count(
    spark, monkeypatch, size, deviations
):
    staged_counts = [0]
    monkeypatch.setattr(sampling, "SEARCH_DEVIATIONS", deviations)
    monkeypatch.setattr(
        sampling, "stage", lambda df: staged_counts.append(df.count()) or stage(df)
    )
    sample_df = sampling.draw_sample(spark.range(3000).toDF("rating_id"), size, 4)
    assert (
        collect_rating_ids(sample_df) == set(sort_by_seeded_hash(range(3000), 4)[:size])
        and max(staged_counts) <= 2.5 * size + 5
    )


def test_sample_is_exact_when_cutoff_search_takes_multiple_passes(lots, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_RANGES", 12)
    assert collect_rating_ids(take_exact_sample(lots, 777, 4)) == set(
        sort_by_seeded_hash(range(3000), 4)[:777]
    )


def test_sample_is_exact_with_non_uniform_sampling_keys(lots):
    assert collect_rating_ids(
        take_exact_sample(take_exact_sample(lots, 1500, 4), 900, 4)
    ) == set(sort_by_seeded_hash(range(3000), 4)[:900])


def test_full_digest_breaks_ties_between_equal_sampling_keys(lots):
    truncated_keys_df = lots.selectExpr(
        "rating_id", "shiftleft(shiftright(ticket_4, 24), 24) AS ticket_4"
    )
    assert collect_rating_ids(take_exact_sample(truncated_keys_df, 777, 4)) == set(
        sort_by_seeded_hash(range(3000), 4)[:777]
    )


def test_splits_are_disjoint_complete_and_independent_of_row_order(spark, odd_dir):
    ratings = Dataset(spark, odd_dir).ratings()
    original = splits.split(ratings)
    shuffled = splits.split(ratings.repartition(5).sortWithinPartitions("rating"))
    id_sets = [
        collect_rating_ids(df)
        for df in (
            original.train,
            original.test,
            original.discarded,
            original.validation,
        )
    ]
    assert (
        all(id_sets)
        and sum(map(len, id_sets)) == ratings.count()
        and set().union(*id_sets) == collect_rating_ids(ratings)
    )
    assert collect_rating_ids(original.dev) == collect_rating_ids(
        ratings
    ) - collect_rating_ids(original.validation)
    assert (
        collect_rating_ids(shuffled.test),
        collect_rating_ids(shuffled.validation),
    ) == (id_sets[1], id_sets[3])


def test_train_test_split_uses_share_and_seed_and_stores_tables(
    spark, odd_dir, tmp_path
):
    labelled_df = splitting.train_test_split(
        spark, odd_dir, tmp_path, share=0.5, seed=9
    )
    stored, metadata = Store(spark, tmp_path).load_bundle(TRAIN_TEST)
    assert metadata == {"share": 0.5, "seed": 9}
    assert stored["train"].count() == pytest.approx(labelled_df.count() / 2, abs=2)
    assert collect_rating_ids(stored["train"]) | collect_rating_ids(
        stored["test"]
    ) == collect_rating_ids(labelled_df.filter("split != 'discarded'"))
    for key in ("user_id", "movie_id"):
        assert stored["test"].join(stored["train"], key, "left_anti").isEmpty()
