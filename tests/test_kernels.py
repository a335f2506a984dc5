"""Correctness and resource usage tests for the numeric kernels of the latent factor jobs."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from matinee.operators import kernels
from tests.support import to_sorted_tuples


def make_tile(
    query_vectors: np.ndarray, candidate_vectors: np.ndarray, **extra_columns
) -> tuple[pa.Table, pa.Table]:
    """Build query and candidate tables with zero-based IDs. Each query excludes the candidate with the same ID."""
    ids = np.arange(len(query_vectors))
    queries = {
        "query_id": ids,
        "vector": kernels.to_lists(query_vectors),
        "excluded": kernels.to_lists(ids[:, None]),
        **extra_columns,
    }
    return pa.table(queries), pa.table(
        {
            "candidate_id": np.arange(len(candidate_vectors)),
            "vector": kernels.to_lists(candidate_vectors),
        }
    )


@pytest.mark.parametrize("decimals", [1, 6])
def test_top_n_in_tile_rescores_only_shortlist_and_matches_brute_force(
    monkeypatch, decimals
):
    rng = np.random.default_rng(1)
    rescored_counts = []
    exact_scores = kernels._exact_scores
    monkeypatch.setattr(
        kernels,
        "_exact_scores",
        lambda *args: rescored_counts.append(len(args[-1])) or exact_scores(*args),
    )
    queries, candidates = (rng.normal(size=(n, 3)).round(decimals) for n in (200, 2000))
    queries[:20], candidates[1000:1500] = 0, candidates[:500]
    scores = sum(np.outer(queries[:, i], candidates[:, i]) for i in range(3))
    np.fill_diagonal(scores, -np.inf)
    assert to_sorted_tuples(
        kernels.top_n_in_tile(*make_tile(queries, candidates), 3, 10)
    ) == [
        (query_id, rank, candidate_id, scores[query_id, candidate_id])
        for query_id, order in enumerate(np.argsort(-scores, kind="stable"))
        for rank, candidate_id in enumerate(order[:10], start=1)
    ]
    assert sum(rescored_counts) < scores.size / 100


def test_top_n_in_tile_drops_matches_below_score_threshold():
    queries = np.ones((3, 1))
    candidates = np.arange(100.0)[:, None]
    actual = kernels.top_n_in_tile(
        *make_tile(queries, candidates, to_beat=[98.0, 99.5, None]), 1, 3
    )
    assert to_sorted_tuples(actual.select(["query_id", "candidate_id"])) == [
        (0, 98),
        (0, 99),
        (2, 97),
        (2, 98),
        (2, 99),
    ]


@pytest.mark.parametrize("length", [1, 4, 8, 9])
def test_solve_ridge_vectorizes_small_systems_and_matches_numpy(monkeypatch, length):
    rng = np.random.default_rng(2)
    calls = []
    solve = np.linalg.solve
    factors = rng.normal(size=(50, 6, length))
    residuals = rng.normal(size=(50, 6, 1))
    gram, rhs = (
        factors.transpose(0, 2, 1) @ operand for operand in (factors, residuals)
    )
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(args) or solve(*args)
    )
    actual = kernels.solve_ridge(
        np.hstack([gram[:, *np.triu_indices(length)], rhs[:, :, 0]]), length, 0.5
    )
    assert actual == pytest.approx(
        solve(gram + 0.5 * np.eye(length), rhs)[:, :, 0], abs=1e-12
    )
    assert bool(calls) == (length > 8)


def test_find_nearest_centroid_does_not_materialize_distance_matrix():
    vectors = np.random.default_rng(3).integers(-3, 4, (200_000, 4)).astype(float)
    distances = np.stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in vectors[:16]]
    )
    tracemalloc.start()
    try:
        nearest, (_, peak_bytes) = (
            kernels.find_nearest_centroid(vectors, vectors[:16]),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(nearest, distances.argmin(axis=0))
        and peak_bytes < distances.nbytes / 2
    )
