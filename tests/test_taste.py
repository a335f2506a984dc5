"""Tests for the latent factor model: holdout accuracy and results derived from the factor vectors."""

import numpy as np
import pytest

from matinee.operators import clustering, kernels
from matinee.operators.factorization import (
    FactorizationSettings,
    factorize,
    prepare_residuals,
)
from matinee.sources.small import small_frame
from tests import brute_force
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def facts(sample_dir):
    return brute_force.load_enriched_rows("facts", sample_dir)


def compute_inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((vectors[labels == label] - vectors[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def test_factorize_raises_when_not_converged(spark):
    residuals_df = small_frame(
        spark,
        [(1, 1, 3.0), (2, 1, -3.0)],
        "user_id long, movie_id long, residual double",
    )
    with pytest.raises(RuntimeError, match="still improving"):
        factorize(residuals_df, FactorizationSettings(max_sweeps=1))


def test_scores_do_not_exceed_block_upper_bounds():
    rng = np.random.default_rng(4)
    blocks = rng.normal(size=(50, 1, 3)) + rng.normal(size=(50, 6, 3)) * rng.random(
        (50, 1, 1)
    )
    queries = rng.normal(size=(300, 3))
    blocks[0] = queries[0] = 0
    bounds = kernels.compute_score_upper_bounds(
        queries, blocks.min(1), blocks.max(1), np.linalg.norm(blocks, axis=2).max(1)
    )
    assert np.all((blocks @ queries.T).max(1).T <= bounds + 1e-12)


def test_cluster_count_does_not_exceed_distinct_vector_count(spark):
    df = small_frame(
        spark,
        [(key, [0.1 * (key % 3), 0.7]) for key in range(30)],
        "id long, factors array<double>",
    )
    assignments = clustering.assign_hierarchical_clusters(
        df, "id", 2, (2, 8), seed=1
    ).collect()
    assert all(row.cluster_8 == row.id % 3 for row in assignments)
    assert len({row.cluster_2 for row in assignments}) == 2


def test_zero_vectors_form_one_cluster(spark):
    df = small_frame(
        spark, [(key, [0.0] * 4) for key in (7, 8, 9)], "id long, factors array<double>"
    )
    assert {
        (row.cluster, row.distance)
        for row in clustering.assign_kmeans_clusters(df, "id", 4, 8, 1).collect()
    } == {(7, 0)}


def test_kmeans_returns_k_clusters_when_outliers_dominate_initialization(spark):
    df = small_frame(
        spark,
        [(key, [100.0 ** min(key, 9)]) for key in range(12)],
        "id long, factors array<double>",
    )
    assert (
        clustering.assign_kmeans_clusters(df, "id", 1, 8, seed=1)
        .select("cluster")
        .distinct()
        .count()
        == 8
    )


@pytest.fixture(scope="module")
def scattered(spark):
    vectors = np.random.default_rng(5).normal(size=(5000, 2)).tolist()
    return small_frame(spark, enumerate(vectors), "id long, factors array<double>")


def test_kmeans_converges_and_is_independent_of_partitioning(scattered):
    result_pdf, repartitioned_pdf = (
        clustering.assign_kmeans_clusters(df, "id", 2, 3, seed=1)
        .orderBy("id")
        .toPandas()
        for df in (scattered, scattered.repartition(3))
    )
    vectors = np.stack(result_pdf.factors)
    centroid_distances = [
        np.linalg.norm(vectors - vectors[result_pdf.cluster == label].mean(0), axis=1)
        for label in set(result_pdf.cluster)
    ]
    assert (
        np.mean(result_pdf.distance > np.min(centroid_distances, axis=0) + 1e-8)
        <= clustering.DEFAULT_CONVERGENCE.tolerance
    )
    assert result_pdf.cluster.tolist() == repartitioned_pdf.cluster.tolist()


def test_kmeans_raises_when_not_converged(scattered):
    with pytest.raises(RuntimeError, match="still changing"):
        clustering.assign_kmeans_clusters(
            scattered,
            "id",
            2,
            3,
            1,
            clustering.ConvergenceCriteria(tolerance=0, max_iterations=1),
        )


def test_rare_vector_missed_by_initialization_gets_its_own_cluster(spark):
    df = spark.range(50_000).selectExpr("id", "array(if(id = 77, 1D, 0D)) AS factors")
    assert to_sorted_tuples(
        clustering.assign_kmeans_clusters(df, "id", 1, 2, seed=1)
        .select("cluster")
        .distinct()
    ) == [(0,), (77,)]
