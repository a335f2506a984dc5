"""K-means clustering of latent factor vectors, and hierarchical clustering of the k-means clusters."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, desc, lit, xxhash64

from matinee.functions.vectors import distance
from matinee.operators import kernels
from matinee.sources.small import small_frame

# Sample size per cluster for centroid initialization. The vectors with the lowest ID hashes are sampled.
INIT_SAMPLES_PER_CLUSTER = 256
INIT_ITERATIONS = 50
# Round well above the floating-point noise from summation order, so runs with the same seed are reproducible.
CENTROID_DECIMALS = 9


class ConvergenceCriteria(NamedTuple):
    """K-means converges once the fraction of vectors that would change cluster is at most ``tolerance``.

    It raises an error if that takes more than ``max_iterations``.
    """

    tolerance: float = 0.005
    max_iterations: int = 300


DEFAULT_CONVERGENCE = ConvergenceCriteria()


class _Cluster(NamedTuple):
    """One or more k-means ``groups`` with their row count and mean vector. ``name`` is the lowest member ID."""

    name: int
    groups: tuple[int, ...]
    size: int
    mean: np.ndarray

    def merged(self, other: "_Cluster") -> "_Cluster":
        size = self.size + other.size
        mean = (self.size * self.mean + other.size * other.mean) / size
        return _Cluster(
            min(self.name, other.name), self.groups + other.groups, size, mean
        )

    def merging_cost(self, other: "_Cluster") -> float:
        """Return the increase in the within-cluster sum of squares caused by merging (Ward's criterion)."""
        return (
            self.size
            * other.size
            / (self.size + other.size)
            * np.sum((self.mean - other.mean) ** 2)
        )


def assign_kmeans_clusters(
    vectors: DataFrame,
    id_col: str,
    dim: int,
    k: int,
    seed: int,
    convergence: ConvergenceCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Run k-means and add each row's ``cluster``, labeled by its lowest ID, and ``distance`` to the cluster mean."""
    assignments, clusters = _run_kmeans(vectors, id_col, dim, k, seed, convergence)
    cluster_lookup = small_frame(
        vectors.sparkSession,
        [
            (*cluster.groups, cluster.name, cluster.mean.tolist())
            for cluster in clusters
        ],
        "group int, cluster long, mean array<double>",
    )
    return assignments.join(broadcast(cluster_lookup), "group").select(
        *vectors.columns, "cluster", distance("factors", "mean", dim).alias("distance")
    )


def assign_hierarchical_clusters(
    vectors: DataFrame,
    id_col: str,
    dim: int,
    k_values: Sequence[int],
    seed: int,
    convergence: ConvergenceCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Add a ``cluster_<k>`` column for each of the ``k_values``, labeling the nested clusters by their lowest ID.

    The finest level comes from k-means over all rows. Coarser levels merge those few clusters using
    Ward's criterion, which only needs their sizes and means.
    """
    assignments, clusters = _run_kmeans(
        vectors, id_col, dim, max(k_values), seed, convergence
    )
    labels_by_group = {group: {} for cluster in clusters for group in cluster.groups}
    for k in sorted(k_values, reverse=True):
        while len(clusters) > k:
            left, right = min(
                combinations(clusters, 2), key=lambda pair: _Cluster.merging_cost(*pair)
            )
            remaining = [
                cluster
                for cluster in clusters
                if cluster.name not in (left.name, right.name)
            ]
            clusters = [*remaining, left.merged(right)]
        for cluster in clusters:
            for group in cluster.groups:
                labels_by_group[group][k] = cluster.name
    hierarchy = small_frame(
        vectors.sparkSession,
        [
            (group, *[labels[k] for k in k_values])
            for group, labels in labels_by_group.items()
        ],
        ", ".join(["group int", *[f"cluster_{k} long" for k in k_values]]),
    )
    return assignments.join(broadcast(hierarchy), "group").drop("group")


def _run_kmeans(
    vectors: DataFrame,
    id_col: str,
    dim: int,
    k: int,
    seed: int,
    convergence: ConvergenceCriteria,
) -> tuple[DataFrame, list[_Cluster]]:
    """Return the rows with their ``group``, and exactly ``k`` clusters unless there are fewer distinct vectors."""
    sample = (
        vectors.orderBy(xxhash64(id_col, lit(seed)), id_col)
        .limit(INIT_SAMPLES_PER_CLUSTER * k)
        .select("factors")
        .toArrow()
    )
    if not sample.num_rows:
        return vectors.withColumn("group", lit(0)), []
    centroids = _init_centroids(kernels.to_matrix(sample["factors"], dim), k, seed)
    clusters, _ = _reassign_clusters(vectors, id_col, centroids, centroids)
    for _ in range(convergence.max_iterations):
        # If a cluster is empty or was never initialized, start a new one at the vector farthest from its centroid.
        outlier = (
            _find_farthest_vector(
                _with_nearest_centroid(vectors, centroids), centroids, id_col, dim
            )
            if len(clusters) < k
            else None
        )
        centroids = centroids[[cluster.groups[0] for cluster in clusters]]
        if outlier is not None:
            centroids = np.vstack([centroids, outlier])
            clusters, _ = _reassign_clusters(vectors, id_col, centroids, centroids)
            continue
        new_centroids = np.array([cluster.mean for cluster in clusters]).round(
            CENTROID_DECIMALS
        )
        new_clusters, n_reassigned = _reassign_clusters(
            vectors, id_col, new_centroids, centroids
        )
        if n_reassigned <= convergence.tolerance * sum(
            cluster.size for cluster in clusters
        ):
            reindexed = [
                cluster._replace(groups=(group,))
                for group, cluster in enumerate(clusters)
            ]
            return _with_nearest_centroid(vectors, centroids), reindexed
        centroids, clusters = new_centroids, new_clusters
    raise RuntimeError(
        f"The groups were still changing after {convergence.max_iterations} iterations."
    )


def _init_centroids(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Initialize up to ``k`` centroids from the sample using k-means++ followed by Lloyd iterations."""
    rng = np.random.default_rng(abs(seed))
    centroids = sample[:1].copy()
    while (
        len(centroids) < k
        and (
            sq_distances := np.square(sample[:, None] - centroids)
            .sum(axis=2)
            .min(axis=1)
        ).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(INIT_ITERATIONS if len(centroids) == k else 0):
        labels = kernels.find_nearest_centroid(sample, centroids)
        for label in np.unique(labels):
            centroids[label] = sample[labels == label].mean(axis=0)
    return centroids


def _reassign_clusters(
    vectors: DataFrame, id_col: str, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[list[_Cluster], int]:
    """Return the clusters for ``centroids`` and the number of vectors reassigned relative to ``prev_centroids``."""
    dim = centroids.shape[1]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            kernels.compute_cluster_totals(batch, centroids, prev_centroids)
            for batch in batches
        )

    totals = (
        vectors.select(id_col, "factors")
        .mapInArrow(aggregate_partition, kernels.GROUP_TOTALS)
        .groupBy("group")
    )
    mean = array(*[F.sum(col("total")[i]) / F.sum("size") for i in range(dim)])
    rows = sorted(
        totals.agg(F.min("name"), F.sum("size"), mean, F.sum("n_moved")).collect()
    )
    clusters = [
        _Cluster(name, (group,), size, np.array(mean))
        for group, name, size, mean, _ in rows
    ]
    return clusters, sum(row[-1] for row in rows)


def _with_nearest_centroid(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    @arrow_udf("int")
    def nearest_centroid_udf(factors: pa.Array) -> pa.Array:
        matrix = kernels.to_matrix(factors, centroids.shape[1])
        return pa.array(kernels.find_nearest_centroid(matrix, centroids), pa.int32())

    return vectors.withColumn("group", nearest_centroid_udf("factors"))


def _find_farthest_vector(
    assignments: DataFrame, centroids: np.ndarray, id_col: str, dim: int
) -> np.ndarray | None:
    """Return the vector farthest from its centroid, or ``None`` if every vector equals its centroid."""
    with_centroids = assignments.withColumn(
        "centre", lit(centroids.tolist())[col("group")]
    )
    distances = with_centroids.withColumn(
        "gap", distance("factors", "centre", dim)
    ).filter("gap > 0")
    farthest = distances.orderBy(desc("gap"), id_col).first()
    return None if farthest is None else np.array(farthest.factors)
