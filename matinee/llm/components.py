"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count

from matinee.llm.workers import Batches, Columns, map_batches
from matinee.operators.joins import skew_aware_shuffle_join
from matinee.sources.scratch import stage

EDGE_SCHEMA = "node long, root long"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges with union-find, returning one edge from each non-root node to its component's smallest node."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = np.split(inverse, 2)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, its ``root``. Roots get no row of their own.

    Each input edge points from a ``node`` to a smaller ``root``. Following Kiveris et al., "Connected Components
    in MapReduce and Beyond", two steps alternate until every component is a star: each edge is redirected to its
    root's smallest root, then each task contracts its edges one batch at a time. Edges are grouped by their larger
    endpoint and the join is salted, so the hub of a very large component does not cause task skew.
    """
    while True:
        edges_df = stage(edges_df)
        min_roots_df = edges_df.groupBy(col("node").alias("via")).agg(
            F.min("root").alias("lower")
        )
        joined_df = skew_aware_shuffle_join(
            edges_df.withColumnRenamed("root", "via"), min_roots_df, "via"
        )
        parents_df = stage(
            joined_df.groupBy("node").agg(
                collect_set(coalesce("lower", "via")).alias("roots"),
                count("lower").alias("n_moved"),
            )
        )
        if not parents_df.filter("n_moved > 0 OR size(roots) > 1").count():
            return parents_df.select("node", col("roots")[0].alias("root"))
        edges_df = map_batches(
            parents_df.drop("n_moved"), _contract_batches, EDGE_SCHEMA
        )


def _contract_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["roots"]))
        yield contract_edges(nodes.to_numpy(), batch["roots"].flatten().to_numpy())
