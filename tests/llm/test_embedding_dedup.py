"""Tests for lattice hashing and near-duplicate detection against brute-force pairwise comparison."""

from itertools import product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matinee.llm import embedding_dedup, queries
from matinee.llm.byte_vectors import dequantize_vectors, quantize_vectors
from matinee.llm.corpus import SCHEMAS
from matinee.llm.lattice import (
    E8_ROOTS,
    LatticeHash,
    nearest_e8_points,
    has_common_cell,
)
from matinee.llm.queries_sql import EMBEDDING_DUPLICATES
from matinee.operators.kernels import to_lists
from tests.llm.support import (
    create_df_with_conflicting_columns,
    find_connected_components,
)
from tests.support import assert_same_rows, to_sorted_tuples

NAN, INFINITY = float("nan"), float("inf")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_decoding_finds_nearest_e8_point():
    x = np.random.default_rng(1).normal(0, 3, (2000, 8))
    points = nearest_e8_points(x)
    assert (
        len(E8_ROOTS) == 240
        and np.all(points.sum(axis=1) % 2 == 0)
        and np.all(np.ptp(points % 1, axis=1) == 0)
    )
    assert np.all((x - points) @ E8_ROOTS.T <= 1 + 1e-12)


@pytest.mark.parametrize(
    ("n_vectors", "threshold"), list(product([10**3, 10**5, 10**7], [0.93, 0.98]))
)
def test_hash_has_high_recall_at_threshold_and_few_random_collisions_at_all_sizes(
    n_vectors, threshold
):
    rng = np.random.default_rng(2)
    sample, unit_vectors = l2_normalize(rng.normal(size=(2, 4000, 64)))
    lattice_hash = LatticeHash.plan(
        sample, n_vectors, threshold, embedding_dedup.RECALL
    )
    cells, neighbor_cells = (
        lattice_hash.cells(vectors).reshape(4000, -1)
        for vectors in (
            unit_vectors,
            make_vectors_at_cosine(unit_vectors, threshold, rng),
        )
    )
    assert has_common_cell(cells, neighbor_cells).mean() >= 0.99
    assert has_common_cell(cells[1:], cells[:-1]).mean() <= min(0.3, 20_000 / n_vectors)


def make_anisotropic_vectors(
    n: int, mean_cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate vectors that share a common direction, as real embeddings do."""
    return make_vectors_at_cosine(
        np.tile(np.eye(64)[0], (n, 1)), np.sqrt(mean_cosine), rng
    )


def test_hash_is_refined_at_same_recall_for_anisotropy_but_not_for_dense_clusters():
    rng = np.random.default_rng(5)
    isotropic, anisotropic, cluster = (
        make_anisotropic_vectors(1000, mean_cosine, rng)
        for mean_cosine in (0, 0.75, 0.99)
    )
    plans = [
        LatticeHash.plan(sample, 10**6, 0.93, 0.999)
        for sample in (isotropic, anisotropic, np.vstack([isotropic, cluster]))
    ]
    assert (
        plans[1].meetings(anisotropic) < plans[0].meetings(anisotropic) / 2
        and plans[2] == plans[0]
    )
    cells, neighbor_cells = (
        plans[1].cells(vectors).reshape(1000, -1)
        for vectors in (anisotropic, make_vectors_at_cosine(anisotropic, 0.93, rng))
    )
    assert has_common_cell(cells, neighbor_cells).mean() >= 0.99


def test_tile_rows_scale_linearly_with_anisotropic_vectors_without_affecting_other_labels(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    tiles = []
    build_tiles = embedding_dedup._tiles
    other_label_results = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tiles.append(build_tiles(*args)) or tiles[-1],
    )
    monkeypatch.setattr(embedding_dedup, "stage_result", lambda _, build: build())

    def make_pairs_df(n: int, label: int):
        unit_vectors = make_anisotropic_vectors(n // 2, 0.5, rng)
        vectors = to_lists(
            np.vstack([unit_vectors, make_vectors_at_cosine(unit_vectors, 0.9301, rng)])
        )
        columns = {
            "vec_id": label * np.arange(1, n + 1),
            "embedding": vectors,
            "label": [label] * n,
        }
        return spark.createDataFrame(pa.table(columns))

    other_label_df = make_pairs_df(2000, -1)
    for n in (12_000, 24_000):
        actual = embedding_dedup.find_near_duplicates(
            make_pairs_df(n, 1).union(other_label_df)
        )
        assert actual.filter("vec_id > 0 AND n_links = 1").count() >= 0.995 * n
        other_label_results.append(
            (
                to_sorted_tuples(actual.filter("vec_id < 0")),
                to_sorted_tuples(tiles[-2].filter("label < 0").select("node", "cell")),
            )
        )
    base_counts, doubled_counts = np.reshape(
        [df.filter("label > 0").count() for df in tiles], (2, 2)
    )
    assert (
        np.all(doubled_counts <= 2.2 * base_counts)
        and other_label_results[0] == other_label_results[1]
    )


@pytest.mark.parametrize("dimension", [1, 2, 64, 1024, 70_000])
def test_quantization_error_is_within_reported_angle(dimension):
    rng = np.random.default_rng(8)
    rounding_ties = np.hstack(
        [np.full((20, 1), 127), rng.integers(-1, 1, (20, dimension - 1)) + 0.5]
    )
    for vectors in (
        rng.normal(size=(20, dimension)),
        rng.standard_cauchy((20, dimension)),
        rounding_ties,
    ):
        unit_vectors, error = dequantize_vectors(quantize_vectors(vectors))
        assert np.all(
            (unit_vectors * l2_normalize(vectors)).sum(axis=1) >= np.cos(error)
        )


def test_only_close_candidates_are_verified_at_full_precision_and_threshold_is_exact(
    spark, monkeypatch
):
    rng = np.random.default_rng(9)
    verified_ids = set()
    original_verify = embedding_dedup._verified

    def record_and_verify(tiles, threshold):
        verified_ids.update(node for (node,) in tiles.select("node").collect())
        return original_verify(tiles, threshold)

    monkeypatch.setattr(embedding_dedup, "_verified", record_and_verify)
    unit_vectors = make_anisotropic_vectors(1000, 0, rng)
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(unit_vectors[:100], 0.93 + 1e-9, rng),
            make_vectors_at_cosine(unit_vectors[100:200], 0.93 - 1e-9, rng),
        ]
    )
    table = pa.table(
        {"vec_id": range(1200), "embedding": to_lists(vectors), "label": [1] * 1200}
    )
    actual = to_sorted_tuples(
        embedding_dedup.find_near_duplicates(
            spark.createDataFrame(table), recall=0.99999
        )
    )
    assert [vec_id for vec_id, n_links, _, _ in actual if n_links] == [
        *range(100),
        *range(1000, 1100),
    ]
    assert verified_ids == {*range(200), *range(1000, 1200)}


def test_uses_caller_supplied_hash(spark):
    rng = np.random.default_rng(7)
    unit_vectors = make_anisotropic_vectors(200, 0, rng)
    vectors = np.vstack(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, 0.95, rng)]
    ).astype(np.float32)
    lattice_hash = LatticeHash.sized(0.93, 0.5, blocks=4)
    df = create_df_with_conflicting_columns(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMAS["embeddings"],
    )
    has_collision = has_common_cell(
        *lattice_hash.cells(l2_normalize(vectors.astype(float))).reshape(2, 200, -1)
    )
    actual = to_sorted_tuples(
        embedding_dedup.find_near_duplicates(df, hashing=lattice_hash)
    )
    assert [
        n_links for _, n_links, _, _ in actual
    ] == has_collision.tolist() * 2 and not has_collision.all()


@pytest.mark.usefixtures("no_broadcasts")
def test_dense_clusters_get_exact_link_counts_without_comparing_interior_pairs(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (600, 1)),
        rng.choice([0.999] * 29 + [0.978], (600, 1)),
        rng,
    )
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            np.tile(base_vectors[1], (200, 1)),
            make_vectors_at_cosine(base_vectors[:60], 0.99, rng),
        ]
    )
    vectors = rng.permutation(vectors * rng.choice([1, 2], (len(vectors), 1))).astype(
        np.float32
    )

    tile_row_counts = []
    build_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: tile_row_counts.append(build_tiles(*args).count())
        or build_tiles(*args),
    )
    df = create_df_with_conflicting_columns(
        spark,
        [(vec_id, vector, 7) for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMAS["embeddings"],
    )
    actual = to_sorted_tuples(
        embedding_dedup.find_near_duplicates(df, recall=0.99999, block_size=100)
    )

    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.93
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert max(tile_row_counts) < 30 * len(vectors)


def test_handles_edge_case_rows(spark):
    vectors = [
        [1, 0],
        [2, 0.1],
        [1, 0, 0],
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [NAN, 1],
        [INFINITY, 0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        (20, [1, 0], 2),
        (21, [1, 0], None),
        (22, [1, 0], None),
        (None, [1, 0], 1),
        *[(23, [0, 5], 1)] * 2,
    ]
    actual = to_sorted_tuples(
        embedding_dedup.find_near_duplicates(
            create_df_with_conflicting_columns(spark, rows, SCHEMAS["embeddings"])
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(2, 11), 20, 21, 22)]
    assert actual == [
        (None, 0, None, True),
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            create_df_with_conflicting_columns(spark, [], SCHEMAS["embeddings"])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    table = pq.read_table(Path(sample_dir, "embeddings.parquet"))
    rows, rng = table.to_pylist(), np.random.default_rng(4)
    neighbors = make_vectors_at_cosine(
        l2_normalize(np.array(table["embedding"].to_pylist())),
        rng.choice([0.92, 0.97], (len(rows), 1)),
        rng,
    )
    rows += [
        {**row, "vec_id": -1 - row["vec_id"], "embedding": vector}
        for row, vector in zip(rows, neighbors.tolist())
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "embeddings.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'"
        )
        expected = pa.table(connection.sql(EMBEDDING_DUPLICATES))
    assert_same_rows(queries.embedding_duplicates(spark, tmp_path), expected)
