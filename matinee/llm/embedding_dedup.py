"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

Each vector is assigned to a few E8 cells (hash buckets) in each of several hash tables, and candidates within a
cell are verified by matrix multiplication. Cell granularity is tuned per label from the cell sizes in a sample
of that label. Pairs are never materialized: each task returns every vector's edge count and only enough edges
to preserve the connected components.

Cells are searched in two passes. The first uses quantized sketches (one byte per dimension) to rule out most
vectors. Only the remaining candidates are shuffled at full precision for the second.

Skew is handled without approximation, in three steps. Identical vectors are collapsed into one weighted vector.
The dense center of a hot cell becomes a *ball*, whose members lie within half the threshold angle of a centroid
and therefore match each other without being compared. Cells too large for one task are split into tiles.
"""

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sha2,
    size,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from matinee.llm.byte_vectors import dequantize_vectors, quantize_vectors
from matinee.llm.components import connected_components, contract_edges
from matinee.llm.lattice import LatticeHash, has_common_cell
from matinee.llm.workers import (
    Batches,
    Columns,
    map_batches,
    ship_package,
    rebatch_by_group,
)
from matinee.operators.joins import left_join, skew_aware_join, union_by_name
from matinee.operators.kernels import to_lists, to_matrix
from matinee.sources.scratch import stage, stage_result

THRESHOLD = 0.93
RECALL = 0.999
# A tile pairs two blocks of BLOCK_SIZE vectors and is compared ROWS_AT_ONCE rows at a time.
BLOCK_SIZE, ROWS_AT_ONCE = 8192, 128
# Cells with more vectors than this are considered hot and are searched for a ball.
CROWDED = 512
# Labels with over PLANNED_FROM vectors get their own hash plan, from a capped sample of max(PLAN_SAMPLE, sqrt(n)).
PLANNED_FROM = 8192
PLAN_SAMPLE = 1024
MAX_PLAN_SAMPLE = 16_384
# Approximate sample size for choosing a ball's centroid. The choice only affects how much work is saved.
CENTRE_SAMPLE = 128
ROUNDING_MARGIN = 1e-9
# Per-dimension error bound for the initial single-precision cosine similarities.
SINGLE_ERROR = 2.0**-21

KIND = ("label", "dimension")
CELL = (*KIND, "cell")
TILE = (*CELL, "row_block", "column_block")

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_size: int = BLOCK_SIZE,
    hashing: LatticeHash | None = None,
) -> DataFrame:
    """Cluster ``embeddings`` (``vec_id``, ``embedding``, ``label``) by cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether that is the row's own id) for every row. Pairs below the threshold never match. Pairs exactly at it
    are found at the rate ``recall`` regardless of table size, and closer pairs at a higher rate. Labels are
    independent of each other. With a fixed ``hashing`` instead of per-label plans, other rows affect a pair only
    when a dense cluster around it adds its edge.

    Only vectors with the same label and dimension are compared. A row matches nothing if its id, label or vector
    is null, or if the vector is zero or has a null or non-finite component. Duplicate rows are preserved and
    match each other. Extra columns are ignored, and empty input produces empty output.
    """
    input_df = embeddings.select("vec_id", "label", "embedding")
    is_valid = expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    ).eqNullSafe(True)

    def build_result() -> DataFrame:
        content_hash = sha2(to_json(struct("label", "embedding")), 256)
        hashed_df = stage(
            input_df.withColumn("identity", when(is_valid, unhex(content_hash)))
        )
        valid_df = hashed_df.filter("identity IS NOT NULL").withColumn(
            "dimension", size("embedding")
        )
        grouped = valid_df.groupBy("identity", *KIND, "embedding")
        vectors = grouped.agg(F.min("vec_id").alias("node"), count("*").alias("weight"))
        if hashing:
            planned_df = vectors.withColumn("plan", lit(json.dumps(hashing)))
        else:
            planned_df = _add_hash_plans(vectors, valid_df, threshold, recall)

        vectors = _add_ball_keys(
            stage(_add_cells(planned_df)), threshold, min(CROWDED, block_size)
        )
        candidates_df = vectors.join(
            stage(_find_candidate_nodes(_tiles(vectors, block_size), threshold)),
            "node",
            "left_semi",
        )
        edges_df = stage(
            union_by_name(
                [
                    _verified(_tiles(stage(candidates_df), block_size), threshold),
                    _build_implied_edges(vectors),
                ]
            )
        )
        roots_df = connected_components(
            edges_df.filter("root < node").select("node", "root")
        )
        counts_df = edges_df.groupBy("identity", "node").agg(
            F.sum("n_links").alias("n_links")
        )
        joined_df = skew_aware_join(
            hashed_df.select("vec_id", "identity"),
            left_join(counts_df, roots_df, "node"),
            "identity",
        )
        return joined_df.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )

    return stage_result(input_df.sparkSession, build_result).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = to_matrix(vectors, len(vectors[0])).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _add_hash_plans(
    vectors: DataFrame, source_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Add each label's ``plan``, a :class:`LatticeHash` as JSON. Samples ``source_df``, which is cheaper to read."""
    default_plan = lit(json.dumps(LatticeHash.sized(threshold, recall)))
    sizes_df = (
        source_df.groupBy(*KIND)
        .agg(approx_count_distinct("identity").alias("n"))
        .filter(col("n") > PLANNED_FROM)
    )
    if sizes_df.isEmpty():
        return vectors.withColumn("plan", default_plan)

    def build_plan(key: tuple, sample: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(sample.sort_by("identity")["embedding"])
        hashing = LatticeHash.plan(
            unit_vectors, sample["n"][0].as_py(), threshold, recall
        )
        return (
            sample.slice(0, 1)
            .select(KIND)
            .append_column("plan", pa.array([json.dumps(hashing)]))
        )

    ship_package(source_df.sparkSession)
    sample_size = least(greatest(sqrt("n"), lit(PLAN_SAMPLE)), lit(MAX_PLAN_SAMPLE))
    sample_df = skew_aware_join(
        source_df.drop("vec_id"), stage(sizes_df), *KIND
    ).filter(pmod(xxhash64("identity"), "n") < sample_size)
    schema = StructType(
        [*source_df.select(*KIND).schema, *StructType.fromDDL("plan string")]
    )
    plans_df = stage(
        sample_df.distinct().groupBy(*KIND).applyInArrow(build_plan, schema)
    )
    return skew_aware_join(vectors, plans_df, *KIND, probe=source_df).withColumn(
        "plan", coalesce("plan", default_plan)
    )


def _add_cells(vectors: DataFrame) -> DataFrame:
    def add_cells(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows_by_group = defaultdict(list)
            for row, group_key in enumerate(
                zip(batch["plan"].to_pylist(), batch["dimension"].to_pylist())
            ):
                rows_by_group[group_key].append(row)
            for (plan, _), rows in rows_by_group.items():
                group = batch.take(rows)
                hashing = LatticeHash(*json.loads(plan))
                unit_vectors = _to_unit_vectors(group["embedding"])
                yield [
                    *group.columns,
                    to_lists(hashing.cells(unit_vectors).reshape(len(group), -1)),
                    quantize_vectors(unit_vectors),
                ]

    new_fields = StructType.fromDDL("cells array<long>, sketch binary")
    return map_batches(vectors, add_cells, StructType([*vectors.schema, *new_fields]))


def _explode_cells(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cell", explode("cells")).drop("cells")


def _add_ball_keys(
    vectors: DataFrame, threshold: float, hot_cell_size: int
) -> DataFrame:
    """Add ``ball``: the key of a vector's largest cell, if that cell is hot and the vector is near its centroid."""
    exploded_df = _explode_cells(vectors).select("identity", *CELL)
    hot_cells_df = stage(
        exploded_df.groupBy(*CELL).count().filter(col("count") > hot_cell_size)
    )
    if not hot_cells_df.count():
        return vectors.withColumn("ball", lit(None).cast("long"))

    def compute_centroid(key: tuple, sample: pa.Table) -> pa.Table:
        unit_vectors = _to_unit_vectors(sample.sort_by("identity")["embedding"])
        adjacency = unit_vectors @ unit_vectors.T >= threshold - ROUNDING_MARGIN
        neighbor_sum = unit_vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(
            axis=0
        )
        return (
            sample.slice(0, 1)
            .select(CELL)
            .append_column(
                "centre", pa.array([neighbor_sum / np.linalg.norm(neighbor_sum)])
            )
        )

    hot_members_df = skew_aware_join(exploded_df, hot_cells_df, *CELL).filter(
        "count IS NOT NULL"
    )
    largest_cell_df = hot_members_df.groupBy("identity").agg(
        F.max(struct("count", "cell")).alias("fullest")
    )
    assigned_df = left_join(
        vectors, stage(largest_cell_df.select("identity", "fullest.*")), "identity"
    )
    sample_df = assigned_df.filter(pmod(xxhash64("identity"), "count") < CENTRE_SAMPLE)
    schema = StructType(
        [
            *hot_cells_df.select(*CELL).schema,
            *StructType.fromDDL("centre array<double>"),
        ]
    )
    centroids_df = stage(
        sample_df.select(*CELL, "identity", "embedding")
        .groupBy(*CELL)
        .applyInArrow(compute_centroid, schema)
    )

    cosine = expr(
        "try_divide(aggregate(zip_with(embedding, centre, (x, c) -> x * c), 0D, (sum, x) -> sum + x),"
        " sqrt(aggregate(embedding, 0D, (sum, x) -> sum + double(x) * x)))"
    )
    ball_key = when(
        cosine >= math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN, col("cell")
    )
    return stage(
        skew_aware_join(assigned_df, centroids_df, *CELL).select(
            *vectors.columns, ball_key.alias("ball")
        )
    )


def _tiles(vectors: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and tile. A cell that fits in one block and has no large ball is a single tile.

    In other cells, the largest ball (the core) and the remaining (loose) vectors are split into blocks separately.
    Every tile includes a loose block, so the core is never compared with itself. Core blocks are only
    as large as needed to amortize the cost of replicating the loose vectors.
    """
    exploded_df = _explode_cells(vectors)
    ball_counts_df = exploded_df.groupBy(*CELL, "ball").count()
    is_large = col("ball").isNotNull() & (2 * col("count") > min(CROWDED, block_size))
    core = F.max(when(is_large, struct("count", "ball")))
    sizes_df = ball_counts_df.groupBy(*CELL).agg(
        F.sum("count").alias("size"), core.alias("core")
    )
    layouts_df = sizes_df.filter(
        (col("size") > block_size) | col("core").isNotNull()
    ).selectExpr(
        *CELL,
        "core.ball AS core",
        f"int(ceil((size - coalesce(core.count, 0)) / {block_size})) AS n_loose",
        f"int(ceil(core.count / least(greatest(size - core.count, {CROWDED}), {block_size}))) AS n_core",
    )
    assigned_df = (
        skew_aware_join(exploded_df, stage(layouts_df), *CELL)
        .fillna({"n_loose": 1, "n_core": 0})
        .filter("n_loose > 0")
    )
    assigned_df = assigned_df.selectExpr(
        "* EXCEPT (core, n_loose, n_core)",
        "if(ball = core, n_loose + pmod(hash(identity), n_core), pmod(hash(identity), n_loose)) AS block",
        "explode(sequence(0, if(ball = core, n_loose, n_loose + n_core) - 1)) AS partner",
    )
    return assigned_df.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS row_block",
        "greatest(block, partner) AS column_block",
    )


def _find_candidate_nodes(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the ``node`` of every vector that may have a match outside its ball. Only sketches are shuffled."""
    sketches_df = tiles.select(*TILE, "block", "ball", "node", "sketch")
    return _map_tiles(
        sketches_df, partial(_find_tile_candidates, threshold=threshold), "node long"
    ).distinct()


def _verified(tiles: DataFrame, threshold: float) -> DataFrame:
    schema = "identity binary, node long, n_links long, root long"
    return _map_tiles(
        tiles.drop("sketch"), partial(_find_tile_edges, threshold=threshold), schema
    )


def _map_tiles(
    tiles: DataFrame,
    search_fn: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every tile that has more than one vector."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in rebatch_by_group(batches, TILE):
            tile_batches = (
                batch.slice(start, end - start)
                for start, end in pairwise(bounds)
                if end - start > 1
            )
            if results := [
                columns for tile in tile_batches for columns in search_fn(tile)
            ]:
                yield [pa.concat_arrays(chunks) for chunks in zip(*results)]

    sorted_df = tiles.repartition(*TILE).sortWithinPartitions(
        *reversed(CELL), "row_block", "column_block"
    )
    return map_batches(sorted_df, process_partition, schema)


def _find_tile_candidates(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[list[pa.Array]]:
    """Yield the nodes of pairs whose sketches are within the threshold angle plus both quantization errors."""
    unit_vectors, max_error = dequantize_vectors(tile["sketch"])
    relaxed_threshold = (
        math.cos(min(math.acos(threshold) + 2 * max_error, math.pi)) - ROUNDING_MARGIN
    )
    is_candidate = np.zeros(len(tile), bool)
    for a, b in _drop_same_ball_pairs(
        tile, _find_similar_pairs(tile, unit_vectors, relaxed_threshold)
    ):
        is_candidate[a] = is_candidate[b] = True
    if is_candidate.any():
        yield [tile["node"].filter(is_candidate)]


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[list[pa.Array]]:
    """Yield the weighted degree and smallest reachable node of each vector with edges attributed to this tile."""
    unit_vectors = _to_unit_vectors(tile["embedding"])
    for a, b in _drop_same_ball_pairs(
        tile, _find_similar_pairs(tile, unit_vectors, threshold)
    ):
        hashing = LatticeHash(*json.loads(tile["plan"][0].as_py()))
        a, b = _deduplicate_pairs(a, b, unit_vectors, tile["cell"][0].as_py(), hashing)

        nodes, weights = tile["node"].to_numpy(), tile["weight"].to_numpy()
        n_links = np.bincount(
            np.concatenate([a, b]), weights[np.concatenate([b, a])], len(tile)
        ).astype(np.int64)
        matched_rows = np.flatnonzero(n_links)
        root_by_node = dict(zip(*contract_edges(nodes[a], nodes[b])))
        roots = pa.array(
            [root_by_node.get(node, node) for node in nodes[matched_rows]], pa.int64()
        )
        yield [
            tile["identity"].take(matched_rows),
            pa.array(nodes[matched_rows]),
            pa.array(n_links[matched_rows]),
            roots,
        ]


def _find_similar_pairs(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> PairBatches:
    """Yield each pair in the tile with cosine similarity of at least ``threshold`` once, in chunks of rows.

    A single-precision prefilter removes nearly all rows and columns at half the cost. Double precision verifies the rest.
    """
    block_ids = tile["block"].to_numpy()
    vectors_f32 = unit_vectors.astype(np.float32)
    rows, columns = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("row_block", "column_block")
    )
    is_diagonal = np.array_equal(rows, columns)
    column_vectors = vectors_f32[columns]
    for start in range(0, len(rows), ROWS_AT_ONCE):
        chunk = rows[start : start + ROWS_AT_ONCE]
        column_offset = start * is_diagonal
        is_candidate = (
            vectors_f32[chunk] @ column_vectors[column_offset:].T
            >= threshold - SINGLE_ERROR * unit_vectors.shape[1]
        )
        if is_diagonal:
            is_candidate[:, : len(chunk)] = np.triu(is_candidate[:, : len(chunk)], 1)
        if is_candidate.any():
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            a = chunk[row_mask]
            b = columns[column_offset:][column_mask]
            a_idx, b_idx = np.nonzero(
                (unit_vectors[a] @ unit_vectors[b].T >= threshold)
                & is_candidate[row_mask][:, column_mask]
            )
            yield a[a_idx], b[b_idx]


def _drop_same_ball_pairs(tile: pa.RecordBatch, pairs: PairBatches) -> PairBatches:
    """Filter out pairs whose vectors belong to the same ball."""
    for a, b in pairs:
        ball_keys = tile["ball"].fill_null(0).to_numpy()
        in_ball = np.asarray(tile["ball"].is_valid())
        keep_mask = ~(in_ball[a] & in_ball[b] & (ball_keys[a] == ball_keys[b]))
        if keep_mask.any():
            yield a[keep_mask], b[keep_mask]


def _deduplicate_pairs(
    a: np.ndarray,
    b: np.ndarray,
    unit_vectors: np.ndarray,
    cell: int,
    hashing: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first common cell, ordered by table and key, is ``cell``, so each pair is counted once."""
    is_paired = np.bincount(np.concatenate([a, b]), minlength=len(unit_vectors)) > 0
    compact_idx = np.cumsum(is_paired) - 1
    for keys in hashing.cells(unit_vectors[is_paired]).swapaxes(0, 1):
        is_current_table = cell in keys[0]
        earlier_keys = np.where(keys < cell, keys, ~cell) if is_current_table else keys
        is_unseen = ~has_common_cell(earlier_keys[compact_idx[a]], keys[compact_idx[b]])
        a, b = a[is_unseen], b[is_unseen]
        if is_current_table:
            break
    return a, b


def _build_implied_edges(vectors: DataFrame) -> DataFrame:
    """Build the edges that need no comparison: those between identical vectors and those within a ball."""
    keys = (*KIND, "ball")
    members_df = vectors.filter("weight > 1 OR ball IS NOT NULL").select(
        "identity", "node", "weight", *keys
    )
    by_ball = members_df.filter("ball IS NOT NULL").groupBy(*keys)
    totals_df = by_ball.agg(F.sum("weight").alias("total"), F.min("node").alias("root"))
    return skew_aware_join(members_df, totals_df, *keys).selectExpr(
        "identity",
        "node",
        "coalesce(total, weight) - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
