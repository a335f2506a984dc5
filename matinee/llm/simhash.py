"""Near-duplicate document detection with SimHash and deletion-variant signatures.

Fingerprints that differ in at most ``k`` bits are split into only ``k // 2 + 1`` segments, so at least one
segment differs in at most one bit. Each segment is indexed once per bit, with that bit as a wildcard.
An equi-join on these variants finds the segments at Hamming distance 1, and the corresponding
fingerprints are then verified (Zhang et al., "HmSearch").

Candidates are grouped into buckets called cells. Pages generated from one template produce oversized cells
of near duplicates. An oversized cell is first verified in smaller parts, and each component found so far is
contracted to a single node. The cell is then searched again, only for edges between different nodes.

Every intermediate table grows with the corpus, so none of them is broadcast.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from matinee.llm.bloom_join import bloom_lookup
from matinee.llm.characters import to_utf8_bytes
from matinee.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from matinee.llm.workers import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    rebatch_by_group,
)
from matinee.operators.joins import left_join, skew_aware_shuffle_join, union_by_name
from matinee.sources.scratch import stage, stage_result

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# A cell with more candidates than this is searched recursively on its remaining bits.
CELL_SIZE = 512
# With this few bits remaining, a cell has too few distinct fingerprints to be worth splitting further.
FEW_BITS = 8
# Texts are shingled in chunks of this many bytes, extended to the next word boundary.
STRETCH = re.compile(rb"(?s).{1,262144}\S*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    bit_counts = np.zeros(BITS, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), "little", signed=True
    )


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield the word shingles of each chunk, carrying over trailing words that do not start a shingle yet."""
    words, is_short = [], True
    for chunk in STRETCH.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        is_short &= len(words) < shingle_words
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if words and is_short:
        yield [words]


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. See
    :func:`fingerprint_components` for how components are assigned. Tied bits are set to 0. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)]]

    fingerprints = stage(
        map_texts(
            docs, "text", compute_fingerprints, "fingerprint long", keep=["doc_id"]
        )
    )
    return fingerprint_components(fingerprints, max_distance, cell_size)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each :func:`near_duplicates` component.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    by_id = (
        near_duplicates(docs, shingle_words, max_distance)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(
        F.count("*").alias("n_rows"), expr("max(component_id) < doc_id").alias("goes")
    )
    flagged_ids = stage(id_stats.filter("goes OR n_rows > 1").drop("n_rows"))
    rows = docs.select("doc_id", struct("*").alias("doc"))
    result = (
        bloom_lookup(rows, flagged_ids, "doc_id").filter("goes IS NULL").select("doc")
    )
    if (duplicate_ids := flagged_ids.filter("NOT goes")).count():
        ties = (
            bloom_lookup(rows, duplicate_ids, "doc_id")
            .filter("NOT goes")
            .groupBy("doc_id")
        )
        result = result.unionByName(
            ties.agg(expr("min_by(doc, struct(doc.text, to_json(doc))) AS doc")).select(
                "doc"
            )
        )
    return result.select("doc.*")


def fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's connected component.

    Fingerprints within Hamming distance ``max_distance`` share an edge. No edge is missed, regardless of
    ``cell_size``. Duplicate rows are preserved, and a row with a null id has no edges and a null component.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")

    def build_root_lookup() -> DataFrame:
        by_fingerprint = fingerprints.filter("doc_id IS NOT NULL").groupBy(
            "fingerprint"
        )
        nodes = stage(
            by_fingerprint.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        roots = _find_component_roots(nodes.drop("copies"), max_distance, cell_size)
        duplicates = left_join(nodes, roots.hint("merge"), "node").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        return duplicates.select("fingerprint", coalesce("root", "node").alias("root"))

    joined = skew_aware_shuffle_join(
        fingerprints,
        stage_result(fingerprints.sparkSession, build_root_lookup),
        "fingerprint",
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def _find_component_roots(
    nodes: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Map each distinct fingerprint's ``node`` to ``root``, the smallest node in its component, if that is smaller."""
    members = nodes.withColumns({"cell": lit(0), "bits": col("fingerprint")})
    width = BITS
    n_segments = max_distance // 2 + 1
    prior_edges = []
    while True:
        members = stage(_variant_cells(members, width, n_segments))
        width -= width // n_segments
        is_last = width <= max(FEW_BITS, n_segments)
        edges = map_batches(
            _in_parts(members, cell_size, is_last),
            partial(_verify_candidates, max_distance),
            EDGE_SCHEMA,
        )
        roots = connected_components(union_by_name([edges, *prior_edges]))
        oversized = members.filter(col("size") > cell_size)
        if is_last or not oversized.count():
            return roots
        members = stage(_find_unmerged_cells(oversized, roots))
        prior_edges = [roots]
        if not members.count():
            return roots


def _find_unmerged_cells(oversized: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each member's node with its root, and keep only the cells that still span multiple roots."""
    with_roots = skew_aware_shuffle_join(oversized, roots, "node")
    contracted = stage(
        with_roots.withColumn("node", coalesce("root", "node")).drop("root", "size")
    )
    unmerged = (
        contracted.groupBy("cell")
        .agg(expr("min(node) < max(node) AS is_divided"))
        .filter("is_divided")
    )
    return (
        skew_aware_shuffle_join(contracted, unmerged, "cell")
        .filter("is_divided")
        .drop("is_divided")
    )


def _in_parts(members: DataFrame, cell_size: int, all_meet: bool) -> DataFrame:
    """Partition members by cell, salting oversized cells. If ``all_meet``, every pair of salts forms a cell."""
    n_salts = ceil(col("size") / cell_size)
    salt = pmod(xxhash64("fingerprint", "cell"), n_salts)
    paired = members.withColumn(
        "other", explode(sequence(lit(0), n_salts - 1)) if all_meet else salt
    )
    cell = xxhash64("cell", least(salt, "other"), greatest(salt, "other"))
    return (
        paired.select(cell.alias("cell"), "fingerprint", "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _variant_cells(members: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Split each cell by the segments of ``bits``, so that segments within Hamming distance 1 share a cell.

    For two neighbouring segments, the members of the less frequent one are replicated to the other's cell, so a hot
    segment is not copied to all its neighbours. Cells and replicas that would not pair different nodes are skipped.
    Only distinct segments are indexed, so each variant has at most one row on either side of the join.
    """
    bounds = [width * i // n_segments for i in range(n_segments + 1)]
    splits = [_split_segment(low, high, width) for low, high in pairwise(bounds)]
    segmented = members.select("fingerprint", "node", inline(array(*splits)))
    sole_node = when(F.min("node") == F.max("node"), F.min("node"))
    segments = segmented.groupBy("segment").agg(
        F.count("*").alias("n"), sole_node.alias("sole")
    )

    wildcard = expr("shiftleft(1L, position)")
    variants = segments.withColumn(
        "position", explode(lit(list(range(-(-width // n_segments)))))
    )
    # All nodes are distinct before the first contraction, so the first and largest join need not carry them.
    variants = variants.withColumn("sole", when(lit(width < BITS), col("sole")))
    variants = variants.withColumn("variant", col("segment").bitwiseOR(wildcard))
    zeros = variants.filter("segment != variant").selectExpr(
        "variant", "position", "n AS n_zero", "sole AS sole_zero"
    )
    ones = variants.filter("segment = variant").select(
        "variant", "position", "n", "sole"
    )
    zero_side = struct(
        col("n_zero").alias("n"), col("variant").bitwiseXOR(wildcard).alias("segment")
    )
    pair = sort_array(
        array(zero_side, struct("n", col("variant").alias("segment"))), asc=False
    )
    # Force a sort-merge join: Spark estimates one variant per segment and would broadcast millions of rows.
    matches = zeros.join(ones.hint("merge"), ["variant", "position"])
    neighbours = matches.filter("(sole = sole_zero) IS NOT TRUE").select(pair)

    groups = (
        segments.filter("sole IS NULL")
        .select(array(struct("n", "segment")).alias("met"))
        .union(neighbours)
    )
    cell_segments = array_distinct(flatten(collect_list("met")))
    cells = groups.groupBy(xxhash64(col("met")[0].segment).alias("cell")).agg(
        cell_segments.alias("present")
    )
    size = aggregate("present", lit(0).cast("long"), lambda acc, x: acc + x.n)
    assignments = cells.select(
        "cell", size.alias("size"), explode("present.segment").alias("segment")
    )
    return (
        skew_aware_shuffle_join(segmented, assignments, "segment")
        .filter("cell IS NOT NULL")
        .drop("segment")
    )


def _split_segment(low: int, high: int, width: int) -> Column:
    """Return a struct of one segment of ``bits``, keyed by its cell and bit offset, and the remaining bits."""
    segment = _bit_field(low, high).bitwiseXOR(xxhash64("cell", lit(low)))
    remaining = shiftleft(_bit_field(high, width), low).bitwiseOR(_bit_field(0, low))
    return struct(segment.alias("segment"), remaining.alias("bits"))


def _bit_field(low: int, high: int) -> Column:
    if low == high:
        return lit(0).cast("long")
    return shiftrightunsigned(shiftleft("bits", BITS - high), BITS - high + low)


def _verify_candidates(max_distance: int, batches: Batches) -> Iterator[Columns]:
    """Check pairwise Hamming distances within each cell, yielding only the edges needed to preserve connectivity."""
    for batch, bounds in rebatch_by_group(batches, ["cell"]):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        nodes = batch["node"].to_numpy()
        rows = np.arange(len(batch))
        cell_end = np.repeat(bounds[1:], np.diff(bounds))
        left, right = [], []
        for offset in count(1):
            rows = rows[rows + offset < cell_end[rows]]
            matches = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            left.append(nodes[matches])
            right.append(nodes[matches + offset])
            if not len(rows):
                break
        yield contract_edges(np.concatenate(left), np.concatenate(right))
