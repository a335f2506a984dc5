"""Test SimHash fingerprints and components against per-bit counting and all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from matinee.llm import queries, simhash
from matinee.llm.components import EDGE_SCHEMA, connected_components
from matinee.sources import scratch
from matinee.sources.small import small_frame
from tests.llm.support import (
    create_df_with_conflicting_columns,
    find_connected_components,
    prose,
    read_table_rows,
)
from tests.support import to_sorted_tuples


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
        ),
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\r\n",
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é\u00a0x \x1c y",
        "a a a a a",
        prose(3000, 1),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == brute_force_fingerprint(text)


def test_query_matches_brute_force(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: brute_force_fingerprint(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints).items()
    )
    assert to_sorted_tuples(queries.simhash_duplicates(spark, sample_dir)) == expected


@pytest.mark.parametrize(("max_distance", "cell_size"), [(3, 4), (1, 512), (4, 100)])
def test_oversized_cells_lose_no_edges(spark, max_distance, cell_size):
    rng = random.Random(max_distance)

    def flip_bits(value: int, bits: range, n: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, n))

    centres = [rng.getrandbits(64) for _ in range(150)]
    values = [
        *centres,
        *(flip_bits(centre, range(64), rng.randint(0, 5)) for centre in centres),
    ]
    values += [
        flip_bits(2**64 - 1, range(32, 64), rng.randint(1, 6)) for _ in range(200)
    ]
    values += [flip_bits(0, range(64), rng.randint(2, 4)) for _ in range(100)]
    rng.shuffle(values)
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63) for doc_id, value in enumerate(values)
    ]
    fingerprints = small_frame(spark, signed_rows, "doc_id long, fingerprint long")
    actual = simhash.fingerprint_components(fingerprints, max_distance, cell_size)
    assert dict(to_sorted_tuples(actual.drop("fingerprint"))) == brute_force_components(
        dict(enumerate(values)), max_distance
    )


def test_dense_cluster_is_contracted_before_next_search(spark, monkeypatch):
    rng = random.Random(5)
    centre = 0x1234_5678_9ABC_DEF0
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(20_000)
    }
    values = np.array(rng.sample(sorted(cluster), len(cluster)), np.uint64)
    row_counts, original = [], simhash._in_parts
    monkeypatch.setattr(
        simhash,
        "_in_parts",
        lambda *args: row_counts.append(original(*args).count()) or original(*args),
    )
    fingerprints = small_frame(
        spark,
        enumerate(values.view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    actual = [
        root
        for _, root in to_sorted_tuples(
            simhash.fingerprint_components(fingerprints).drop("fingerprint")
        )
    ]

    expected = np.full(len(values), -1)
    for root in range(len(values)):
        queue = [root] if expected[root] < 0 else []
        for node in queue:
            unvisited = np.flatnonzero(
                (np.bitwise_count(values ^ values[node]) <= 3) & (expected < 0)
            )
            expected[unvisited] = root
            queue += unvisited.tolist()
    assert actual == expected.tolist() and sum(row_counts) < 15 * len(values)


@pytest.mark.usefixtures("no_broadcasts")
def test_components_of_path_and_star_graphs_with_small_batches(spark, setting):
    path = random.Random(1).sample(range(150), 150)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (9999, leaf) for leaf in range(1000, 1300)
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        actual = dict(
            to_sorted_tuples(
                connected_components(small_frame(spark, edges, EDGE_SCHEMA))
            )
        )
    assert actual == dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        [*range(1001, 1300), 9999], 1000
    )


def test_keeps_one_row_per_component_with_nulls_and_duplicates(spark):
    long_text = prose(200_000, 2)
    rows = [
        (5, None),
        (6, ""),
        (7, " \n"),
        (1, long_text),
        (2, long_text + " more"),
        (3, "a b"),
        (3, "a b"),
    ]
    docs = create_df_with_conflicting_columns(spark, [*rows, (None, "a b")])
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id", "goes")) == [
        (doc_id, "extra") for doc_id in (None, 1, 3, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.near_duplicates(create_df_with_conflicting_columns(spark, [])).collect()
        == []
    )


@pytest.fixture
def variant_joins(monkeypatch) -> list[str]:
    """Record the physical join strategies planned for joins on the variant key."""
    strategies, original = [], simhash._variant_cells

    def spy(*args):
        cells = original(*args)
        strategies.extend(
            re.findall(
                r"(\w+Join) \[variant",
                cells._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return cells

    monkeypatch.setattr(simhash, "_variant_cells", spy)
    return strategies


def test_drop_near_duplicates_does_not_broadcast_variants(spark, variant_joins):
    simhash.drop_near_duplicates(
        create_df_with_conflicting_columns(spark, [(1, "a b c"), (2, "d e f")])
    )
    assert set(variant_joins) == {"SortMergeJoin"}


def test_query_does_not_broadcast_variants(spark, sample_dir, variant_joins):
    queries.simhash_duplicates(spark, sample_dir)
    assert set(variant_joins) == {"SortMergeJoin"}


def test_component_search_uses_no_broadcasts(spark, monkeypatch):
    plans, original = [], scratch._write_and_read

    def spy(session, df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original(session, df, path)

    monkeypatch.setattr(scratch, "_write_and_read", spy)
    fingerprints = small_frame(
        spark,
        enumerate([0, 1, 255 << 40, 511 << 40, -1]),
        "doc_id long, fingerprint long",
    )
    actual = scratch.stage(simhash.fingerprint_components(fingerprints, cell_size=3))
    assert to_sorted_tuples(actual.drop("fingerprint")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert not [plan for plan in plans if "Broadcast" in plan]
