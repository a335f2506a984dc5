"""Tests that shards are balanced, their slots are contiguous, and each range sorted by a single task stays small."""

import random
import zlib

import pandas as pd
import pytest

from matinee.llm import queries, sharding
from tests.llm.support import create_df_with_conflicting_columns, prose, read_table_rows
from tests.support import to_sorted_tuples

RECORDS_SCHEMA = "doc_id long, key long, size long"


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed records: a third are tiny and share a key, one key exceeds a shard, and another nearly fills one."""
    rng = random.Random(1)
    rows = [
        (rng.getrandbits(64) - 2**63, int(rng.paretovariate(2) * 50))
        for _ in range(14_000)
    ]
    rows += [(2**63 - 1, 1)] * 10_000 + [(-(2**63), 100)] * 5000 + [(17, 200)] * 1000
    return create_df_with_conflicting_columns(
        spark, [(i - 100, *row) for i, row in enumerate(rows)], RECORDS_SCHEMA
    )


def test_shards_are_balanced_and_only_oversized_keys_are_split(skewed):
    assignments = sharding.assign_shards(skewed, 8).toPandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    shards_per_key = assignments.groupby("key").shard.nunique()
    assert len(assignments) == 30_000 and shard_sizes.to_numpy() == pytest.approx(
        [shard_sizes.sum() / 8] * 8, rel=0.05
    )
    assert shards_per_key[shards_per_key > 1].index.tolist() == [-(2**63)] and set(
        assignments["range"]
    ) == {"extra"}
    assert_contiguous_slots(assignments)

    repartitioned = sharding.assign_shards(skewed.repartition(5), 8).select(
        "doc_id", "shard", "slot"
    )
    assert to_sorted_tuples(repartitioned) == sorted(
        assignments[["doc_id", "shard", "slot"]].itertuples(index=False, name=None)
    )


def test_shards_follow_sort_order_and_end_within_one_range_of_ideal_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, rng.randrange(10**4), rng.randint(1, 500)) for doc_id in range(20_000)
    ]
    assignments = (
        sharding.assign_shards(
            create_df_with_conflicting_columns(spark, rows, RECORDS_SCHEMA), 8
        )
        .toPandas()
        .sort_values(["key", "doc_id"])
    )
    assert (
        assignments.shard.is_monotonic_increasing
        and assignments.slot.tolist()
        == assignments.groupby("shard").cumcount().tolist()
    )
    shards_filled = assignments["size"].cumsum() / assignments["size"].sum() * 8
    boundaries = shards_filled.groupby(assignments.shard).max().tolist()
    assert boundaries == pytest.approx(
        range(1, 9), abs=sharding.MAX_RANGE_LOAD / sharding.RANGES_PER_SHARD
    )


def test_oversized_ranges_are_split(skewed):
    _, ranges = sharding._choose_ranges(
        skewed.selectExpr("key", "doc_id AS id", "size"), 100, seed=0
    )
    assert (
        max(key_range.n_rows for key_range in ranges)
        <= sharding.MAX_RANGE_LOAD * 30_000 / 100
    )


def test_writes_null_empty_duplicate_and_long_documents(spark, tmp_path):
    rows = [
        (None, None),
        (None, "no id"),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, prose(100_000, 1)),
    ]
    sharding.write_shards(
        create_df_with_conflicting_columns(spark, rows), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert to_sorted_tuples(
        written.select("document.*").select("doc_id", "text", "shard")
    ) == [(*row, "extra") for row in rows]
    assert_contiguous_slots(written.select("shard", "slot").toPandas())


def test_handles_null_keys_null_sizes_and_empty_input(spark):
    assert [
        row.slot
        for row in sharding.assign_shards(
            create_df_with_conflicting_columns(spark, [(1, None, None)], RECORDS_SCHEMA)
        ).collect()
    ] == [0]
    assert (
        sharding.assign_shards(
            create_df_with_conflicting_columns(spark, [], RECORDS_SCHEMA)
        ).collect()
        == []
    )


def test_query_assigns_all_documents_and_colocates_duplicates(spark, sample_dir):
    assignments = (
        queries.document_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    texts_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    texts = [texts_by_id[doc_id] for doc_id in sorted(texts_by_id)]
    assert assignments["size"].tolist() == [len(text) + 1 for text in texts]
    assert assignments.text_crc32.tolist() == list(map(zlib.crc32, texts))
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert (
        shard_sizes.index.tolist() == list(range(16))
        and shard_sizes.max() <= 1.06 * shard_sizes.mean()
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(assignments)
