"""Size-balanced sharding using range partitioning with sampled splitters.

Records are ordered by key and id. A size-weighted sample provides quantile boundaries for many more
ranges than shards. Range sizes are measured exactly, oversized ranges are resampled and split, and
consecutive ranges are packed into shards. Only individual ranges are sorted, never a whole shard.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from matinee.llm.workers import Batches, Columns, map_batches
from matinee.operators.joins import get_shuffle_partitions
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

N_SHARDS = 16
# The range count, and hence the data collected to the driver, scales with the shard and shuffle partition counts.
RANGES_PER_SHARD, RANGES_PER_PARTITION = 64, 4
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the mean bytes or rows per range.
MAX_RANGE_LOAD = 2.5
# Keys whose records exceed this fraction of a shard are assigned first; the other ranges fill the remaining capacity.
LARGE_RECORD_FRACTION = 0.05
# The sort key is a 128-bit integer: the key followed by the id, each offset to be unsigned.
ID_SPACE_SIZE = 1 << 64
SORT_KEY_DTYPE = "S16"


class KeyRange(NamedTuple):
    """Statistics for the rows between two boundaries. ``first`` and ``last`` are the minimum and maximum (key, id)."""

    range: int
    size: int
    n_rows: int
    first: tuple[int, int]
    last: tuple[int, int]


def add_text_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``, a hash of the text, and ``size``, its length in UTF-8 bytes plus one. Null text is treated as empty."""
    text = coalesce("text", lit(""))
    return docs.withColumns(
        {"key": xxhash64(text), "size": octet_length(text).cast("long") + 1}
    )


def assign_shards(
    records: DataFrame, n_shards: int = N_SHARDS, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with ``doc_id``, ``key`` and a positive ``size``.

    Slots are consecutive from 0 within each shard. Rows with the same key go to the same shard unless they exceed
    the target shard size. Duplicate rows get adjacent slots, a null key or id is treated as 0 and a null size as 1,
    and some shards stay empty if there are too few rows. A single row larger than the target size, such as a very
    long text, gets its own shard. The result is independent of the input partitioning. Other columns are passed
    through, but an existing ``shard`` or ``slot`` is replaced.
    """
    spark = records.sparkSession
    keyed_df = records.selectExpr(
        "coalesce(key, 0L) AS key",
        "coalesce(doc_id, 0L) AS id",
        "greatest(size, 1L) AS size",
        "struct(*) AS record",
    )
    n_ranges = max(
        RANGES_PER_SHARD * n_shards,
        RANGES_PER_PARTITION * get_shuffle_partitions(spark),
    )
    boundaries, ranges = _choose_ranges(keyed_df.drop("record"), n_ranges, seed)
    layout_df = small_frame(
        spark,
        _assign_ranges_to_shards(ranges, n_shards),
        "range long, shard int, first_slot long",
    )

    offset_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("key", "id")) - 1
    )
    numbered_df = (
        _add_range_index(keyed_df, boundaries)
        .withColumn("in_range", offset_in_range)
        .join(broadcast(layout_df), "range")
    )
    columns = [
        col("record")[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *columns, "shard", (col("first_slot") + col("in_range")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS) -> None:
    """Write ``docs`` (``doc_id``, ``text``, ...) to a new Parquet dataset partitioned as ``path/shard=N``, in slot order.

    Each row is written as its ``slot`` and a ``document`` struct of all input columns, which avoids column name
    collisions. Texts are never split, so one that exceeds the target shard size makes its shard the largest.
    """
    keyed_df = add_text_keys(
        docs.select("doc_id", "text", struct("*").alias("document"))
    ).drop("text")
    sharded_df = assign_shards(stage(keyed_df), n_shards).select(
        "shard", "slot", "document"
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _choose_ranges(
    df: DataFrame, n_ranges: int, seed: int
) -> tuple[list[int], list[KeyRange]]:
    """Return the range boundaries and non-empty ranges. Only a range with a single (key, id) can remain oversized."""
    total_size, n_rows = df.agg(F.sum("size"), count("*")).first()
    if not n_rows:
        return [], []
    boundaries = []
    to_split_df = df
    weight = col("size") * (n_ranges / total_size)
    while True:
        boundaries = sorted(
            {
                *boundaries,
                *_sample_splitters(to_split_df, weight, seed + len(boundaries)),
            }
        )
        indexed_df = _add_range_index(df, boundaries)
        sort_key = struct("key", "id")
        range_stats_df = indexed_df.groupBy("range").agg(
            F.sum("size"), count("*"), F.min(sort_key), F.max(sort_key)
        )
        ranges = sorted(KeyRange(*row) for row in range_stats_df.collect())
        oversized_ids = [
            key_range.range
            for key_range in ranges
            if max(key_range.size / total_size, key_range.n_rows / n_rows) * n_ranges
            > MAX_RANGE_LOAD
            and key_range.first != key_range.last
        ]
        if not oversized_ids:
            return boundaries, ranges
        to_split_df = indexed_df.filter(col("range").isin(oversized_ids))
        weight = (col("size") / total_size + 1 / n_rows) * n_ranges


def _sample_splitters(df: DataFrame, weight: Column, seed: int) -> Iterator[int]:
    """Yield boundaries at the quantiles of a weighted sample, choosing one splitter per unit of ``weight``.

    Boundaries are placed on both sides of each splitter and of its key, which isolates large records and skewed keys.
    """
    probability = weight * SAMPLES_PER_RANGE
    sampled_df = df.filter(
        xxhash64("key", "id", lit(seed)) / float(ID_SPACE_SIZE) + 0.5 < probability
    )
    estimated_weight = F.sum(greatest(weight, lit(1 / SAMPLES_PER_RANGE))).alias("load")
    sample = (
        sampled_df.groupBy("key", "id")
        .agg(estimated_weight)
        .toArrow()
        .sort_by([("key", "ascending"), ("id", "ascending")])
    )
    is_splitter = np.diff(np.floor(np.cumsum(sample["load"].to_numpy())), prepend=0) > 0
    for splitter in sample.filter(is_splitter).to_pylist():
        key_start = (splitter["key"] + ID_SPACE_SIZE // 2) * ID_SPACE_SIZE
        sort_key = key_start + splitter["id"] + ID_SPACE_SIZE // 2
        yield from (
            bound
            for bound in (key_start, sort_key, sort_key + 1, key_start + ID_SPACE_SIZE)
            if bound < ID_SPACE_SIZE * ID_SPACE_SIZE
        )


def _add_range_index(df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add ``range``, the number of boundaries at or below the row's sort key, using binary search."""
    packed_boundaries = np.array(
        [boundary.to_bytes(16) for boundary in boundaries], SORT_KEY_DTYPE
    )
    broadcast_boundaries = df.sparkSession.sparkContext.broadcast(packed_boundaries)

    def lookup_ranges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            unsigned_pairs = np.column_stack([batch["key"], batch["id"]]).view(
                np.uint64
            ) + np.uint64(ID_SPACE_SIZE // 2)
            sort_keys = unsigned_pairs.astype(">u8").view(SORT_KEY_DTYPE).ravel()
            yield [
                *batch.columns,
                np.searchsorted(broadcast_boundaries.value, sort_keys, side="right"),
            ]

    return map_batches(
        df, lookup_ranges, StructType([*df.schema, *StructType.fromDDL("range long")])
    )


def _assign_ranges_to_shards(
    ranges: Sequence[KeyRange], n_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(range, shard, first_slot)`` for each range."""
    target_size = _total_size(ranges) / n_shards
    groups = list(_group_ranges_by_key(ranges, target_size))
    large_groups = sorted(
        (
            group
            for group in groups
            if _total_size(group) > LARGE_RECORD_FRACTION * target_size
        ),
        key=_total_size,
        reverse=True,
    )
    small_groups = [
        group
        for group in groups
        if _total_size(group) <= LARGE_RECORD_FRACTION * target_size
    ]

    ranges_by_shard = [[] for _ in range(n_shards)]
    shard_sizes = np.zeros(n_shards)
    for group in large_groups:
        ranges_by_shard[shard_sizes.argmin()] += group
        shard_sizes[shard_sizes.argmin()] += _total_size(group)

    fill_level = np.min(
        (_total_size(ranges) - shard_sizes.sum() + np.cumsum(np.sort(shard_sizes)))
        / np.arange(1, n_shards + 1)
    )
    cumulative_capacity = np.cumsum(np.maximum(fill_level - shard_sizes, 0))
    group_sizes = np.array([_total_size(group) for group in small_groups])
    for group, shard in zip(
        small_groups,
        np.searchsorted(
            cumulative_capacity[:-1], np.cumsum(group_sizes) - group_sizes / 2
        ),
    ):
        ranges_by_shard[shard] += group

    for shard, shard_ranges in enumerate(ranges_by_shard):
        slot = 0
        for key_range in sorted(shard_ranges):
            yield key_range.range, shard, slot
            slot += key_range.n_rows


def _group_ranges_by_key(
    ranges: Sequence[KeyRange], target_size: float
) -> Iterator[list[KeyRange]]:
    """Yield groups of ranges that must share a shard. A key's ranges stay together if they fit in ``target_size``."""
    for _, same_key_ranges in groupby(ranges, lambda key_range: key_range.first[0]):
        group = list(same_key_ranges)
        yield from (
            [group]
            if _total_size(group) <= target_size
            else ([key_range] for key_range in group)
        )


def _total_size(ranges: Sequence[KeyRange]) -> int:
    return sum(key_range.size for key_range in ranges)
