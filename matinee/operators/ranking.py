"""Compute ranks, row positions and exact quantiles without sorting a whole group in one task."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from math import ceil, floor

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from matinee.operators.joins import skew_aware_join
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
SERIAL_BITS = 33
MAX_LEVELS = 10_000


def top_with_ties(
    df: DataFrame, score: Column, n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of each group whose ``rank`` (1 plus the number of higher-scoring rows) is at most ``n``.

    Rows with a null score are excluded. Only a group's distinct scores are ranked, and each task
    emits at most ``n`` of them, so neither large groups nor large ties end up in a single task.
    ``df`` is read twice and should be stored or staged.
    """
    scored = df.withColumn("_score", score).filter("_score IS NOT NULL")
    score_counts = scored.groupBy(*group_cols, "_score").agg(
        F.count("*").alias("_tied")
    )
    score_window = Window.partitionBy(*group_cols).orderBy(desc("_score"))
    rank = F.sum("_tied").over(score_window) - col("_tied") + 1
    ranks = (
        score_counts.withColumn("_level", row_number().over(score_window))
        .filter(col("_level") <= n)
        .select(*group_cols, "_score", rank.alias("rank"))
        .filter(col("rank") <= n)
        .withColumn("rank", col("rank").cast("int"))
    )
    ranked = skew_aware_join(
        scored, stage(ranks), *group_cols, "_score", null_safe=True
    )
    return ranked.filter("rank IS NOT NULL").drop("_score")


def with_row_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a zero-based global row number as ``position``. The ordering must have no ties."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = stage(sorted_df.withColumn("_serial", monotonically_increasing_id()))
    partition_id = shiftright("_serial", SERIAL_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in partition_ids), initial=0
    )
    deltas_sql = ", ".join(
        f"{offset - (index << SERIAL_BITS)}L"
        for index, offset in zip(partition_ids, offsets)
    )
    position = col("_serial") + expr(f"array({deltas_sql})")[partition_id]
    return numbered.withColumn("position", position).drop("_serial")


def with_running_totals(
    df: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's inclusive running total as ``<column>_so_far``. The ordering must have no ties."""
    partitioned = stage(
        df.repartitionByRange(*order).withColumn("_part", spark_partition_id())
    )
    totals = np.array(
        sorted(partitioned.groupBy("_part").sum(*columns).collect()), int
    ).reshape(-1, len(columns) + 1)
    offsets = np.cumsum(totals[:, 1:], axis=0) - totals[:, 1:]
    offsets_df = small_frame(
        df.sparkSession, zip(totals[:, 0], offsets), "_part int, _before array<long>"
    )
    window = Window.partitionBy("_part").orderBy(*order)
    running_totals = {
        f"{name}_so_far": col("_before")[i] + F.sum(name).over(window)
        for i, name in enumerate(columns)
    }
    return (
        partitioned.join(broadcast(offsets_df), "_part")
        .withColumns(running_totals)
        .drop("_part", "_before")
    )


class Distribution:
    """The exact distribution of a column without nulls.

    A low-cardinality column, such as the rating, needs one small aggregation. Other columns use a
    distributed sort, with ``unique_key`` spreading the rows of a frequent value across partitions.
    """

    def __init__(self, df: DataFrame, value: str, unique_key: str):
        self._rows = df.selectExpr(f"{value} AS value", f"{unique_key} AS key")
        value_counts = (
            self._rows.groupBy("value").count().orderBy("value").take(MAX_LEVELS + 1)
        )
        self._has_few_levels = len(value_counts) <= MAX_LEVELS
        self._levels = [level for level, _ in value_counts]
        self._starts = list(accumulate((count for _, count in value_counts), initial=0))
        self.size = self._starts[-1] if self._has_few_levels else df.count()

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return linearly interpolated quantiles, or an empty list if there are no rows."""
        positions = [
            (self.size - 1) * probability for probability in probabilities if self.size
        ]
        values = self._values_at(
            {round_fn(pos) for pos in positions for round_fn in (floor, ceil)}
        )
        return [
            values[floor(pos)] + (pos % 1) * (values[ceil(pos)] - values[floor(pos)])
            for pos in positions
        ]

    def counts_between(self, breaks: Sequence[float]) -> list[int]:
        """Count the values in each right-closed bin defined by ``breaks``, including both unbounded outer bins."""
        if self._has_few_levels or not breaks:
            cumulative_counts = [
                self._starts[bisect_right(self._levels, value)] for value in breaks
            ]
        else:
            cumulative_counts = self._rows.agg(
                *[count_if(col("value") <= value) for value in breaks]
            ).first()
        return [
            end - start for start, end in pairwise([0, *cumulative_counts, self.size])
        ]

    def _values_at(self, positions: set[int]) -> dict[int, float]:
        if self._has_few_levels:
            return {
                pos: self._levels[bisect_right(self._starts, pos) - 1]
                for pos in positions
            }
        matched = with_row_position(self._rows, "value", "key").filter(
            col("position").isin(positions)
        )
        return dict(matched.select("position", "value").collect())
