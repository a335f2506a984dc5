"""Run a stream into log-structured tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from matinee.operators.joins import union_by_name
from matinee.session import STATE_STORE_SETTINGS, defaults_for_now
from matinee.sources.scratch import scratch_scope, stage
from matinee.sources.store import Store


class TriggerSettings(NamedTuple):
    """Micro-batch size and trigger interval for a streaming query.

    By default the query processes all available data and terminates. If ``every`` is set to an
    interval such as ``"1 minute"``, it runs until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerSettings()


def _with_running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append one row per key to each micro-batch, holding that key's cumulative row count.

    ``dropDuplicates`` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. The state stores only the keys and their counts.
    """
    return union_by_name(
        [stream, stream.groupBy(*keys).agg(count("*").alias("n_so_far"))]
    )


def _deduplicate_batch(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key first seen in this batch, taking the maximum of each non-key column."""
    columns = batch_df.drop("n_so_far").columns
    max_values = [F.max(name).alias(name) for name in columns if name not in keys]
    is_new = expr("count_if(n_so_far IS NULL) = max(n_so_far) AS is_new")
    return (
        batch_df.groupBy(*keys)
        .agg(is_new, *max_values)
        .filter("is_new")
        .select(columns)
    )


def run_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_settings: TriggerSettings,
    once_per: Sequence[str] = (),
) -> None:
    """Call ``process_batch(batch_df, entry_number)`` for each micro-batch, resuming from the checkpoint.

    ``once_per`` lists optional deduplication keys: each key is emitted once, in the first batch that contains it.

    On restart, Spark replays the unfinished batch with the same rows and number, and a log-structured
    table that already has that entry skips it. Entry numbers start at 1; 0 is reserved for initial state.
    State is stored off-heap in RocksDB unless the session configures another state store.
    """
    spark = store.spark

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Staging runs the stateful operators once and decouples downstream steps from the fixed streaming plan.
            process_batch(
                stage(
                    _deduplicate_batch(batch_df, once_per) if once_per else batch_df,
                    spark,
                ),
                batch_id + 1,
            )

    stream = _with_running_counts(stream, once_per) if once_per else stream
    trigger = (
        {"processingTime": trigger_settings.every}
        if trigger_settings.every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(stage_and_process)
        .outputMode("update")
        .trigger(**trigger)
    )
    with defaults_for_now(spark, STATE_STORE_SETTINGS):
        query = writer.option(
            "checkpointLocation", f"{store.root}/{name}/progress"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
