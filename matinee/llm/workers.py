"""Helpers for running NumPy code on size-bounded Arrow batches in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import matinee
from matinee.sources import files
from matinee.sources.scratch import get_shared_folder

# Character-level processing needs tens of bytes per character, so text is processed in slices of this size.
SLICE_BYTES = 1 << 19
# Executors hold several off-heap copies of each Arrow batch, so text batches are smaller than Spark's default.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(matinee.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for module_path in sorted(package_dir.rglob("*.py")):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    temp_dir = files.TempFolder(spark, get_shared_folder(spark)).path
    zip_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. ``func`` must yield the columns of each output batch."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_with_memory_release(batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _iter_with_memory_release(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain each pool's peak."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns followed by the columns that ``func`` computes from ``text_col``.

    Sets the session's Arrow batch size to ``BATCH_BYTES`` unless it is already configured.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, text_col, slice_bytes):
            yield [*(batch[name] for name in keep), *func(batch[text_col])]

    output_schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema)]
    )
    return map_batches(
        df.select(*dict.fromkeys([*keep, text_col])), process_partition, output_schema
    )


def slice_text_batches(
    batches: Batches, text_col: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` of text, not counting each slice's last row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[text_col]).fill_null(0).to_numpy().astype(np.int64)
            + 1
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Re-split batches sorted by ``keys`` at group boundaries, yielding each batch with its group offsets.

    Keys must be non-null, and the caller is responsible for bounding the group size.
    """
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        offsets = np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))
        pending = [batch.slice(offsets[-1])]
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
    for batch in pending:
        yield batch, np.array([0, len(batch)])
