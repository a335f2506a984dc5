"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table is computed once, survives the loss of any executor and cuts the lineage. Unlike a
checkpoint it can be read column by column, and Spark knows its size when it plans a join.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import TempFolder

# IDs and computed numbers have high cardinality, so dictionary encoding them only slows the write.
DICTIONARY = "parquet.enable.dictionary"
REPETITIVE_TYPES = ("string", "int")
WRITE_OPTIONS = {
    DICTIONARY: "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# Bit-pack integers and dictionary-encode any low-cardinality column.
COMPACT_OPTIONS = {
    DICTIONARY: "true",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": "4096",
}

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scoped_folder: ContextVar[TempFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> TempFolder:
    if scoped_folder := _scoped_folder.get():
        return scoped_folder
    parent = get_shared_folder(spark)
    key = (spark.conf.get("spark.app.id"), parent)
    if key not in _application_folders:
        _application_folders[key] = TempFolder(spark, parent)
    return _application_folders[key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the enclosing scope or application exits."""
    return f"{_get_current_folder(spark).path}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, so long-running applications do not leak storage."""
    folder = TempFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark))


def stage_compactly(rows: DataFrame) -> DataFrame:
    """Like :func:`stage`, but with compact Parquet encodings.

    Use for large numeric tables that are scanned repeatedly and are never the small side of a join.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**WRITE_OPTIONS | COMPACT_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read(spark, build(), path)


def stage_sequentially(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, staging each result and then deleting the previous one."""
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = TempFolder(spark, _get_current_folder(spark).path)
        with scratch_scope(spark):
            rows = _write_and_read(spark, step(rows), f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return rows


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    dictionary_options = {
        f"{DICTIONARY}#{name}": "true"
        for name, dtype in rows.dtypes
        if dtype in REPETITIVE_TYPES
    }
    rows.write.options(**WRITE_OPTIONS, **dictionary_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
