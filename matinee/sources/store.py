"""Versioned Parquet storage for results, with one folder per table.

Each save adds a numbered version, and loads return the latest committed one. Reruns therefore replace a
table without duplicating rows, an interrupted job leaves the previous version readable, and nothing
under an output location is overwritten or deleted. A version's folder name is its ID (``edition``).
A version can also record lineage metadata (``origin``): a few JSON values that identify its inputs.

    <root>/scoreboard/00000001-3fa2c1d0/part-....parquet
    <root>/scoreboard/00000001-3fa2c1d0/_SUCCESS
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from matinee.session import map_concurrently
from matinee.sources import files
from matinee.sources.scratch import new_scratch_path, scratch_scope

SUCCESS_MARKER = "_SUCCESS"
ORIGIN_FILE = "_origin.json"
BUNDLE_MANIFEST = "manifest.json"
VERSION_NAME_PATTERN = re.compile(r"([0-9]{8,})-[0-9a-f]{8}")


class TableVersion(NamedTuple):
    """The version number and path of a single table write."""

    number: int
    path: str


class Bundle(NamedTuple):
    """Related tables and JSON values that are stored as a single unit."""

    tables: Mapping[str, DataFrame]
    values: dict


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker even if the cluster disables them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class Store:
    """Versioned tables under an output location, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)

    def _attempts(self, name: str) -> list[TableVersion]:
        folder = f"{self.root}/{name}"
        matches = map(
            VERSION_NAME_PATTERN.fullmatch, files.list_names(self.spark, folder)
        )
        return sorted(
            TableVersion(int(match[1]), f"{folder}/{match[0]}")
            for match in matches
            if match
        )

    def versions(self, name: str) -> Iterator[TableVersion]:
        """Yield the committed versions of a table, newest first."""
        for version in reversed(self._attempts(name)):
            if files.exists(self.spark, f"{version.path}/{SUCCESS_MARKER}"):
                yield version

    def has(self, name: str, origin: dict | None = None) -> bool:
        """Return whether a committed version exists and, if ``origin`` is given, the latest one matches it.

        Incomplete writes are ignored.
        """
        latest = next(self.versions(name), None)
        return latest is not None and (
            origin is None or self.origin_of(latest) == origin
        )

    def origin_of(self, version: TableVersion) -> dict | None:
        """Return a version's lineage metadata, or ``None`` if it was not recorded."""
        path = f"{version.path}/{ORIGIN_FILE}"
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else None
        )

    def edition(self, name: str) -> str | None:
        """Return the ID of the latest committed version, if any."""
        return next(
            (version.path.rpartition("/")[2] for version in self.versions(name)), None
        )

    def editions(self, *names: str) -> dict[str, str | None]:
        """Return each table's latest version ID, for use as the ``origin`` of derived tables."""
        return {name: self.edition(name) for name in names}

    def current_path(self, name: str, version_id: str | None = None) -> str:
        """Return the path of the given version, defaulting to the latest committed one."""
        if version_id := version_id or self.edition(name):
            return f"{self.root}/{name}/{version_id}"
        raise FileNotFoundError(
            f"There is no complete table '{name}' under {self.root}."
        )

    def new_path(self, name: str, number: int | None = None) -> str:
        """Return a unique path for the given version number, defaulting to the next one."""
        if number is None:
            number = 1 + max(
                (version.number for version in self._attempts(name)), default=0
            )
        return f"{self.root}/{name}/{number:08d}-{uuid4().hex[:8]}"

    def save(
        self,
        name: str,
        df: DataFrame,
        number: int | None = None,
        origin: dict | None = None,
    ) -> DataFrame:
        """Write a new version of a table and read it back from storage."""
        path = self._begin(name, number, origin)
        writer_with_success_marker(df).mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _begin(self, name: str, number: int | None, origin: dict | None) -> str:
        path = self.new_path(name, number)
        if origin is not None:
            files.write_text(self.spark, f"{path}/{ORIGIN_FILE}", json.dumps(origin))
        return path

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Save several independent tables concurrently."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.save(name, tables[name]), tables
        )
        return dict(zip(tables, saved_dfs))

    def load(self, name: str, version_id: str | None = None) -> DataFrame:
        """Read the given version of a table, defaulting to the latest committed one."""
        return self.spark.read.parquet(self.current_path(name, version_id))

    def load_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, building and saving it first if it has no committed version."""
        if self.has(name):
            return self.load(name)
        with scratch_scope(self.spark):
            return self.save(name, build())

    def save_bundle(
        self, name: str, bundle: Bundle, origin: dict | None = None
    ) -> None:
        """Write a new version of a bundle, making it visible to readers atomically."""
        path = self._begin(name, None, origin)
        tables = bundle.tables
        map_concurrently(
            self.spark,
            lambda table: tables[table].write.parquet(f"{path}/{table}"),
            tables,
        )
        schemas = {table: df.schema.jsonValue() for table, df in tables.items()}
        manifest = json.dumps({"values": bundle.values, "tables": schemas}, indent=1)
        files.write_text(self.spark, f"{path}/{BUNDLE_MANIFEST}", manifest)
        files.write_text(self.spark, f"{path}/{SUCCESS_MARKER}", "")

    def load_bundle(self, name: str, version_id: str | None = None) -> Bundle:
        """Read the given version of a bundle, defaulting to the latest committed one."""
        path = self.current_path(name, version_id)
        manifest = json.loads(files.read_text(self.spark, f"{path}/{BUNDLE_MANIFEST}"))
        tables = {
            table: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{table}"
            )
            for table, schema in manifest["tables"].items()
        }
        return Bundle(tables, manifest["values"])

    def build_bundle(
        self, name: str, build: Callable[[], Bundle], origin: dict | None = None
    ) -> Bundle:
        """Build and save a bundle, clean up its scratch data, and read it back from storage."""
        with scratch_scope(self.spark):
            self.save_bundle(name, build(), origin)
        return self.load_bundle(name)

    def load_or_build_bundle(
        self, name: str, build: Callable[[], Bundle], origin: dict | None = None
    ) -> Bundle:
        """Read a bundle, building it first if no version is committed or the latest has a different ``origin``."""
        return (
            self.load_bundle(name)
            if self.has(name, origin)
            else self.build_bundle(name, build, origin)
        )
