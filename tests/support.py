"""Shared test helpers for writing small tables, running SQL and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from matinee.sources.dataset import SCHEMAS

TOLERANCE = 1e-9
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_table(data_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Append the rows to an input table as one Parquet file."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> Path:
    """Write all input tables and return the data directory. Unspecified tables get no rows."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return data_dir


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_records(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Return the result rows as a list of dictionaries."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result rows as tuples, sorted with nulls first."""
    rows = [tuple(record.values()) for record in to_records(result)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)

    def sort_key(row: dict) -> list:
        return [(row[name] is not None, row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in columns
        ), (actual_row, expected_row)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
