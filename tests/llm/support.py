"""Helpers for the corpus operator tests. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.sources.small import small_frame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "ball block bits cell count cuts doc end failed fingerprint form goes hash id identity ids item kept leaks marked "
    "n node others quality range rank record redacted root score segment shard share slot spans start targets term "
    "token_index turns value weight words _salt"
).split()


def prose(n_words: int, seed: object, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate nonsense words deterministically from a seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_df_with_conflicting_columns(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with extra columns whose names may collide with an operator's internal columns."""
    return small_frame(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from the data directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> Path:
    """Write documents (``doc_id``, ``text``, optionally ``lang`` and ``source``) and return the data directory."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", "lang", "source"), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return data_dir


def run_sql_on_documents(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs outside the JVM."""
    return any(
        marker in get_physical_plan(df)
        for marker in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
