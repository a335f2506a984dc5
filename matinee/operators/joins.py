"""Joins and partitioning that tolerate heavy skew, such as one movie, user or sheet having a third of all rows."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

# Maximum number of hot keys to salt per shuffle partition. Hot keys are detected from a sample of the rows.
HOT_KEYS_PER_PARTITION = 2
# Approximate number of salts per partition across all hot keys, which bounds replication of the other join side.
SALTS_PER_PARTITION = 4
PROBE_FRACTION = 0.02
# Maximum hash join build size per task, and minimum input size that justifies a task.
MAX_HASHED_BYTES = 16 << 20
MIN_TASK_BYTES = 1 << 20
# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20
# Maximum rows per task for aggregations whose grouping keys are nearly unique.
MAX_GROUPED_ROWS = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for stored or staged tables."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count for costly per-row work: the session's, or fewer if partitions would be tiny."""
    spark = rows.sparkSession
    max_useful_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // MIN_TASK_BYTES,
    )
    return min(get_shuffle_partitions(spark), max_useful_partitions)


def can_broadcast(table: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def left_join(
    rows: DataFrame, table: DataFrame, *keys: str, null_safe: bool = False
) -> DataFrame:
    """Left join without skew handling, for ``rows`` with few rows per key. If ``null_safe``, null keys match."""
    right_keys = {key: f"_their_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    join_condition = expr(
        " AND ".join(
            f"{key} {equality_op} {right_key}" for key, right_key in right_keys.items()
        )
    )
    return rows.join(table.withColumnsRenamed(right_keys), join_condition, "left").drop(
        *right_keys.values()
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    null_safe: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`left_join` where ``rows`` may be skewed on a few join keys.

    If ``table`` is small enough, Spark broadcasts it and ``rows`` is not shuffled. Otherwise both
    sides are shuffled with the hot keys salted: their rows are spread over several partitions,
    and the few matching rows of ``table`` are replicated to each. If each partition of the table
    fits in memory, a shuffled hash join is used to avoid sorting ``rows``.

    ``probe`` is a DataFrame with the same keys as ``rows`` that is cheaper to read. It is only used to
    detect hot keys, so it affects the partitioning but never the result.
    """
    if can_broadcast(table):
        return left_join(rows, table, *keys, null_safe=null_safe)
    n_salts = _salt_count_per_key(rows if probe is None else probe, keys)
    return left_join(
        _with_salt(rows, n_salts),
        _replicate_per_salt(table, n_salts),
        *keys,
        "_salt",
        null_safe=null_safe,
    ).drop("_salt")


def skew_aware_shuffle_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Perform a :func:`skew_aware_join` that never broadcasts, regardless of Spark's size estimates.

    Intended for narrow numeric rows, whose hash table is many times larger than their size on disk.
    """
    n_salts = _salt_count_per_key(rows, keys)
    replicated = _replicate_per_salt(table, n_salts)
    hinted = replicated if _can_hash_join(table) else replicated.hint("merge")
    return left_join(_with_salt(rows, n_salts), hinted, *keys, "_salt").drop("_salt")


def _can_hash_join(table: DataFrame) -> bool:
    return estimate_size_bytes(table) <= MAX_HASHED_BYTES * get_shuffle_partitions(
        table.sparkSession
    )


def _replicate_per_salt(table: DataFrame, n_salts: Column) -> DataFrame:
    """Replicate each row of ``table`` once per ``_salt`` value of its key."""
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return replicated.hint("shuffle_hash") if _can_hash_join(table) else replicated


def skew_aware_semi_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``rows`` to ``table`` using :func:`skew_aware_join`. The keys must be unique in ``table``."""
    flagged_keys = table.select(*keys, lit(True).alias("_matches"))
    return (
        skew_aware_join(rows, flagged_keys, *keys).filter("_matches").drop("_matches")
    )


def colocate_by_key(
    rows: DataFrame, key: str, probe: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, salting hot keys so that their rows stay spread over several partitions.

    Once the result is staged, repeated aggregations by ``key`` shuffle very little data.
    """
    salted = _with_salt(
        rows, _salt_count_per_key(rows if probe is None else probe, [key])
    )
    return salted.repartition(
        choose_partition_count(rows if probe is None else probe), key, "_salt"
    ).drop("_salt")


def repartition_with_salt(rows: DataFrame, key: str, salt_col: str) -> DataFrame:
    """Repartition by ``key`` and ``_salt`` for a high-cardinality aggregation, scaling partitions with the row count.

    A grouping that includes both columns needs no further shuffle. Hot keys are salted by a hash of ``salt_col``.
    """
    salted = rows.withColumn(
        "_salt", pmod(F.hash(salt_col), _salt_count_per_key(rows, [key]))
    )
    return salted.repartition(
        max(choose_partition_count(rows), 1 + rows.count() // MAX_GROUPED_ROWS),
        key,
        "_salt",
    )


def is_frequent(rows: DataFrame, key: str) -> Column:
    """Return a predicate that is true for the hot keys that :func:`skew_aware_join` would salt."""
    return _salt_count_per_key(rows, [key]) > 1


def _salt_count_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salts for each row's key. More frequent keys get more salts.

    With the ``k`` most frequent keys salted, any other key has at most about ``1/k`` of the rows.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash_sql = f"xxhash64({', '.join(keys)})"
    counts = (
        rows.select(*keys)
        .sample(PROBE_FRACTION, seed=0)
        .groupBy(expr(f"{key_hash_sql} AS key"))
        .count()
    )
    hot_keys = (
        counts.filter("count > 1")
        .orderBy(desc("count"), "key")
        .take(HOT_KEYS_PER_PARTITION * n_partitions)
    )
    total = sum(count for _, count in hot_keys)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot_keys:
        salt_share = SALTS_PER_PARTITION * n_partitions * count // total
        hashes_by_salt_count[min(n_partitions, 1 << salt_share.bit_length())].append(
            f"{key_hash}L"
        )
    cases = " ".join(
        f"WHEN {key_hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END" if cases else "1")


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Add ``_salt``, derived from the partition ID because a random salt could change when a task is retried."""
    return rows.withColumn("_salt", spark_partition_id() % n_salts)


def repartition_small_scan(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan that is too small for Spark to split, to parallelize costly per-row work.

    A scan that already uses all cores is returned unchanged, so large tables are never shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if not 2 * MIN_TASK_BYTES <= size_bytes < cores * MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(min(cores, size_bytes // MIN_TASK_BYTES + 1), *columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
