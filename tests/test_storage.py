"""Tests for the table store, log-structured tables and scratch space."""

from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from matinee.sources.ledger import LogStructuredTable, make_sum_merge
from matinee.sources.scratch import scratch_scope, get_shared_folder, stage
from matinee.sources.small import small_frame
from matinee.sources.store import SUCCESS_MARKER, Bundle, Store
from tests.support import to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_save_replaces_table_without_deleting_previous_version(spark, store):
    previous_df = store.save("numbers", spark.range(3))
    store.save("numbers", spark.range(5, 7))
    assert to_sorted_tuples(store.load("numbers")) == [(5,), (6,)]
    assert previous_df.count() == 3


def test_failed_write_leaves_previous_version_current(spark, store):
    store.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.save(
            "numbers",
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
        )
    assert store.load("numbers").count() == 3


def test_table_without_success_marker_is_treated_as_missing(spark, store):
    store.save("numbers", spark.range(3))
    Path(store.current_path("numbers"), SUCCESS_MARKER).unlink()
    assert not store.has("numbers")
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.load("numbers")
    assert store.load_or_build("numbers", lambda: spark.range(1)).count() == 1


def test_save_bundle_is_atomic(spark, store):
    store.save_bundle(
        "pair", Bundle({"a": spark.range(1), "b": spark.range(0)}, {"mean": 0.1 + 0.2})
    )
    failing_df = spark.range(1).selectExpr(
        "if(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.save_bundle(
            "pair", Bundle({"a": spark.range(7), "b": failing_df}, {"mean": 9})
        )
    tables, values = store.load_bundle("pair")
    assert (tables["a"].count(), tables["b"].count(), values) == (
        1,
        0,
        {"mean": 0.1 + 0.2},
    )


def test_log_table_ignores_duplicate_batch_ids(spark, store):
    table = LogStructuredTable(store, "rows", "id long")
    assert table.read().count() == 0
    for batch_id in (1, 2, 2, 1):
        table.post(batch_id, lambda: spark.range(2))
    assert to_sorted_tuples(table.read()) == [(0,), (0,), (1,), (1,)]


def test_compaction_limits_directory_count_and_preserves_rows(spark, store):
    schema = "key long, n long"
    table = LogStructuredTable(
        store, "counts", schema, make_sum_merge("key"), max_folders=2
    )
    for batch_id in range(7):
        table.post(
            batch_id,
            partial(small_frame, spark, [(None, 1), (batch_id % 2, 10)], schema),
        )
    assert to_sorted_tuples(table.read()) == [(None, 7), (0, 40), (1, 30)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def get_input_dirs(table: LogStructuredTable) -> set[Path]:
    return {to_local_path(file).parent for file in table.read().inputFiles()}


def test_small_batches_are_compacted_without_rewriting_large_base(
    spark, store, monkeypatch
):
    monkeypatch.setattr("matinee.sources.ledger.PAGE_LENGTH", 8)
    schema = "key long, n long"
    table = LogStructuredTable(
        store, "counts", schema, make_sum_merge("key"), keys=["key"], max_folders=4
    )
    table.post(0, lambda: spark.range(100_000).selectExpr("id AS key", "1L AS n"))
    (base_dir,) = get_input_dirs(table)
    for batch_id in range(1, 21):
        table.post(
            batch_id, partial(small_frame, spark, [(batch_id % 3 - 1, 10)], schema)
        )
        assert base_dir in get_input_dirs(table) and len(get_input_dirs(table)) <= 4
    assert to_sorted_tuples(table.read().filter("n > 1")) == [
        (-1, 60),
        (0, 71),
        (1, 71),
    ]


def test_compaction_sorts_append_only_log_table(spark, store):
    table = LogStructuredTable(store, "rows", "id long", order=["id"], max_folders=3)
    for batch_id in range(4):
        table.post(batch_id, partial(spark.range, 20 - batch_id, 0, -4))
    assert len(get_input_dirs(table)) == 1
    assert [row.id for row in table.read().collect()] == list(range(1, 21))


def test_deltas_too_large_to_broadcast_merge_with_base_in_one_shuffle(
    spark, store, setting
):
    table = LogStructuredTable(
        store, "counts", "key long, n long", make_sum_merge("key"), keys=["key"]
    )
    for batch_id in range(2):
        table.post(batch_id, lambda: spark.range(2).selectExpr("id AS key", "1L AS n"))
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            table.read()
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
        assert to_sorted_tuples(table.read()) == [(0, 2), (1, 2)]


def test_bundle_is_rebuilt_when_provenance_changes(store):
    for source, value, expected in (("a", 1, 1), ("a", 2, 1), ("b", 3, 3)):
        bundle = store.load_or_build_bundle(
            "result", partial(Bundle, {}, {"value": value}), {"input": source}
        )
        assert bundle.values == {"value": expected}


def test_keyed_log_table_is_up_to_date_after_every_batch(spark, store):
    schema = "key long, n long"
    table = LogStructuredTable(
        store, "counts", schema, make_sum_merge("key"), keys=["key"], max_folders=3
    )
    table.post(0, lambda: spark.range(8).selectExpr("id % 4 AS key", "1L AS n"))
    expected = Counter(dict.fromkeys(range(4), 2))
    for batch_id, key in enumerate([3, 9, 3, 0, 9], start=1):
        table.post(batch_id, partial(small_frame, spark, [(key, 10)], schema))
        expected[key] += 10
        assert to_sorted_tuples(table.read()) == sorted(expected.items())


def test_tables_are_staged_in_the_shared_folder(spark):
    (file,) = stage(spark.range(0, 5, 1, 1)).inputFiles()
    assert to_local_path(file).is_relative_to(to_local_path(get_shared_folder(spark)))


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_files = stage(spark.range(3)).inputFiles()
    assert not any(to_local_path(file).exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
