"""Test the restartable tables and the shared checkpoint directory for intermediate results."""

import random
from pathlib import Path
from unittest import mock

import pytest

from tallyhouse.sources import merge_table
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.scratch import (
    materialize,
    scratch_tables,
    get_checkpoint_folder,
)
from tallyhouse.sources.versioned_table import RETAINED_VERSIONS, VersionedTable
from tests.support.failures import InjectedFailure, fail_after_writes
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
)

ROW_SCHEMA = "key int, value string, sequence bigint"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, is_delete boolean"


def ids(df):
    return sorted(row.id for row in df.collect())


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    table = BatchTable(folder, "id bigint")
    assert (
        ids(table.read()) == ids(spark.sql(table.as_sql())) == []
        and table.next_batch() == 0
    )
    table.append(0, spark.range(2))
    initial_mtimes = get_file_mtimes(folder.path)
    table.append(0, spark.range(50, 60))
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        table.append(1, spark.range(2, 5))
    assert (
        ids(table.read()) == ids(spark.sql(table.as_sql())) == [0, 1]
        and table.next_batch() == 1
    )
    table.append(1, spark.range(2, 5))
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    assert initial_mtimes.items() <= get_file_mtimes(folder.path).items()
    assert ids(table.unseen(spark.range(3, 7), "id")) == [5, 6]


def test_replace_can_read_previous_version_and_expires_old_versions(spark, folder):
    table = VersionedTable(folder, "id bigint")
    assert table.version() is None
    for version in range(5):
        table.replace(version, table.read().union(spark.range(version, version + 1)))
    table.replace(2, spark.range(0))
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        table.replace(5, spark.range(90, 99))
    assert table.version() == 4 and ids(table.read()) == [0, 1, 2, 3, 4]
    assert len(folder.names()) == RETAINED_VERSIONS


@pytest.mark.parametrize("compact_every", [2, 100])
def test_merge_keeps_highest_sequence_regardless_of_arrival_order(
    spark, folder, monkeypatch, compact_every
):
    monkeypatch.setattr(merge_table, "MAX_PENDING_BATCHES", compact_every)
    rng = random.Random(4)
    initial_rows = [(key, "start", None) for key in [None, 1, 1, 50, 50, *range(2, 12)]]
    changes = [
        (rng.randrange(15), f"v{sequence}", sequence, rng.random() < 0.4)
        for sequence in range(60)
    ]
    change_feed = rng.sample(changes * 2, 120)

    table = MergeTable(folder, ROW_SCHEMA, ["key"], "sequence")
    table.create(spark.createDataFrame(initial_rows, ROW_SCHEMA))
    for batch_id in range(5):
        table.merge(
            batch_id, spark.createDataFrame(change_feed[batch_id::5], CHANGE_SCHEMA)
        )
    table.merge(
        0,
        spark.createDataFrame(
            [(1, "a batch number that is taken", 99, False)], CHANGE_SCHEMA
        ),
    )
    table.create(spark.createDataFrame([], ROW_SCHEMA))

    latest_changes = {change[0]: change for change in changes}
    expected = [row for row in initial_rows if row[0] not in latest_changes]
    expected += [change[:3] for change in latest_changes.values() if not change[3]]
    assert sorted(map(str, map(tuple, table.read().collect()))) == sorted(
        map(str, expected)
    )
    assert_same_rows(spark.sql(table.as_sql()), collect_as_dicts(table.read()))
    assert table.next_batch() == 5


def test_pending_keys_are_broadcast_only_when_changes_are_small(spark, folder):
    def create_changes_df(num_rows, sequence, value_expr="'short'"):
        exprs = (
            "int(id) key",
            f"{value_expr} value",
            f"{sequence}L sequence",
            "false is_delete",
        )
        return spark.range(num_rows).selectExpr(*exprs)

    def uses_broadcast(df):
        return "BroadcastExchange" in get_executed_plan(df.select("key"))

    table = MergeTable(folder, ROW_SCHEMA, ["key"], "sequence")
    table.create(create_changes_df(20_000, 0))
    table.merge(0, create_changes_df(10, 1))
    assert uses_broadcast(table.read()) and uses_broadcast(spark.sql(table.as_sql()))

    large_value_expr = (
        "array_join(transform(sequence(1, 10), n -> sha2(concat(id, ' ', n), 512)), '')"
    )
    table.merge(1, create_changes_df(10_000, 3, large_value_expr))
    late_df = table.effective(create_changes_df(10_005, 2))
    for df, expected_count in (
        (table.read(), 20_000),
        (spark.sql(table.as_sql()), 20_000),
        (late_df, 5),
    ):
        assert not uses_broadcast(df) and df.count() == expected_count


def test_read_returns_current_rows_for_requested_keys_only(spark, folder):
    table = MergeTable(folder, ROW_SCHEMA, ["key"], "sequence")
    table.create(
        spark.createDataFrame(
            [(key, "start", None) for key in (1, 1, 2, 3, 4)], ROW_SCHEMA
        )
    )
    table.merge(
        0,
        spark.createDataFrame(
            [(2, "new", 5, False), (3, None, 6, True)], CHANGE_SCHEMA
        ),
    )
    table.compact()
    late_changes = [(key, "late", key - 2, False) for key in (2, 3, 5, 6)]
    table.merge(1, spark.createDataFrame(late_changes, CHANGE_SCHEMA))
    keys_df = spark.createDataFrame([(1,), (2,), (3,), (5,), (7,)], "key int")
    actual = sorted(table.read(keys=keys_df).select("key", "value").collect())
    assert actual == [(1, "start"), (1, "start"), (2, "new"), (5, "late")]


def test_compaction_retains_tombstones_and_failed_writes_leave_table_unchanged(
    spark, folder
):
    table = MergeTable(folder, ROW_SCHEMA, ["key"], "sequence")
    table.merge(
        0,
        spark.createDataFrame(
            [(1, None, 9, True), (2, "kept", 3, False)], CHANGE_SCHEMA
        ),
    )
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        table.compact()
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        table.merge(1, spark.createDataFrame([(2, None, 10, True)], CHANGE_SCHEMA))
    assert table.read().collect() == [(2, "kept", 3)]
    table.compact()
    late_df = spark.createDataFrame([(1, "late", 5, False)], CHANGE_SCHEMA)
    assert table.effective(late_df).isEmpty()
    table.merge(1, late_df)
    assert table.read().collect() == [(2, "kept", 3)]


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    initial_paths = set(Path(checkpoint_dir).iterdir())
    with scratch_tables(spark) as write_scratch:
        files = (
            write_scratch(spark.range(3)).inputFiles() + materialized_df.inputFiles()
        )
        assert all(checkpoint_dir in path for path in files)
    assert set(Path(checkpoint_dir).iterdir()) == initial_paths and ids(
        materialized_df
    ) == [0, 1, 2]


def test_checkpoint_dir_falls_back_to_local_warehouse_only_in_local_mode(spark):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    conf = {"spark.sql.warehouse.dir": warehouse_dir}
    session = mock.Mock(_jvm=spark._jvm, _jsc=spark._jsc, conf=conf)
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert get_checkpoint_folder(session).path.startswith(f"{warehouse_dir}/")
    session.sparkContext.setCheckpointDir.assert_not_called()
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
