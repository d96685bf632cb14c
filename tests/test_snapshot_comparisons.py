"""Test that snapshot comparisons shuffle few rows and match a full pairwise comparison."""

from unittest import mock

import pytest

from tallyhouse.operators import skew, snapshots
from tallyhouse.plans.snapshots.compare import trip_change_summary, trip_field_changes
from tallyhouse.sql_definitions import load_sql_definition
from tests.support.tables import Tables, collect_as_dicts, assert_same_rows


def create_snapshots_with_corrections(spark):
    """Return a snapshot of 10,000 keys and a newer one that updates 500 keys and adds 1,000."""
    old_df = spark.range(10_000).selectExpr("id AS key", "'x' AS site", "id AS amount")
    amount_expr = "id + int(id < 1000 AND id % 2 = 0) AS amount"
    return old_df, spark.range(11_000).selectExpr(
        "id AS key", "'x' AS site", amount_expr
    )


def count_changes_by_site(old_df, new_df):
    return snapshots.change_counts(
        old_df, new_df, "key", ["site", "amount"], "site", "amount"
    )


@pytest.mark.parametrize("all_keys_are_hot", [False, True])
@pytest.mark.parametrize("job", [trip_change_summary, trip_field_changes])
def test_handles_missing_null_and_duplicate_rows(
    spark, tmp_path, monkeypatch, job, all_keys_are_hot
):
    if all_keys_are_hot:
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
        monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 1_000)
    # Synthetic data: every trip ID has one of these groups of rows in each snapshot.
    populated = {
        "start_date": "7/4/2024 9:05",
        "duration": 2**31 - 1,
        "start_station": "Dock",
    }
    blank = {"start_date": "", "duration": -(2**31)}
    modified = populated | {"start_station": "dock "}
    groups = [
        [],
        [{}],
        [blank],
        [populated],
        [populated] * 2,
        [populated, modified],
        [{}, blank, modified, modified],
    ]
    group_pairs = [(old, new) for old in groups for new in groups]
    cases = [(None, ([populated], [blank])), *enumerate(group_pairs, -20)]
    old_rows, new_rows = (
        [row | {"trip_id": trip_id} for trip_id, pair in cases for row in pair[side]]
        for side in (0, 1)
    )
    tables = Tables.write(tmp_path, trip_data=old_rows, trip_data_new=new_rows)
    assert_same_rows(job(spark, tables.dir), tables.sql(load_sql_definition(job)))


def test_simple_update_is_counted_without_extra_shuffle(spark):
    with mock.patch.object(snapshots, "lookup", wraps=snapshots.lookup) as lookup_spy:
        counts_df = count_changes_by_site(*create_snapshots_with_corrections(spark))
    assert counts_df.collect() == [("x", 10_000, 500, 0, 500, 500)]
    assert lookup_spy.call_args.args[0].isEmpty()


def test_field_changes_shuffles_only_changed_key_blocks(spark):
    with mock.patch.object(
        snapshots, "cluster_by_key", wraps=snapshots.cluster_by_key
    ) as cluster_spy:
        changes_df = snapshots.field_changes(
            *create_snapshots_with_corrections(spark), "key"
        )
    expected = [(key, "amount", str(key), str(key + 1)) for key in range(0, 1000, 2)]
    assert sorted(changes_df.collect()) == expected
    assert cluster_spy.call_args.args[0].count() <= 2_000


@pytest.mark.parametrize("key_type", ["int", "string"])
def test_field_changes_detects_all_changes_despite_block_collisions(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(snapshots, "MAX_BLOCKS", 4)
    old_df, new_df = (
        df.withColumn("key", df.key.cast(key_type))
        for df in create_snapshots_with_corrections(spark)
    )
    changed_keys_df = old_df.exceptAll(new_df).select("key")
    assert_same_rows(
        snapshots.field_changes(old_df, new_df, "key").select("key"),
        collect_as_dicts(changed_keys_df),
    )
