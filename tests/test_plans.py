"""Test the physical plan properties that keep jobs fast on large tables."""

import re

from tallyhouse.operators import pruning
from tallyhouse.operators.pruning import build_range_filter
from tallyhouse.operators.versions import version_history
from tallyhouse.plans.core.trip_history import build_history_changes
from tallyhouse.plans.core.trip_summary import count_trips_by_station_pair
from tallyhouse.plans.ridership.routes import top_destinations_per_station
from tallyhouse.plans.snapshots.compare import trip_snapshot_diff
from tallyhouse.plans.subscriptions.documents import subscriptions
from tallyhouse.sources.datasets import load, load_snapshots
from tests.support.tables import get_executed_plan, settings


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_summary_reads_two_columns_and_shuffles_partial_counts(spark, sample):
    plan = get_executed_plan(
        count_trips_by_station_pair(load(spark, sample.dir, "trip_data"))
    )
    assert "ReadSchema: struct<start_station:string,end_station:string>" in plan
    assert count_shuffles(plan) == 1 and "partial_count" in plan


def test_history_scans_and_shuffles_each_snapshot_once(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            build_history_changes(*load_snapshots(spark, sample.dir))
        )
    assert plan.count("FileScan") == count_shuffles(plan) == 2
    assert "end_station" not in plan


def test_small_batch_prunes_base_scan_and_avoids_base_shuffle(spark, sample, odd):
    batch_df = load(spark, odd.dir, "trip_data_new").filter("trip_id BETWEEN 10 AND 20")
    base_df = load(spark, sample.dir, "trip_data")
    assert "GreaterThanOrEqual(trip_id," in get_executed_plan(
        base_df.filter(build_range_filter(batch_df, "trip_id"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            count_shuffles(get_executed_plan(build_history_changes(base_df, batch_df)))
            == 1
        )


def test_range_filter_isolates_late_row_even_in_sparse_batch(spark, monkeypatch):
    def count_matching_rows(*ids):
        batch_df = spark.createDataFrame([(row_id,) for row_id in ids], "id bigint")
        return spark.range(10**7).filter(build_range_filter(batch_df, "id")).count()

    assert count_matching_rows(3, 9_000_001, 9_000_003, None) == 4
    assert count_matching_rows(None) == count_matching_rows() == 0
    sparse_ids = range(9_000_000, 10**7, 10_000)
    assert count_matching_rows(3, *sparse_ids) == 101
    monkeypatch.setattr(pruning, "RANGES_PER_FILTER", 20)
    assert count_matching_rows(3, *sparse_ids) == 990_002


def test_version_history_shuffles_non_hot_keys_once_under_skew(spark):
    changes_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) key", "id step", "id at", "id value", "false is_delete"
    )
    plan = get_executed_plan(
        version_history(changes_df.limit(0), changes_df, "key", ["value"], "step", "at")
    )
    assert plan.count(" Range (") == 1
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\(key#\w+, \d+\), REPARTITION", plan
            )
        )
        == 1
    )


def test_snapshot_diff_groupings_share_one_shuffle(spark, sample):
    assert count_shuffles(get_executed_plan(trip_snapshot_diff(spark, sample.dir))) == 1


def test_top_destinations_scans_once_and_limits_before_shuffle(spark, sample):
    plan = get_executed_plan(top_destinations_per_station(spark, sample.dir))
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and plan.count("FileScan") == 1
    )


def test_member_filter_does_not_reparse_json_and_key_filter_is_pushed_down(
    spark, sample
):
    parsed_df = subscriptions(
        load(spark, sample.dir, "userdata_entry"), "enabled", "name"
    )
    base_plan = get_executed_plan(parsed_df)
    filtered_plan = get_executed_plan(parsed_df.filter("members.enabled"))
    assert base_plan.count("from_json") == filtered_plan.count("from_json")
    assert "StringContains(document_id,subscription_)" in base_plan
