"""Tests for the persisted output of trip table maintenance jobs, including failures and reruns."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError, InputChangedError, SchemaMismatchError
from tallyhouse.plans.loading import exports, validation
from tallyhouse.plans.loading.exports import load_exports, trip_export_load
from tallyhouse.plans.revisions import nightly
from tallyhouse.plans.revisions.timeline import validate_single_open_version
from tallyhouse.plans.snapshots import fingerprint_index, maintain
from tallyhouse.sources.datasets import TRIPS_SCHEMA, load
from tallyhouse.sql_definitions import load_sql_definition
from tests.support.failures import (
    InjectedFailure,
    run_with_failure_after_each_write,
    fail_after_writes,
)
from tests.support.tables import (
    Tables,
    collect_as_dicts,
    assert_same_rows,
    get_file_mtimes,
    settings,
)


def make_trip_rows(*start_dates):
    return [{"trip_id": 1, "start_date": start_date} for start_date in start_dates]


@pytest.mark.parametrize(
    "newer_undated", [[], ["never"]], ids=["null day vanishes", "changes"]
)
def test_day_reconcile_rewrites_only_changed_partitions(
    spark, warehouse, tmp_path, newer_undated
):
    unchanged, tripled, deleted, added = [f"7/{day}/2024 9:00" for day in (1, 2, 3, 4)]
    tables = Tables.write(
        tmp_path,
        trip_data=make_trip_rows(unchanged, tripled, deleted, None),
        trip_data_new=make_trip_rows(unchanged, *[tripled] * 3, added, *newer_undated),
    )
    maintain.write_partitioned_by_day(warehouse, load(spark, tables.dir, "trip_data"))
    table_dir = (warehouse.folder / maintain.DAILY_TABLE).path
    mtimes_before = get_file_mtimes(table_dir)

    report_df = maintain.trip_day_reconcile(spark, tables.dir, warehouse)
    assert [row.start_day for row in report_df.collect() if not row.differs] == [
        date(2024, 7, 1)
    ]
    unchanged_files = mtimes_before.items() & get_file_mtimes(table_dir).items()
    assert {path.parent.name for path, _ in unchanged_files} == {"start_day=2024-07-01"}
    for stored_df in (
        warehouse.read(maintain.DAILY_TABLE),
        spark.read.parquet(table_dir),
    ):
        assert_same_rows(stored_df.drop("start_day"), tables.rows("trip_data_new"))
    assert (
        maintain.trip_day_reconcile(spark, tables.dir, warehouse)
        .filter("differs")
        .isEmpty()
    )


def test_upsert_quarantines_null_ids_and_is_idempotent(spark, odd, warehouse):
    job = maintain.trip_snapshot_upsert
    merged_df = run_with_failure_after_each_write(
        lambda: job(spark, odd.dir, warehouse)
    )
    assert_same_rows(merged_df, odd.sql(load_sql_definition(job)))
    rows = odd.rows("trip_data") + odd.rows("trip_data_new")
    rejected_df = spark.table(warehouse.name("trips_without_id"))
    assert_same_rows(rejected_df, [row for row in rows if row["trip_id"] is None])

    rerun_df = maintain.upsert_snapshot(
        warehouse, 2, load(spark, odd.dir, "trip_data_new")
    )
    assert_same_rows(
        rerun_df.drop("merge_action"), collect_as_dicts(merged_df.drop("merge_action"))
    )
    assert {row.merge_action for row in rerun_df.collect()} == {"kept", "unchanged"}


def test_incremental_summary_matches_new_snapshot(spark, odd, warehouse):
    job = maintain.trip_summary_incremental
    result_df = run_with_failure_after_each_write(
        lambda: job(spark, odd.dir, warehouse)
    )
    assert_same_rows(result_df, odd.sql(load_sql_definition(job)))
    assert not result_df.filter("trips = 0").isEmpty()
    stored_counts = {
        row[:2]: row.trips
        for row in maintain.open_running_summary(warehouse).read().collect()
    }
    new_snapshot = odd.rows("trip_data_new")
    assert stored_counts == dict(
        Counter((row["start_station"], row["end_station"]) for row in new_snapshot)
    )


def test_successive_snapshots_are_applied_exactly_once(spark, warehouse, tmp_path):
    def run_nightly_jobs(snapshot_id):
        """Run the upsert and summary jobs. Snapshot n has trips n and n + 1, starting at station n."""
        old_snapshot, new_snapshot = (
            [{"trip_id": n + offset, "start_station": str(n)} for offset in (0, 1)]
            for n in (snapshot_id, snapshot_id + 1)
        )
        data_dir = Tables.write(
            tmp_path / str(snapshot_id),
            trip_data=old_snapshot,
            trip_data_new=new_snapshot,
        ).dir
        maintain.trip_snapshot_upsert(spark, data_dir, warehouse)
        maintain.trip_summary_incremental(spark, data_dir, warehouse)
        trips_df = spark.table(warehouse.name("trips_upserted"))
        summary_df = spark.table(warehouse.name("trip_summary_running"))
        return (
            "".join(row.start_station for row in sorted(trips_df.collect())),
            summary_df.collect(),
        )

    assert run_nightly_jobs(0) == ("011", [("1", None, 2)])
    assert (
        run_nightly_jobs(1)
        == run_nightly_jobs(1)
        == run_nightly_jobs(0)
        == ("0122", [("2", None, 2)])
    )
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        run_nightly_jobs(4)
    with pytest.raises(InputChangedError, match="stopped run"):
        run_nightly_jobs(5)
    assert run_nightly_jobs(4) == ("0122455", [("5", None, 2)])


def test_stored_index_detects_changes_without_base_snapshot(
    spark, odd, warehouse, tmp_path
):
    fingerprint_index.trip_fingerprint_index(spark, odd.dir, warehouse)
    without_base = Tables.write(tmp_path, trip_data_new=odd.rows("trip_data_new"))
    job = fingerprint_index.trip_changes_since_index
    assert_same_rows(
        job(spark, without_base.dir, warehouse), odd.sql(load_sql_definition(job))
    )


def test_merge_resumes_at_first_incomplete_load(spark, odd, warehouse):
    job = nightly.trip_revisions_merge
    merged_df = run_with_failure_after_each_write(
        lambda: job(spark, odd.dir, warehouse)
    )
    assert_same_rows(merged_df, odd.sql(load_sql_definition(job)))
    assert_same_rows(
        spark.table(warehouse.name("trips_current")), collect_as_dicts(merged_df)
    )


def test_nightly_load_selects_only_revisions_of_affected_trips(spark):
    rows = [(1, date(2024, 8, 2)), (2, date(2024, 8, 2)), (3, date(2024, 8, 2))]
    rows += [(1, date(2024, 8, 3)), (3, date(2024, 8, 3))]
    revisions_df = spark.createDataFrame(rows, ["trip_id", "load_date"])
    affected_df = nightly.get_revisions_for_affected_trips(
        revisions_df, [date(2024, 8, 3)]
    )
    assert sorted(row.trip_id for row in affected_df.collect()) == [1, 1, 3, 3]


def test_history_appends_without_rewriting_earlier_loads(spark, odd, warehouse):
    history = nightly.open_nightly_history(warehouse)
    job = nightly.trip_history_append
    initial_revisions_df = load(spark, odd.dir, "trip_revisions").filter(
        F.col("load_date") <= date(2024, 8, 5)
    )
    nightly.append_loads(
        history, load(spark, odd.dir, "trip_data_new"), initial_revisions_df
    )
    mtimes_before = get_file_mtimes(history.folder.path)

    history_df = run_with_failure_after_each_write(
        lambda: job(spark, odd.dir, warehouse)
    )
    expected = odd.sql(load_sql_definition(job, "nightly_changed_trip_values"))
    assert_same_rows(history_df.drop("hash_key", "hash_key_new"), expected)
    assert_same_rows(
        spark.table(warehouse.name("trip_history_nightly")),
        collect_as_dicts(history_df),
    )
    assert (
        mtimes_before
        and mtimes_before.items() < get_file_mtimes(history.folder.path).items()
    )


def test_rejects_multiple_open_versions(spark):
    versions_df = spark.createDataFrame(
        [(1, "0"), (1, "1"), (2, "1"), (2, "1")], ["trip_id", "flag"]
    )
    with pytest.raises(DataCheckError, match="trip 2"):
        validate_single_open_version(versions_df)


def test_export_lines_are_ingested_exactly_once(spark, odd, warehouse):
    lines_df = load(spark, odd.dir, "trip_export_lines")
    load_exports(
        warehouse, lines_df.filter("file_name = 'week_1.csv' AND line_id % 2 = 0")
    )
    with fail_after_writes(0), pytest.raises(InjectedFailure):
        load_exports(warehouse, lines_df)
    load_exports(warehouse, lines_df)
    mtimes_before = get_file_mtimes(warehouse.folder.path)
    assert_same_rows(
        load_exports(warehouse, lines_df),
        odd.sql(load_sql_definition(trip_export_load)),
    )
    assert get_file_mtimes(warehouse.folder.path) == mtimes_before

    table_names = map(warehouse.name, (exports.TRIPS_TABLE, exports.QUARANTINE_TABLE))
    stored_ids = [
        row.line_id for name in table_names for row in spark.table(name).collect()
    ]
    lines_by_id = {
        row["line_id"]: row["line_text"] for row in odd.rows("trip_export_lines")
    }
    skipped_ids = [
        line_id
        for line_id, text in lines_by_id.items()
        if not text or text.startswith("trip id,")
    ]
    assert sorted(stored_ids + skipped_ids) == sorted(lines_by_id)


def test_validation_partitions_valid_trips_and_quarantines_raw_rejects(
    spark, odd, warehouse
):
    validation.trip_validate_partition(spark, odd.dir, warehouse)
    result_df = validation.trip_validate_partition(spark, odd.dir, warehouse)
    valid_df = warehouse.read(validation.VALID_TABLE)
    rejected_df = warehouse.read(validation.QUARANTINE_TABLE)
    distinct_df = load(spark, odd.dir, "trip_data_new").distinct()
    assert (
        valid_df.count() + rejected_df.count()
        == result_df.count()
        == distinct_df.count()
    )
    assert rejected_df.select(TRIPS_SCHEMA.names).exceptAll(distinct_df).isEmpty()
    rows_with_paths = valid_df.select("started_at", F.input_file_name()).collect()
    assert rows_with_paths and all(
        f"start_month={start:%Y-%m}/" in path for start, path in rows_with_paths
    )


def test_validation_writes_one_file_per_small_month(spark, sample, warehouse):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        validation.trip_validate_partition(spark, sample.dir, warehouse)
    assert set(
        Counter(path.parent for path in get_file_mtimes(warehouse.folder.path)).values()
    ) == {1}


def test_validation_rejects_schema_mismatch_before_writing(spark, odd, warehouse):
    snapshot_df = load(spark, odd.dir, "trip_data_new")
    mismatched_df = snapshot_df.drop("bike_id").withColumn("duration", F.lit("long"))
    with pytest.raises(
        SchemaMismatchError, match="duration should be int.*bike_id.*missing"
    ):
        validation.publish_validated(warehouse, mismatched_df)
    assert warehouse.folder.names() == []
