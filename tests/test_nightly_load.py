"""Test the nightly load's tables and control totals against a plain Python replay of each night."""

from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest

from tallyhouse.errors import InputChangedError
from tallyhouse.plans.core import nightly_load
from tallyhouse.plans.core.nightly_load import (
    CONTROL_AMOUNTS,
    warehouse_nightly_catalog,
)
from tallyhouse.plans.revisions.nightly import trip_history_append
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sql_definitions import load_sql_definition
from tests.support.document_model import (
    get_current_documents,
    get_subscription_mutations,
)
from tests.support.failures import InjectedFailure, fail_after_writes
from tests.support.tables import (
    Tables,
    collect_as_dicts,
    assert_same_rows,
    get_file_mtimes,
)


def expected_totals(tables):
    snapshot = tables.rows("trip_data_new")
    revisions = tables.rows("trip_revisions")
    revisions.sort(key=lambda row: row["revision_id"])
    mutations = get_subscription_mutations(tables)
    history = tables.sql(
        load_sql_definition(trip_history_append, "nightly_changed_trip_values")
    )
    for load_date in {row["load_date"] for row in revisions}:
        latest_revisions = {
            row["trip_id"]: row for row in revisions if row["load_date"] <= load_date
        }
        trips = [row for row in snapshot if row["trip_id"] not in latest_revisions]
        trips += [row for row in latest_revisions.values() if not row["is_delete"]]
        applied_mutations = [
            row for row in mutations if row["mutated_at"].date() < load_date
        ]
        amounts = {
            "trips": [row["duration"] for row in trips],
            "trip_summary": Counter(
                (r["start_station"], r["end_station"]) for r in trips
            ).values(),
            "trip_history": [
                r["duration_new"] for r in history if r["record_date"] <= str(load_date)
            ],
            "notifications": [
                doc["enabled"]
                for doc in get_current_documents(tables, applied_mutations)
            ],
        }
        for table_name, values in amounts.items():
            totals = {
                "row_count": len(values),
                "control_total": sum(filter(None, values)),
            }
            yield {"load_date": load_date, "table_name": table_name} | totals


def write_nightly_tables(folder, *days):
    """Write tables that revise the same trip and add a subscription for each given day of August."""
    revisions = [
        {"revision_id": day, "load_date": date(2024, 8, day), "is_delete": False}
        | {"trip_id": 1, "duration": day, "start_station": f"Dock {day}"}
        for day in days
    ]
    mutations = [
        {
            "mutation_id": day,
            "mutated_at": datetime(2024, 8, day - 1),
            "is_delete": False,
        }
        | {"document_id": f"subscription_{day}", "document": '{"enabled":true}'}
        for day in days
    ]
    changes = {"trip_revisions": revisions, "userdata_mutations": mutations}
    data_dir = folder / "_".join(map(str, days))
    return Tables.write(data_dir, trip_data_new=[{"trip_id": 1}] * 2, **changes)


def test_control_totals_for_each_load_date(spark, tables):
    assert_same_rows(
        warehouse_nightly_catalog(spark, tables.dir), expected_totals(tables)
    )


def test_catalog_exposes_only_completed_loads_and_rerun_is_idempotent(
    spark, warehouse, tmp_path
):
    def read_catalog_tables():
        return [
            sorted(spark.table(warehouse.name(name)).collect())
            for name in CONTROL_AMOUNTS
        ]

    nightly_load.main(
        [
            "--data-dir",
            write_nightly_tables(tmp_path, 3).dir,
            "--database",
            warehouse.database,
        ]
    )
    first_load_rows = read_catalog_tables()
    tables = write_nightly_tables(tmp_path, 3, 4)
    for write_count in (1, 2):
        with fail_after_writes(write_count), pytest.raises(InjectedFailure):
            warehouse_nightly_catalog(spark, tables.dir, warehouse)
        assert read_catalog_tables() == first_load_rows
    assert_same_rows(
        warehouse_nightly_catalog(spark, tables.dir, warehouse), expected_totals(tables)
    )

    mtimes = get_file_mtimes(warehouse.folder.path)
    assert_same_rows(
        warehouse_nightly_catalog(spark, tables.dir, warehouse), expected_totals(tables)
    )
    assert get_file_mtimes(warehouse.folder.path) == mtimes
    with pytest.raises(InputChangedError, match="2024-08-02"):
        warehouse_nightly_catalog(
            spark, write_nightly_tables(tmp_path, 2, 3, 4).dir, warehouse
        )


def test_pending_loads_read_stored_trips_once(spark, warehouse, tmp_path):
    # Synthetic data: late and duplicate revisions, deletes, reinserts and rows with null values.
    columns = "revision_id", "trip_id", "is_delete", "duration", "start_station"
    revisions_by_day = {
        2: [(20, 1, False, 5, "A"), (21, 2, True, None, None)],
        3: [
            (10, 1, False, 6, "B"),
            (11, 2, False, 6, "B"),
            *[(30, 3, False, None, None)] * 2,
        ],
        4: [(40, 1, True, None, None), (12, 3, False, 7, "C"), (41, 9, False, 7, "")],
        5: [(50, 1, False, 8, "D"), (13, 9, True, None, None), (51, 3, False, 8, "D")],
    }
    snapshot = [
        {"trip_id": trip_id, "duration": i}
        for i, trip_id in enumerate([1, 2, 3, 3, 4, None])
    ]

    def write_tables_through(last_day):
        revisions = [
            dict(zip(columns, row), load_date=date(2024, 8, day))
            for day in range(2, last_day + 1)
            for row in revisions_by_day[day]
        ]
        return Tables.write(
            tmp_path / str(last_day), trip_data_new=snapshot, trip_revisions=revisions
        )

    warehouse_nightly_catalog(spark, write_tables_through(2).dir, warehouse)
    tables = write_tables_through(5)
    with mock.patch.object(
        MergeTable, "read", autospec=True, side_effect=MergeTable.read
    ) as read_spy:
        totals_df = warehouse_nightly_catalog(spark, tables.dir, warehouse)
    assert_same_rows(totals_df, expected_totals(tables))
    group_cols = "start_station", "end_station"
    counts_df = (
        warehouse.read("trips").groupBy(*group_cols).count().toDF(*group_cols, "trips")
    )
    assert_same_rows(warehouse.read("trip_summary"), collect_as_dicts(counts_df))
    assert read_spy.call_count == 1


def test_load_that_fails_after_writing_trips_is_not_applied_twice(
    spark, warehouse, tmp_path
):
    tables = write_nightly_tables(tmp_path, 3, 4)
    with fail_after_writes(6), pytest.raises(InjectedFailure):
        warehouse_nightly_catalog(spark, tables.dir, warehouse)
    assert warehouse.folder.names("nightly/trips/changes/*/*/_SUCCESS")
    assert_same_rows(
        warehouse_nightly_catalog(spark, tables.dir, warehouse), expected_totals(tables)
    )
