"""Test table publishing and the lifecycle of the three nightly tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.core import refresh
from tallyhouse.plans.core.trip_history import (
    build_history,
    build_history_changes,
    trip_history_rebuild,
)
from tallyhouse.plans.core.trip_summary import build_summary, trip_summary_create
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.sql_definitions import load_sql_definition
from tests.support.tables import (
    Tables,
    collect_as_dicts,
    assert_same_rows,
    get_file_mtimes,
)

RUN_DATE = date(2024, 8, 1)
SCHEMA_WITH_SPACES = (
    "`trip id` int, `start date` string, duration int, `Start Station` string"
)


def test_publish_modes(spark, warehouse):
    assert not warehouse.has("numbers")
    assert warehouse.publish("numbers", spark.range(2), "append").count() == 2
    assert warehouse.publish("numbers", spark.range(3), "append").count() == 5
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.publish("numbers", spark.range(1), "error")
    with pytest.raises(ValueError, match="mode"):
        warehouse.publish("numbers", spark.range(1), "ignore")
    assert warehouse.read("numbers").count() == 5
    assert warehouse.publish("numbers", spark.range(1).toDF("other")).collect() == [
        (0,)
    ]


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_failed_overwrite_preserves_existing_rows(spark, warehouse, partition_by):
    def make_publishers(df):
        yield lambda: warehouse.publish("whole", df, partition_by=partition_by)
        yield lambda: warehouse.publish_routed(
            "routes", df, F.lit("routed"), {"routed": df.columns}, partition_by
        )

    def get_row_counts():
        return [
            spark.table(warehouse.name(table)).count() for table in ("whole", "routed")
        ]

    for row_count in (5, 3, 4):
        df = spark.range(row_count).withColumn("part", (F.col("id") % 2).cast("int"))
        for publish in make_publishers(df):
            publish()
        assert get_row_counts() == [row_count, row_count]
    for publish in make_publishers(
        df.filter(F.assert_true(F.col("id") < 3, "stopped").isNull())
    ):
        with pytest.raises(PySparkException, match="stopped"):
            publish()
    assert get_row_counts() == [4, 4]


def test_table_missing_from_catalog_is_recovered_from_storage(spark, warehouse):
    df = spark.range(6).withColumn("part", (F.col("id") % 2).cast("int"))
    warehouse.publish("parts", df, partition_by=["part"])
    reader, writer = [
        Warehouse(spark, f"{warehouse.database}_{role}", warehouse.folder.path)
        for role in ("reader", "writer")
    ]
    assert_same_rows(reader.read("parts"), collect_as_dicts(df))
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        writer.publish("parts", df, "error", ["part"])
    assert writer.publish("parts", df, "append", ["part"]).count() == 12


def test_missing_input_raises_instead_of_emptying_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="trip_data"):
        trip_history_rebuild(spark, str(tmp_path))


def test_relative_paths_resolve_against_working_directory(spark, odd):
    relative_path = "../" * len(Path.cwd().parents) + odd.dir.lstrip("/")
    trip_count = (
        trip_summary_create(spark, relative_path).agg(F.sum("trips")).first()[0]
    )
    assert trip_count == len(odd.rows("trip_data"))


def test_paths_support_spaces_and_quotes(spark, tmp_path):
    tables = Tables.write(
        tmp_path / "last night's data", trip_data=[{"start_station": "Hub"}]
    )
    target = Warehouse(spark, "awkward_place", str(tmp_path / "the team's warehouse"))
    assert trip_summary_create(spark, tables.dir, target).collect() == [
        ("Hub", None, 1)
    ]
    assert Warehouse(spark, "awkward_place").folder == target.folder
    assert get_file_mtimes(tmp_path / "the team's warehouse")


def test_summary_is_sorted_and_never_overwritten(spark, odd, sample, warehouse):
    expected = odd.sql(load_sql_definition(trip_summary_create))
    assert collect_as_dicts(trip_summary_create(spark, odd.dir, warehouse)) == expected
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        trip_summary_create(spark, sample.dir, warehouse)
    assert_same_rows(warehouse.read("trip_summary"), expected)


def test_summary_preserves_column_names_with_spaces(spark, warehouse):
    trips_df = spark.createDataFrame([("a", "b")] * 2, ["start station", "End Station"])
    warehouse.publish("trip_data", trips_df)
    summary = collect_as_dicts(build_summary(warehouse, warehouse))
    assert summary == [{"start station": "a", "End Station": "b", "trips": 2}]


def test_history_supports_overwrite_and_append(spark, odd, warehouse):
    first_run_rows = collect_as_dicts(trip_history_rebuild(spark, odd.dir, warehouse))
    assert_same_rows(trip_history_rebuild(spark, odd.dir, warehouse), first_run_rows)
    source = Warehouse.of_inputs(spark, odd.dir, "trip_data", "trip_data_new")
    assert_same_rows(
        build_history(source, warehouse, RUN_DATE, "append"), first_run_rows * 2
    )
    assert spark.catalog.currentDatabase() == "default"


def test_history_detects_value_moved_between_columns_but_ignores_type_widening(spark):
    old_df = spark.createDataFrame(
        [(1, "A", None, None), (2, "B", 5, "C")], SCHEMA_WITH_SPACES
    )
    widened_schema = SCHEMA_WITH_SPACES.replace(" int", " bigint")
    new_df = spark.createDataFrame(
        [(1, None, None, "A"), (2, "B", 5, "C")], widened_schema
    )
    changes_df = build_history_changes(old_df, new_df)
    result_df = changes_df.selectExpr(
        "trip_id", "start_station_new", "record_date = current_date()"
    )
    assert result_df.collect() == [(1, "A", True)]


def test_refresh_rebuilds_only_incomplete_tables(spark, odd, warehouse, monkeypatch):
    def build_history_with_failure(source, target, run_date):
        df = spark.range(4).withColumn("id", F.assert_true(F.col("id") < 3, "stopped"))
        return target.publish("trip_history", df.select(F.col("id").cast("int")))

    source = Warehouse.of_inputs(spark, odd.dir, *refresh.INPUT_TABLES)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setitem(refresh.BUILDERS, "trip_history", build_history_with_failure)
        refresh.refresh(source, warehouse, RUN_DATE)
    summary_mtimes = get_file_mtimes((warehouse.folder / "trip_summary").path)

    restarted = Warehouse(
        spark, f"{warehouse.database}_restarted", warehouse.folder.path
    )
    assert refresh.refresh(source, restarted, RUN_DATE) == [
        "trip_history",
        "notifications",
    ]
    assert refresh.refresh(source, restarted, RUN_DATE) == []
    assert (
        get_file_mtimes((warehouse.folder / "trip_summary").path)
        == summary_mtimes
        != {}
    )
    expected = odd.sql(load_sql_definition(refresh.warehouse_refresh_restart))
    assert_same_rows(refresh.row_counts(restarted), expected)
    next_day = date(2024, 8, 2)
    assert refresh.refresh(source, restarted, next_day, ["trip_summary"]) == [
        "trip_summary"
    ]
