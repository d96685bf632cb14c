"""Tests for the command-line entry points, run in the test SparkSession."""

import inspect

import pytest
from pyspark.sql import SparkSession

from tallyhouse import cli
from tallyhouse.jobs import discover_jobs
from tallyhouse.plans.core import notifications, refresh, trip_history, trip_summary
from tallyhouse.sources.warehouse import Warehouse
from tests.support.tables import write_parquet


def database_args(warehouse):
    return ["--database", warehouse.database]


@pytest.mark.parametrize(
    ("module", "columns"), [(trip_summary, 3), (trip_history, 8), (notifications, 38)]
)
def test_each_nightly_table_has_an_entry_point(spark, odd, warehouse, module, columns):
    source = Warehouse.of_inputs(spark, odd.dir, *refresh.INPUT_TABLES)
    module.main(
        [
            "--source-database",
            source.database,
            *database_args(warehouse),
            "--table",
            "result",
        ]
    )
    result_df = warehouse.read("result")
    assert len(result_df.columns) == columns and not result_df.isEmpty()


def test_refresh_accepts_jobs_database_and_run_date(odd, warehouse):
    job_args = ["--jobs", "trip_history", "--run-date", "2024-09-03"]
    refresh.main(["--data-dir", odd.dir, *database_args(warehouse), *job_args])
    assert {row.record_date for row in warehouse.read("trip_history").collect()} == {
        "2024-09-03"
    }
    assert not warehouse.has("trip_summary")


@pytest.mark.parametrize(("option", "catalog"), [([], None), (["--hive"], "hive")])
def test_hive_flag_enables_hive_support(
    spark, odd, warehouse, monkeypatch, option, catalog
):
    requested_catalogs = []

    def fake_get_or_create(builder):
        requested_catalogs.append(
            builder._options.get("spark.sql.catalogImplementation")
        )
        return spark

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", fake_get_or_create)
    trip_summary.main(["--data-dir", odd.dir, *database_args(warehouse), *option])
    cli.main(["trip_key_audit", "--data-dir", odd.dir, *option])
    assert requested_catalogs == [catalog, catalog]


def test_job_accepts_parameters_as_cli_options(spark, odd, tmp_path):
    output_path = str(tmp_path / "top")
    cli.main(
        ["top_routes", "--data-dir", odd.dir, "--places", "4", "--output", output_path]
    )
    assert sorted(row.place for row in spark.read.parquet(output_path).collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_streaming_job_reads_from_feed_directory(odd, warehouse, tmp_path, capsys):
    write_parquet(
        tmp_path / "monday.parquet", "trip_data", [{"start_station": "Landed"}]
    )
    cli.main(
        [
            "stream_trip_summary",
            "--data-dir",
            odd.dir,
            *database_args(warehouse),
            f"--feed={tmp_path}",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Landed" in stdout and "Hub" not in stdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and inspect.getdoc(job) for name, job in discover_jobs().items()
    )
