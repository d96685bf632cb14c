"""Streaming job results must not depend on batch boundaries, arrival order or restarts."""

import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.errors import InputChangedError, SchemaMismatchError
from tallyhouse.sources.block_index import BlockIndex
from tallyhouse.sources.datasets import load, table_path
from tallyhouse.sources.files import Location
from tallyhouse.streaming import documents, trips
from tallyhouse.streaming.feed import Feed
from tests.support.document_model import Document, get_subscription_mutations
from tests.support.failures import run_with_failure_after_each_write
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    settings,
    write_parquet,
)

SOURCE_TABLE_BY_JOB = {
    trips.stream_trip_summary: "trip_data",
    trips.stream_hourly_departures: "trip_data_new",
    trips.stream_trip_history: "trip_data_new",
    trips.stream_revised_trip_summary: "trip_revisions",
    documents.stream_document_store_mirror: "userdata_mutations",
}


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(Location(spark, str(tmp_path / "landing")), bytes_per_batch=1)


def deliver_out_of_order(feed, tables, table_name):
    """Write the later half of a table's rows, yield, then write the rest as a backdated file."""
    rows = sorted(
        tables.rows(table_name), key=lambda row: next(iter(row.values())) or 0
    )
    write_parquet(
        f"{feed.folder.path}/later.parquet", table_name, rows[len(rows) // 2 :]
    )
    yield
    write_parquet(
        f"{feed.folder.path}/earlier.parquet", table_name, rows[: len(rows) // 2]
    )
    os.utime(f"{feed.folder.path}/earlier.parquet", (86_400, 86_400))
    yield


def get_subscription_writes(tables):
    writes = [row for row in get_subscription_mutations(tables) if not row["is_delete"]]
    return [(row, Document(row["document_id"], row["document"])) for row in writes]


def get_flattened_writes(tables):
    return [
        doc.flat_row()
        | {name: row[name] for name in ("mutation_id", "document_id", "mutated_at")}
        for row, doc in get_subscription_writes(tables)
        if doc.raw is not None
    ]


def test_notifications_ingest(spark, tables):
    result_df = documents.stream_notifications_ingest(spark, tables.dir)
    assert len(result_df.columns) == 9
    expected = [
        {name: row[name] for name in result_df.columns}
        for row in get_flattened_writes(tables)
    ]
    assert_same_rows(result_df, expected)


def test_ingest_stores_each_write_once_or_quarantines_it(spark, odd, warehouse, feed):
    list(deliver_out_of_order(feed, odd, "userdata_mutations"))
    redelivered = odd.rows("userdata_mutations")[::2]
    write_parquet(
        f"{feed.folder.path}/again.parquet", "userdata_mutations", redelivered
    )
    result_df = run_with_failure_after_each_write(
        lambda: documents.run_subscription_ingest_stream(feed, warehouse)
    )
    assert_same_rows(result_df, get_flattened_writes(odd))
    assert (
        spark.table(warehouse.name(documents.INGEST_JOB)).count() == result_df.count()
    )
    quarantine_df = spark.table(
        warehouse.name("stream_notifications_ingest_quarantine")
    )
    writes = get_subscription_writes(odd)
    malformed = [
        (row["mutation_id"], doc.text) for row, doc in writes if doc.raw is None
    ]
    assert (
        sorted(quarantine_df.select("mutation_id", "document").collect()) == malformed
    )


def test_invalid_departures_are_written_to_reject_table(spark, warehouse, feed):
    valid_row = {"trip_id": 1, "start_station": "Hub", "start_date": "7/4/2024 9:05"}
    invalid_rows = [valid_row | {name: None} for name in valid_row] + [
        valid_row | {"start_date": "7/4/2024"}
    ]
    write_parquet(
        f"{feed.folder.path}/trips.parquet",
        "trip_data_new",
        [valid_row, valid_row, *invalid_rows],
    )
    hourly_df = trips.run_hourly_departures_stream(feed, warehouse)
    assert [row.departures for row in hourly_df.collect()] == [1]
    rejects_df = spark.table(warehouse.name("stream_hourly_departures_rejects"))
    assert_same_rows(rejects_df.select(*valid_row), invalid_rows)


def test_feed_with_missing_column_raises_schema_mismatch(spark, odd, warehouse, feed):
    load(spark, odd.dir, "trip_data").drop("end_station").write.parquet(
        feed.folder.path, "append"
    )
    with pytest.raises(SchemaMismatchError, match="end_station"):
        trips.run_pair_counts_stream(feed, warehouse)


def test_replay_runs_multiple_batches_and_rejects_changed_input(
    spark, odd, sample, warehouse
):
    first_run_rows = collect_as_dicts(
        trips.stream_trip_summary(spark, sample.dir, warehouse)
    )
    assert (
        len((warehouse.folder / trips.SUMMARY_JOB).names("checkpoint/commits/[0-9]*"))
        == 3
    )
    assert_same_rows(
        trips.stream_trip_summary(spark, sample.dir, warehouse), first_run_rows
    )
    with pytest.raises(InputChangedError, match="other rows"):
        trips.stream_trip_summary(spark, odd.dir, warehouse)


def test_batch_with_late_row_reads_only_matching_blocks(spark, folder):
    index = BlockIndex(folder / "seen", "id bigint", F.floor(F.col("id") / 10))
    batch_df = spark.createDataFrame([(3,), (95,), (120,)], "id bigint")
    assert index.near(batch_df).isEmpty()
    index.add(spark.range(100))
    scanned_partitions = {
        path.split("/")[-2] for path in index.near(batch_df).inputFiles()
    }
    assert scanned_partitions == {"block=0", "block=9"}


@pytest.fixture
def plans_of_second_batch(spark, odd, warehouse, feed, monkeypatch):
    """Run a job on two batches and return the physical plans of the second's Parquet writes."""

    def capture_plans(job, table_name, first_batch, second_batch):
        original_parquet = DataFrameWriter.parquet
        plans = []

        def record_plan_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_parquet(writer, *args, **kwargs)

        write_parquet(f"{feed.folder.path}/first.parquet", table_name, first_batch)
        job(spark, odd.dir, warehouse, feed)
        write_parquet(f"{feed.folder.path}/second.parquet", table_name, second_batch)
        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            job(spark, odd.dir, warehouse, feed)
        return "\n".join(plans)

    return capture_plans


def test_late_departure_rereads_only_its_date_partition(plans_of_second_batch):
    trip_rows = [
        {"trip_id": day, "start_station": "Hub", "start_date": f"7/{day}/2024 9:05"}
        for day in range(1, 10)
    ]
    plans = plans_of_second_batch(
        trips.stream_hourly_departures, "trip_data", trip_rows, trip_rows[::8]
    )
    assert set(re.findall(r"block=([-\d]+)", plans)) == {"2024-07-01", "2024-07-09"}


def test_late_write_rereads_only_its_id_block(plans_of_second_batch):
    base_write = {"document_id": "subscription_1", "is_delete": False, "document": "{}"}
    writes = [
        base_write | {"mutation_id": block << documents.SEEN_BLOCK_BITS}
        for block in range(9)
    ]
    job = documents.stream_notifications_ingest
    plans = plans_of_second_batch(job, "userdata_mutations", writes, writes[::8])
    assert (
        set(re.findall(r"block=(\d+)", plans)) == {"0", "8"} and "/batch=" not in plans
    )


def test_late_revision_adds_only_its_trip_id_range_to_scan_filters(
    plans_of_second_batch,
):
    revisions = [
        {"revision_id": n, "trip_id": n * 10**6, "is_delete": False}
        for n in range(1, 10)
    ]
    job = trips.stream_revised_trip_summary
    plans = plans_of_second_batch(
        job, "trip_revisions", revisions[1:-1], revisions[::8]
    )
    scans = [
        line for line in plans.splitlines() if "FileScan" in line and "/shares/" in line
    ]
    scan_bounds = [
        set(re.findall(r"ThanOrEqual\(trip_id,(\d+)\)", scan)) for scan in scans
    ]
    assert scans and all(bounds == {"1000000", "9000000"} for bounds in scan_bounds)
