"""Incremental refresh of stored tables from a newer snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.times import parse_local_date
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.snapshots import count_deltas, partition_differences, upsert
from tallyhouse.plans.trips import STATION_PAIR, SUMMARY_SCHEMA, TRIP_ID
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.datasets import TRIPS_SCHEMA, load_snapshots
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot_steps import snapshot_step
from tallyhouse.sources.versioned_table import VersionedTable
from tallyhouse.sources.warehouse import Warehouse

DAILY_TABLE = "trips_by_day"
START_DAY = "start_day"


def upsert_snapshot(
    warehouse: Warehouse, version: int, snapshot: DataFrame
) -> DataFrame:
    """Upsert a snapshot into the table with one row per trip, and return the table.

    A full snapshot touches nearly every row, so each upsert rewrites the table as a new version.
    The previous version stays readable, and the write is idempotent per ``version``. Rows with a
    null id go to a reject table.
    """
    schema = snapshot.withColumn("merge_action", F.lit("")).schema
    trips = VersionedTable(warehouse.folder / "trips_upserted", schema)
    rejects = BatchTable(warehouse.folder / "trips_without_id", TRIPS_SCHEMA)
    rejects.append(version, snapshot.filter(F.col(TRIP_ID).isNull()))
    trips.replace(version, upsert(trips.read(), snapshot, TRIP_ID))
    warehouse.expose("trips_upserted", trips)
    warehouse.expose("trips_without_id", rejects)
    return trips.read()


def trip_snapshot_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the base snapshot and upsert the newer one, retaining trips missing from the latter.

    Rows are deduplicated by id, keeping the greatest in sort order. ``merge_action`` is 'inserted',
    'updated', 'unchanged' or 'kept'. Later runs upsert their snapshots into the same table,
    unless that exact pair of snapshots has already been processed.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    older, newer = load_snapshots(spark, data_dir)
    with snapshot_step(warehouse.folder / "trips_upserted_steps", older, newer) as step:
        if step.older is not None:
            upsert_snapshot(warehouse, step.older, older)
        return upsert_snapshot(warehouse, step.newer, newer)


def open_running_summary(warehouse: Warehouse) -> VersionedTable:
    """Open the station-pair summary table maintained by `apply_summary_delta`."""
    return VersionedTable(warehouse.folder / "trip_summary_running", SUMMARY_SCHEMA)


def apply_summary_delta(
    warehouse: Warehouse, version: int, older: DataFrame, newer: DataFrame
) -> DataFrame:
    """Apply the delta between two snapshots to the stored summary, idempotently per ``version``.

    Returns that version's ledger: the old count, rows added and removed, and new count per station
    pair. Pairs whose count drops to zero appear in the ledger but are deleted from the summary.
    """
    summary = open_running_summary(warehouse)
    old_counts = summary.read().withColumnRenamed("trips", "old_trips")
    deltas = count_deltas(older, newer, TRIP_ID, STATION_PAIR)
    ledger = (
        old_counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy(STATION_PAIR)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("old_trips", "added", "removed")
            ]
        )
        .withColumn("trips", F.col("old_trips") + F.col("added") - F.col("removed"))
    )
    ledger_table = BatchTable(warehouse.folder / "trip_summary_ledger", ledger.schema)
    ledger_table.append(version, ledger)
    stored_ledger = ledger_table.read([version])
    summary.replace(version, stored_ledger.filter(F.col("trips") != 0))
    warehouse.expose("trip_summary_running", summary)
    return stored_ledger


def trip_summary_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the base snapshot's summary, then incrementally update it to the newer snapshot.

    Returns ``old_trips``, the trips ``added`` and ``removed``, and the new count per station pair.
    A station correction removes a trip from one pair and adds it to another. A later run resumes
    from the stored summary if its base snapshot is the previous run's newer snapshot.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    older, newer = load_snapshots(spark, data_dir)
    older = older.select(TRIP_ID, *STATION_PAIR)
    newer = newer.select(TRIP_ID, *STATION_PAIR)
    with snapshot_step(warehouse.folder / "trip_summary_steps", older, newer) as step:
        if step.older is not None:
            open_running_summary(warehouse).replace(
                step.older, count_by(older, STATION_PAIR, "trips")
            )
        return apply_summary_delta(warehouse, step.newer, older, newer)


def write_partitioned_by_day(warehouse: Warehouse, trips: DataFrame) -> None:
    """Write trips partitioned by start day; rows without a valid date go to the null partition."""
    rebalanced = _with_start_day(trips).hint("rebalance", START_DAY)
    warehouse.publish(DAILY_TABLE, rebalanced, partition_by=[START_DAY])


def reconcile_days(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Sync the `write_partitioned_by_day` table to the snapshot, rewriting only changed partitions.

    Returns the per-day comparison computed before the refresh.
    """
    newer = _with_start_day(snapshot)
    report = materialize(
        partition_differences(warehouse.read(DAILY_TABLE), newer, START_DAY)
    )
    changed_days = report.filter("differs")
    # Safe to broadcast: valid dates have four-digit years, so there are under four million days.
    replacements = lookup(
        newer, F.broadcast(changed_days.select(START_DAY)), [START_DAY], "left_semi"
    )
    deleted_days = [
        row[START_DAY] for row in changed_days.filter(F.col("new_rows") == 0).collect()
    ]
    warehouse.replace_partitions(
        DAILY_TABLE, replacements.hint("rebalance", START_DAY), START_DAY, deleted_days
    )
    return report


def trip_day_reconcile(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find the start-day partitions that differ between the snapshots, and refresh only those.

    The table is partitioned by day and initialized from the base snapshot. After the refresh it
    matches the newer snapshot. Files in unchanged partitions are never rewritten.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    older, newer = load_snapshots(spark, data_dir)
    if not warehouse.has(DAILY_TABLE):
        write_partitioned_by_day(warehouse, older)
    return reconcile_days(warehouse, newer)


def _with_start_day(trips: DataFrame) -> DataFrame:
    return trips.withColumn(START_DAY, parse_local_date("start_date"))
