"""Validate a snapshot and publish its valid trips partitioned by month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import format_year_month, wall_clock_time
from tallyhouse.operators.windows import SplitWindow, group_sum
from tallyhouse.plans.trips import STATION_PAIR, TRIP_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import TRIPS_SCHEMA, load_raw_table, validate_schema
from tallyhouse.sources.warehouse import Warehouse

VALID_TABLE = "trips_validated"
QUARANTINE_TABLE = "trips_quarantined"
TIMESTAMP_COLUMNS = ["started_at", "ended_at"]
TYPED_COLUMNS = [
    TRIP_ID,
    *TIMESTAMP_COLUMNS,
    "duration",
    *STATION_PAIR,
    "bike_id",
    "rider_type",
]


def validate_trips(snapshot: DataFrame) -> DataFrame:
    """Deduplicate rows, parse timestamps, and add a ``reject_reason`` that is null if valid."""
    validate_schema(snapshot, TRIPS_SCHEMA)
    trips = snapshot.select(TRIP_COLUMNS)
    window = SplitWindow(trips, [TRIP_ID], TRIP_COLUMNS[1:])
    timestamps = {
        "started_at": wall_clock_time("start_date"),
        "ended_at": wall_clock_time("end_date"),
    }
    return (
        window.add(trips, DataFrame.distinct, variants=group_sum(F.lit(1)))
        .withColumns(timestamps)
        .select(
            *TRIP_COLUMNS, *TIMESTAMP_COLUMNS, _reject_reason().alias("reject_reason")
        )
    )


def publish_validated(warehouse: Warehouse, snapshot: DataFrame) -> list[DataFrame]:
    """Overwrite the valid and quarantined trip tables, both partitioned by start month."""
    trips = validate_trips(snapshot).withColumn(
        "start_month", format_year_month(F.col("started_at"))
    )
    return warehouse.publish_routed(
        "trips_checked",
        trips,
        F.when(F.col("reject_reason").isNull(), VALID_TABLE).otherwise(
            QUARANTINE_TABLE
        ),
        {VALID_TABLE: [*TYPED_COLUMNS, "start_month"], QUARANTINE_TABLE: trips.columns},
        partition_by=["start_month"],
    )


def trip_validate_partition(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the newer snapshot's valid trips by month, and return both valid and rejected rows.

    Exact duplicates are dropped. ``reject_reason`` is the first failed check among 'no_id',
    'conflicting_id', 'bad_date', 'ends_before_start', 'bad_duration' and 'no_station'. Rejected
    rows go to a quarantine table with their raw values.
    """
    # Read the raw table: casting to the declared types would mask errors the job must reject.
    snapshot = load_raw_table(spark, data_dir, "trip_data_new")
    valid, quarantined = publish_validated(
        warehouse or Warehouse.fresh(spark), snapshot
    )
    all_trips = valid.unionByName(quarantined, allowMissingColumns=True)
    return all_trips.select(*TYPED_COLUMNS, "reject_reason")


def _reject_reason() -> Column:
    started_at, ended_at = map(F.col, TIMESTAMP_COLUMNS)
    start_station, end_station = [F.coalesce(name, F.lit("")) for name in STATION_PAIR]
    return (
        F.when(F.col(TRIP_ID).isNull(), "no_id")
        .when(F.col("variants") > 1, "conflicting_id")
        .when(started_at.isNull() | ended_at.isNull(), "bad_date")
        .when(ended_at < started_at, "ends_before_start")
        .when(F.coalesce("duration", F.lit(0)) < 1, "bad_duration")
        .when((start_station == "") | (end_station == ""), "no_station")
    )
