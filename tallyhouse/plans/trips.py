"""Shared constants, schemas and filters for the trip jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import without_pushdown
from tallyhouse.functions.times import wall_clock_time
from tallyhouse.sources.datasets import TRIPS_SCHEMA

TRIP_ID = "trip_id"
TRIP_COLUMNS = TRIPS_SCHEMA.names
# A change in any of these columns marks the trip as changed and produces a history row.
TRACKED_COLUMNS = ["start_date", "duration", "start_station"]
STATION_PAIR = ["start_station", "end_station"]
SUMMARY_SCHEMA = "start_station string, end_station string, trips bigint"
HISTORY_SCHEMA = (
    "trip_id bigint, start_date_new string, duration_new int, start_station_new string, "
    "record_date string, flag string, hash_key bigint, hash_key_new bigint"
)
# Capture dates of the two snapshots. Jobs use these as defaults and accept overrides.
BASE_SNAPSHOT_DATE = date(2024, 7, 1)
NEWER_SNAPSHOT_DATE = date(2024, 8, 1)


def filter_complete_routes(trips_df: DataFrame) -> DataFrame:
    """Return trips with non-null start and end stations."""
    return trips_df.filter(
        F.col("start_station").isNotNull() & F.col("end_station").isNotNull()
    )


def with_valid_start(trips_df: DataFrame) -> DataFrame:
    """Parse ``start_date`` into ``started_at`` and drop trips without a valid start date."""
    parsed_df = trips_df.withColumn(
        "started_at", without_pushdown(wall_clock_time("start_date"))
    )
    return parsed_df.filter(F.col("started_at").isNotNull())
