"""Snapshot diffs that cover changes beyond those recorded in the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.snapshots import (
    change_counts,
    field_changes,
    rekey_matches,
    snapshot_diff,
)
from tallyhouse.plans.trips import TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import load_snapshots

# Natural key of a trip: a bike cannot leave the same station twice in the same minute.
RIDE_IDENTITY_COLUMNS = ["start_date", "start_station", "bike_id"]


def trip_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every trip that was inserted, deleted, updated or edited only in untracked columns.

    Each trip is compared as a set of distinct rows, so exact duplicates have no effect. Rows with
    a null id are ignored.
    """
    return snapshot_diff(*load_snapshots(spark, data_dir), TRIP_ID, TRACKED_COLUMNS)


def trip_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes per trip with old and new values, excluding ambiguous ids.

    An id is ambiguous if either snapshot has conflicting rows for it. Values are cast to strings.
    """
    return field_changes(*load_snapshots(spark, data_dir), TRIP_ID)


def trip_rekey_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rekeyed trips by matching apparent deletes to apparent inserts on the natural key.

    The natural key is the start date, start station and bike. A match ``is_unambiguous`` if
    neither of its ids has another match.
    """
    return rekey_matches(
        *load_snapshots(spark, data_dir), TRIP_ID, RIDE_IDENTITY_COLUMNS
    )


def trip_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per start station and tracked field, with their net effect on ride time.

    Every base row is compared with every newer row of its id, under the base row's station.
    ``net_seconds`` sums newer minus older duration where both are known.
    """
    older, newer = load_snapshots(spark, data_dir)
    counts = change_counts(
        older, newer, TRIP_ID, TRACKED_COLUMNS, by="start_station", amount="duration"
    )
    return counts.select(
        "start_station",
        "compared",
        "changed",
        F.col("start_date_changes").alias("date_changes"),
        "duration_changes",
        F.col("start_station_changes").alias("station_changes"),
        (F.col("changed") / F.col("compared")).alias("changed_share"),
        F.col("net_change").alias("net_seconds"),
    )
