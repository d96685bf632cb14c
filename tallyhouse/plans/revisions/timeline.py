"""Trip revision history: SCD Type 2 versions, point-in-time summaries and change feed audits."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.skew import lookup
from tallyhouse.operators.versions import version_history
from tallyhouse.plans.trips import STATION_PAIR, TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import load
from tallyhouse.sources.warehouse import Warehouse


def validate_single_open_version(versions: DataFrame) -> None:
    """Raise `DataCheckError` if any trip has more than one open version."""
    open_versions = count_by(
        versions.filter(F.col("flag") == "1"), [TRIP_ID], "versions"
    )
    violation = open_versions.filter(F.col("versions") > 1).first()
    if violation:
        raise DataCheckError(
            f"trip {violation[TRIP_ID]} has {violation.versions} open versions"
        )


def trip_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each trip, with validity intervals and a current flag.

    The snapshot's state is version 1. A revision opens a new version only if it changes a tracked
    value, and a delete closes the open version.
    """
    versions = version_history(
        load(spark, data_dir, "trip_data_new"),
        load(spark, data_dir, "trip_revisions"),
        TRIP_ID,
        TRACKED_COLUMNS,
        sequence="revision_id",
        changed_at="changed_at",
    )
    published = (warehouse or Warehouse.fresh(spark)).publish("trip_versions", versions)
    validate_single_open_version(published)
    return published


def restated_summaries(
    snapshot: DataFrame, revisions: DataFrame, **state_filters: Column
) -> DataFrame:
    """Count trips per station pair in several states, each defined by a filter on the revisions.

    A state is the snapshot with the matching revisions applied. Each state produces one count
    column, and all are computed in a single pass over the snapshot.
    """
    revision = F.struct("revision_id", IS_DELETE, *STATION_PAIR)
    latest_revisions = revisions.groupBy(TRIP_ID).agg(
        *[
            F.max(F.when(condition, revision)).alias(state)
            for state, condition in state_filters.items()
        ]
    )
    snapshot_rows = lookup(snapshot, latest_revisions, [TRIP_ID], "left").select(
        *STATION_PAIR, *[F.col(state).isNull().alias(state) for state in state_filters]
    )
    revision_structs = [
        F.struct(
            *[F.col(state)[name].alias(name) for name in STATION_PAIR],
            *[
                (~F.col(state)[IS_DELETE] & F.lit(name == state)).alias(name)
                for name in state_filters
            ],
        )
        for state in state_filters
    ]
    return (
        snapshot_rows.unionByName(
            latest_revisions.select(F.inline(F.array(*revision_structs)))
        )
        .groupBy(STATION_PAIR)
        .agg(*[F.count_if(state).alias(state) for state in state_filters])
        .filter(sum(map(F.col, state_filters)) > 0)
    )


def trip_summary_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2024, 8, 5)
) -> DataFrame:
    """Compute the trip summary as of a past day, by both load date and commit time.

    ``trips_known`` applies the revisions loaded on or before that day. ``trips_actual`` applies
    those committed before the start of that day, regardless of when they were loaded.
    """
    return restated_summaries(
        load(spark, data_dir, "trip_data_new"),
        load(spark, data_dir, "trip_revisions"),
        trips_known=F.col("load_date") <= day,
        trips_actual=F.col("changed_at") < F.lit(day).cast("timestamp_ntz"),
    )


def revision_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late-arriving and out-of-order revisions per load date.

    ``delivered`` counts all rows; the other counts are deduplicated. A revision is ``late`` if it
    was loaded more than a day after its commit, and ``stale`` if an earlier load contained a newer
    revision of the same trip.
    """
    trip_load_key = [TRIP_ID, "load_date"]
    lag_days = F.datediff("load_date", F.col("changed_at").cast("date"))
    feed = load(spark, data_dir, "trip_revisions").withColumn("lag", lag_days)
    # Pre-aggregate per trip and load date to keep windows small even for heavily revised trips.
    latest_per_load = feed.groupBy(trip_load_key).agg(
        F.max("revision_id").alias("newest")
    )
    window = Window.partitionBy(TRIP_ID).orderBy("load_date")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_latest = latest_per_load.select(
        *trip_load_key, F.max("newest").over(window).alias("newest_before")
    )
    delivery_counts = count_by(
        feed, ["revision_id", *trip_load_key, IS_DELETE, "lag"], "deliveries"
    )
    return (
        lookup(delivery_counts, prior_latest, trip_load_key)
        .groupBy("load_date")
        .agg(
            F.sum("deliveries").alias("delivered"),
            F.count("*").alias("revisions"),
            F.count_if(IS_DELETE).alias("deletes"),
            F.count_if(F.col("lag") > 1).alias("late"),
            F.count_if(F.col("revision_id") < F.col("newest_before")).alias("stale"),
            F.max("lag").alias("max_lag_days"),
        )
    )
