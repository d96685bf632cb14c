"""Streaming jobs for trips and trip revisions.

Each job stores its tables under one warehouse folder. Its result is registered in the catalog under
the job's name and refreshed after every micro-batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import without_pushdown
from tallyhouse.functions.times import hour_start, wall_clock_time
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.counting import apply_count_deltas, count_by
from tallyhouse.operators.history import snapshot_changes
from tallyhouse.operators.pruning import build_range_filter
from tallyhouse.operators.skew import semi_join
from tallyhouse.plans.trips import (
    HISTORY_SCHEMA,
    NEWER_SNAPSHOT_DATE,
    STATION_PAIR,
    SUMMARY_SCHEMA,
    TRACKED_COLUMNS,
    TRIP_ID,
)
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.block_index import BlockIndex
from tallyhouse.sources.datasets import REVISIONS_SCHEMA, TRIPS_SCHEMA, load
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.versioned_table import VersionedTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import Feed

SUMMARY_JOB = "stream_trip_summary"
HOURS_JOB = "stream_hourly_departures"
HISTORY_JOB = "stream_trip_history"
REVISED_JOB = "stream_revised_trip_summary"

STATION_HOUR_KEY = ["start_station", "hour_start"]
HOURS_SCHEMA = "start_station string, hour_start timestamp_ntz, departures bigint"
DEPARTURES_SCHEMA = "start_station string, hour_start timestamp_ntz, trip_id bigint"
CONTRIBUTIONS_SCHEMA = f"trip_id bigint, {SUMMARY_SCHEMA}, revision_id bigint"


def run_pair_counts_stream(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Maintain and return a table of trip counts per station pair.

    Running counts are held in Spark's streaming state, one row per pair, and each batch upserts
    the pairs that changed. Counts only increase, so the highest stored count is the latest.
    """
    folder = warehouse.folder / SUMMARY_JOB
    summary = MergeTable(
        folder / "summary", SUMMARY_SCHEMA, STATION_PAIR, sequence="trips"
    )

    def process_batch(updated_counts_df: DataFrame, batch_id: int) -> None:
        summary.upsert(batch_id, updated_counts_df)
        warehouse.expose(SUMMARY_JOB, summary)

    feed.run(
        count_by(feed.read(TRIPS_SCHEMA), STATION_PAIR, "trips"),
        process_batch,
        folder / "checkpoint",
    )
    return summary.read()


def run_hourly_departures_stream(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Maintain and return a table of distinct trip counts per station and event-time hour.

    Exact counts without a watermark require retaining every departure, so departures are stored
    in a table indexed by day instead of in executor memory. Each batch reads only the affected
    days and recounts only the affected station hours. Rows without a trip ID, station or valid
    start time go to ``rejects``.
    """
    folder = warehouse.folder / HOURS_JOB
    hourly_counts = MergeTable(
        folder / "hours", HOURS_SCHEMA, STATION_HOUR_KEY, sequence="departures"
    )
    day = F.col("hour_start").cast("date")
    departures = BlockIndex(folder / "departures", DEPARTURES_SCHEMA, day)
    rejects = BatchTable(folder / "rejects", TRIPS_SCHEMA)
    is_invalid = F.expr(
        " OR ".join(f"{name} IS NULL" for name in [*STATION_HOUR_KEY, TRIP_ID])
    )

    def process_batch(trips_df: DataFrame, batch_id: int) -> None:
        rejects.append(batch_id, trips_df.filter(is_invalid))
        with scratch_tables(folder.spark) as materialize:
            valid_df = materialize(
                trips_df.filter(~is_invalid).select(*STATION_HOUR_KEY, TRIP_ID)
            )
            existing_df = semi_join(
                departures.near(valid_df), valid_df, STATION_HOUR_KEY
            )
            departures.add(valid_df)
            deduplicated_df = valid_df.union(existing_df).distinct()
            hourly_counts.upsert(
                batch_id, count_by(deduplicated_df, STATION_HOUR_KEY, "departures")
            )
        warehouse.expose(HOURS_JOB, hourly_counts)
        warehouse.expose_batch(f"{HOURS_JOB}_rejects", rejects, batch_id)

    hour = without_pushdown(hour_start(wall_clock_time("start_date")))
    feed.run(
        feed.read(TRIPS_SCHEMA).withColumn("hour_start", hour),
        process_batch,
        folder / "checkpoint",
    )
    return hourly_counts.read()


def run_history_stream(
    feed: Feed,
    warehouse: Warehouse,
    base_df: DataFrame,
    record_date: date | None = None,
) -> DataFrame:
    """Append incoming trips that differ from the base snapshot to a history table and return it.

    Each batch reads only the ID ranges it contains, and small batches do not shuffle the snapshot.
    """
    folder = warehouse.folder / HISTORY_JOB
    history = BatchTable(folder / "history", HISTORY_SCHEMA)

    def process_batch(trips_df: DataFrame, batch_id: int) -> None:
        pruned_base_df = base_df.filter(build_range_filter(trips_df, TRIP_ID))
        with scratch_tables(folder.spark) as materialize:
            changes_df = snapshot_changes(
                pruned_base_df,
                trips_df,
                TRIP_ID,
                TRACKED_COLUMNS,
                record_date,
                materialize,
            )
            history.append(batch_id, changes_df)
        warehouse.expose_batch(HISTORY_JOB, history, batch_id)

    feed.run(
        feed.read(TRIPS_SCHEMA).select(TRIP_ID, *TRACKED_COLUMNS),
        process_batch,
        folder / "checkpoint",
    )
    return history.read()


def run_revised_counts_stream(
    feed: Feed, warehouse: Warehouse, snapshot_df: DataFrame
) -> DataFrame:
    """Apply incoming revisions to the snapshot's station-pair counts and return the result.

    A second table tracks each trip's contribution to the counts and its latest revision. A newer
    revision retracts that contribution and, unless it is a delete, adds one to its own pair.
    Contributions are sorted by trip ID, and each batch reads only the ID ranges it contains.
    """
    folder = warehouse.folder / REVISED_JOB
    contributions = MergeTable(
        folder / "shares",
        CONTRIBUTIONS_SCHEMA,
        [TRIP_ID],
        "revision_id",
        is_sorted=True,
    )
    summary = VersionedTable(folder / "summary", SUMMARY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        range_filter = build_range_filter(batch_df, TRIP_ID)
        with scratch_tables(folder.spark) as materialize:
            effective_df = materialize(contributions.effective(batch_df, range_filter))
            superseded_df = contributions.read(
                range_filter, effective_df.select(TRIP_ID)
            )
            retractions_df = superseded_df.select(
                *STATION_PAIR, (-F.col("trips")).alias("trips")
            )
            additions_df = effective_df.filter(~F.col(IS_DELETE)).select(
                *STATION_PAIR, "trips"
            )
            # Write the summary first: its deltas depend on the pre-merge contributions.
            summary.replace(
                batch_id + 1,
                apply_count_deltas(
                    summary.read(), retractions_df.union(additions_df), "trips"
                ),
            )
            contributions.commit(batch_id, effective_df)
        warehouse.expose(REVISED_JOB, summary)

    revisions_df = feed.read(REVISIONS_SCHEMA).select(
        "revision_id", IS_DELETE, TRIP_ID, *STATION_PAIR
    )
    revisable_df = snapshot_df.filter(F.col(TRIP_ID).isNotNull())
    contributions.create(count_by(revisable_df, [TRIP_ID, *STATION_PAIR], "trips"))
    summary.replace(0, count_by(snapshot_df, STATION_PAIR, "trips"))
    warehouse.expose(REVISED_JOB, summary)
    feed.run(
        revisions_df.withColumn("trips", F.lit(1)), process_batch, folder / "checkpoint"
    )
    return summary.read()


def stream_trip_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the station-pair summary from a feed, replaying the base snapshot by default."""
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(data_dir, "trip_data", warehouse.folder / SUMMARY_JOB)
    return run_pair_counts_stream(feed, warehouse)


def stream_hourly_departures(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Count departures per station and hour from a feed, replaying the newer snapshot by default.

    Each trip counts once per station and hour, even with duplicate or late-arriving records.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(
        data_dir, "trip_data_new", warehouse.folder / HOURS_JOB
    )
    return run_hourly_departures_stream(feed, warehouse)


def stream_trip_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
    record_date: date = NEWER_SNAPSHOT_DATE,
) -> DataFrame:
    """Append changed trips to the history table as the newer snapshot's files arrive.

    The final history matches a full rebuild from both snapshots.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(
        data_dir, "trip_data_new", warehouse.folder / HISTORY_JOB
    )
    return run_history_stream(
        feed, warehouse, load(spark, data_dir, "trip_data"), record_date
    )


def stream_revised_trip_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Apply a stream of revisions to the newer snapshot's station-pair summary.

    A corrected trip moves from its old pair to its new one, and pairs whose count drops to zero
    are deleted. A revision that arrives after a newer one for the same trip is ignored.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(
        data_dir, "trip_revisions", warehouse.folder / REVISED_JOB
    )
    return run_revised_counts_stream(
        feed, warehouse, load(spark, data_dir, "trip_data_new")
    )
