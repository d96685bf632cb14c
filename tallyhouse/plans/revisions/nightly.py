"""Apply revisions incrementally by load date. A rerun resumes at the first uncommitted load."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.change_feed import IS_DELETE, get_latest_per_key
from tallyhouse.operators.history import (
    fingerprint,
    fingerprint_snapshot,
    has_changed,
    build_history_rows,
)
from tallyhouse.operators.pruning import build_range_filter
from tallyhouse.operators.skew import lookup, semi_join
from tallyhouse.plans.trips import HISTORY_SCHEMA, TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.datasets import REVISIONS_SCHEMA, TRIPS_SCHEMA, load
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Warehouse

REVISED_TRIPS_SCHEMA = StructType(
    [*TRIPS_SCHEMA.fields, REVISIONS_SCHEMA["revision_id"]]
)


def get_pending_load_dates(
    revisions: DataFrame, is_committed: Callable[[int], bool]
) -> list[date]:
    """Return the load dates whose batches are not yet committed, in ascending order."""
    load_dates = sorted(
        row.load_date for row in revisions.select("load_date").distinct().collect()
    )
    return [
        load_date
        for load_date in load_dates
        if not is_committed(batch_number(load_date))
    ]


def get_latest_revisions_per_load(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each trip and load date."""
    return get_latest_per_key(revisions, [TRIP_ID, "load_date"], "revision_id")


def batch_number(load_date: date) -> int:
    """Return the batch number for a load date as YYYYMMDD, such as 20240802."""
    return load_date.year * 10_000 + load_date.month * 100 + load_date.day


def open_current_trips(warehouse: Warehouse) -> MergeTable:
    """Open the current trip table. ``revision_id`` is null for unrevised snapshot rows."""
    return MergeTable(
        warehouse.folder / "trips_current",
        REVISED_TRIPS_SCHEMA,
        [TRIP_ID],
        "revision_id",
    )


def merge_loads(table: MergeTable, revisions: DataFrame) -> None:
    """Commit one merge per pending load date. All merges share a single shuffle."""
    pending_dates = get_pending_load_dates(revisions, table.has_merged)
    if not pending_dates:
        return
    with scratch_tables(revisions.sparkSession) as stage:
        changes = stage(
            get_latest_revisions_per_load(
                revisions.filter(F.col("load_date").isin(pending_dates))
            )
        )
        for load_date in pending_dates:
            table.commit(
                batch_number(load_date), changes.filter(F.col("load_date") == load_date)
            )


def trip_revisions_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each nightly load's inserts, updates and deletes into the current trip table.

    The table is initialized from the newer snapshot. For each revised trip, the highest
    ``revision_id`` wins regardless of load date. Other snapshot rows are unchanged, including
    duplicates.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    table = open_current_trips(warehouse)
    table.create(load(spark, data_dir, "trip_data_new"))
    merge_loads(table, load(spark, data_dir, "trip_revisions"))
    warehouse.expose("trips_current", table)
    return table.read()


def open_nightly_history(warehouse: Warehouse) -> BatchTable:
    """Open the history table, which holds one batch per load date."""
    return BatchTable(warehouse.folder / "trip_history_nightly", HISTORY_SCHEMA)


def get_revisions_for_affected_trips(
    revisions: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Return all revisions of the trips that were revised on the given load dates."""
    incoming = revisions.filter(F.col("load_date").isin(load_dates))
    return semi_join(
        revisions.filter(build_range_filter(incoming, TRIP_ID)), incoming, [TRIP_ID]
    )


def get_effective_revisions(revisions: DataFrame) -> DataFrame:
    """Return the upsert that takes effect for each trip and load date, if any.

    ``before`` is the previously effective revision, or null if no earlier load revised the trip.
    """
    projected = revisions.select(
        "revision_id", "load_date", IS_DELETE, TRIP_ID, *TRACKED_COLUMNS
    )
    # Deduplicating per trip and load date keeps the window small, even for heavily revised trips.
    latest_per_load = get_latest_revisions_per_load(projected)
    window = Window.partitionBy(TRIP_ID).orderBy("load_date")
    state = F.struct(
        "revision_id",
        IS_DELETE,
        fingerprint(TRIP_ID, TRACKED_COLUMNS).alias("hash_key"),
    )
    previous_state = F.max(state).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.col("before").isNull() | (
        F.col("revision_id") > F.col("before.revision_id")
    )
    return latest_per_load.withColumn("before", previous_state).filter(
        is_newer & ~F.col(IS_DELETE)
    )


def build_load_history_rows(snapshot: DataFrame, upserts: DataFrame) -> DataFrame:
    """Build history rows, dated by load, by diffing `get_effective_revisions` against prior rows."""
    first_revisions = upserts.filter(F.col("before").isNull())
    snapshot_pairs = lookup(
        fingerprint_snapshot(snapshot, TRIP_ID, TRACKED_COLUMNS),
        first_revisions,
        [TRIP_ID],
    )
    later_revisions = upserts.filter(~F.col("before")[IS_DELETE])
    pairs = snapshot_pairs.unionByName(
        later_revisions.withColumn("hash_key", F.col("before.hash_key"))
    )
    changed = pairs.filter(has_changed(TRIP_ID, TRACKED_COLUMNS))
    return build_history_rows(changed, TRIP_ID, TRACKED_COLUMNS, F.col("load_date"))


def append_loads(
    history: BatchTable, snapshot: DataFrame, revisions: DataFrame
) -> None:
    """Append each pending load date's changes to the history table in a separate commit.

    All pending loads are computed in a single pass over only the affected trips.
    """
    pending_dates = get_pending_load_dates(revisions, history.has)
    if not pending_dates:
        return
    if history.batches():
        revisions = get_revisions_for_affected_trips(revisions, pending_dates)
    with scratch_tables(snapshot.sparkSession) as stage:
        upserts = stage(
            get_effective_revisions(revisions).filter(
                F.col("load_date").isin(pending_dates)
            )
        )
        snapshot = snapshot.filter(build_range_filter(upserts, TRIP_ID))
        changes = stage(
            build_load_history_rows(snapshot, upserts).hint("rebalance", "record_date")
        )
        for load_date in pending_dates:
            batch_changes = changes.filter(
                F.col("record_date") == load_date.isoformat()
            )
            history.append(batch_number(load_date), batch_changes)


def trip_history_append(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally append each nightly load's changed trips to the history table.

    Inserts, deletes, duplicate deliveries and stale out-of-order revisions add no rows.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    history = open_nightly_history(warehouse)
    snapshot = load(spark, data_dir, "trip_data_new")
    append_loads(history, snapshot, load(spark, data_dir, "trip_revisions"))
    warehouse.expose("trip_history_nightly", history)
    return history.read()
