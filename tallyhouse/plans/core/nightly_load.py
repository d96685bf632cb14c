"""Apply each night's trip revisions and store mutations to four tables exposed as SQL views."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.errors import InputChangedError
from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.counting import apply_count_deltas, count_by
from tallyhouse.operators.history import (
    fingerprint_snapshot,
    has_changed,
    build_history_rows,
)
from tallyhouse.operators.pruning import build_range_filter
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.core.command_line import build_job_parser, open_databases
from tallyhouse.plans.revisions.nightly import (
    REVISED_TRIPS_SCHEMA,
    batch_number,
    get_pending_load_dates,
)
from tallyhouse.plans.subscriptions.changes import (
    merge_mutations,
    open_current_notifications,
)
from tallyhouse.plans.trips import (
    HISTORY_SCHEMA,
    STATION_PAIR,
    SUMMARY_SCHEMA,
    TRACKED_COLUMNS,
    TRIP_ID,
)
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.datasets import SCHEMAS, conform_to_schema
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.scratch import materialize_partitioned, scratch_tables
from tallyhouse.sources.versioned_table import VersionedTable
from tallyhouse.sources.warehouse import Warehouse

INPUT_TABLES = (
    "trip_data_new",
    "trip_revisions",
    "userdata_entry",
    "userdata_mutations",
)
TOTALS_TABLE = "nightly_control_totals"
TOTALS_SCHEMA = (
    "load_date date, table_name string, row_count bigint, control_total bigint"
)
# The column summed for each table's control total.
CONTROL_AMOUNTS = {
    "trips": "duration",
    "trip_summary": "trips",
    "trip_history": "duration_new",
    "notifications": "enabled",
}


class NightlyLoad:
    """Maintains four target tables with an initial full load and nightly incremental loads.

    The tables are exposed as views, which are refreshed only after a whole batch is committed.
    Writes are idempotent per load date, so a failed batch can simply be rerun.
    """

    def __init__(self, source: Warehouse, target: Warehouse):
        """Open the tables, running the initial load from the source snapshot and dump if needed."""
        snapshot_df, self._revisions, dump_df, self._mutations = (
            conform_to_schema(source.read(name), SCHEMAS[name], source.name(name))
            for name in INPUT_TABLES
        )
        self._target = target
        base_dir = target.folder / "nightly"
        self._trips = MergeTable(
            base_dir / "trips", REVISED_TRIPS_SCHEMA, [TRIP_ID], "revision_id"
        )
        self._summary = VersionedTable(base_dir / "trip_summary", SUMMARY_SCHEMA)
        self._history = BatchTable(base_dir / "trip_history", HISTORY_SCHEMA)
        self._totals = BatchTable(base_dir / "control_totals", TOTALS_SCHEMA)
        self._notifications = open_current_notifications(
            base_dir / "notifications", dump_df
        )
        self._trips.create(snapshot_df)
        self._summary.replace(0, count_by(snapshot_df, STATION_PAIR, "trips"))

    def catch_up(self) -> DataFrame:
        """Process pending load dates in order, and return the control totals for all dates."""
        pending_dates = get_pending_load_dates(self._revisions, self._totals.has)
        if pending_dates and batch_number(pending_dates[0]) < self._summary.version():
            raise InputChangedError(
                f"the load of {pending_dates[0]} came after a later one was applied"
            )
        if pending_dates:
            self._run(pending_dates)
        else:
            self._expose()
        self._target.expose(TOTALS_TABLE, self._totals)
        return self._totals.read()

    def _run(self, load_dates: Sequence[date]) -> None:
        changes_df, replaced_df = self._trip_changes(load_dates)
        pending_mutations_df = self._mutations
        for load_date in load_dates:
            in_batch = F.col("load_date") == load_date
            is_before_cutoff = F.col("mutated_at") < F.lit(load_date).cast(
                "timestamp_ntz"
            )
            self._apply_revisions(
                load_date, changes_df.filter(in_batch), replaced_df.filter(in_batch)
            )
            merge_mutations(
                self._notifications,
                pending_mutations_df.filter(is_before_cutoff),
                batch_number(load_date),
            )
            pending_mutations_df = self._mutations.filter(~is_before_cutoff)
            self._expose()
            self._totals.append(
                batch_number(load_date), self._control_totals(load_date)
            )

    def _trip_changes(self, load_dates: Sequence[date]) -> tuple[DataFrame, DataFrame]:
        """Return the effective revisions and the rows they replace, partitioned by ``load_date``.

        All load dates share a single pass over the change feed and the stored trips.
        """
        unmerged_dates = [
            load_date
            for load_date in load_dates
            if not self._trips.has_merged(batch_number(load_date))
        ]
        revisions_df = self._revisions.filter(F.col("load_date").isin(unmerged_dates))
        range_filter = build_range_filter(revisions_df, TRIP_ID)
        # A trip has one row per load date here, so the window stays small however often it changes.
        trip_window = Window.partitionBy(TRIP_ID).orderBy("load_date")
        effective_df = self._trips.effective(
            revisions_df, range_filter, per="load_date"
        ).select(
            "*",
            F.lag("load_date").over(trip_window).isNull().alias("is_first"),
            F.lead("load_date").over(trip_window).alias("replaced_on"),
        )
        changes_df = materialize_partitioned(effective_df, "load_date")

        # A trip's first change replaces its stored rows; each later change replaces the previous.
        required_cols = list(dict.fromkeys([TRIP_ID, *TRACKED_COLUMNS, *STATION_PAIR]))
        first_changes_df = changes_df.filter("is_first").select(TRIP_ID, "load_date")
        superseded_df = changes_df.filter(
            ~F.col(IS_DELETE) & F.col("replaced_on").isNotNull()
        )
        replaced_feed_df = superseded_df.select(
            *required_cols, F.col("replaced_on").alias("load_date")
        )
        with scratch_tables(self._target.spark) as materialize_temp:
            stored_df = materialize_temp(
                self._trips.read(range_filter, first_changes_df.select(TRIP_ID)).select(
                    required_cols
                )
            )
            replaced_stored_df = lookup(
                stored_df, first_changes_df.hint("merge"), [TRIP_ID]
            )
            # Without the rebalance, every join task would sort by date and write a file per date.
            replaced_df = replaced_stored_df.unionByName(replaced_feed_df).hint(
                "rebalance", "load_date"
            )
            return changes_df, materialize_partitioned(replaced_df, "load_date")

    def _apply_revisions(
        self, load_date: date, changes_df: DataFrame, replaced_df: DataFrame
    ) -> None:
        batch_id = batch_number(load_date)
        upserts_df = changes_df.filter(~F.col(IS_DELETE))
        decrements_df = replaced_df.select(*STATION_PAIR, F.lit(-1).alias("trips"))
        increments_df = upserts_df.select(*STATION_PAIR, F.lit(1))
        counts_df = apply_count_deltas(
            self._summary.read(), decrements_df.union(increments_df), "trips"
        )
        self._summary.replace(batch_id, counts_df)

        # Both sides are the size of one batch, so a broadcast join would gain little.
        before_df = fingerprint_snapshot(replaced_df, TRIP_ID, TRACKED_COLUMNS)
        joined_df = lookup(before_df, upserts_df.hint("merge"), [TRIP_ID])
        updated_df = joined_df.filter(has_changed(TRIP_ID, TRACKED_COLUMNS))
        self._history.append(
            batch_id,
            build_history_rows(updated_df, TRIP_ID, TRACKED_COLUMNS, load_date),
        )
        # Commit trips last: the summary and history are derived from its pre-commit state.
        self._trips.commit(batch_id, changes_df)

    def _expose(self) -> None:
        tables = self._trips, self._summary, self._history, self._notifications
        for name, table in zip(CONTROL_AMOUNTS, tables):
            self._target.expose(name, table)

    def _control_totals(self, load_date: date) -> DataFrame:
        totals_dfs = [
            self._target.read(name).agg(
                F.lit(load_date).alias("load_date"),
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                sum_or_zero(F.col(amount_col).cast("bigint")).alias("control_total"),
            )
            for name, amount_col in CONTROL_AMOUNTS.items()
        ]
        return reduce(DataFrame.union, totals_dfs)


def warehouse_nightly_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the nightly load from both change feeds, and return the control totals per load date.

    Maintains ``trips``, ``trip_summary``, ``trip_history`` and ``notifications`` in a dedicated
    database. Each batch applies its load date's revisions and the mutations made before that date.
    """
    source = Warehouse.of_inputs(spark, data_dir, *INPUT_TABLES)
    return NightlyLoad(source, warehouse or Warehouse.fresh(spark)).catch_up()


def main(argv: Sequence[str] | None = None) -> None:
    options = build_job_parser(__doc__, database="nightly").parse_args(argv)
    totals_df = NightlyLoad(
        *open_databases(options, "nightly_load", *INPUT_TABLES)
    ).catch_up()
    totals_df.orderBy(F.desc("load_date"), "table_name").show()


if __name__ == "__main__":
    main()
