"""Rebuild the table of trips whose tracked values changed between two snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import with_snake_case_names
from tallyhouse.operators.history import preview_changes, snapshot_changes
from tallyhouse.plans.core.command_line import build_job_parser, open_databases
from tallyhouse.plans.trips import NEWER_SNAPSHOT_DATE, TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import SNAPSHOT_TABLES, load_snapshots
from tallyhouse.sources.warehouse import PUBLISH_MODES, Warehouse

HISTORY_TABLE = "trip_history"
PREVIEW_ROWS = 25


def build_history_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    run_date: date | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Normalize column names to snake_case, diff the two snapshots, and return the history rows.

    If ``limit`` is set, only the first ``limit`` rows of each snapshot in sort order are compared.
    """
    snapshots = [with_snake_case_names(df) for df in (old_df, new_df)]
    if limit is not None:
        return preview_changes(*snapshots, TRIP_ID, TRACKED_COLUMNS, limit, run_date)
    return snapshot_changes(*snapshots, TRIP_ID, TRACKED_COLUMNS, run_date)


def build_history(
    source: Warehouse,
    target: Warehouse,
    run_date: date | None = None,
    mode: str = "overwrite",
    limit: int | None = None,
    table: str = HISTORY_TABLE,
) -> DataFrame:
    """Write the changes from ``trip_data`` to ``trip_data_new``. ``run_date`` defaults to today."""
    with source.as_current():
        old_df, new_df = map(source.spark.table, SNAPSHOT_TABLES)
    return target.publish(
        table, build_history_changes(old_df, new_df, run_date, limit), mode
    )


def trip_history_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = NEWER_SNAPSHOT_DATE,
) -> DataFrame:
    """Overwrite the history table with the trips that changed between the two snapshots.

    Only start date, duration and start station are tracked, and only updates are reported. For
    inserts, deletes and changes to other columns, see ``trip_snapshot_diff``.
    """
    source = Warehouse.of_inputs(spark, data_dir, *SNAPSHOT_TABLES)
    return build_history(source, warehouse or Warehouse.fresh(spark), run_date)


def trip_history_preview(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the diff on the first few rows of each snapshot in sort order, without writing.

    The result is always a subset of the full diff.
    """
    changes = build_history_changes(*load_snapshots(spark, data_dir), limit=rows)
    return changes.select(TRIP_ID, *[f"{name}_new" for name in TRACKED_COLUMNS])


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(__doc__)
    parser.add_argument("--table", default=HISTORY_TABLE, help="default: %(default)s")
    parser.add_argument("--run-date", type=date.fromisoformat, help="default: today")
    parser.add_argument("--mode", choices=PUBLISH_MODES, default="overwrite")
    parser.add_argument(
        "--limit", type=int, help="compare only this many rows of each snapshot"
    )
    args = parser.parse_args(argv)
    source, target = open_databases(args, HISTORY_TABLE, *SNAPSHOT_TABLES)
    build_history(source, target, args.run_date, args.mode, args.limit, args.table)


if __name__ == "__main__":
    main()
