"""Refresh the nightly tables from one entry point, resuming where an earlier attempt stopped."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.core.command_line import build_job_parser, open_databases
from tallyhouse.plans.core.notifications import (
    DUMP_TABLE,
    NOTIFICATIONS_TABLE,
    build_notifications,
)
from tallyhouse.plans.core.trip_history import HISTORY_TABLE, build_history
from tallyhouse.plans.core.trip_summary import SUMMARY_TABLE, build_summary
from tallyhouse.plans.trips import NEWER_SNAPSHOT_DATE
from tallyhouse.sources.datasets import SNAPSHOT_TABLES
from tallyhouse.sources.warehouse import Warehouse

# Use an explicit logger name, since ``__name__`` is ``__main__`` when submitted as a script.
log = logging.getLogger("tallyhouse.refresh")

INPUT_TABLES = (*SNAPSHOT_TABLES, DUMP_TABLE)
BUILDERS: dict[str, Callable[[Warehouse, Warehouse, date], DataFrame]] = {
    SUMMARY_TABLE: lambda source, target, _: build_summary(
        source, target, mode="overwrite"
    ),
    HISTORY_TABLE: build_history,
    NOTIFICATIONS_TABLE: lambda source, target, _: build_notifications(source, target),
}
TABLES = tuple(BUILDERS)


def refresh(
    source: Warehouse, target: Warehouse, run_date: date, tables: Sequence[str] = TABLES
) -> list[str]:
    """Build the tables that are not yet complete for this run date, and return their names.

    A completion marker is written last, next to the table's data files. It belongs to that version
    of the table, so it can never mark another version as complete.
    """
    built_tables = []
    marker = f"_finished_{run_date.isoformat()}"
    for table in tables:
        if (table_path := target.location(table)) and (table_path / marker).exists():
            log.info("%s is already finished for %s", table, run_date)
            continue
        BUILDERS[table](source, target, run_date)
        (target.location(table) / marker).touch()
        built_tables.append(table)
    return built_tables


def row_counts(warehouse: Warehouse, tables: Sequence[str] = TABLES) -> DataFrame:
    """Return the ``row_count`` of each table."""
    counts = [
        warehouse.read(table).agg(
            F.lit(table).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in tables
    ]
    return reduce(DataFrame.union, counts)


def warehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date = NEWER_SNAPSHOT_DATE,
) -> DataFrame:
    """Simulate an interrupted and resumed refresh, and return each table's row count.

    The first run stops after the summary. The second run skips the completed summary and builds
    the other two tables.
    """
    source = Warehouse.of_inputs(spark, data_dir, *INPUT_TABLES)
    target = warehouse or Warehouse.fresh(spark)
    refresh(source, target, run_date, [SUMMARY_TABLE])
    refresh(source, target, run_date)
    return row_counts(target)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(__doc__, database="warehouse")
    parser.add_argument(
        "--jobs", nargs="+", choices=TABLES, default=TABLES, help="default: all"
    )
    parser.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    args = parser.parse_args(argv)
    source, target = open_databases(args, "warehouse_refresh", *INPUT_TABLES)
    refresh(source, target, args.run_date, args.jobs)
    row_counts(target, args.jobs).show()


if __name__ == "__main__":
    main()
