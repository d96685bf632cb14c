"""Create the table of trips per pair of start and end station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.columns import resolve_column_name
from tallyhouse.operators.counting import count_by, most_frequent_first
from tallyhouse.plans.core.command_line import build_job_parser, open_databases
from tallyhouse.plans.trips import STATION_PAIR
from tallyhouse.sources.warehouse import PUBLISH_MODES, Warehouse

SUMMARY_TABLE = "trip_summary"


def count_trips_by_station_pair(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per directed station pair, preserving the source column names.

    Rows are not deduplicated, station names are matched exactly, and nulls form their own group.
    """
    return count_by(
        trips, [resolve_column_name(trips, name) for name in STATION_PAIR], "trips"
    )


def build_summary(
    source: Warehouse,
    target: Warehouse,
    mode: str = "error",
    table: str = SUMMARY_TABLE,
) -> DataFrame:
    """Write the summary of ``trip_data``, and return it sorted by descending trip count.

    By default an existing summary is left untouched and the job fails. Tables do not preserve row
    order, so sorting happens on read to avoid adding a shuffle to the write.
    """
    summary = target.publish(
        table, count_trips_by_station_pair(source.read("trip_data")), mode
    )
    return summary.orderBy(most_frequent_first(summary.columns[:2], "trips"))


def trip_summary_create(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the summary table of trip counts per station pair, and return it most frequent first.

    The job fails without making changes if the table already exists.
    """
    source = Warehouse.of_inputs(spark, data_dir, "trip_data")
    return build_summary(source, warehouse or Warehouse.fresh(spark))


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(__doc__)
    parser.add_argument("--table", default=SUMMARY_TABLE, help="default: %(default)s")
    parser.add_argument(
        "--mode", choices=PUBLISH_MODES, default="error", help="default: error"
    )
    args = parser.parse_args(argv)
    source, target = open_databases(args, SUMMARY_TABLE, "trip_data")
    build_summary(source, target, args.mode, args.table)


if __name__ == "__main__":
    main()
