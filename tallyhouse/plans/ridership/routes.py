"""Route-level reports, where a route is a directed pair of stations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.text import fold_name
from tallyhouse.functions.times import format_year_month, wall_clock_time
from tallyhouse.operators.counting import (
    count_by,
    find_heavy_hitters,
    most_frequent_first,
    top_n_per_group,
)
from tallyhouse.operators.quantiles import MEDIAN, exact_statistics
from tallyhouse.operators.snapshots import union_snapshots, count_by_snapshot
from tallyhouse.operators.windows import add_global_row_number
from tallyhouse.plans.trips import STATION_PAIR, filter_complete_routes
from tallyhouse.sources.datasets import load, load_snapshots
from tallyhouse.sources.scratch import materialize

UNKNOWN = "(none)"


def trip_summary_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per station pair after normalizing the station names.

    Case, whitespace and Unicode form are normalized, and an empty name becomes null. ``spellings``
    counts the raw pairs merged into each row.
    """
    raw_counts = count_by(load(spark, data_dir, "trip_data_new"), STATION_PAIR, "trips")
    normalized = raw_counts.withColumns(
        {name: fold_name(F.col(name)) for name in STATION_PAIR}
    )
    return normalized.groupBy(STATION_PAIR).agg(
        F.sum("trips").alias("trips"), F.count("*").alias("spellings")
    )


def top_routes(spark: SparkSession, data_dir: str, top_n: int = 100) -> DataFrame:
    """Return the newer snapshot's top routes, with their trip count and rank in the base snapshot.

    Routes are ranked by trip count, with ties broken by station names. ``old_place`` is null for
    routes missing from the base snapshot.
    """
    counts = materialize(
        count_by_snapshot(
            filter_complete_routes(union_snapshots(*load_snapshots(spark, data_dir))),
            STATION_PAIR,
        )
    )
    routes = counts.withColumnsRenamed({"new_rows": "trips", "old_rows": "old_trips"})
    sort_order = most_frequent_first(STATION_PAIR, "trips")
    old_trips = F.col("old_trips")
    busiest_routes = routes.filter(F.col("trips") > 0).orderBy(sort_order).limit(top_n)

    # Routes with fewer old trips than every top route cannot affect the top routes' old ranks.
    [min_old_trips] = busiest_routes.filter(old_trips > 0).agg(F.min(old_trips)).first()
    candidates = routes.filter(old_trips >= F.lit(min_old_trips)).withColumn(
        "old_order", -old_trips
    )
    old_ranks = add_global_row_number(
        candidates, ["old_order", *STATION_PAIR], "old_place"
    )
    # The unpartitioned window is safe because it receives at most top_n rows.
    return (
        busiest_routes.withColumn(
            "place", F.row_number().over(Window.orderBy(sort_order))
        )
        .join(old_ranks.select(*STATION_PAIR, "old_place"), STATION_PAIR, "left")
        .select("place", *STATION_PAIR, "trips", "old_place", "old_trips")
    )


def top_destinations_per_station(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Give each start station's most frequent destinations, with their share of its trips."""
    routes = count_by(
        filter_complete_routes(load(spark, data_dir, "trip_data_new")),
        STATION_PAIR,
        "trips",
    )
    station_key = ["start_station"]
    totals = routes.groupBy(station_key).agg(F.sum("trips").alias("departures"))
    top_destinations = top_n_per_group(
        routes, station_key, most_frequent_first(["end_station"], "trips"), top_n
    )
    share = (F.col("trips") / F.col("departures")).alias("share")
    return top_destinations.join(totals, station_key).select(
        *station_key, "place", "end_station", "trips", share
    )


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, median, 90th percentile, max and mean trip duration per route.

    Only positive durations are included. Percentiles are observed values, never interpolated.
    """
    valid_trips = filter_complete_routes(load(spark, data_dir, "trip_data_new")).filter(
        F.col("duration") > 0
    )
    quantiles = {"median": MEDIAN, "p90": Fraction(9, 10)}
    duration_columns = [
        F.col(name).alias(f"{name}_seconds")
        for name in ("min", *quantiles, "max", "mean")
    ]
    duration_stats = exact_statistics(valid_trips, STATION_PAIR, "duration", quantiles)
    return duration_stats.select(
        *STATION_PAIR, F.col("count").alias("trips"), *duration_columns
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter routes that exceed the given share of all trips, using bounded memory.

    A fixed-size sketch prunes most routes, and only the remaining candidates are counted. The
    returned estimates are therefore exact.
    """
    trips = filter_complete_routes(load(spark, data_dir, "trip_data_new"))
    return find_heavy_hitters(trips, STATION_PAIR, share, "estimated_trips")


def city_pair_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip counts and duration by month and city pair, with subtotals and a grand total.

    An unknown month or city is reported as '(none)', since null marks a rolled-up column.
    """
    trips = load(spark, data_dir, "trip_data_new")
    stations = load(spark, data_dir, "stations")
    for endpoint in ("start", "end"):
        cities = stations.selectExpr(
            f"station AS {endpoint}_station", f"city AS {endpoint}_city"
        )
        trips = trips.join(cities, f"{endpoint}_station", "left")
    dimensions = ["trip_month", "start_city", "end_city"]
    total_duration = sum_or_zero(F.greatest("duration", F.lit(0)))
    # Pre-aggregate at the finest grain so the rollup does not copy every trip once per level.
    pre_aggregated = (
        trips.withColumn("trip_month", format_year_month(wall_clock_time("start_date")))
        .groupBy(dimensions)
        .agg(F.count("*").alias("trips"), total_duration.alias("total_seconds"))
        .fillna(UNKNOWN, dimensions)
    )
    totals = [F.sum(name).alias(name) for name in ("trips", "total_seconds")]
    rolled_up = pre_aggregated.rollup(dimensions).agg(
        F.bit_count(F.grouping_id()).alias("rollup_level"), *totals
    )
    return rolled_up.select("rollup_level", *dimensions, "trips", "total_seconds")
