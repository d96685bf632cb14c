"""Station operations reports: bike balance, relocations, trip durations and unmatched names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_name
from tallyhouse.functions.times import parse_local_date
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.windows import SplitWindow, previous
from tallyhouse.plans.trips import STATION_PAIR, TRIP_ID, with_valid_start
from tallyhouse.sources.datasets import load

DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and day, with the cumulative net flow of bikes.

    Each trip endpoint is counted if its own station and date are valid. ``net_flow`` is arrivals
    minus departures, and ``running_net`` is its running total through that day.
    """
    movements = [
        F.struct(
            F.col(f"{endpoint}_station").alias("station"),
            parse_local_date(f"{endpoint}_date").alias("trip_day"),
            F.lit(endpoint == "end").alias("arrives"),
        )
        for endpoint in ("start", "end")
    ]
    # The window runs on daily aggregates, so each station's partition has at most one row per day.
    cumulative_window = Window.partitionBy("station").orderBy("trip_day")
    return (
        load(spark, data_dir, "trip_data_new")
        .select(F.inline(F.array(*movements)))
        .dropna()
        .groupBy("station", "trip_day")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(cumulative_window))
    )


def bike_relocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bike relocations per station pair.

    A bike was relocated if it ended a trip at ``from_station`` and started its next at a different
    ``to_station``. ``bikes`` counts the distinct bikes relocated. Duplicate rows count once.
    """
    sort_columns = ["started_at", TRIP_ID, *STATION_PAIR]
    trips = load(spark, data_dir, "trip_data_new")
    trips_with_ids = trips.filter(
        F.col("bike_id").isNotNull() & F.col(TRIP_ID).isNotNull()
    )
    valid_trips = with_valid_start(trips_with_ids).select("bike_id", *sort_columns)
    window = SplitWindow(valid_trips, ["bike_id"], sort_columns)
    with_previous = window.add(
        valid_trips, DataFrame.distinct, last=previous(TRIP_ID, "end_station")
    )
    previous_end = F.col("last.end_station")
    current_start = F.col("start_station")
    return (
        with_previous.filter(
            (F.col("last")[TRIP_ID] != F.col(TRIP_ID)) & (previous_end != current_start)
        )
        .groupBy(previous_end.alias("from_station"), current_start.alias("to_station"))
        .agg(
            F.count("*").alias("relocations"),
            F.count_distinct("bike_id").alias("bikes"),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride-time percentiles per start station, and overall under a null station.

    Only positive durations count. Each estimate is a duration that occurs, within 0.1% of the true
    rank.
    """
    trips = load(spark, data_dir, "trip_data_new")
    valid_trips = trips.filter(
        F.col("start_station").isNotNull() & (F.col("duration") > 0)
    )
    estimates = F.percentile_approx(
        "duration", [*DURATION_QUANTILES.values()], QUANTILE_ACCURACY
    )
    quantile_columns = [
        F.col("estimates")[i].alias(name) for i, name in enumerate(DURATION_QUANTILES)
    ]
    return (
        valid_trips.rollup("start_station")
        .agg(F.count("*").alias("trips"), estimates.alias("estimates"))
        .select("start_station", "trips", *quantile_columns)
    )


def unknown_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station names used in trips but missing from the station table, with likely matches.

    Such trips have no city or coordinates in any report. ``mentions`` counts occurrences as both
    start and end station. ``likely_station`` is the station whose name matches after normalizing
    case, whitespace and Unicode form.
    """
    stations = load(spark, data_dir, "stations")
    trips = load(spark, data_dir, "trip_data_new")
    station_names = trips.select(
        F.explode(F.array(*STATION_PAIR)).alias("name")
    ).dropna()
    name_counts = count_by(station_names, ["name"], "mentions")
    unmatched = name_counts.join(
        stations, F.col("name") == F.col("station"), "left_anti"
    )
    by_normalized_name = stations.withColumn(
        "folded", fold_name(F.col("station"))
    ).groupBy("folded")
    return (
        unmatched.withColumn("folded", fold_name(F.col("name")))
        .join(
            by_normalized_name.agg(F.min("station").alias("likely_station")),
            "folded",
            "left",
        )
        .drop("folded")
    )
