"""Build a star schema: a trip fact table and a station dimension with stable surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.functions.times import parse_local_date
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.skew import lookup, anti_join
from tallyhouse.operators.windows import add_global_row_number
from tallyhouse.plans.trips import STATION_PAIR, TRIP_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import load, load_snapshots
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Warehouse

DIMENSION_TABLE = "station_dimension"
FACT_TABLE = "trip_facts"
NO_STATION_KEY = 0
STATION_KEY_COLUMNS = [f"{name}_key" for name in STATION_PAIR]


def extend_dimension(
    warehouse: Warehouse, stations: DataFrame, trips: DataFrame
) -> DataFrame:
    """Assign a ``station_key`` to each station in either input, and return the published dimension.

    Existing stations keep their keys, and new ones get the next keys in name order. Attributes come
    from ``stations``, and are null for names that are missing from it.
    """
    if warehouse.has(DIMENSION_TABLE):
        existing = warehouse.read(DIMENSION_TABLE).select("station_key", "station")
    else:
        null_station_sql = (
            f"SELECT {NO_STATION_KEY}L AS station_key, NULL::string AS station"
        )
        existing = warehouse.spark.sql(null_station_sql)
    trip_stations = trips.select(F.explode(F.array(*STATION_PAIR)).alias("station"))
    names = trip_stations.union(stations.select("station")).distinct()
    max_key = existing.agg(F.max("station_key")).first()[0]
    with scratch_tables(warehouse.spark) as stage:
        new_stations = add_global_row_number(
            stage(anti_join(names, existing, ["station"])), ["station"], "place"
        )
        all_keys = existing.union(
            new_stations.select(max_key + F.col("place"), "station")
        )
        return warehouse.publish(
            DIMENSION_TABLE, lookup(all_keys, stations, ["station"], "left")
        )


def trip_facts(trips: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the trips with station names replaced by surrogate keys."""
    for name_column, key_column in zip(STATION_PAIR, STATION_KEY_COLUMNS):
        station_keys = dimension.select("station", "station_key").toDF(
            name_column, key_column
        )
        trips = lookup(trips, station_keys, [name_column], "left")
    return trips.select(
        [f"{name}_key" if name in STATION_PAIR else name for name in TRIP_COLUMNS]
    )


def validate_station_keys(facts: DataFrame, dimension: DataFrame) -> None:
    """Raise ``DataCheckError`` unless every foreign key matches exactly one dimension row."""
    fact_keys = facts.select(
        F.explode(F.array(*STATION_KEY_COLUMNS)).alias("station_key")
    ).distinct()
    unique_keys = count_by(dimension, ["station_key"], "rows").filter("rows = 1")
    if violation := anti_join(fact_keys, unique_keys, ["station_key"]).first():
        raise DataCheckError(
            f"station key {violation.station_key} does not have exactly one station"
        )


def load_star(warehouse: Warehouse, stations: DataFrame, trips: DataFrame) -> None:
    """Extend the dimension and overwrite the fact table. Existing facts stay valid throughout."""
    dimension = extend_dimension(warehouse, stations, trips)
    facts = warehouse.publish(FACT_TABLE, trip_facts(trips, dimension))
    validate_station_keys(facts, dimension)


def trip_star_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load both snapshots in order into the star schema, and return trips with stations and cities.

    Station names are matched exactly, including those missing from the station list. A null name
    maps to key 0.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    for snapshot in load_snapshots(spark, data_dir):
        load_star(warehouse, load(spark, data_dir, "stations"), snapshot)
    dimension = warehouse.read(DIMENSION_TABLE).select("station_key", "station", "city")
    trips = warehouse.read(FACT_TABLE)
    dim_columns = []
    for role in ("start", "end"):
        role_dim = dimension.toDF(*[f"{role}_{name}" for name in dimension.columns])
        trips = lookup(trips, role_dim, role_dim.columns[:1])
        dim_columns = dim_columns + role_dim.columns
    start_day = parse_local_date("start_date").alias("start_day")
    return trips.select(TRIP_ID, start_day, "duration", *dim_columns)
