"""Test the star schema's trip fact table and station dimension."""

import pytest

from tallyhouse.errors import DataCheckError
from tallyhouse.plans.loading import star
from tests.support.tables import collect_as_dicts, assert_same_rows
from tests.support.trip_model import started_at


def get_station_names(trips):
    return {
        trip[column] for trip in trips for column in ("start_station", "end_station")
    }


def test_trips_reference_stable_station_surrogate_keys(spark, tables, warehouse):
    result_df = star.trip_star_load(spark, tables.dir, warehouse)
    dimension = collect_as_dicts(warehouse.read(star.DIMENSION_TABLE))
    keys = {row["station"]: row["station_key"] for row in dimension}
    cities = {row["station"]: row["city"] for row in tables.rows("stations")}
    trips = tables.rows("trip_data_new")

    initial_stations = {None, *cities, *get_station_names(tables.rows("trip_data"))}
    assert keys.keys() == initial_stations | get_station_names(trips) and len(
        set(keys.values())
    ) == len(dimension)
    assert keys[None] == 0 and sorted(keys[name] for name in initial_stations) == list(
        range(len(initial_stations))
    )

    def build_expected_row(trip):
        row = {
            name: trip[name]
            for name in ("trip_id", "duration", "start_station", "end_station")
        }
        for prefix in ("start", "end"):
            name = trip[f"{prefix}_station"]
            row |= {
                f"{prefix}_station_key": keys[name],
                f"{prefix}_city": cities.get(name),
            }
        return row | {"start_day": started_at(trip) and started_at(trip).date()}

    assert_same_rows(result_df, map(build_expected_row, trips))


def test_star_load_is_idempotent(spark, odd, warehouse):
    first_run_rows = collect_as_dicts(star.trip_star_load(spark, odd.dir, warehouse))
    assert_same_rows(star.trip_star_load(spark, odd.dir, warehouse), first_run_rows)


@pytest.mark.parametrize("keys", [[1], [1, 2, 2]], ids=["missing", "shared"])
def test_rejects_missing_or_duplicate_dimension_key(spark, keys):
    facts_df = spark.createDataFrame([(1, 2)], star.STATION_KEY_COLUMNS)
    with pytest.raises(DataCheckError, match="key 2"):
        star.validate_station_keys(
            facts_df, spark.createDataFrame(zip(keys), ["station_key"])
        )
