"""Tests for loading input tables whose files differ from the declared schema."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.plans.core.trip_summary import trip_summary_create
from tallyhouse.sources.datasets import TRIPS_SCHEMA, load, table_path
from tests.support.tables import assert_same_rows


@pytest.fixture
def trips(spark, odd):
    return load(spark, odd.dir, "trip_data")


def test_missing_column_raises_instead_of_reading_as_null(spark, trips, tmp_path):
    trips.drop("end_station").write.parquet(table_path(tmp_path, "trip_data"))
    with pytest.raises(SchemaMismatchError, match="end_station"):
        load(spark, tmp_path, "trip_data")
    with pytest.raises(SchemaMismatchError, match="end_station"):
        trip_summary_create(spark, tmp_path)


def test_accepts_spaces_in_column_names_wider_types_and_extra_columns(
    spark, odd, trips, tmp_path
):
    widened_df = trips.withColumns(
        {"duration": F.col("duration").cast("bigint"), "note": F.lit("")}
    )
    headers = [name.replace("_", " ").title() for name in widened_df.columns]
    widened_df.toDF(*headers).write.parquet(table_path(tmp_path, "trip_data"))
    loaded_df = load(spark, tmp_path, "trip_data")
    assert loaded_df.schema == TRIPS_SCHEMA
    assert_same_rows(loaded_df, odd.rows("trip_data"))
    assert trip_summary_create(spark, tmp_path).columns == [
        "Start Station",
        "End Station",
        "trips",
    ]


def test_reads_all_input_partitions_through_catalog(spark, trips, tmp_path):
    trips.write.partitionBy("bike_id").parquet(table_path(tmp_path, "trip_data"))
    assert (
        trip_summary_create(spark, tmp_path).agg(F.sum("trips")).first()[0]
        == trips.count()
    )
