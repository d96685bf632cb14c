"""A persisted fingerprint index for change detection without retaining the base snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import portable_fingerprint
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.trips import TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import load
from tallyhouse.sources.warehouse import Warehouse

INDEX_TABLE = "trip_fingerprints"
INDEX_KEY = [TRIP_ID, "fingerprint"]


def build_portable_index(trips: DataFrame) -> DataFrame:
    """Return the ``row_count`` per trip id and portable ``fingerprint`` of the tracked values."""
    return count_by(_fingerprint_tracked_values(trips), INDEX_KEY, "row_count")


def find_missing_from_index(trips: DataFrame, index: DataFrame) -> DataFrame:
    """Return the distinct (id, tracked values) tuples missing from a `build_portable_index` table.

    ``change_type`` is 'updated' if the id exists in the index, and 'inserted' otherwise.
    """
    unmatched = lookup(
        _fingerprint_tracked_values(trips),
        index.select(INDEX_KEY),
        INDEX_KEY,
        "left_anti",
    )
    indexed_ids = (
        index.select(TRIP_ID).distinct().withColumn("change_type", F.lit("updated"))
    )
    changes = lookup(
        unmatched.drop("fingerprint").distinct(), indexed_ids, [TRIP_ID], "left"
    )
    return changes.fillna({"change_type": "inserted"})


def trip_fingerprint_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish fingerprints of the base snapshot so that changes can be detected without it.

    Fingerprints are MD5 hashes of plain text, so they can also be computed outside Spark.
    """
    index = build_portable_index(load(spark, data_dir, "trip_data"))
    return (warehouse or Warehouse.fresh(spark)).publish(INDEX_TABLE, index)


def trip_changes_since_index(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the newer snapshot's inserted and updated trips using only the fingerprint index.

    The base snapshot is read only if the warehouse has no index yet.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    if not warehouse.has(INDEX_TABLE):
        trip_fingerprint_index(spark, data_dir, warehouse)
    return find_missing_from_index(
        load(spark, data_dir, "trip_data_new"), warehouse.read(INDEX_TABLE)
    )


def _fingerprint_tracked_values(trips: DataFrame) -> DataFrame:
    fingerprint = portable_fingerprint([TRIP_ID, *TRACKED_COLUMNS]).alias("fingerprint")
    return trips.filter(F.col(TRIP_ID).isNotNull()).select(
        TRIP_ID, *TRACKED_COLUMNS, fingerprint
    )
