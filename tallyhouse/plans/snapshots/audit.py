"""Data quality checks, samples and estimates to run before a full snapshot comparison."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import row_fingerprint, deterministic_uniform
from tallyhouse.functions.times import format_year_month, wall_clock_time
from tallyhouse.operators.profiling import profile_tables
from tallyhouse.operators.snapshots import (
    IS_NEW,
    key_audit,
    union_snapshots,
    count_by_snapshot,
)
from tallyhouse.plans.trips import TRACKED_COLUMNS, TRIP_ID
from tallyhouse.sources.datasets import SNAPSHOT_TABLES, load, load_snapshots
from tallyhouse.sources.warehouse import Warehouse

# 2**14 hashes per Theta sketch: exact up to that many items, with about 0.8% error above that.
OVERLAP_SKETCH_BITS = 14


def trip_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate trip ids that would make a join on id drop rows or fan out.

    Per snapshot, ``*_rows`` counts an id's rows and ``*_variants`` its distinct rows. ``join_rows``
    is the number of rows a join on that id would produce.
    """
    return key_audit(*load_snapshots(spark, data_dir), TRIP_ID)


def trip_snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both snapshots to detect a faulty extract.

    All counts are exact. Numbers are compared numerically, and date strings lexicographically.
    """
    return profile_tables(
        {name: load(spark, data_dir, name) for name in SNAPSHOT_TABLES}
    )


def sample_trips_by_id(trips: DataFrame, rate: float, seed: int) -> DataFrame:
    """Return all rows for a deterministic sample of trip ids. A higher rate yields a superset."""
    trip_id = F.col(TRIP_ID)
    return trips.filter(
        trip_id.isNotNull() & (deterministic_uniform(trip_id, seed) < rate)
    )


def trip_paired_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    rate: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Publish matching samples of both snapshots for a trial run, and count rows per id in each.

    Sampling depends only on the trip id and the seed, so both samples contain all rows of the same
    trips. Two independent row limits would not guarantee that.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    samples = [
        warehouse.publish(
            f"{name}_sample",
            sample_trips_by_id(load(spark, data_dir, name), rate, seed),
        )
        for name in SNAPSHOT_TABLES
    ]
    return count_by_snapshot(union_snapshots(*samples), [TRIP_ID])


def monthly_sketches(trips: DataFrame) -> DataFrame:
    """Build a Theta ``sketch`` of the distinct (id, tracked values) tuples per start month."""
    fingerprint = row_fingerprint([TRIP_ID, *TRACKED_COLUMNS])
    return (
        trips.filter(F.col(TRIP_ID).isNotNull())
        .groupBy(format_year_month(wall_clock_time("start_date")).alias("trip_month"))
        .agg(F.theta_sketch_agg(fingerprint, OVERLAP_SKETCH_BITS).alias("sketch"))
    )


def estimate_overlap(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Estimate distinct counts and Jaccard similarity from two `monthly_sketches` tables."""

    def estimate_distinct_count(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    by_month = union_snapshots(older, newer).groupBy("trip_month")
    sketch_pairs = by_month.agg(
        F.max(F.when(~F.col(IS_NEW), F.col("sketch"))).alias("old"),
        F.max(F.when(F.col(IS_NEW), F.col("sketch"))).alias("new"),
    )
    old_sketch = F.col("old")
    new_sketch = F.col("new")
    union_size = F.theta_sketch_estimate(
        F.theta_union(old_sketch, new_sketch, OVERLAP_SKETCH_BITS)
    )
    jaccard = F.try_divide(
        estimate_distinct_count(F.theta_intersection(old_sketch, new_sketch)),
        union_size,
    )
    return sketch_pairs.select(
        "trip_month",
        estimate_distinct_count(old_sketch).alias("old_items"),
        estimate_distinct_count(new_sketch).alias("new_items"),
        F.least(F.coalesce(jaccard, F.lit(0.0)), F.lit(1.0)).alias("overlap"),
    )


def approx_snapshot_overlap(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish compact sketches of both snapshots and estimate their overlap per month.

    ``overlap`` is the Jaccard similarity of the distinct (id, tracked values) tuples. Values near
    1 favour an incremental refresh; much lower values favour a full rebuild.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    sketches = [
        warehouse.publish(
            f"{name}_sketches", monthly_sketches(load(spark, data_dir, name))
        )
        for name in SNAPSHOT_TABLES
    ]
    return estimate_overlap(*sketches)
