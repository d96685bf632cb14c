"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.trips import with_valid_start
from tallyhouse.sources.datasets import load
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Warehouse

PROFILE_TABLE = "station_cluster_profiles"
HOURS = range(24)
# Stations with fewer departures have profiles that are too noisy to cluster.
MIN_DEPARTURES = 20
# K-means converges to a local optimum, so fit with this many seeds and keep the best model.
KMEANS_RESTARTS = 3


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return the ``peak_hour`` and 24 hourly shares of each station with enough ``departures``."""
    by_hour = (
        with_valid_start(trips.filter(F.col("start_station").isNotNull()))
        .groupBy(
            F.col("start_station").alias("station"), F.hour("started_at").alias("hour")
        )
        .count()
    )
    counts = F.array(*[F.expr(f"sum(if(hour = {hour}, count, 0))") for hour in HOURS])
    return (
        by_hour.groupBy("station")
        .agg(F.sum("count").alias("departures"), counts.alias("counts"))
        .filter(F.col("departures") >= MIN_DEPARTURES)
        .select(
            "station",
            "departures",
            _array_index_of(F.col("counts"), F.array_max("counts")).alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("departures")).alias(
                "profile"
            ),
        )
    )


def assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add a zero-based ``cluster_id`` by running k-means to convergence."""
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) <= k:
        # K-means fails on too few distinct points, so assign each one to its own cluster.
        profile_index = _array_index_of(
            F.lit(distinct_profiles).cast("array<array<double>>"), F.col("profile")
        )
        return profiles.withColumn("cluster_id", profile_index)
    vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(k=k, initSteps=3, tol=0.0, maxIter=1_000)
    models = [kmeans.setSeed(seed).fit(vectors) for seed in range(KMEANS_RESTARTS)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    nonempty_clusters = [
        i for i, size in enumerate(best_model.summary.clusterSizes) if size
    ]
    cluster_id = _array_index_of(F.lit(nonempty_clusters), F.col("prediction"))
    return best_model.transform(vectors).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )


def station_usage_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 3
) -> DataFrame:
    """Cluster stations by usage (e.g. commuter or leisure), and write each cluster's mean profile.

    A profile is a station's share of departures in each hour of the day, and ``distance`` is its
    Euclidean distance to the cluster centroid. Stations with too few departures are excluded.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    mean_profile = F.array(*[F.expr(f"avg(profile[{hour}])") for hour in HOURS])
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: F.pow(x - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with scratch_tables(spark) as stage:
        profiles = stage(hourly_profiles(load(spark, data_dir, "trip_data_new")))
        assignments = assign_clusters(profiles, k)
        centroids = assignments.groupBy("cluster_id").agg(
            F.count("*").alias("stations"), mean_profile.alias("mean_profile")
        )
        station_clusters = assignments.join(
            warehouse.publish(PROFILE_TABLE, centroids), "cluster_id"
        ).select(
            "station",
            "departures",
            "peak_hour",
            "cluster_id",
            distance.alias("distance"),
        )
        return warehouse.publish("station_clusters", station_clusters)


def _array_index_of(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``value`` in the array."""
    return (F.array_position(values, value) - 1).cast("int")
