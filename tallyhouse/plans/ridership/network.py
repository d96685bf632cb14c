"""Graph analytics with stations as nodes and routes as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.counting import count_by, most_frequent_first
from tallyhouse.operators.graphs.communities import detect_communities
from tallyhouse.operators.graphs.edges import ENDPOINT_COLUMNS
from tallyhouse.operators.graphs.pagerank import pagerank
from tallyhouse.operators.graphs.shortest_paths import shortest_paths
from tallyhouse.operators.quantiles import MEDIAN, exact_statistics
from tallyhouse.plans.trips import STATION_PAIR, filter_complete_routes
from tallyhouse.sources.datasets import load
from tallyhouse.sources.scratch import scratch_tables


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank, weighting each route by its trip count.

    A score is the station's stationary probability in a random walk that follows a random trip 85%
    of the time and otherwise jumps to a random station. The scores sum to 1.
    """
    routes = count_by(_load_trip_edges(spark, data_dir), ENDPOINT_COLUMNS, "weight")
    return pagerank(routes).withColumnRenamed("node", "station")


def station_shortest_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths from the busiest station, weighting routes by median trip duration.

    ``legs`` is the minimum hop count among the shortest paths. Both ``legs`` and ``total_seconds``
    are null for unreachable stations.
    """
    trips = _load_trip_edges(spark, data_dir).filter(
        "source <> target AND duration > 0"
    )
    with scratch_tables(spark) as materialize:
        duration_stats = exact_statistics(
            trips, ENDPOINT_COLUMNS, "duration", {"weight": MEDIAN}
        )
        edges = materialize(duration_stats.select(*ENDPOINT_COLUMNS, "weight", "count"))
        departures = edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("count").alias("trips")
        )
        busiest_station = departures.orderBy(
            most_frequent_first(["node"], "trips")
        ).limit(1)
        paths = shortest_paths(edges, busiest_station)
    return paths.selectExpr("node AS station", "cost AS total_seconds", "hops AS legs")


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities: service areas whose trips mostly stay within the area.

    Each community is labelled with its first station in sort order. ``trips`` counts a station's
    trips to and from other stations. The result is deterministic.
    """
    routes = count_by(
        _load_trip_edges(spark, data_dir).filter("source <> target"),
        ENDPOINT_COLUMNS,
        "weight",
    )
    communities = detect_communities(routes)
    return communities.selectExpr(
        "node AS station", "degree AS trips", "label AS community"
    )


def _load_trip_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = filter_complete_routes(load(spark, data_dir, "trip_data_new"))
    return trips.withColumnsRenamed(dict(zip(STATION_PAIR, ENDPOINT_COLUMNS)))
