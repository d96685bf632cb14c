"""Tests that compare the graph algorithms and station network jobs to reference implementations."""

import random
from collections import Counter, defaultdict
from statistics import median_low

import pytest

from tallyhouse.operators.graphs.communities import detect_communities
from tallyhouse.operators.graphs.components import connected_components
from tallyhouse.operators.graphs.pagerank import pagerank
from tallyhouse.operators.graphs.shortest_paths import shortest_paths
from tallyhouse.plans.ridership.network import (
    station_communities,
    station_pagerank,
    station_shortest_rides,
)
from tests.support.graph_model import (
    best_modularity_gain,
    components,
    dijkstra,
    exact_pagerank,
)
from tests.support.tables import assert_same_rows, settings


def create_edges_df(spark, weights):
    rows = [(*edge, weight) for edge, weight in weights.items()]
    return spark.createDataFrame(rows, "source int, target int, weight bigint")


def get_route_durations(tables):
    trips = tables.rows("trip_data_new")
    routes = [
        ((row["start_station"], row["end_station"]), row["duration"]) for row in trips
    ]
    return [(route, duration) for route, duration in routes if None not in route]


def test_station_pagerank(spark, tables):
    expected = exact_pagerank(
        Counter(route for route, _ in get_route_durations(tables))
    )
    scores = dict(station_pagerank(spark, tables.dir).collect())
    assert scores == pytest.approx(expected, rel=0, abs=1e-9)


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 1): 3},
        {(1, 2): 1, (2, 3): 1},
        {(node, (node + 1) % 40): 1 for node in range(40)} | {(99, 0): 5, (3, 77): 1},
    ],
    ids=["loop", "dead end", "long cycle"],
)
def test_pagerank_converges_on_edge_case_graphs(spark, weights):
    scores = dict(pagerank(create_edges_df(spark, weights)).collect())
    assert scores == pytest.approx(exact_pagerank(weights), rel=0, abs=1e-9)


def test_station_shortest_rides(spark, tables):
    durations = defaultdict(list)
    departure_counts = Counter()
    for (start, end), duration in get_route_durations(tables):
        if start != end and (duration or 0) > 0:
            durations[start, end].append(duration)
            departure_counts[start] += 1
    origin = min(
        departure_counts,
        key=lambda station: (-departure_counts[station], station),
        default=None,
    )
    expected_paths = dijkstra(
        {route: median_low(times) for route, times in durations.items()}, origin
    )
    expected = [
        dict(
            zip(
                ("station", "total_seconds", "legs"),
                (station, *expected_paths.get(station, (None, None))),
            )
        )
        for station in {station for route in durations for station in route}
    ]
    assert_same_rows(station_shortest_rides(spark, tables.dir), expected)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    weights = {(node, node + 1): 1 for node in range(17)} | {
        (0, 17): 18,
        (0, 2): 2,
        (50, 0): 1,
    }
    paths_df = shortest_paths(
        create_edges_df(spark, weights), spark.createDataFrame([(0,)], "node int")
    )
    actual = {row.node: (row.cost, row.hops) for row in paths_df.collect()}
    assert actual == dijkstra(weights, 0) | {50: (None, None)}
    assert actual[17] == (17, 16)


def test_station_communities_are_a_local_optimum(spark, tables):
    weights = Counter(
        route for route, _ in get_route_durations(tables) if route[0] != route[1]
    )
    rows = station_communities(spark, tables.dir).collect()
    labels = {row.station: row.community for row in rows}
    degrees = Counter(station for route in weights.elements() for station in route)
    assert sorted((row.station, row.trips) for row in rows) == sorted(degrees.items())
    assert best_modularity_gain(weights, labels) <= 5e-4
    assert all(
        labels[label] == label and label <= station for station, label in labels.items()
    )
    assert all(
        labels[station] in component
        for component in components(list(weights))
        for station in component
    )


def test_station_communities_spark_job_count_is_bounded(spark, sample):
    spark.sparkContext.setJobGroup("communities", "count the jobs")
    station_communities(spark, sample.dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("communities")) <= 100
    )


def test_detects_planted_communities_regardless_of_shuffle_partitions(spark):
    rng = random.Random(3)
    weights = {
        (source, target): rng.randint(3, 9)
        for source in range(32)
        for target in range(source)
        if source // 8 == target // 8
    } | {(0, 8): 1, (9, 16): 1, (100, 101): 4}
    for num_partitions in ("1", "7"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            rows = detect_communities(create_edges_df(spark, weights)).collect()
        expected_labels = {node: node // 8 * 8 for node in range(32)} | {
            100: 100,
            101: 100,
        }
        assert {row.node: row.label for row in rows} == expected_labels


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(5).sample(range(1_000), 1_000)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_000, 2_001 + leaf) for leaf in range(500)],
        (-1, -1),
    ]
    expected = [
        {"node": node, "label": min(component), "size": len(component)}
        for component in components(edges)
        for node in component
    ]
    assert_same_rows(
        connected_components(create_edges_df(spark, dict.fromkeys(edges, 1))), expected
    )
