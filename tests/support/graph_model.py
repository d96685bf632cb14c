"""Single-machine reference implementations for testing the distributed graph algorithms."""

import heapq
from collections import defaultdict

import numpy as np


def components(edges: list[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    unvisited = set(neighbours)
    connected_components = []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.get, frontier)) - component
        unvisited -= component
        connected_components.append(component)
    return connected_components


def exact_pagerank(weights: dict[tuple, int], damping: float = 0.85) -> dict:
    nodes, matrix = _build_adjacency_matrix(weights)
    if not nodes:
        return {}
    matrix[matrix.sum(axis=1) == 0] = 1
    transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * transition_matrix.T, teleport
            ),
        )
    )


def dijkstra(costs: dict[tuple, int], origin) -> dict:
    """Return the minimum (cost, hops) for each node reachable from the origin."""
    out_edges = defaultdict(list)
    for (source, target), cost in costs.items():
        out_edges[source].append((target, cost))
    distances, queue = {}, [(0, 0, origin)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for target, edge_cost in out_edges[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return distances


def best_modularity_gain(weights: dict[tuple, int], labels: dict) -> float:
    """Return the maximum modularity gain from moving one node or merging two communities."""
    nodes, matrix = _build_adjacency_matrix(weights)
    if not nodes:
        return 0.0
    normalized_weights = (matrix + matrix.T) / (2 * matrix.sum())
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )
    np.fill_diagonal(modularity_matrix, 0)
    membership = np.array(
        [[labels[node] == label for label in set(labels.values())] for node in nodes]
    )
    community_affinity = modularity_matrix @ membership
    move_gains = community_affinity - community_affinity[membership][:, None]
    merge_gains = membership.T @ community_affinity
    np.fill_diagonal(merge_gains, 0)
    return 2 * max(move_gains.max(), merge_gains.max())


def _build_adjacency_matrix(weights: dict[tuple, int]) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[node_index[source], node_index[target]] = weight
    return nodes, matrix
