"""Connected components of a sparse graph of integer nodes, by repeated contraction.

Edges are hash-partitioned into groups of bounded size, and a task contracts each group to stars
centered on the nodes with the lowest random priority. Each node is then assigned to its
lowest-priority center. The remaining edges between different stars form a smaller graph, which is
contracted in the next iteration.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.support.texts import mix64
from tallyhouse.operators.graphs.edges import ENDPOINT_COLUMNS, relabel
from tallyhouse.sources.scratch import Materializer

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Return a component ``label`` for each ``node`` that is an edge's ``source`` or ``target``.

    ``edges`` must be materialized. Each label is the id of a node in that component.
    """
    levels = []
    while (num_partitions := math.ceil(edges.count() / LINKS_PER_TASK)) > 1:
        stars = keep(_contract_to_stars(edges, num_partitions, seed=len(levels)))
        levels.append(
            keep(stars.groupBy("node").agg(F.min_by("label", "draw").alias("label")))
        )
        contracted_edges = relabel(
            stars.drop("draw").toDF(*ENDPOINT_COLUMNS), levels[-1], *ENDPOINT_COLUMNS
        )
        edges = keep(
            contracted_edges.filter(F.col("source") != F.col("target")).distinct()
        )
    labels = keep(_contract_to_stars(edges, 1, seed=len(levels)).drop("draw"))
    while levels:
        labels = keep(relabel(levels.pop(), labels, "label"))
    return labels


def _contract_to_stars(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition[name].to_numpy() for name in ENDPOINT_COLUMNS]
        )
        priorities = mix64(mix64(endpoints) + seed).view(np.int64)
        unique_priorities, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = find_component_roots(len(unique_priorities), ranks.reshape(2, -1))
        return pa.table(
            {"node": nodes, "label": nodes[roots], "draw": unique_priorities[roots]}
        )

    partitioned_edges = edges.withColumn(
        "part", F.pmod(F.xxhash64(F.lit(seed), *ENDPOINT_COLUMNS), num_partitions)
    )
    return partitioned_edges.groupBy("part").applyInArrow(
        contract_partition, "node long, label long, draw long"
    )


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Map each zero-based node to the smallest in its component, by hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        edges = roots[edges]
    return roots
