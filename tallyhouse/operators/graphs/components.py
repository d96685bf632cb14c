"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is labelled with the lowest-hash node among itself and its neighbours, and edge endpoints
are replaced with their labels. Each iteration shrinks a component by a constant factor, so even a
long chain converges in a logarithmic number of iterations on progressively less data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    canonicalize_labels,
    get_nodes,
    relabel,
)
from tallyhouse.sources.scratch import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``size`` and minimum node as ``label``.

    Edges are undirected. Represent an isolated node with a self-loop.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_to_undirected(edges))
        remaining_edges, levels = _remove_self_loops(edges), []
        while not remaining_edges.isEmpty():
            levels.append(
                checkpoint(_min_neighbour_labels(remaining_edges, seed=len(levels)))
            )
            remaining_edges = checkpoint(
                _to_undirected(
                    _remove_self_loops(
                        relabel(remaining_edges, levels[-1], *ENDPOINT_COLUMNS)
                    )
                )
            )

        # Propagate labels from the last, smallest contraction level back to the original nodes.
        levels.insert(0, get_nodes(edges).withColumn("label", F.col("node")))
        labels = levels.pop()
        while levels:
            labels = relabel(levels.pop(), labels, "label")
        return materialize(canonicalize_labels(checkpoint(labels)))


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    source, target = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ENDPOINT_COLUMNS
    ]
    by_node = add_reverse_edges(edges).groupBy(F.col("source").alias("node"))
    return by_node.agg(F.min(F.least(source, target))["label"].alias("label"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = F.least(*ENDPOINT_COLUMNS).alias("source"), F.greatest(
        *ENDPOINT_COLUMNS
    ).alias("target")
    return edges.select(*endpoints).distinct()


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("source") != F.col("target"))
