"""Multi-source shortest paths (Bellman-Ford, relaxing only edges from newly improved nodes)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs.edges import build_self_loops, get_nodes
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, scratch_tables

STEPS_PER_CHECKPOINT = 5


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node``'s minimum ``cost`` from any origin and the fewest ``hops`` at that cost.

    Weights must be integers, and ``origins`` must have a ``node`` column. Cost and hops are null
    for unreachable nodes. There is no limit on path length: the search runs until convergence.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        weighted_edges = edges.select(
            "source", "target", "weight", F.lit(1).alias("length")
        )
        # Zero-cost self-loops carry best paths forward, so each step reads the previous state once.
        self_loops = build_self_loops(get_nodes(edges)).withColumns(
            {"weight": F.lit(0), "length": F.lit(0)}
        )
        links = checkpoint(weighted_edges.unionByName(self_loops))
        distances = origins.select(
            "node",
            F.lit(0).cast("bigint").alias("cost"),
            F.lit(0).alias("hops"),
            F.lit(True).alias("improved"),
        )
        while not distances.filter("improved").isEmpty():
            for _ in range(STEPS_PER_CHECKPOINT):
                distances = _relax_edges(distances, links)
            distances = checkpoint(distances)
        nodes = links.filter(F.col("length") == 0).select(F.col("source").alias("node"))
        return materialize(nodes.join(distances.drop("improved"), "node", "left"))


def _relax_edges(distances: DataFrame, links: DataFrame) -> DataFrame:
    is_hop = F.col("length") > 0
    # False sorts first, so a candidate that ties with the current path is not marked as improved.
    candidate = F.struct(
        (F.col("cost") + F.col("weight")).alias("cost"),
        (F.col("hops") + F.col("length")).alias("hops"),
        is_hop.alias("improved"),
    )
    return (
        lookup(links, distances.withColumnRenamed("node", "source"), ["source"])
        .filter(F.col("improved") | ~is_hop)
        .groupBy(F.col("target").alias("node"))
        .agg(F.min(candidate).alias("best"))
        .select("node", "best.*")
    )
