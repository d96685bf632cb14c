"""Louvain-style community detection by local modularity optimisation (Blondel et al., 2008).

Two phases alternate until neither improves modularity: moving nodes to neighbouring communities,
and merging communities by running the same search on the aggregated graph. Parallel moves can
cancel each other out, so an iteration is accepted only if modularity increases and is otherwise
retried with fewer moves. All decisions use hashes and exact sums, so results are deterministic.
"""

from dataclasses import dataclass, replace
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.fingerprints import deterministic_uniform
from tallyhouse.operators.graphs.edges import (
    ENDPOINT_COLUMNS,
    add_reverse_edges,
    canonicalize_labels,
    relabel,
)
from tallyhouse.operators.skew import MIN_HOT_ROWS, lookup, shuffle_partitions
from tallyhouse.sources.scratch import Materializer, materialize, scratch_tables

# Keep iterating while the total gain of the remaining moves exceeds this, however small each is.
OPEN_GAIN = 0.02

_EXACT_DECIMAL_TYPE = "decimal(28,24)"


@dataclass(frozen=True)
class _CommunityAssignment:
    """An assignment of nodes to communities, with each node's best move and modularity gain."""

    members: DataFrame
    quality: Decimal
    open_gain: Decimal
    best_gain: float
    best_mover: object


def detect_communities(edges: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """Return each ``node``, its weighted ``degree`` and its community's minimum node as ``label``.

    Edges are undirected and must have integer weights and no self-loops. At convergence, neither
    moving one node nor merging two communities would increase modularity by more than
    ``tolerance``.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        observation = Observation()
        rows_per_partition = F.count("*") / shuffle_partitions(edges.sparkSession)
        has_hubs = F.max("neighbours") > F.greatest(
            rows_per_partition, F.lit(MIN_HOT_ROWS)
        )
        metrics = F.coalesce(F.sum("weight"), F.lit(1)).alias("volume"), has_hubs.alias(
            "has_hubs"
        )
        links = checkpoint(
            _links(_add_self_loops(add_reverse_edges(edges))).observe(
                observation, *metrics
            )
        )
        optimizer = _ModularityOptimizer(
            tolerance=tolerance, keep=checkpoint, **observation.get
        )

        # Start with a loose tolerance: small gains do not justify an iteration before merging.
        members, _ = replace(optimizer, tolerance=OPEN_GAIN).settle(links)
        for phase in count():
            communities, has_merged = optimizer.settle(
                checkpoint(_links(relabel(links, members, *ENDPOINT_COLUMNS)))
            )
            if phase and not has_merged:
                return materialize(
                    canonicalize_labels(members).select("node", "degree", "label")
                )
            members, _ = optimizer.settle(links, relabel(members, communities, "label"))


@dataclass(frozen=True)
class _ModularityOptimizer:
    """Local search with settings shared by a graph and its aggregated community graphs."""

    volume: int
    tolerance: float
    has_hubs: bool
    keep: Materializer

    def settle(
        self, links: DataFrame, members: DataFrame | None = None
    ) -> tuple[DataFrame, bool]:
        """Move nodes until convergence, then return the assignment and whether any node moved.

        Each node starts in a singleton community unless ``members`` is given.
        """
        if not self.has_hubs:
            # Cache the edges partitioned by source so that iterations only shuffle the labels.
            links = links.repartition("source").persist()
        try:
            initial = current = self._assess(
                links, members or _init_singleton_communities(links)
            )
            move_fraction = 1.0
            for iteration in count():
                if (
                    current.best_gain <= self.tolerance
                    and current.open_gain <= OPEN_GAIN
                ):
                    return (
                        current.members.select("node", "degree", "label"),
                        current is not initial,
                    )
                candidate = self._assess(
                    links, _apply_moves(current, move_fraction, iteration)
                )
                if candidate.quality > current.quality:
                    current, move_fraction = candidate, min(1.0, 2 * move_fraction)
                else:
                    move_fraction /= 2
        finally:
            links.unpersist()

    def _assess(self, links: DataFrame, members: DataFrame) -> _CommunityAssignment:
        observation = Observation()
        gain = F.greatest("gain", F.lit(0))
        moves = _find_best_moves(links, members, self.volume).observe(
            observation,
            sum_or_zero(F.col("quality").cast(_EXACT_DECIMAL_TYPE)).alias("quality"),
            sum_or_zero(gain.cast(_EXACT_DECIMAL_TYPE)).alias("open_gain"),
            F.coalesce(F.max(gain), F.lit(0)).alias("best_gain"),
            F.max(F.struct("gain", "node"))["node"].alias("best_mover"),
        )
        return _CommunityAssignment(self.keep(moves), **observation.get)


def _apply_moves(
    assignment: _CommunityAssignment, move_fraction: float, seed: int
) -> DataFrame:
    """Apply the highest-gain move and a sampled fraction of the other improving moves.

    Moves to a community with a lower total degree are sampled at a quarter of the rate, so that
    nodes rarely just swap communities.
    """
    probability = F.when(F.col("to_heavier"), move_fraction).otherwise(
        move_fraction / 4
    )
    is_selected = (deterministic_uniform(F.col("node"), seed) < probability) | (
        F.col("node") == assignment.best_mover
    )
    label = F.when(is_selected & (F.col("gain") > 0), F.col("best")).otherwise(
        F.col("label")
    )
    return assignment.members.select("node", "degree", label.alias("label"))


def _assess(
    links: DataFrame, members: DataFrame, volume: int, checkpoint: Materializer
) -> _CommunityAssignment:
    moves = checkpoint(_find_best_moves(links, members, volume))
    totals = moves.agg(
        sum_or_zero(F.col("quality").cast(_EXACT_DECIMAL_TYPE)),
        sum_or_zero(F.greatest("gain", F.lit(0)).cast(_EXACT_DECIMAL_TYPE)),
        F.max(F.struct("gain", "node"))["node"],
    )
    return _CommunityAssignment(moves, *totals.first())


def _find_best_moves(links: DataFrame, members: DataFrame, volume: int) -> DataFrame:
    """Return each node's ``best`` neighbouring community and the ``gain`` from moving to it.

    The per-node ``quality`` values sum to the modularity, up to an additive constant.
    """
    community_degrees = members.groupBy("label").agg(F.sum("degree").alias("mass"))
    is_self_loop = F.col("source") == F.col("target")
    # Self-loops are unaffected by moves, so they count only towards a node's degree.
    neighbour_weight = F.when(is_self_loop, 0).otherwise(F.col("weight"))
    candidates = (
        lookup(links, members.selectExpr("node AS target", "label"), ["target"])
        .groupBy(F.col("source").alias("node"), "degree", "label")
        .agg(
            F.sum(neighbour_weight).alias("weight"),
            F.bool_or(is_self_loop).alias("is_own"),
        )
    )
    is_own = F.col("is_own")
    # Compare the edge weight to a community's other members with the null model's expected weight.
    other_members_degree = F.col("mass") - F.when(is_own, F.col("degree")).otherwise(0)
    excess_weight = F.col("weight") - F.col("degree") / volume * other_members_degree
    candidate = F.struct(excess_weight.alias("surplus"), "mass", "label")
    return (
        lookup(candidates, community_degrees, ["label"])
        .groupBy("node", "degree")
        .agg(
            F.max(F.when(is_own, candidate)).alias("own"),
            F.max(F.when(~is_own, candidate)).alias("other"),
        )
        .select(
            "node",
            "degree",
            "own.label",
            F.col("other.label").alias("best"),
            F.expr("(other.mass, other.label) > (own.mass, own.label)").alias(
                "to_heavier"
            ),
            (2 * (F.col("other.surplus") - F.col("own.surplus")) / volume).alias(
                "gain"
            ),
            (F.col("own.surplus") / volume).alias("quality"),
        )
    )


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Add zero-weight self-loops so that each node's own community is always a candidate."""
    self_loop = F.struct(F.col("source").alias("target"), F.lit(0).alias("weight"))
    return edges.select(
        "source", F.inline(F.array(F.struct("target", "weight"), self_loop))
    )


def _links(edges: DataFrame) -> DataFrame:
    """Sum parallel edges and add the source node's ``degree`` and number of ``neighbours``."""
    merged_edges = edges.groupBy(*ENDPOINT_COLUMNS).agg(F.sum("weight").alias("weight"))
    degrees = merged_edges.groupBy("source").agg(
        F.sum("weight").alias("degree"), F.count("*").alias("neighbours")
    )
    return lookup(merged_edges, degrees, ["source"])


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    self_loops = links.filter(F.col("source") == F.col("target"))
    return self_loops.selectExpr("source AS node", "degree", "source AS label")
