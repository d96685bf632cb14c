"""Weighted PageRank with a guaranteed error bound.

The scores are proportional to the solution of ``y = 1 + damping * P @ y``, where ``P`` is the
transition matrix, so dangling nodes need no special handling. Power iteration takes over a hundred
steps on a graph of loosely connected clusters. Reduced rank extrapolation (Sidi, 2008) instead
combines each cycle of iterates into the estimate with the smallest residual, using only the dot
products of their residuals.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs.edges import build_self_loops, get_nodes
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize, scratch_tables

STEPS_PER_CYCLE = 12

_RESIDUAL_COLUMNS = [f"residual_{step}" for step in range(STEPS_PER_CYCLE + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return a ``score`` per ``node``. Scores sum to 1, with an L1 error below ``tolerance``."""
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    with scratch_tables(edges.sparkSession) as checkpoint:
        links = checkpoint(_links(checkpoint(edges), damping))
        state = links.filter("stays").select(
            F.col("source").alias("node"),
            F.lit(0.0).alias("mass"),
            F.lit(1.0).alias(_RESIDUAL_COLUMNS[0]),
        )
        while True:
            state, mass, residual = _extrapolate(checkpoint(_walk(state, links)))
            if 2 * residual <= tolerance * (1 - damping) * mass:
                return materialize(
                    state.select("node", (F.col("mass") / mass).alias("score"))
                )


def _links(edges: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities as ``share`` and add self-loops flagged ``stays``."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = damping * F.col("weight") / F.col("leaving")
    transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", probability.alias("share"), F.lit(False).alias("stays")
    )
    self_loops = build_self_loops(get_nodes(edges)).withColumns(
        {"share": F.lit(0.0), "stays": F.lit(True)}
    )
    return transitions.unionByName(self_loops)


def _walk(state: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate the residual along the edges for one cycle, adding a residual column per step.

    Self-loops carry earlier columns forward, so each step reads the previous state only once.
    """
    for step in range(1, len(_RESIDUAL_COLUMNS)):
        previous_columns = [
            F.expr(f"sum(if(stays, {name}, 0)) AS {name}")
            for name in ["mass", *_RESIDUAL_COLUMNS[:step]]
        ]
        next_residual = F.sum(
            F.col("share") * F.col(_RESIDUAL_COLUMNS[step - 1])
        ).alias(_RESIDUAL_COLUMNS[step])
        contributions = lookup(
            links, state.withColumnRenamed("node", "source"), ["source"]
        )
        state = contributions.groupBy(F.col("target").alias("node")).agg(
            *previous_columns, next_residual
        )
    return state


def _extrapolate(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Choose the extrapolated state or the last iterate, whichever has the smaller residual.

    Return that state, its total mass and the L1 norm of its residual.
    """
    last_iterate_weights = np.eye(len(_RESIDUAL_COLUMNS))[-1]
    candidates = [
        _combine_iterates(weights)
        for weights in (last_iterate_weights, _solve_extrapolation_weights(iterates))
    ]
    aggregates = [
        F.struct(F.sum(F.abs(residual)), F.sum(mass)) for mass, residual in candidates
    ]
    totals = [
        (residual or 0.0, mass or 0.0)
        for residual, mass in iterates.agg(*aggregates).first()
    ]
    best_index = totals.index(min(totals))
    (mass, residual), (total_residual, total_mass) = (
        candidates[best_index],
        totals[best_index],
    )
    state = iterates.select(
        "node", mass.alias("mass"), residual.alias(_RESIDUAL_COLUMNS[0])
    )
    return state, total_mass, total_residual


def _solve_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimise the L2 norm of the combined residual."""
    size = len(_RESIDUAL_COLUMNS)
    upper_indices = np.triu_indices(size)
    dot_products = [
        f"coalesce(sum({_RESIDUAL_COLUMNS[i]} * {_RESIDUAL_COLUMNS[j]}), 0)"
        for i, j in zip(*upper_indices)
    ]
    gram = np.zeros((size, size))
    gram[upper_indices] = gram.T[upper_indices] = iterates.selectExpr(
        *dot_products
    ).first()
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(size)[-1]
    normalized_gram = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(normalized_gram, 1 / norms) / norms
    return weights / weights.sum()


def _combine_iterates(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the mass and residual of a weighted sum of the iterates.

    The mass of each iterate includes all earlier residuals.
    """

    def weighted_sum(coefficients: np.ndarray) -> Column:
        return sum(
            float(coefficient) * F.col(name)
            for coefficient, name in zip(coefficients, _RESIDUAL_COLUMNS)
        )

    return F.col("mass") + weighted_sum(1 - np.cumsum(weights)), weighted_sum(weights)
