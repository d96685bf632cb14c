"""Shortest path through a lattice composed with the merge filter, using (min, +) relaxation.

The lattice is split at positions that no arc spans, and the resulting segments are solved together.
A state of the composition is a (position, previous piece) pair. One state per position is enough:
under BPE only one previous piece can have a finite weight, and a unigram model ignores it.
"""

from functools import cache
from itertools import pairwise

import numpy as np

from tallyhouse.llm.pieces.transducer import NO_PIECE, Lattice, MergeFilter
from tallyhouse.llm.support.tasks import lengths_to_offsets

# Few segments are longer than this, so arcs beyond this depth are relaxed sequentially.
MAX_VECTORIZED_DEPTH = 48

_MAX_ARCS_PER_BATCH = 100_000


def shortest_path(
    lattice: Lattice, places: int, weights: np.ndarray, merge_filter: MergeFilter
) -> np.ndarray:
    """Return the arc indices of the shortest path from position 0 to ``places``, in order."""
    span_start_counts = np.bincount(lattice.starts + 1, minlength=places + 1)
    is_cut = (
        np.cumsum(span_start_counts - np.bincount(lattice.ends, minlength=places + 1))
        == 0
    )
    segment_start = np.maximum.accumulate(np.arange(places + 1) * is_cut)
    depths = np.minimum(
        lattice.ends - segment_start[lattice.starts], MAX_VECTORIZED_DEPTH + 1
    )
    # Every segment uses position 0 as its source, which always has distance 0 and no piece.
    origins = np.where(is_cut[lattice.starts], 0, lattice.starts)
    search = _ShortestPathSearch(lattice, origins, places, weights, merge_filter)

    arcs_by_depth = np.argsort(depths.astype(np.uint8), kind="stable")
    depth_offsets = lengths_to_offsets(
        np.bincount(depths)[1 : MAX_VECTORIZED_DEPTH + 1]
    )
    for start, stop in pairwise(depth_offsets):
        search.relax_together(arcs_by_depth[start:stop])
    deep_arcs = arcs_by_depth[depth_offsets[-1] :]
    search.relax_in_turn(deep_arcs[np.argsort(lattice.ends[deep_arcs], kind="stable")])
    return search.trace_back(np.flatnonzero(is_cut)[1:])


class _ShortestPathSearch:
    """Tracks the weight and last arc of the shortest known path to each position."""

    def __init__(
        self,
        lattice: Lattice,
        origins: np.ndarray,
        places: int,
        weights: np.ndarray,
        merge_filter: MergeFilter,
    ):
        self._origins = origins
        self._ends = lattice.ends
        self._pieces = lattice.pieces
        self._weights = weights
        self._filter = merge_filter
        self._distance = np.append(0, np.full(places, np.inf))
        self._last_piece = np.full(places + 1, NO_PIECE)
        self._last_arc = np.zeros(places + 1, np.int64)

    def relax_together(self, arcs: np.ndarray) -> None:
        """Relax arcs with settled origins in one vectorized pass. Ties go to the last arc."""
        origins = self._origins[arcs]
        ends = self._ends[arcs]
        pieces = self._pieces[arcs]
        path_costs = self._distance[origins] + self._weights[pieces]
        path_costs += self._filter.weights(self._last_piece[origins], pieces)
        np.minimum.at(self._distance, ends, path_costs)
        best = np.flatnonzero(path_costs == self._distance[ends])
        self._last_arc[ends[best]], self._last_piece[ends[best]] = (
            arcs[best],
            pieces[best],
        )

    def relax_in_turn(self, arcs: np.ndarray) -> None:
        """Relax arcs sequentially. They must be sorted by end position."""

        @cache
        def get_transition_cost(prev_piece: int, next_piece: int) -> float:
            filter_weights = self._filter.weights(
                np.array([prev_piece]), np.array([next_piece])
            )
            return float(self._weights[next_piece] + filter_weights[0])

        distance, last_piece, last_arc = map(
            memoryview, (self._distance, self._last_piece, self._last_arc)
        )
        for offset in range(0, len(arcs), _MAX_ARCS_PER_BATCH):
            batch = arcs[offset : offset + _MAX_ARCS_PER_BATCH]
            columns = (
                batch,
                self._origins[batch],
                self._ends[batch],
                self._pieces[batch],
            )
            for arc, origin, end, piece in zip(
                *(values.tolist() for values in columns)
            ):
                path_cost = distance[origin] + get_transition_cost(
                    last_piece[origin], piece
                )
                if path_cost <= distance[end]:
                    distance[end], last_piece[end], last_arc[end] = (
                        path_cost,
                        piece,
                        arc,
                    )

    def trace_back(self, ends: np.ndarray) -> np.ndarray:
        """Return the arcs on the paths to ``ends``, backtracking with pointer doubling."""
        is_on_path = np.zeros(len(self._last_arc), bool)
        is_on_path[ends] = True
        ancestors = np.append(0, self._origins[self._last_arc[1:]])
        while (path_ancestors := ancestors[is_on_path]).any():
            is_on_path[path_ancestors] = True
            ancestors = ancestors[ancestors]
        return self._last_arc[1:][is_on_path[1:]]
