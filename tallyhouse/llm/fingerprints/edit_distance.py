"""Exact edit distance for similar texts, using furthest-reaching diagonals (Ukkonen, 1985)."""

from collections.abc import Sequence

import numpy as np

from tallyhouse.llm.support.tasks import lengths_to_offsets, positions_within_runs

_MAX_CELLS_PER_BATCH = 1 << 18
_UNREACHED = -(2**40)


def edit_distance(left: str, right: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    Running time is quadratic in the distance but only linear in the text length.
    """
    (distance,) = batch_edit_distance([left], [right], np.array([limit])).tolist()
    return distance if distance >= 0 else None


def batch_edit_distance(
    left_texts: Sequence[str], right_texts: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute `edit_distance` vectorized across pairs, returning -1 for pairs over their limit."""
    # Two distinct sentinels, neither a valid code point, terminate every run of matches.
    (left_codes, left_starts, left_lengths), (
        right_codes,
        right_starts,
        right_lengths,
    ) = _encode_with_sentinel(left_texts, -1), _encode_with_sentinel(right_texts, -2)
    length_diffs = right_lengths - left_lengths
    # Each pair gets one cell per diagonal usable within its limit, plus a padding cell at each end.
    slack = (limits - np.abs(length_diffs)).clip(min=0) // 2
    min_diagonals = np.maximum(np.minimum(length_diffs, 0) - slack, -left_lengths) - 1
    cell_counts = (
        np.minimum(np.maximum(length_diffs, 0) + slack, right_lengths)
        + 2
        - min_diagonals
    )
    offsets = lengths_to_offsets(cell_counts)
    pair_ids = np.repeat(np.arange(len(cell_counts)), cell_counts)
    diagonals = min_diagonals[pair_ids] + positions_within_runs(cell_counts)
    min_edits = np.abs(diagonals)
    max_edits = limits[pair_ids] - np.abs(diagonals - length_diffs[pair_ids])
    max_edits[offsets[:-1]] = max_edits[offsets[1:] - 1] = -1
    max_rows = left_starts[pair_ids] + np.minimum(
        left_lengths[pair_ids], right_lengths[pair_ids] - diagonals
    )
    shifts = diagonals + (right_starts - left_starts)[pair_ids]

    origins = offsets[:-1] - min_diagonals
    frontier = np.full(len(pair_ids), _UNREACHED)
    distances = np.full(len(cell_counts), -1)
    frontier[origins] = left_starts - 1
    edits = 0
    while len(cells := np.flatnonzero((min_edits <= edits) & (edits <= max_edits))):
        rows = np.maximum(
            np.maximum(frontier[cells], frontier[cells + 1]) + 1, frontier[cells - 1]
        )
        rows = np.minimum(rows, max_rows[cells])
        _extend_diagonals(left_codes, right_codes, rows, shifts[cells])
        frontier[cells] = rows
        for pair_id in np.flatnonzero(
            (frontier[origins + length_diffs] == left_starts + left_lengths)
            & (distances < 0)
        ):
            distances[pair_id], max_edits[offsets[pair_id] : offsets[pair_id + 1]] = (
                edits,
                -1,
            )
        edits += 1
    return distances


def _encode_with_sentinel(
    texts: Sequence[str], sentinel: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as ``sentinel``-terminated code points, with start offsets and lengths."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<i4").copy()
    starts = lengths_to_offsets(lengths + 1)[:-1]
    codes[starts + lengths] = sentinel
    return codes, starts, lengths


def _extend_diagonals(
    left_codes: np.ndarray,
    right_codes: np.ndarray,
    frontier: np.ndarray,
    diagonals: np.ndarray,
) -> None:
    """Advance each diagonal's frontier in place over matching characters, with growing lookahead."""
    active = np.flatnonzero(
        left_codes.take(frontier) == right_codes.take(frontier + diagonals)
    )
    lookahead = 4
    while len(active):
        rows = frontier[active, None] + np.arange(lookahead)
        columns = rows + diagonals[active, None]
        mismatches = left_codes.take(rows, mode="clip") != right_codes.take(
            columns, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        frontier[active] += np.where(has_mismatch, mismatches.argmax(axis=1), lookahead)
        active = active[~has_mismatch]
        lookahead = min(8 * lookahead, _MAX_CELLS_PER_BATCH // (len(active) + 1) + 1)
