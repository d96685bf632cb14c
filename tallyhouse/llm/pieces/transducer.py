"""A SentencePiece model compiled into a cascade of three transducers over the tropical semiring.

The `Normaliser` rewrites spaces. The `Lexicon` is a character trie in which a weighted arc emits
each piece and returns to the root; out-of-vocabulary characters take a fallback arc. In a unigram
model, a piece's weight is its negated score, so the shortest path is the most likely segmentation.

BPE scores are merge ranks, so summing them would not reproduce the ids that merging gives. However,
a sequence is a valid BPE encoding if and only if every adjacent pair of pieces is (Berglund and van
der Merwe, 2023). The `MergeFilter`, whose state is the previous piece, therefore assigns infinite
weight to invalid pairs, leaving the BPE encoding as the only finite-weight path.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.pieces.model_file import SPACE_SYMBOL, PieceType, PieceModel
from tallyhouse.llm.support.pair_table import PairLookupTable

# Sentinel for the fallback arc's output and the merge filter's initial state.
NO_PIECE = -1
# Added to the maximum piece weight to get the fallback arc's weight.
FALLBACK_PENALTY = 10


class Normaliser:
    """Applies the model's whitespace settings as regex replacements, one finite-state pass each."""

    def __init__(self, model: PieceModel):
        rules = [
            (model.squeezes_blanks, r"^ +|( ) +", r"\1"),
            (True, SPACE_SYMBOL, " "),
            (model.adds_prefix, r"(?s)^.", r" \0"),
            (model.squeezes_blanks, r" +$", ""),
        ]
        self._rules = [
            (pattern, replacement) for enabled, pattern, replacement in rules if enabled
        ]

    def apply(self, texts: pa.Array) -> pa.Array:
        for pattern, replacement in self._rules:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts


@dataclass(frozen=True)
class Lattice:
    """Arcs between input positions, each emitting one piece, sorted by increasing length."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class Lexicon:
    """A trie mapping characters to pieces. The last entry of ``weights`` is the fallback weight."""

    def __init__(self, model: PieceModel):
        arcs, state_to_piece = {}, {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.NORMAL:
                state = 0
                for char in piece.text:
                    state = arcs.setdefault((state, ord(char)), len(arcs) + 1)
                state_to_piece[state] = piece_id
        self._arcs = PairLookupTable(arcs)
        # The extra entry handles state -1, reached when a character has no transition in the trie.
        self._written = np.array(
            [state_to_piece.get(state, NO_PIECE) for state in range(len(arcs) + 2)]
        )
        weights = [1.0 if model.is_bpe else -piece.score for piece in model.pieces]
        self.weights = np.array([*weights, max(weights) + FALLBACK_PENALTY])

    def compose(self, code_points: np.ndarray, is_boundary: np.ndarray) -> Lattice:
        """Build the lattice for concatenated words; ``is_boundary`` marks the word boundaries."""
        starts = np.arange(len(code_points))
        states = self._arcs.get(np.zeros_like(starts), code_points)
        arc_groups = [(starts, starts + 1, self._written[states])]
        length = 1
        while (
            active := np.flatnonzero((states >= 0) & ~is_boundary[starts + length])
        ).size:
            starts = starts[active]
            states = self._arcs.get(states[active], code_points[starts + length])
            length += 1
            matched = np.flatnonzero(self._written[states] != NO_PIECE)
            match_starts = starts[matched]
            pieces = self._written[states[matched]]
            arc_groups.append((match_starts, match_starts + length, pieces))
        return Lattice(*map(np.concatenate, zip(*arc_groups)))


class MergeFilter:
    """Determines which pieces may be adjacent. Arcs are computed on demand."""

    def __init__(self, model: PieceModel):
        vocab = {
            p.text: piece_id
            for piece_id, p in enumerate(model.pieces)
            if p.kind == PieceType.NORMAL
        }
        ranks = {
            text: -model.pieces[piece_id].score for text, piece_id in vocab.items()
        }
        self._ranks = np.full(len(model.pieces), -np.inf)
        self._halves = np.full((2, len(model.pieces)), NO_PIECE)
        merges = {}
        for text, piece_id in vocab.items():
            if model.is_bpe and len(text) > 1:
                self._ranks[piece_id] = ranks[text]
                self._halves[:, piece_id] = [
                    vocab[part] for part in _find_last_merge(text, ranks)
                ]
                splits = [(text[:i], text[i:]) for i in range(1, len(text))]
                for left, right in splits:
                    if left in vocab and right in vocab:
                        merges[vocab[left], vocab[right]] = piece_id
        self._merges = PairLookupTable(merges)

    def weights(self, prev_pieces: np.ndarray, next_pieces: np.ndarray) -> np.ndarray:
        """Return 0 for each pair of pieces that is a valid BPE encoding, and infinity otherwise.

        The merges within both pieces are undone in reverse order. A pair is invalid if the two
        parts at the boundary could have merged before either was consumed by another merge.
        """
        weights = np.zeros(len(prev_pieces))
        pending_pairs = np.flatnonzero(
            (prev_pieces != NO_PIECE) & (next_pieces != NO_PIECE)
        )
        left = prev_pieces[pending_pairs]
        right = next_pieces[pending_pairs]
        rank_limit = np.full(len(pending_pairs), np.inf)
        while len(pending_pairs):
            merged = self._merges.get(left, right)
            is_invalid = (merged >= 0) & (self._ranks[merged] < rank_limit)
            weights[pending_pairs[is_invalid]] = np.inf
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            active = np.flatnonzero(
                ~is_invalid & (np.maximum(left_rank, right_rank) > -np.inf)
            )
            # On a rank tie, BPE applies the leftmost merge first.
            undo_left = left_rank > right_rank
            rank_limit = np.where(
                undo_left, left_rank, np.nextafter(right_rank, np.inf)
            )[active]
            left = np.where(undo_left, self._halves[1][left], left)[active]
            right = np.where(undo_left, right, self._halves[0][right])[active]
            pending_pairs = pending_pairs[active]
        return weights


def _find_last_merge(text: str, ranks: dict[str, float]) -> list[str]:
    """Return the two pieces that the final BPE merge combines into ``text``."""
    parts, prev_rank = list(text), -np.inf
    while True:
        rank, i = min(
            (ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if not prev_rank <= rank < np.inf:
            raise ValueError(
                f"merging in order of rank does not lead to the piece {text!r}"
            )
        if len(parts) == 2:
            return parts
        parts[i : i + 2], prev_rank = [parts[i] + parts[i + 1]], rank
