"""The random-walk embedding of edit distance (Chakraborty, Goldenberg and Koucký, 2016).

At each step, a walk emits its current character and advances depending on a random bit. The bit
depends only on the step and the character, and is shared by all texts. An edit misaligns two walks,
but they drift until they reach the same position at the same step, and stay aligned from then on.
A small edit distance therefore gives a small Hamming distance between the embeddings.

A fingerprint samples bits of the embeddings at steps that are uniformly distributed over the walk,
and that depend as little as possible on its length. Consecutive samples form a band.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.support.tasks import lengths_to_offsets, positions_within_runs
from tallyhouse.llm.support.texts import CharacterBuffer, mix64

WALKS = 4
BANDS_PER_WALK = 8
SAMPLES_PER_BAND = 8
BITS_PER_SAMPLE = 4
BANDS = WALKS * BANDS_PER_WALK
BITS_PER_BAND = SAMPLES_PER_BAND * BITS_PER_SAMPLE

# The random bits repeat after this many steps, and are shared by characters with the same low byte.
_PERIOD = 512
_SYMBOLS = 256
# Below this many texts, walking each one separately is faster than a vectorized step.
_MIN_VECTORIZED_BATCH = 12
_MAX_WALK_LENGTH = 2**40


class EditEmbedding:
    """An edit-distance embedding whose transitions and sampled steps are determined by a seed."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        advances = rng.random((WALKS, _PERIOD, _SYMBOLS)) < 0.5
        dwell_times = np.ones(advances.shape, np.uint8)
        is_waiting = ~advances
        while is_waiting.any():
            dwell_times += is_waiting
            is_waiting = ~advances & np.roll(is_waiting, -1, axis=1)
        # A state encodes a walk and a step. Both lookup tables are indexed by state + symbol.
        walk, step, _ = np.indices(advances.shape, np.int32, sparse=True)
        self._stays = dwell_times.ravel()
        self._next_states = (
            (walk * _PERIOD + (step + dwell_times) % _PERIOD) * _SYMBOLS
        ).ravel()
        self._samplers = [_StepSampler(rng) for _ in range(WALKS)]

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Return `BANDS` unsigned integers per text, all zero for an empty text."""
        characters = CharacterBuffer(texts)
        dwell_times, columns = self._walk(characters)
        shifts = np.arange(SAMPLES_PER_BAND, dtype=np.uint64) * BITS_PER_SAMPLE
        bands = []
        for walk, sampler in zip(dwell_times, self._samplers):
            arrivals = lengths_to_offsets(walk.take(columns))
            starts = arrivals[characters.offsets[:-1]]
            ends = arrivals[characters.offsets[1:] - 1]
            steps = sampler.ticks(ends - starts)
            char_indices = arrivals.searchsorted(starts[:, None] + steps, "right") - 1
            codes = characters.codes.take(char_indices)
            samples = mix64(sampler.keys ^ (steps << 21 | codes)) >> (
                64 - BITS_PER_SAMPLE
            )
            bands.append(
                (samples.reshape(-1, BANDS_PER_WALK, SAMPLES_PER_BAND) << shifts).sum(2)
            )
        return np.hstack(bands).astype(np.uint32) * (characters.lengths > 0)[:, None]

    def _walk(self, characters: CharacterBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the matrix of steps spent per walk and character, and each character's column.

        The columns hold the first characters of all texts, longest text first, then all second
        characters, and so on. Advancing all walks is thus one operation on adjacent columns.
        """
        lengths = np.diff(characters.offsets)
        ranks = np.argsort(np.argsort(-lengths))
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        column_offsets = lengths_to_offsets(active_counts)
        columns = column_offsets.take(positions_within_runs(lengths))
        columns += np.repeat(ranks, lengths)
        symbols = np.empty(len(columns), np.uint8)
        symbols[columns] = characters.codes.astype(np.uint8)

        dwell_times = np.empty((WALKS, len(columns)), np.uint8)
        states = np.outer(np.arange(WALKS) * _PERIOD * _SYMBOLS, np.ones_like(lengths))
        vectorized_length = np.count_nonzero(active_counts >= _MIN_VECTORIZED_BATCH)
        for start, end in pairwise(column_offsets[: vectorized_length + 1].tolist()):
            table_indices = states[:, : end - start] + symbols[start:end]
            dwell_times[:, start:end] = self._stays.take(table_indices)
            states = self._next_states.take(table_indices)
        for i in np.flatnonzero(lengths > vectorized_length):
            tail = columns[
                characters.offsets[i] + vectorized_length : characters.offsets[i + 1]
            ]
            for walk, state in zip(dwell_times, states[:, ranks[i]].tolist()):
                walk[tail] = self._walk_alone(state, symbols[tail].tobytes())
        return dwell_times, columns

    def _walk_alone(self, state: int, symbols: bytes) -> np.ndarray:
        next_states = memoryview(self._next_states)
        states = [
            state,
            *[state := next_states[state + symbol] for symbol in symbols[:-1]],
        ]
        return self._stays.take(np.array(states) + np.frombuffer(symbols, np.uint8))


class _StepSampler:
    """Samples steps of a walk uniformly by jump consistent hashing (Lamping and Veach, 2014).

    A longer walk samples either the same step as a shorter one or a step past the shorter's end.
    """

    def __init__(self, rng: np.random.Generator):
        num_samples = BANDS_PER_WALK * SAMPLES_PER_BAND
        self.keys = rng.integers(2**63, size=num_samples)
        jumps = [np.zeros(num_samples, np.int64)]
        while jumps[-1].min() < _MAX_WALK_LENGTH:
            next_jump = (jumps[-1] + 1) / (1 - rng.random(num_samples))
            jumps.append(next_jump.clip(max=_MAX_WALK_LENGTH).astype(np.int64))
        self._changes = np.unique(jumps)
        by_sample = [
            row[row.searchsorted(self._changes, "right") - 1]
            for row in np.array(jumps).T
        ]
        self._ticks = np.array(by_sample).T.copy()

    def ticks(self, lengths: np.ndarray) -> np.ndarray:
        """Return a row of sampled steps for each walk length."""
        return self._ticks[(self._changes.searchsorted(lengths) - 1).clip(min=0)]
