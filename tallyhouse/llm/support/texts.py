"""Flat code point buffers for chunks of text, and vectorized word hashing."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.support.tasks import lengths_to_offsets, positions_within_runs

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


class CharacterBuffer:
    """Concatenated texts, each terminated by a newline so that words cannot span two texts.

    Text ``i`` is ``codes[offsets[i] : offsets[i + 1] - 1]``.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self.codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4")

    def is_blank(self) -> np.ndarray:
        """Return a boolean mask of ASCII whitespace characters."""
        return (self.codes == ord(" ")) | (
            (self.codes >= ord("\t")) & (self.codes <= ord("\r"))
        )

    def is_letter(self) -> np.ndarray:
        """Return a boolean mask of Unicode letters."""
        return np.strings.isalpha(self.codes.view("<U1"))


class Words:
    """Maximal runs of characters selected by a mask. Text ``i`` starts at word ``offsets[i]``.

    A word's 64-bit hash is a sum of one term per character, so a prefix hash is the difference
    of two cumulative sums.
    """

    def __init__(self, characters: CharacterBuffer, word_mask: np.ndarray):
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(self.starts, characters.offsets)

        multipliers = mix64(np.arange(self.lengths.max(initial=0))) | 1
        terms = multipliers.take(positions_within_runs(self.lengths))
        terms *= characters.codes[word_mask] + 1
        self._sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._borders = lengths_to_offsets(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return np.diff(self._sums.take(self._borders))

    def prefix_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of the first ``length`` characters of each selected word."""
        starts = self._borders.take(word_indices)
        return self._sums.take(starts + length) - self._sums.take(starts)
