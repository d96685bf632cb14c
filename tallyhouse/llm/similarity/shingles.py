"""Word shingle sets stored as sorted arrays of 64-bit hashes, and their bitmap signatures."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.tasks import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_runs,
)
from tallyhouse.llm.support.texts import GOLDEN_RATIO, CharacterBuffer, Words, mix64


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened hashes of all ``width``-word shingles and the shingle count per text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words yields a single shingle of all its words, or none if it has no words.
    """
    characters = CharacterBuffer(pc.ascii_lower(texts))
    words = Words(characters, ~characters.is_blank())
    word_counts = np.diff(words.offsets)
    counts = np.where(
        word_counts < width, np.sign(word_counts), word_counts - width + 1
    )
    # Zero-pad each text so that a short text's shingle does not extend into the next text.
    padded = np.insert(mix64(words.hashes()), np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for position in range(width):
        hashes *= GOLDEN_RATIO
        hashes += padded[position : position + len(hashes)]
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    return (
        mix64(hashes.take(np.repeat(starts, counts) + positions_within_runs(counts))),
        counts,
    )


@dataclass(frozen=True)
class SortedSets:
    """A ragged array of integer sets, each sorted in ascending order."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> "SortedSets":
        """Build sets from consecutive runs of ``values``, sorting each run in place."""
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = values != np.roll(values, 1)
        is_first[offsets[:-1][counts > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return cls(
            values.take(unique_indices), np.searchsorted(unique_indices, offsets)
        )

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowest(self, counts: np.ndarray) -> "SortedSets":
        """Return the ``counts[i]`` smallest values of each set ``i``."""
        indices = np.repeat(self.offsets[:-1], counts) + positions_within_runs(counts)
        return SortedSets(self.values.take(indices), lengths_to_offsets(counts))

    def overlaps(self, other: "SortedSets") -> np.ndarray:
        """Return the intersection size of each set with the corresponding set in ``other``."""
        intersection_sizes = np.zeros(len(self.sizes), np.int64)
        for index in np.flatnonzero(other.sizes).tolist():
            left, right = self[index], other[index]
            candidates = right.take(right.searchsorted(left), mode="clip")
            intersection_sizes[index] = np.count_nonzero(candidates == left)
        return intersection_sizes

    def bitmaps(self, widths: np.ndarray) -> pa.BinaryArray:
        """Build an XOR bitmap of ``widths[i]`` 64-bit words per set, flipping one bit per value.

        Shared values flip the same bits, so the Hamming distance between equal-width bitmaps is a
        lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
        """
        offsets = lengths_to_offsets(widths)
        counts = self.sizes * (widths > 0)
        low32 = self.lowest(counts).values.astype(np.uint32).astype(np.int64)
        bits = np.repeat(64 * offsets[:-1], counts) + (
            low32 * np.repeat(64 * widths, counts) >> 32
        )
        flip_counts = np.bincount(bits, minlength=64 * offsets[-1])
        return to_binary_array(
            np.packbits(flip_counts.astype(np.uint8) & 1), 8 * offsets
        )
