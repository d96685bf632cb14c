"""MinHash LSH over character shingles, for near-duplicates of any length (Broder, 1997).

A shingle (segment) of w characters ends at every position in a text, and repeats count separately.
One edit changes at most w shingles. So if a fraction s of the longer text is edited, at any
positions, the two shingle sets have a Jaccard similarity of at least (1 - ws) / (1 + ws). This is a
lower bound on the MinHash collision probability, and it determines both the number of bands and
the signature prefilter threshold.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.support.tasks import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    positions_within_runs,
)
from tallyhouse.llm.support.texts import GOLDEN_RATIO, CharacterBuffer, mix64

# Upper bound on the probability that a near-duplicate pair shares no band or fails the prefilter,
# assuming independent hashes.
FALSE_NEGATIVE_RATE = 1e-9
SKETCH_SCHEMA = "size long, signature binary, bands array<int>"

# These trade off band count against false-positive candidates at a fixed `FALSE_NEGATIVE_RATE`.
_EDITED_SEGMENT_FRACTION = 0.25
_MAX_SEGMENT_WIDTH = 32
_MAX_HASHES_PER_BAND = 3
_MIN_BAND_MATCH_PROBABILITY = 0.2


class SegmentSketcher:
    """Builds MinHash sketches.

    The shingle width, bands and hash functions are derived from the edit threshold and seed.
    """

    def __init__(self, max_edit_share: float, seed: int):
        width = _EDITED_SEGMENT_FRACTION / max(
            max_edit_share, _EDITED_SEGMENT_FRACTION / _MAX_SEGMENT_WIDTH
        )
        self._width = max(1, int(width))
        edited_fraction = self._width * max_edit_share
        min_jaccard = (1 - edited_fraction) / (1 + edited_fraction)
        # With a very loose threshold, a band uses zero hashes and all texts share it.
        hash_counts = range(_MAX_HASHES_PER_BAND + 1)
        self._per_band = max(
            count
            for count in hash_counts
            if min_jaccard**count >= _MIN_BAND_MATCH_PROBABILITY
        )
        band_miss_prob = 1 - min_jaccard**self._per_band
        log_miss_rate = math.log(FALSE_NEGATIVE_RATE / 2)
        self._bands = (
            math.ceil(log_miss_rate / math.log(band_miss_prob)) if band_miss_prob else 1
        )

        num_bits = 64 * (self._bands * self._per_band // 64 + 1)
        # Hoeffding's bound. Half of the differing hashes produce the same bit by chance.
        self.max_differing_bits = num_bits * (1 - min_jaccard) / 2 + math.sqrt(
            -num_bits * log_miss_rate / 2
        )
        rng = np.random.default_rng(seed)
        self._factors = rng.integers(2**64, size=self._width, dtype=np.uint64) | 1
        self._multipliers = rng.integers(2**32, size=num_bits, dtype=np.uint32) | 1

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's ``size``, ``signature`` (one bit per hash function) and ``bands``."""
        shingles, counts = self._segments(texts)
        starts = lengths_to_offsets(counts)[:-1]
        hashes = np.empty_like(shingles)
        minhashes = np.empty((len(texts), len(self._multipliers)), np.uint32)
        for i, multiplier in enumerate(self._multipliers):
            np.multiply(shingles, multiplier, out=hashes)
            minhashes[:, i] = np.minimum.reduceat(hashes, starts)

        bands = np.zeros((len(texts), self._bands), np.uint64)
        for i in range(self._per_band):
            bands = mix64(bands ^ minhashes[:, i * self._bands : (i + 1) * self._bands])
        signatures = np.packbits((mix64(minhashes) & 1).astype(bool), axis=1)
        row_offsets = np.arange(len(texts) + 1)
        fields = [
            counts - 1,
            to_binary_array(signatures.ravel(), row_offsets * signatures.shape[1]),
            to_list_array(bands.ravel().astype(np.int32), row_offsets * self._bands),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "signature", "bands"])

    def _segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an odd 32-bit hash per shingle, grouped by text, and each text's shingle count."""
        padded = CharacterBuffer(
            pc.utf8_replace_slice(texts, 0, 0, "\n" * (self._width - 1))
        )
        codes = padded.codes.astype(np.uint64)
        window_hashes = np.zeros(len(codes), np.uint64)
        for shift, factor in enumerate(self._factors):
            window_hashes[: len(codes) - shift] += codes[shift:] * factor
        counts = np.diff(padded.offsets) - (self._width - 1)
        text_ids = np.repeat(np.arange(len(texts)), counts)
        shingle_hashes = window_hashes.take(
            np.arange(len(text_ids)) + text_ids * (self._width - 1)
        )
        keys = np.sort(text_ids.astype(np.uint64) << 40 | shingle_hashes >> 24)
        run_boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        occurrence_indices = positions_within_runs(
            np.diff(run_boundaries, prepend=0, append=len(keys))
        ).astype(np.uint64)
        return (
            mix64((keys << 24) + occurrence_indices * GOLDEN_RATIO).astype(np.uint32)
            | 1,
            counts,
        )
