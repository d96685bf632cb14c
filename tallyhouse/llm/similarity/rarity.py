"""A global rarest-first ordering of a corpus's shingles, estimated from a fixed-size sketch."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.similarity.shingles import shingle_hashes
from tallyhouse.llm.support.tasks import to_list_array, map_batches, chunk_texts

# A shingle is frequent if its bucket count exceeds both this count and this multiple of the median.
CROWDED_COUNT = 1_000
CROWDED_FACTOR = 4

# Aggregate the sketch in slices, so that no task receives every other task's full sketch.
_NUM_SLICES = 256
_SLICE_SCHEMA = "slice long, counts array<long>"


@dataclass(frozen=True)
class RarityOrder:
    """Maps shingle hashes to sort keys that put rare shingles first.

    A hash's top bits identify its sketch bucket, and are replaced by that bucket's rank by count.
    A bucket's count is an upper bound for each of its shingles, so a shingle whose key is below
    ``crowded_from`` is guaranteed to occur in few documents.
    """

    ranks: np.ndarray
    bits: int
    crowded_from: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return non-negative 62-bit sort keys for the hashes."""
        buckets = (hashes >> (64 - self.bits)).view(np.int64)
        low_bits = hashes.view(np.int64) & ((1 << (62 - self.bits)) - 1)
        return self.ranks.take(buckets).astype(np.int64) << (62 - self.bits) | low_bits


def build_rarity_order(texts: DataFrame, width: int, bits: int) -> RarityOrder:
    """Count the shingles of every ``text`` in 2 ** ``bits`` buckets, and rank buckets by count."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for row_slice in chunk_texts(batch["text"]):
                hashes, _ = shingle_hashes(batch["text"][row_slice], width)
                np.add.at(counts, (hashes >> (64 - bits)).view(np.int64), 1)
        yield from _slices_to_batches(dict(enumerate(counts.reshape(_NUM_SLICES, -1))))

    partial_counts = map_batches(texts.select("text"), count_shingles, _SLICE_SCHEMA)
    totals = map_batches(
        partial_counts.repartition("slice"), _sum_slices, _SLICE_SCHEMA
    ).toArrow()
    sketch = np.zeros(1 << bits, np.int64)
    for slice_id, counts in _iter_slices(totals):
        sketch.reshape(_NUM_SLICES, -1)[slice_id] = counts

    ranks = np.argsort(np.argsort(sketch, kind="stable")).astype(np.int32)
    num_rare_buckets = np.count_nonzero(
        sketch <= max(CROWDED_COUNT, CROWDED_FACTOR * np.median(sketch))
    )
    return RarityOrder(ranks, bits, int(num_rare_buckets) << (62 - bits))


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for slice_id, counts in _iter_slices(batch):
            totals[slice_id] += counts
    yield from _slices_to_batches(totals)


def _iter_slices(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        batch["slice"].to_pylist(),
        (counts.values.to_numpy() for counts in batch["counts"]),
    )


def _slices_to_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    if nonzero_ids := [slice_id for slice_id, counts in slices.items() if counts.any()]:
        counts = np.stack([slices[slice_id] for slice_id in nonzero_ids])
        offsets = np.arange(len(nonzero_ids) + 1) * counts.shape[1]
        yield pa.record_batch(
            {"slice": nonzero_ids, "counts": to_list_array(counts.ravel(), offsets)}
        )
