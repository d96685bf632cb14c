"""An exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmaps.

Three lossless filters prune candidate pairs before any set intersection is computed:

1. Length filter: matching sets have similar sizes, so each set is assigned only to the one or two
   size bands that could contain a match.
2. Prefix filter: matching sets share several of their rarest shingles. A tile is therefore keyed by
   band and rare shingle, since the pair count of a whole band is quadratic in the corpus size.
3. Bitmap filter: within a tile, the popcount of the XOR of two hashed bitmaps gives an upper bound
   on the overlap.

The remaining pairs are verified by intersecting their sorted arrays. Shingles are compared by their
64-bit hashes. The texts are scanned a few times, but only those of candidate pairs are shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.similarity.classes import ExactDuplicateGroups, to_node_texts
from tallyhouse.llm.similarity.linking import (
    cluster_within_tiles,
    map_text_pairs,
    find_candidate_pairs,
)
from tallyhouse.llm.similarity.rarity import RarityOrder, build_rarity_order
from tallyhouse.llm.similarity.shingles import SortedSets, shingle_hashes
from tallyhouse.llm.support.tasks import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    positions_within_runs,
    share,
)
from tallyhouse.operators.graphs.edges import ENDPOINT_COLUMNS
from tallyhouse.sources.scratch import Materializer, materialize, scratch_tables

SKETCH_BITS = 20
BANDS_PER_DOUBLING = 2
# Bitmap bits per shingle by which a band's sets may differ. The width is clamped to BITMAP_WORDS.
BITS_PER_DIFFERENCE = 4
BITMAP_WORDS = 16, 512
# Extend the minimal prefix by one shingle per this many in the set. Matching sets then share that
# many more prefix shingles (Wang, Li and Feng, 2012), which rarely happens by chance.
SHINGLES_PER_EXTRA = 32

_SUMMARY_SCHEMA = (
    "size long, band long, bitmaps array<binary>, prefix array<long>, least_shared long"
)
_PAIR_SCHEMA = "source long, target long, similarity double"


@dataclass(frozen=True)
class JaccardPairs:
    """The matching ``pairs`` of distinct texts, and the ``documents`` that have those texts.

    Each pair has a ``source``, a greater ``target`` and their ``similarity``. Each document has its
    ``doc_id``, ``n_shingles``, the ``original_id`` that represents its text in the pairs, and
    ``n_links``, the number of other documents that it matches, including exact duplicates.
    """

    pairs: DataFrame
    documents: DataFrame


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches sets of ``width``-word shingles with Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    @classmethod
    def of(cls, width: int, threshold: float) -> "JaccardMatcher":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        return cls(width, Fraction(threshold).limit_denominator(10_000))

    def summarise(self, texts: pa.Array, order: RarityOrder) -> pa.StructArray:
        """Compute each shingle set's size, band, bitmaps (from that band downwards) and prefix."""
        hashes, counts = shingle_hashes(texts, self.width)
        sets = SortedSets.of(order.keys(hashes), counts)
        min_overlap = -(
            -sets.sizes * self.threshold.numerator // self.threshold.denominator
        )
        prefix_lengths = sets.sizes - min_overlap + 1 + sets.sizes // SHINGLES_PER_EXTRA
        prefixes = sets.lowest(np.minimum(prefix_lengths, sets.sizes))

        bands = _size_band(sets.sizes)
        band_counts = bands - _size_band(min_overlap) + 1
        steps = range(band_counts.max(initial=1))
        bitmap_widths = (
            self._bitmap_words(bands - step) * (step < band_counts) for step in steps
        )
        bitmaps_by_step = list(map(sets.bitmaps, bitmap_widths))
        indices = positions_within_runs(band_counts) * len(texts) + np.repeat(
            np.arange(len(texts)), band_counts
        )
        fields = {
            "size": sets.sizes,
            "band": bands,
            "bitmaps": to_list_array(
                pa.concat_arrays(bitmaps_by_step).take(indices),
                lengths_to_offsets(band_counts),
            ),
            "prefix": to_list_array(prefixes.values, prefixes.offsets),
            "least_shared": 1 + min_overlap // SHINGLES_PER_EXTRA,
        }
        return pa.record_batch(fields).to_struct_array()

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` with this ``overlap``."""
        max_union = overlap * self.threshold.denominator / self.threshold.numerator
        return F.floor(max_union) + overlap - size

    def screen(
        self, differences: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        bitmap_bound = (
            left_sizes + right_sizes - differences.sum(axis=1, dtype=np.int64)
        ) // 2
        return self._links(
            np.minimum(bitmap_bound, np.minimum(left_sizes, right_sizes)),
            left_sizes,
            right_sizes,
        )

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return self._links(*self._overlaps_and_sizes(left, right))

    def measure(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """Return endpoints and ``similarity`` for pairs whose ``left`` and ``right`` texts match."""
        overlap, left_sizes, right_sizes = self._overlaps_and_sizes(
            pairs["left"], pairs["right"]
        )
        similarity = pa.array(
            overlap / np.maximum(left_sizes + right_sizes - overlap, 1)
        )
        scored_pairs = pairs.select(ENDPOINT_COLUMNS).append_column(
            "similarity", similarity
        )
        return scored_pairs.filter(self._links(overlap, left_sizes, right_sizes))

    def _overlaps_and_sizes(
        self, left: pa.Array, right: pa.Array
    ) -> tuple[np.ndarray, ...]:
        left_sets, right_sets = (
            SortedSets.of(*shingle_hashes(texts, self.width)) for texts in (left, right)
        )
        return left_sets.overlaps(right_sets), left_sets.sizes, right_sets.sizes

    def _links(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        union = left_sizes + right_sizes - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _bitmap_words(self, bands: np.ndarray) -> np.ndarray:
        max_sizes = 2 ** ((bands + 1) / BANDS_PER_DOUBLING)
        max_differences = (
            2 * max_sizes * float((1 - self.threshold) / (1 + self.threshold))
        )
        return (
            np.ceil(max_differences * BITS_PER_DIFFERENCE / 64)
            .clip(*BITMAP_WORDS)
            .astype(np.int64)
        )


def cluster_by_jaccard(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).

    A document's set contains its distinct ``width``-word shingles, or its whole word sequence if it
    is shorter. Two documents match if their Jaccard similarity is at least ``threshold``
    (inclusive), and clusters are the connected components of those matches. A text that is null or
    has no words matches nothing, not even its exact duplicates. A row without an integer ``key``
    gets a null component. Rows that share a key count as one document, and each is returned. Other
    columns are ignored, and empty input gives an empty result.

    ``sketch_bits`` never affects the result. Values up to 26 shrink tiles in a very large corpus.
    """
    matcher = JaccardMatcher.of(width, threshold)
    texts = to_node_texts(documents, key, text)
    with scratch_tables(documents.sparkSession) as keep:
        duplicate_groups, members, signatures = _build_tiles(
            texts, matcher, sketch_bits, keep
        )
        labels = cluster_within_tiles(members, signatures, texts, matcher, keep)
        return duplicate_groups.classes(labels).withColumnRenamed("size", "n_shingles")


def find_jaccard_pairs(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    sketch_bits: int = SKETCH_BITS,
) -> JaccardPairs:
    """Find all matching pairs, handling nulls, ties and empty input as `cluster_by_jaccard` does.

    Identical texts are listed once, however often they occur. Distinct texts that all match each
    other produce a quadratic number of pairs; `cluster_by_jaccard` avoids that. If rows share a
    key, the greatest text is compared.
    """
    matcher = JaccardMatcher.of(width, threshold)
    texts = to_node_texts(documents, key, text)
    with scratch_tables(documents.sparkSession) as keep:
        duplicate_groups, members, signatures = _build_tiles(
            texts, matcher, sketch_bits, keep
        )
        candidates = find_candidate_pairs(members, signatures, matcher, keep)
        pairs = materialize(
            map_text_pairs(candidates, texts, matcher.measure, _PAIR_SCHEMA)
        )
        return JaccardPairs(
            pairs,
            duplicate_groups.membership(pairs).withColumnRenamed("size", "n_shingles"),
        )


def _build_tiles(
    texts: DataFrame, matcher: JaccardMatcher, sketch_bits: int, keep: Materializer
) -> tuple[ExactDuplicateGroups, DataFrame, DataFrame]:
    """Return the exact-duplicate groups, and the tiles and signatures of their representatives."""
    order = build_rarity_order(texts, matcher.width, sketch_bits)
    spark = texts.sparkSession
    shared_order = share(spark, order)
    summary = map_texts(
        spark,
        F.col("text"),
        lambda chunk: matcher.summarise(chunk, shared_order.value),
        _SUMMARY_SCHEMA,
    )
    duplicate_groups = ExactDuplicateGroups(texts, summary, keep)
    summaries = duplicate_groups.originals()
    exploded_df = summaries.select(
        "*", F.posexplode("bitmaps").alias("step", "signature")
    )
    band = (F.col("band") - F.col("step")).alias("band")
    signatures = exploded_df.select("node", band, "size", "signature")
    bounds = exploded_df.select("node", band, "size", "least_shared")
    banded_df = (
        _build_blocking_keys(summaries, order)
        .join(bounds, "node")
        .filter("shared >= least_shared")
    )
    max_match_size = matcher.largest_partner(
        F.col("size"), F.col("size") - F.col("missed")
    )
    tile = F.xxhash64("place", "band").alias("tile")
    members = banded_df.select(
        tile, "node", "band", "size", max_match_size.alias("reach")
    )
    return duplicate_groups, keep(members), signatures


def _size_band(sizes: np.ndarray) -> np.ndarray:
    bands = range(32 * BANDS_PER_DOUBLING)
    lower_bounds = [round(2 ** (band / BANDS_PER_DOUBLING)) for band in bands]
    return np.searchsorted(lower_bounds, sizes, side="right") - 1


def _build_blocking_keys(summaries: DataFrame, order: RarityOrder) -> DataFrame:
    """Return distinct rows of ``node`` and blocking key (``place``).

    Sets with overlapping prefixes share a key. Most prefix shingles occur in only one prefix and
    are dropped. Shingles with identical posting lists collapse into one key. A frequent shingle is
    used directly as a key, so its posting list is never gathered here.

    ``shared`` counts the node's retained shingles, and ``missed`` counts the dropped shingles that
    precede the key. No other set with that key contains those, whereas it may contain a later
    dropped shingle just beyond its own prefix.
    """
    postings = summaries.select(
        "node", F.posexplode("prefix").alias("position", "shingle")
    )
    is_frequent = F.col("shingle") >= order.crowded_from
    shingle_window = Window.partitionBy("shingle", F.when(is_frequent, F.col("node")))
    postings_digest = F.sum(F.shiftright(F.xxhash64("node"), 28)).over(shingle_window)
    is_shared = F.count("*").over(shingle_window) > 1
    blocking_key = F.when(is_frequent, F.col("shingle")).when(
        is_shared, postings_digest
    )
    keyed_df = postings.select("node", "position", blocking_key.alias("place")).dropna()
    node_window = Window.partitionBy("node")
    num_dropped = (
        F.col("position") + 1 - F.row_number().over(node_window.orderBy("position"))
    )
    counts_df = keyed_df.withColumn("missed", num_dropped).withColumn(
        "shared", F.count("*").over(node_window)
    )
    return counts_df.groupBy("node", "place", "shared").agg(
        F.max("missed").alias("missed")
    )
