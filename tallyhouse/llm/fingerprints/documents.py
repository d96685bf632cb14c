"""Document fingerprinting and near-duplicate clustering by edit distance."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints.edit_distance import batch_edit_distance
from tallyhouse.llm.fingerprints.segments import SKETCH_SCHEMA, SegmentSketcher
from tallyhouse.llm.fingerprints.walks import BANDS, BITS_PER_BAND, EditEmbedding
from tallyhouse.llm.similarity.classes import ExactDuplicateGroups, to_node_texts
from tallyhouse.llm.similarity.linking import cluster_within_tiles
from tallyhouse.llm.support.tasks import to_binary_array, map_texts, share
from tallyhouse.sources.scratch import scratch_tables

_BAND_BYTES = BITS_PER_BAND // 8
_BITS = BANDS * BITS_PER_BAND
# The embedding walk is vectorized across a chunk, which is only efficient with many texts.
_EMBEDDING_CHUNK_BYTES = 4_400_000
_TIERS_PER_DOUBLING = 2


def compute_fingerprint(spark: SparkSession, text: Column, seed: int = 0) -> Column:
    """Compute a 128-byte fingerprint by sampling embeddings of the full text.

    The result depends only on the text and seed. Null or empty text produces all zeros.
    """
    embedding = share(spark, EditEmbedding(seed))

    def fingerprint_batch(texts: pa.Array) -> pa.BinaryArray:
        bands = embedding.value.fingerprints(texts).astype("<u4")
        return to_binary_array(bands.ravel(), np.arange(len(texts) + 1) * BANDS)

    return map_texts(spark, text, fingerprint_batch, "binary", _EMBEDDING_CHUNK_BYTES)


def split_into_bands(fingerprint: Column) -> Column:
    """Split a fingerprint into an array of integer band values."""

    def extract_band(start: Column) -> Column:
        return F.conv(F.hex(F.substring(fingerprint, start, _BAND_BYTES)), 16, 10).cast(
            "long"
        )

    return F.transform(F.lit(list(range(1, _BITS // 8, _BAND_BYTES))), extract_band)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction (0 to 1) of the longer embedding that matches.

    Corrects for chance matches: where the embeddings differ, half of the sampled bits still agree.
    """
    bands = split_into_bands(left), split_into_bands(right)
    band_distances = F.zip_with(*bands, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    hamming_distance = F.aggregate(band_distances, F.lit(0), lambda acc, x: acc + x)
    return F.greatest(1 - 2 * hamming_distance / _BITS, F.lit(0.0))


@dataclass(frozen=True)
class EditMatcher:
    """Matches texts whose edit distance is at most a given fraction of the longer text's length."""

    max_edit_share: float
    max_differing_bits: float

    def screen(
        self, bit_diffs: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        is_similar = bit_diffs.sum(axis=1) <= self.max_differing_bits
        return is_similar & (
            np.abs(left_sizes - right_sizes)
            <= self.max_edit_share * np.maximum(left_sizes, right_sizes)
        )

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        left_texts = left.to_pylist()
        right_texts = right.to_pylist()
        max_lengths = np.fromiter(
            map(max, map(len, left_texts), map(len, right_texts)), np.int64
        )
        return (
            batch_edit_distance(
                left_texts,
                right_texts,
                (self.max_edit_share * max_lengths).astype(np.int64),
            )
            >= 0
        )


def cluster_by_edit_distance(
    documents_df: DataFrame,
    max_edit_share: float = 0.02,
    key_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by edit distance.

    Returns ``doc_id``, ``n_chars`` and ``component_id`` (the component's smallest ID) for each row.

    Documents that share a MinHash LSH band are candidate pairs. A pair matches if its exact edit
    distance is at most ``max_edit_share`` of the longer text, so there are no false positives. The
    bands are derived from that threshold, so a matching pair is missed with probability below 1e-9,
    regardless of text length or edit positions. The bands of `compute_fingerprint` cannot guarantee
    this, because the embedding walks diverge with every edit.

    Null or empty texts never match. Rows without an integer ``key_col`` get a null component. Rows
    with the same key are treated as one document, and all are returned. Other columns are ignored,
    and empty input produces an empty result.
    """
    if not 0 <= max_edit_share < 1:
        raise ValueError(
            f"max_edit_share must be at least 0 and below 1, not {max_edit_share}"
        )
    spark = documents_df.sparkSession
    texts_df = to_node_texts(documents_df, key_col, text_col)
    sketcher = SegmentSketcher(max_edit_share, seed)
    matcher = EditMatcher(max_edit_share, sketcher.max_differing_bits)
    sketch = map_texts(spark, F.col("text"), sketcher.sketches, SKETCH_SCHEMA)
    with scratch_tables(spark) as materialize:
        duplicate_groups = ExactDuplicateGroups(texts_df, sketch, materialize)
        members_df, signatures_df = _build_tiles(
            duplicate_groups.originals(), max_edit_share
        )
        labels_df = cluster_within_tiles(
            materialize(members_df), signatures_df, texts_df, matcher, materialize
        )
        return duplicate_groups.classes(labels_df).withColumnRenamed("size", "n_chars")


def _build_tiles(
    sketches_df: DataFrame, max_edit_share: float
) -> tuple[DataFrame, DataFrame]:
    """Bucket texts by LSH band and length ``tier``.

    Returns the members of buckets (tiles) with multiple texts, and the signatures of all texts.
    Each text is replicated to every tier from its own up to that of its longest possible match.
    """
    max_match_size = F.ceil(F.col("size") / (1 - max_edit_share))
    tier_bounds = [
        F.floor(F.log2(size) * _TIERS_PER_DOUBLING)
        for size in (F.col("size"), max_match_size)
    ]
    tiered_df = sketches_df.withColumn("tier", F.explode(F.sequence(*tier_bounds)))
    bands_df = tiered_df.select("node", "size", "tier", F.posexplode("bands"))
    bucketed_df = bands_df.select(
        F.xxhash64("tier", "pos", "col").alias("tile"), "node", "size", "tier"
    )
    # Most buckets contain a single text. A window drops them with one shuffle instead of two.
    counted_df = bucketed_df.withColumn(
        "holders", F.count("*").over(Window.partitionBy("tile"))
    )
    members_df = (
        counted_df.filter("holders > 1")
        .drop("holders")
        .withColumn("reach", max_match_size)
    )
    return members_df, tiered_df.drop("bands")
