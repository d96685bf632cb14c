"""Best-fit sequence packing of a corpus. Only documents longer than a window are split.

One shuffle hash-partitions the documents by id and text into pools of a few megabytes, which also
mixes sources and lengths. Each pool is tokenized and packed independently. A pool holds thousands
of documents, so the extra padding compared with packing the whole corpus at once is negligible.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, sum_or_zero
from tallyhouse.llm.packing.best_fit import best_fit_decreasing
from tallyhouse.llm.packing.encoding import TextEncoder
from tallyhouse.llm.support.tasks import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_runs,
    release_memory,
    share,
    text_or_empty,
)

POOL_BYTES = 4 * 1024 * 1024

# Per-row overhead added to the text size, so that a pool of empty documents is bounded too.
_ROW_BYTES = 64
# A sequence id is its pool id, followed by this many bits for its index within the pool.
_WINDOW_BITS = 31
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window_size: int,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack it into sequences of ``window_size``.

    A longer document is first split into full windows and a remainder. Returns one row per piece:
    ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``; its ``ids`` as
    little-endian 32-bit integers; and its ``offset``, contiguous from 0, in the sequence
    ``sequence_id``. Sequence ids are not consecutive. They depend only on the rows, not on their
    order or partitioning, so task retries are deterministic.

    A null or empty text yields only ``eos_id``. Rows with a null or duplicate id are packed like
    any other, once each. Pieces of equal length are placed in ascending id order. Other columns
    are ignored, and empty input gives an empty result.
    """
    if window_size < 1:
        raise ValueError(f"window must be positive, not {window_size}")
    docs_df = documents.select(
        column(id_col).alias("doc_id"), text_or_empty(column(text_col)).alias("text")
    )
    encoder = share(documents.sparkSession, TextEncoder(tokenizer_path))
    row_bytes = F.octet_length("text") + _ROW_BYTES
    num_pools = max(
        1, math.ceil(docs_df.agg(sum_or_zero(row_bytes)).first()[0] / pool_bytes)
    )

    def pack_group(group_key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool_id, overflow = (part.as_py() for part in group_key)
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = encoder.value.encode(pool["text"].combine_chunks())
        release_memory()
        base_sequence_id = (overflow * num_pools + pool_id) << _WINDOW_BITS
        return _pack_pool(pool["doc_id"], ids, eos_id, window_size, base_sequence_id)

    # Only a heavily duplicated row can skew a pool. The excess is split into overflow pools.
    window_spec = Window.partitionBy("pool").orderBy("doc_id", "text")
    byte_offset = (
        F.sum(row_bytes).over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        - row_bytes
    )
    pooled_df = docs_df.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id", "text"), num_pools)
    )
    bounded_df = pooled_df.withColumn(
        "overflow", F.floor(byte_offset / (2 * pool_bytes))
    )
    schema = (
        f"doc_id {docs_df.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    )
    return bounded_df.groupBy("pool", "overflow").applyInArrow(pack_group, schema)


def build_padded_sequences(
    pieces: DataFrame, window_size: int, pad_id: int
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into padded training sequences.

    Returns one row per ``sequence_id``, with exactly ``window_size`` ``ids`` and the pieces'
    ``lengths`` for masking attention across documents.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, 4 * window_size, padding).alias("ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_pool(
    doc_ids: pa.ChunkedArray,
    ids: pa.ListArray,
    eos_id: int,
    window_size: int,
    base_sequence_id: int,
) -> pa.Table:
    doc_offsets = ids.offsets.to_numpy()
    tokens = np.insert(ids.values.to_numpy(), doc_offsets[1:], eos_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // window_size)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = positions_within_runs(piece_counts) * window_size
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window_size)
    windows, offsets = best_fit_decreasing(lengths, window_size)
    return pa.table(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(tokens, lengths_to_offsets(lengths)),
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": base_sequence_id + windows,
            "offset": offsets,
        }
    )
