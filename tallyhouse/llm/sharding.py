"""A uniformly random shuffle into shards of exact sizes (Gustedt, 2003).

If all rows were permuted uniformly and split into consecutive segments, the row counts sent from
each input partition to each segment would follow a multivariate hypergeometric distribution. That
communication matrix is therefore sampled first. Each partition then assigns its rows to segments at
random, the rows are exchanged in a single shuffle, and each segment is permuted locally.

A shard consists of multiple segments, so even a few huge shards are built by many tasks. The full
matrix is never materialized: each task derives its own row from the seed and the partition sizes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import columns
from tallyhouse.llm.support.tasks import lengths_to_offsets, share
from tallyhouse.operators.skew import shuffle_partitions
from tallyhouse.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def sample_multivariate_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts of a sample without replacement from a population of any size.

    Selecting each item with equal probability gives a uniform sample of roughly the target size.
    The difference is then added or removed in the same way, and shrinks to about its square root
    on each iteration.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """A random count matrix with row sums ``sent`` and column sums ``received``."""

    sent: np.ndarray
    received: np.ndarray
    seed: int

    def row(self, partition_id: int) -> np.ndarray:
        """Return the number of rows that this partition sends to each segment.

        The partition range is bisected repeatedly. Each split is sampled with a seed derived from
        its range, so all tasks get the same counts for the splits that they have in common.
        """
        low = 0
        high = len(self.sent)
        capacity = self.received
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower_counts = sample_multivariate_hypergeometric(
                capacity, self.sent[low:middle].sum(), rng
            )
            if partition_id < middle:
                high, capacity = middle, lower_counts
            else:
                low, capacity = middle, capacity - lower_counts
        return capacity

    def destinations(self, partition_id: int) -> np.ndarray:
        """Return a random target segment for each row of the partition, with counts from `row`."""
        segments = np.repeat(
            np.arange(len(self.received), dtype=np.int32), self.row(partition_id)
        )
        return np.random.default_rng(
            [self.seed, partition_id, partition_id + 1]
        ).permutation(segments)


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, is_stored: bool = False
) -> DataFrame:
    """Assign each row a uniformly random ``shard`` and a ``slot`` in it, contiguous from 0.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column
    values, so nulls, long texts, duplicate rows and hot keys need no special handling. Empty input
    gives an empty result. All columns are preserved, except that any named shard or slot are
    replaced.

    The input is read twice and must have the same partitioning and row order each time, including
    on task retries. It is therefore materialized first, unless ``is_stored`` indicates that it is
    a plain file scan. The result is deterministic for the same files, split sizes and seed.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    spark = df.sparkSession
    df = df if is_stored else materialize(df)
    partition_sizes = _count_rows_per_partition(df)
    segments_per_shard = math.ceil(shuffle_partitions(spark) / shards)
    segment_sizes = [
        _split_evenly(size, segments_per_shard)
        for size in _split_evenly(partition_sizes.sum(), shards)
    ]
    first_slots = np.concatenate(
        [lengths_to_offsets(sizes)[:-1] for sizes in segment_sizes]
    )
    shared_routing = share(
        spark,
        (
            CommunicationMatrix(partition_sizes, np.concatenate(segment_sizes), seed),
            first_slots,
        ),
    )

    @F.arrow_udf("segment int, first_slot long")
    def route_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _route_partition_rows(batches, *shared_routing.value)

    row_struct = F.struct(*columns(df.columns)).alias("row")
    indexed_df = df.select(row_struct, F.monotonically_increasing_id().alias("origin"))
    routed_df = indexed_df.withColumn("route", route_rows("origin")).select(
        "row", "origin", "route.*"
    )
    shuffled_df = routed_df.repartitionById(shards * segments_per_shard, "segment")
    random_order_window = Window.partitionBy("segment").orderBy(
        F.xxhash64(F.lit(seed), "origin"), "origin"
    )
    slot = F.col("first_slot") + F.row_number().over(random_order_window) - 1
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return shuffled_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        F.floor(F.col("segment") / segments_per_shard).cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by ``shard``, with file names in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _count_rows_per_partition(df: DataFrame) -> np.ndarray:
    counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _route_partition_rows(
    batches: Iterator[pa.Array], matrix: CommunicationMatrix, first_slots: np.ndarray
) -> Iterator[pa.Array]:
    """Route one partition's rows to segments. Raise if its row count changed, to avoid slot gaps."""
    partition_changed_error = RuntimeError(
        "the rows came in other partitions when they were read again"
    )
    remaining = None
    for row_ids in batches:
        if remaining is None:
            partition_id = row_ids[0].as_py() >> _ROW_INDEX_BITS
            remaining = (
                matrix.destinations(partition_id)
                if partition_id < len(matrix.sent)
                else []
            )
        segments = remaining[: len(row_ids)]
        remaining = remaining[len(row_ids) :]
        if len(segments) < len(row_ids):
            raise partition_changed_error
        routes = {"segment": segments, "first_slot": first_slots[segments]}
        yield pa.record_batch(routes).to_struct_array()
    if remaining is not None and len(remaining):
        raise partition_changed_error
