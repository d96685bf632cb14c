"""Skew-aware many-to-many inner joins that allow duplicate keys and rows on either side.

Adaptive query execution detects skew by input size, so it misses keys whose modest input fans out
to a huge output. These joins estimate the output rows per key first and distribute that work
explicitly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import columns
from tallyhouse.functions.fingerprints import hash_bucket
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.skew import find_skewed_join_keys, shuffle_partitions
from tallyhouse.sources.scratch import Materializer, materialize

# Target number of grid cells per shuffle partition, across all skewed keys.
CELLS_PER_PARTITION = 16
# Maximum number of copies of a row that a task generates at a time.
COPIES_PER_CHUNK = 100_000

_COPY_COUNT_COLUMN = "_copies"
_SALT_COLUMNS = ("_left_share", "_right_share")


def join_matching_pairs(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    condition: Column,
    keep: Materializer = materialize,
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``key``, returning the pairs that satisfy ``condition``.

    Duplicate rows are collapsed to counts before the join and expanded afterwards, so a million
    copies on each side cost at most a million comparisons instead of a trillion. Skewed keys are
    joined separately with `grid_join`, and only their counts are materialised with ``keep``.
    """
    skewed_keys = find_skewed_join_keys(left, right, key)
    is_skewed = skewed_keys.condition()
    smaller, larger = (
        (left, right)
        if skewed_keys.totals[0] <= skewed_keys.totals[1]
        else (right, left)
    )
    # The count shares the join's shuffle, and the larger side is not shuffled if the other is tiny.
    partitioned = smaller.filter(~is_skewed).repartition(*columns(key))
    unskewed_pairs = count_by(partitioned, smaller.columns, _COPY_COUNT_COLUMN).join(
        larger.filter(~is_skewed), list(key)
    )
    chunks = _split_into_chunks(unskewed_pairs.filter(condition))
    if skewed_keys:
        skewed_pairs = grid_join(
            keep(count_by(left.filter(is_skewed), left.columns, _COPY_COUNT_COLUMN)),
            keep(count_by(right.filter(is_skewed), right.columns, "_times")),
            key,
        )
        skewed_pairs = skewed_pairs.withColumn(
            _COPY_COUNT_COLUMN, F.col(_COPY_COUNT_COLUMN) * F.col("_times")
        ).drop("_times")
        skewed_chunks = _split_into_chunks(skewed_pairs.filter(condition)).repartition(
            shuffle_partitions(left.sparkSession), *columns(chunks.columns)
        )
        chunks = chunks.unionByName(skewed_chunks)
    expanded = chunks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col(_COPY_COUNT_COLUMN)))
    )
    return expanded.select(columns(dict.fromkeys(left.columns + right.columns)))


def grid_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join two deduplicated DataFrames, salting skewed keys to distribute them across tasks.

    Both sides of a skewed key are split into salt buckets, and each pair of left and right buckets
    is joined in one grid cell (Okcan and Riedewald, 2011). Without skewed keys this is a plain join.
    """
    skewed_keys = find_skewed_join_keys(left, right, key)
    if not skewed_keys:
        return left.join(right, list(key))
    num_partitions = shuffle_partitions(left.sparkSession)
    row_counts = [
        [max(row_count, 1) for row_count in sizes]
        for sizes in skewed_keys.sizes.values()
    ]
    cells_per_pair = (
        CELLS_PER_PARTITION * num_partitions / sum(map(math.prod, row_counts))
    )
    shapes = [_grid_shape(*sizes, cells_per_pair) for sizes in row_counts]
    shape_by_bucket = F.map_from_arrays(
        F.lit(list(skewed_keys.sizes)).cast("array<bigint>"), F.lit(shapes)
    )
    shape = F.when(
        skewed_keys.condition(), shape_by_bucket[skewed_keys.bucket]
    ).otherwise(F.lit([1, 1]))
    salted_key = [*key, *_SALT_COLUMNS]

    def add_salt(df: DataFrame, side: int, other_side: int) -> DataFrame:
        salt = hash_bucket(columns(df.columns), shape[side], seed=1).cast("int")
        return (
            df.withColumn(_SALT_COLUMNS[side], salt)
            .withColumn(
                _SALT_COLUMNS[other_side],
                F.explode(F.sequence(F.lit(0), shape[other_side] - 1)),
            )
            .repartition(num_partitions, *columns(salted_key))
        )

    return (
        add_salt(left, 0, 1)
        .join(add_salt(right, 1, 0), salted_key)
        .drop(*_SALT_COLUMNS)
    )


def _split_into_chunks(pairs: DataFrame) -> DataFrame:
    """Split each counted row into rows with a copy count of at most `COPIES_PER_CHUNK`."""
    offsets = F.sequence(
        F.lit(0), F.col(_COPY_COUNT_COLUMN) - 1, F.lit(COPIES_PER_CHUNK)
    )
    chunk_size = F.least(
        F.col(_COPY_COUNT_COLUMN) - F.col("_offset"), F.lit(COPIES_PER_CHUNK)
    )
    return pairs.withColumn("_offset", F.explode(offsets)).withColumn(
        _COPY_COUNT_COLUMN, chunk_size
    )


def _grid_shape(left_rows: int, right_rows: int, cells_per_pair: float) -> list[int]:
    """Return the salt bucket count for each side. Equal-sized buckets minimise row replication."""
    num_cells = math.ceil(left_rows * right_rows * cells_per_pair)
    ideal_left_buckets = round(math.sqrt(num_cells * left_rows / right_rows))
    left_buckets = min(max(ideal_left_buckets, 1), num_cells)
    return [left_buckets, num_cells // left_buckets]
