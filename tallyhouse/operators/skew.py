"""Hot key detection, and skew-aware repartitioning and joins."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns, sum_or_zero
from tallyhouse.functions.fingerprints import hash_bucket

log = logging.getLogger(__name__)

# Number of hash buckets used to count keys. Bounds task memory and the size of the collect.
LOAD_BUCKETS = 8192
# A key with fewer rows than this is never worth splitting.
MIN_HOT_ROWS = 5_000
# Expected number of sampled rows for a join key with MIN_HOT_ROWS rows.
SAMPLED_HOT_ROWS = 200
# Limits the keys collected to the driver. Any key past this limit has a tiny share of the output.
MAX_SKEWED_JOIN_KEYS = 16_384


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets of keys that would overload a task. Falsy if there are none.

    ``bucket`` is the bucketing expression, ``sizes`` holds each hot bucket's row count per table,
    and ``totals`` the total row count per table. They affect only load balancing, never results.
    """

    bucket: Column
    sizes: Mapping[int, Sequence[int]]
    totals: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def rows(self) -> int:
        """The total row count across all hot buckets."""
        return sum(map(sum, self.sizes.values()))

    def condition(self) -> Column:
        """Return a predicate matching hot keys, and the few other keys in the same buckets."""
        return self.bucket.isin(*self.sizes) if self else F.lit(False)


def find_hot_keys(tables: Sequence[DataFrame], key: Sequence[str]) -> HotKeys:
    """Find keys whose row count across the tables exceeds half an average shuffle partition.

    Runs one job, which reads only the key columns and shuffles only bucket counts.
    """
    table_indices = range(len(tables))
    keys_df, typed_keys = _union_keys(tables, key)
    bucket = hash_bucket(typed_keys, LOAD_BUCKETS)
    counts_df = keys_df.groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(F.col("_of") == index) for index in table_indices]).alias(
            "sizes"
        ),
    )
    candidates, *totals = counts_df.agg(
        F.collect_list(
            F.when(F.col("rows") >= MIN_HOT_ROWS, F.struct("bucket", "sizes"))
        ),
        *[sum_or_zero(F.col("sizes")[index]) for index in table_indices],
    ).first()
    threshold = sum(totals) * (
        1 / LOAD_BUCKETS + 0.5 / shuffle_partitions(keys_df.sparkSession)
    )
    hot_buckets = {
        bucket_id: sizes
        for bucket_id, sizes in sorted(candidates)
        if sum(sizes) > threshold
    }
    hot_keys = HotKeys(bucket, hot_buckets, totals)
    if hot_keys:
        log.info(
            "hot values of %s hold %d of %d rows", list(key), hot_keys.rows, sum(totals)
        )
    return hot_keys


def find_skewed_join_keys(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> HotKeys:
    """Find keys whose join output exceeds half an average shuffle partition of the input rows.

    Such a key may have too few input rows to be detected in a shared bucket, so each key gets its
    own bucket and its row counts are estimated from a sample of the key columns.
    """
    keys_df, typed_keys = _union_keys([left_df, right_df], key)
    bucket = F.xxhash64(*typed_keys)
    fraction = min(1.0, SAMPLED_HOT_ROWS / MIN_HOT_ROWS)
    sample_counts = [F.count_if(F.col("_of") == index) for index in (0, 1)]
    counts_df = (
        keys_df.sample(fraction, seed=0)
        .select(bucket.alias("bucket"), "_of")
        .rollup("bucket")
        .agg(
            F.array(
                *[F.ceil(row_count / fraction) for row_count in sample_counts]
            ).alias("sizes"),
            # Add one to each side to account for rows that the sample missed.
            ((sample_counts[0] + 1) * (sample_counts[1] + 1.0) / fraction**2).alias(
                "pairs"
            ),
        )
    )
    candidates_df = counts_df.filter(
        (F.col("pairs") >= MIN_HOT_ROWS) | F.col("bucket").isNull()
    )
    # The rollup's grand total row has a null bucket and sorts first.
    top_buckets = candidates_df.orderBy(F.desc("pairs"), "bucket").take(
        MAX_SKEWED_JOIN_KEYS + 1
    )
    totals = top_buckets[0].sizes if top_buckets else [0, 0]
    threshold = sum(totals) * 0.5 / shuffle_partitions(keys_df.sparkSession)
    hot_buckets = {
        row.bucket: row.sizes for row in top_buckets[1:] if row.pairs > threshold
    }
    return HotKeys(bucket, hot_buckets, totals)


def cluster_by_key(
    rows: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Repartition the rows by key if no key is hot; otherwise return them unchanged.

    After repartitioning, every aggregation that includes the key reuses that shuffle, avoiding a
    wasted partial aggregation on nearly unique keys. With a hot key, each aggregation shuffles
    separately instead, after a map-side combine. Pass ``hot`` to skip hot key detection.
    """
    hot = find_hot_keys([rows], key) if hot is None else hot
    return rows if hot else rows.repartition(*columns(key))


def lookup(
    rows: DataFrame, facts: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table with at most one row per key, using null-safe equality.

    Spark broadcasts ``facts`` only if it is small enough. Otherwise adaptive execution splits
    skewed partitions, which requires both sides to come directly from a shuffle. The null-safe
    condition guarantees this even when a side was just grouped by the same key, but not when it
    is itself the result of a lookup on that key.
    """
    aliases = {name: f"_key_{index}" for index, name in enumerate(key)}
    join_conditions = [
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(facts.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``, using a null-safe `lookup`."""
    return lookup(rows, other_df.select(columns(key)).distinct(), key, "left_semi")


def anti_join(rows: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``, using a null-safe `lookup`."""
    return lookup(rows, other_df.select(columns(key)).distinct(), key, "left_anti")


def _union_keys(
    tables: Sequence[DataFrame], key: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the unioned keys, with the table index as ``_of``, and casts to their common types.

    Hashes are type-dependent, so every table's key must be cast to the same type before hashing.
    """
    tagged_dfs = [
        df.select(*columns(key), F.lit(index).alias("_of"))
        for index, df in enumerate(tables)
    ]
    keys_df = reduce(DataFrame.union, tagged_dfs)
    return keys_df, [
        column(name).cast(field.dataType) for name, field in zip(key, keys_df.schema)
    ]
