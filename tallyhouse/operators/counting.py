"""Operators for counting rows by key and ranking the counts."""

import hashlib
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.functions.fingerprints import hash_bucket, row_fingerprint

# Sketch size for `find_heavy_hitters`: independent hashes, and counters per possible heavy hitter.
HASHINGS = 2
COUNTERS_PER_HEAVY_KEY = 32


def count_by(df: DataFrame, key_cols: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per key, treating null as a distinct key value."""
    return df.groupBy(columns(key_cols)).agg(F.count("*").alias(count_col))


def content_fingerprint(df: DataFrame) -> str:
    """Return a hash of the DataFrame's contents, independent of row order and file layout."""
    hash_sum = F.sum(row_fingerprint(df.columns).cast("decimal(28,0)"))
    summary = tuple(df.agg(F.count("*"), hash_sum).first())
    return hashlib.sha256(repr(summary).encode()).hexdigest()[:32]


def apply_count_deltas(
    counts: DataFrame, deltas: DataFrame, count_col: str
) -> DataFrame:
    """Add signed deltas, any number per key, to a `count_by` result and drop zero counts."""
    key_cols = [name for name in counts.columns if name != count_col]
    totals = (
        counts.unionByName(deltas)
        .groupBy(columns(key_cols))
        .agg(F.sum(count_col).alias(count_col))
    )
    return totals.filter(column(count_col) != 0)


def most_frequent_first(key_cols: Sequence[str], count_col: str) -> list[Column]:
    """Return sort expressions for descending count, breaking ties by key with nulls first."""
    return [column(count_col).desc(), *columns(key_cols)]


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so no task receives a full large group.
    """
    rank = F.row_number().over(
        Window.partitionBy(columns(group_cols)).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def find_heavy_hitters(
    df: DataFrame, key_cols: Sequence[str], share: float, count_col: str
) -> DataFrame:
    """Find keys that account for more than ``share`` of all rows, without counting every key.

    Uses the multistage filter of Estan and Varghese (2002). The first pass adds each row to a
    fixed-size sketch of hashed counters. A key is a candidate only if all its counters exceed the
    threshold, which leaves few false positives. The second pass counts only the candidates. The
    result is independent of row order.
    """
    if not 0 < share < 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    width = int(COUNTERS_PER_HEAVY_KEY / share)
    cells = [
        hash_bucket(columns(key_cols), width, seed) + seed * width
        for seed in range(HASHINGS)
    ]
    sketch = df.select(F.explode(F.array(*cells)).alias("cell")).groupBy("cell").count()
    threshold_expr = F.col("additions") / HASHINGS * share
    heavy_cells_expr = F.filter("cells", lambda cell: cell["count"] > threshold_expr)[
        "cell"
    ]
    threshold, heavy_cells = (
        sketch.agg(
            F.sum("count").alias("additions"),
            F.collect_list(F.struct("cell", "count")).alias("cells"),
        )
        .select(threshold_expr, heavy_cells_expr)
        .first()
    )
    candidates = df.filter(reduce(and_, [cell.isin(heavy_cells) for cell in cells]))
    return count_by(candidates, key_cols, count_col).filter(
        column(count_col) > F.lit(threshold)
    )
