"""Range filters that prune the scan of a large table to the rows a batch can match."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column

# IDs that differ only in this many low bits share a range. Data skipping is no finer than this.
BLOCK_BITS = 12
# Maximum number of ranges per filter. The block size grows if a batch would need more.
RANGES_PER_FILTER = 512


def build_range_filter(batch_df: DataFrame, name: str) -> Column:
    """Build a filter covering the batch's value ranges in the named integer column.

    If the column increases over time, Parquet statistics let the scan skip most of a table. Each
    block of nearby values gets its own range, so a late-arriving row adds only a narrow range.
    """
    value_col = column(name)
    values_df = batch_df.select(value_col).dropna()
    for bits in count(BLOCK_BITS, 3):
        blocks = values_df.groupBy(F.shiftright(value_col.cast("long"), bits))
        ranges = blocks.agg(F.min(value_col), F.max(value_col)).take(
            RANGES_PER_FILTER + 1
        )
        if len(ranges) <= RANGES_PER_FILTER:
            return _any_of(
                [
                    value_col.between(*bounds)
                    for bounds in _merge_adjacent_ranges(sorted(ranges))
                ]
            )


def _merge_adjacent_ranges(
    ranges: Sequence[tuple[int, int, int]],
) -> list[tuple[int, int]]:
    """Merge sorted ``(block, low, high)`` tuples into one range per run of consecutive blocks."""
    merged = {}
    for index, (block, low, high) in enumerate(ranges):
        merged[block - index] = merged.get(block - index, (low,))[0], high
    return list(merged.values())


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree; a long chain would overflow the optimizer's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
