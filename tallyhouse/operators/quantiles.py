"""Exact order statistics per group, computed from a histogram to avoid sorting all rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.windows import SplitWindow, group_sum, running_sum
from tallyhouse.sources.scratch import materialize

MEDIAN = Fraction(1, 2)


def exact_statistics(
    df: DataFrame,
    key: Sequence[str],
    value_name: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``count``, ``min``, ``max``, ``mean`` and quantiles of a non-null integer per key.

    Quantile q of n values is the value at rank ceil(q * n), without interpolation. The input is
    scanned once and aggregated to a count per distinct value, and only that histogram is sorted.
    """
    histogram_df = materialize(count_by(df, [*key, value_name], "_copies"))
    value = column(value_name)
    frequency = F.col("_copies")
    cumulative_df = SplitWindow(histogram_df, key, [value_name]).add(
        histogram_df, _through=running_sum(frequency), _total=group_sum(frequency)
    )

    def compute_quantile(quantile: Fraction) -> Column:
        reaches_rank = (
            F.col("_through") * quantile.denominator
            >= F.col("_total") * quantile.numerator
        )
        return F.min(F.when(reaches_rank, value))

    exact_sum = F.sum(value.cast("decimal(19,0)") * frequency.cast("decimal(18,0)"))
    return cumulative_df.groupBy(columns(key)).agg(
        F.sum(frequency).alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (exact_sum.cast("double") / F.sum(frequency)).alias("mean"),
        *[
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )
