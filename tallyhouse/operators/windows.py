"""Skew-aware window functions that spread a hot key's rows across tasks.

A standard window sorts each key in a single task. `SplitWindow` range-partitions the rows of hot
keys into slices by sort order and evaluates the window per slice. State that crosses a slice
boundary, such as the last value or a running sum, comes from a small table with one row per slice.
The result matches a standard window for any choice of boundaries. Other keys use a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.operators.landmarks import Landmarks
from tallyhouse.operators.skew import find_hot_keys, lookup, shuffle_partitions
from tallyhouse.sources.scratch import materialize

SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384

_SLICE = "_slice"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing

# Takes a DataFrame and measures as keyword arguments, and adds one column per measure.
AddMeasures = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into within-slice and cross-slice computations."""

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous(*names: str) -> WindowMeasure:
    """Build a lag measure over a struct of the named columns; null on a key's first row."""
    return _offset_measure(F.struct(*columns(names)), F.lag, F.max_by)


def lead_struct(*names: str) -> WindowMeasure:
    """Build a lead measure over a struct of the named columns; null on a key's last row."""
    return _offset_measure(F.struct(*columns(names)), F.lead, F.min_by)


def other_row_value(name: str) -> WindowMeasure:
    """Build a measure that reads a column from the key's other row. Undefined beyond two rows."""

    def get_adjacent_value(value: Column, window: WindowSpec) -> Column:
        return F.coalesce(F.lag(value).over(window), F.lead(value).over(window))

    return WindowMeasure(
        within=lambda row_window: get_adjacent_value(column(name), row_window),
        summarise=lambda sort_key: F.max(column(name)),
        carry=get_adjacent_value,
        combine=F.coalesce,
    )


def running_sum(amount: Column) -> WindowMeasure:
    """Build a per-key cumulative sum of a non-null amount, including the current row."""
    return _sum_measure(amount, Window.currentRow)


def group_sum(amount: Column) -> WindowMeasure:
    """Build a sum of a non-null amount over all of the key's rows."""
    return _sum_measure(amount, _LAST)


class SplitWindow:
    """A window partitioned by ``key`` and sorted by ``order_cols``, ascending with nulls first.

    The sort order must have no ties.
    """

    def __init__(self, df: DataFrame, key: Sequence[str], order_cols: Sequence[str]):
        """Detect hot keys in ``df`` and sample their slice boundaries.

        ``df`` is only used for load balancing, so a cheaper upstream DataFrame can be passed.
        """
        self.key, self.order = list(key), list(order_cols)
        self._hot = find_hot_keys([df], key)
        self._cuts = self._sample_cuts(df) if self._hot else None

    def add(
        self,
        df: DataFrame,
        pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
        **measures: WindowMeasure,
    ) -> DataFrame:
        """Add one column per measure after ``pre_aggregate``, whose grouping must include the key."""
        return self.apply(
            df,
            lambda subset_df, add_measures: add_measures(
                pre_aggregate(subset_df), **measures
            ),
        )

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, AddMeasures], DataFrame]
    ) -> DataFrame:
        """Apply a per-key transformation, which may add measures several times.

        Non-hot keys are shuffled once in total. Only hot key rows are materialized and sliced.
        """
        is_hot = self._hot.condition()
        non_hot_df = transform(
            df.filter(~is_hot).repartition(*columns(self.key)), self._add_plainly
        )
        if not self._hot:
            return non_hot_df
        return non_hot_df.unionByName(transform(df.filter(is_hot), self._add_by_slice))

    def _add_plainly(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        window = Window.partitionBy(columns(self.key)).orderBy(columns(self.order))
        return df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )

    def _add_by_slice(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        slice_key = [*self.key, _SLICE]
        sliced_df = materialize(df.withColumn(_SLICE, self._cuts.passed()))
        window = Window.partitionBy(columns(slice_key)).orderBy(columns(self.order))
        # At most two slices share a boundary, so the broadcast has at most 2 * MAX_SLICES rows.
        joined_df = lookup(
            sliced_df,
            F.broadcast(self._borders(sliced_df, measures)),
            slice_key,
            "left",
        )
        results = {
            name: measure.combine(measure.within(window), F.col(name))
            for name, measure in measures.items()
        }
        return joined_df.withColumns(results).drop(_SLICE)

    def _sample_cuts(self, df: DataFrame) -> Landmarks:
        target_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        fraction = min(1.0, min(target_slices, MAX_SLICES // 2) / self._hot.rows)
        sort_keys_df = df.filter(self._hot.condition()).select(
            columns(self.key + self.order)
        )
        return Landmarks.collect(sort_keys_df.sample(fraction, seed=0), MAX_SLICES)

    def _borders(
        self, sliced_df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices, for keys that span several."""
        sort_key = F.struct(*columns(self.order))
        summaries_df = sliced_df.groupBy(*columns(self.key), _SLICE).agg(
            *[
                measure.summarise(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        slice_window = Window.partitionBy(columns(self.key)).orderBy(_SLICE)
        carry_exprs = {
            name: measure.carry(F.col(name), slice_window)
            for name, measure in measures.items()
        }
        slice_count = F.count("*").over(slice_window.rowsBetween(_FIRST, _LAST))
        carry_df = summaries_df.withColumns({**carry_exprs, "_slices": slice_count})
        return carry_df.filter(F.col("_slices") > 1).drop("_slices")


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, via a `SplitWindow` on a constant key."""
    single_key_df = df.withColumn("_all", F.lit(0))
    window = SplitWindow(single_key_df, ["_all"], order_cols)
    return window.add(single_key_df, **{output_col: running_sum(F.lit(1))}).drop("_all")


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda row_window: offset_fn(value).over(row_window),
        summarise=lambda sort_key: boundary_agg(value, sort_key),
        carry=lambda summary, slice_window: offset_fn(summary).over(slice_window),
        combine=F.coalesce,
    )


def _sum_measure(amount: Column, frame_end: int) -> WindowMeasure:
    def sum_over_frame(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window.rowsBetween(_FIRST, frame_end))

    return WindowMeasure(
        within=lambda row_window: sum_over_frame(amount, row_window),
        summarise=lambda sort_key: F.sum(amount),
        carry=lambda summary, slice_window: sum_over_frame(summary, slice_window)
        - summary,
        combine=lambda slice_sum, carried_sum: slice_sum
        + F.coalesce(carried_sum, F.lit(0)),
    )
