"""Point-in-time joins of events to intervals that avoid a Cartesian product per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.pairing import grid_join

# Bin widths, in bits. The coarsest scale splits the 64-bit integer range into two bins.
_SCALES = [*range(3, 63, 3), 63]
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def point_in_time_join(
    events: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    at: str,
    after: str,
    until: str,
) -> DataFrame:
    """Join on ``join_keys`` where the integer columns satisfy ``after < at <= until``.

    A null bound is treated as unbounded. Each interval is binned at the finest scale where it
    spans at most two bins, and each event probes its own bin at every scale. An event is thus
    compared only with intervals that are nearby relative to their length. Both inputs should be
    materialised.
    """
    start = F.coalesce(after, F.lit(_EARLIEST))
    stop = F.coalesce(until, F.lit(_LATEST))

    def to_bin(value: Column, scale: Column = F.col("_scale")) -> Column:
        return F.call_function("shiftright", value.cast("long"), scale)

    valid_scales = F.filter(
        F.lit(_SCALES), lambda scale: to_bin(stop, scale) - to_bin(start, scale) <= 1
    )
    binned_intervals = intervals.withColumn("_scale", valid_scales[0]).withColumn(
        "_cell", F.explode(F.array_distinct(F.array(to_bin(start), to_bin(stop))))
    )
    binned_events = events.withColumn("_scale", F.explode(F.lit(_SCALES)))
    binned_events = binned_events.withColumn("_cell", to_bin(F.col(at)))
    candidates = grid_join(
        binned_events, binned_intervals, [*join_keys, "_scale", "_cell"]
    )
    return candidates.filter((start < F.col(at)) & (F.col(at) <= stop)).drop(
        "_scale", "_cell"
    )
