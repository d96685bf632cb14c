"""Expressions for weekly schedules made of ``(day, from_time, to_time)`` blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.lists import array_or_empty

# Maps each day name to its letter in a weekday code, starting from Monday.
WEEKDAY_LETTERS = {
    "Monday": "M",
    "Tuesday": "T",
    "Wednesday": "W",
    "Thursday": "R",
    "Friday": "F",
    "Saturday": "S",
    "Sunday": "U",
}
MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def weekday_code(days: Column) -> Column:
    """Seven letters, upper-case for each day named in the text: ``Monday,Friday`` is ``MtwrFsu``.

    Day names are case-sensitive and may stand anywhere in the text. Null names no day.
    """
    letters = [
        F.when(days.contains(name), letter).otherwise(letter.lower())
        for name, letter in WEEKDAY_LETTERS.items()
    ]
    return F.concat(*letters)


def minute_of_day(text: Column) -> Column:
    """Parse ``HH:mm`` (00:00 to 23:59) into minutes since midnight, or null if invalid."""
    minutes = text.substr(1, 2).try_cast("int") * 60 + text.substr(4, 2).try_cast("int")
    return F.when(text.rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"), minutes)


def to_weekly_intervals(blocks: Column) -> Column:
    """Convert valid blocks to half-open ``[start, stop)`` intervals in minutes since Monday 00:00.

    A valid block has one exact day name and two ``HH:mm`` times; it may end at 24:00. A block that
    ends before it starts runs overnight, so ``stop`` can exceed the end of the week.
    """

    def to_interval(block: Column) -> Column:
        day_number = F.array_position(F.lit(list(WEEKDAY_LETTERS)), block["day"]).cast(
            "int"
        )
        day_offset = F.when(day_number > 0, (day_number - 1) * MINUTES_PER_DAY)
        start_minute = minute_of_day(block["from_time"])
        stop_minute = F.when(block["to_time"] == "24:00", MINUTES_PER_DAY).otherwise(
            minute_of_day(block["to_time"])
        )
        overnight_offset = F.when(
            block["to_time"] < block["from_time"], MINUTES_PER_DAY
        ).otherwise(0)
        return _make_interval(
            day_offset + start_minute, day_offset + stop_minute + overnight_offset
        )

    intervals = F.transform(array_or_empty(blocks), to_interval)
    return F.filter(intervals, lambda x: x["start"].isNotNull() & x["stop"].isNotNull())


def is_within_intervals(intervals: Column, ts: Column) -> Column:
    """Check whether a ``timestamp_ntz`` falls within any interval from `to_weekly_intervals`."""
    minute_of_week = F.weekday(ts) * MINUTES_PER_DAY + F.hour(ts) * 60 + F.minute(ts)
    return F.exists(
        intervals,
        lambda x: F.pmod(minute_of_week - x["start"], MINUTES_PER_WEEK)
        < x["stop"] - x["start"],
    )


def covered_minutes(intervals: Column) -> Column:
    """Count the minutes of the week covered by at least one interval from `to_weekly_intervals`."""
    # Intervals past the end of Sunday wrap around to Monday, so start with those minutes covered.
    wrapped_minutes = F.greatest(
        F.array_max(intervals["stop"]) - MINUTES_PER_WEEK, F.lit(0)
    )

    def merge_interval(acc: Column, interval: Column) -> Column:
        start = F.greatest(interval["start"], acc["reach"])
        stop = F.greatest(F.least(interval["stop"], F.lit(MINUTES_PER_WEEK)), start)
        return F.struct(
            (acc["covered"] + stop - start).alias("covered"), stop.alias("reach")
        )

    initial = F.struct(wrapped_minutes.alias("covered"), wrapped_minutes.alias("reach"))
    return F.aggregate(F.sort_array(intervals), initial, merge_interval)["covered"]


def _make_interval(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))
