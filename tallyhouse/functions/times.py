"""Strict date parsing that does not depend on the session's time zone or parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)[0-9]{4}"
_LOCAL_TIMESTAMP_PATTERN = (
    rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR}) ([0-9]{{1,2}}:[0-9]{{2}})"
)
_UTC_TIMESTAMP_PATTERN = (
    rf"({_YEAR}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})Z"
)


def wall_clock_time(text: Column | str) -> Column:
    """Parse an exact ``M/d/yyyy H:mm`` string into a ``timestamp_ntz``, or null if invalid."""
    # Other formats match the second alternative, leaving only separators, which cast to null.
    iso = F.regexp_replace(
        text, rf"(?s)\A(?:{_LOCAL_TIMESTAMP_PATTERN}|.*)\z", "$3-$1-$2 $4"
    )
    return iso.try_cast("timestamp_ntz")


def parse_local_date(text: Column | str) -> Column:
    """Parse the text with `wall_clock_time` and return the date part."""
    return wall_clock_time(text).cast("date")


def utc_second(text: Column | str) -> Column:
    """The time written as ``2024-03-09T17:05:00Z``; null unless it names a real second."""
    return F.regexp_extract(text, rf"\A{_UTC_TIMESTAMP_PATTERN}\z", 1).try_cast(
        "timestamp_ntz"
    )


def is_weekend(day: Column | str) -> Column:
    """Check whether a date or ``timestamp_ntz`` falls on a Saturday or Sunday."""
    return F.weekday(day) >= 5


def format_year_month(ts: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return F.substring_index(ts.cast("date").cast("string"), "-", 2)


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    Avoids ``date_trunc``, which would convert through the session time zone.
    """
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))
