"""Pure-Python reference implementation of trip parsing, used to verify the Spark jobs."""

import re
from datetime import datetime


def started_at(trip: dict) -> datetime | None:
    """Parse the trip's start time, returning None unless it is a valid M/d/yyyy H:mm timestamp."""
    text = trip["start_date"] or ""
    if not re.fullmatch(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%m/%d/%Y %H:%M")
    except ValueError:
        return None


def departures(trips: list[dict]) -> list[tuple[str, datetime]]:
    """Return the start station and start time of every trip that has both."""
    pairs = [(trip["start_station"], started_at(trip)) for trip in trips]
    return [pair for pair in pairs if None not in pair]
