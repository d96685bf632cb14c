"""Helpers that reduce array columns to delimited strings, first elements, sets and flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import equals_ignore_case


def joined(values: Column) -> Column:
    """Join the non-null elements with commas. Returns ``''`` for a null or empty array."""
    return F.concat_ws(",", values)


def format_array(values: Column) -> Column:
    """Format an array without quotes, e.g. ``[1,null]``. Returns ``''`` for a null array."""
    body = F.array_join(values.cast("array<string>"), ",", "null")
    return F.coalesce(F.concat(F.lit("["), body, F.lit("]")), F.lit(""))


def first_element(values: Column) -> Column:
    """Return the first element, or null for a null or empty array, even in ANSI mode."""
    return F.get(values, 0)


def array_or_empty(values: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(values, F.array())


def value_set(values: Column) -> Column:
    """Return the distinct non-null elements in ascending order. A null array becomes empty."""
    return F.sort_array(F.array_distinct(F.array_compact(array_or_empty(values))))


def lowercase_elements(values: Column) -> Column:
    """Convert every element to lowercase."""
    return F.transform(values, lambda value: F.lower(value))


def joined_equals_ignore_case(values: Column, word: str) -> Column:
    """Check whether the `joined` string equals ``word``, ignoring case. Never returns null."""
    return equals_ignore_case(joined(values), word)


def array_contains_ignore_case(values: Column, word: str) -> Column:
    """Check whether any element equals ``word``, ignoring case. Never returns null."""
    return F.exists(
        array_or_empty(values), lambda value: equals_ignore_case(value, word)
    )
