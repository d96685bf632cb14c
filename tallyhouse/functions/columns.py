"""Helpers for column names and null-safe comparisons."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import SchemaMismatchError


def quote(name: str) -> str:
    """Quote an identifier so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with exactly these names."""
    return [column(name) for name in names]


def differs(left: Column, right: Column) -> Column:
    """Test for null-safe inequality. Null equals only null, and the result is never null."""
    return ~left.eqNullSafe(right)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def without_pushdown(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters do not recompute it.

    Predicate pushdown moves a filter below a projection by inlining the projected expression.
    Spark cannot do that with a generator, so the value is exploded from a single-element array.
    """
    return F.explode(F.array(expr))


def let(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(expr)``, evaluating ``expr`` once per row however often it is referenced."""
    return F.transform(F.array(expr), lambda x: body(x))[0]


def snake_case(name: str) -> str:
    """Turn an export-style header such as ``Start Station`` into ``start_station``."""
    return name.lower().replace(" ", "_")


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename every column using `snake_case`."""
    return df.toDF(*map(snake_case, df.columns))


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return the actual name of the column whose `snake_case` form is ``name``."""
    for candidate in df.columns:
        if snake_case(candidate) == name:
            return candidate
    raise SchemaMismatchError(f"no column {name!r} among {df.columns}")
