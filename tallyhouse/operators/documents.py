"""Filter and parse JSON documents stored in a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import column, without_pushdown, quote
from tallyhouse.functions.json_exact import from_exact_json, may_have_fraction
from tallyhouse.functions.json_text import (
    CORRUPT_RECORD,
    from_strict_json,
    is_json_object,
)

MEMBERS_COLUMN = "members"


def select_documents(
    df: DataFrame, substring: str, key: str = "document_id"
) -> DataFrame:
    """Return rows whose key contains ``substring`` (case-sensitive), excluding null keys."""
    return df.filter(column(key).contains(substring))


def parse_documents(
    df: DataFrame, schema: StructType, text: str = "document"
) -> DataFrame:
    """Parse the ``text`` column into `MEMBERS_COLUMN`, which is null unless it is a JSON object.

    The struct contains the schema's fields and ``_corrupt_record``. On a type mismatch, only the
    affected field is null and ``_corrupt_record`` holds the raw text. Duplicate keys resolve to
    the last value. Fractional numbers can only be read as strings and are preserved verbatim.
    A typical document is parsed exactly once, and no shuffle is required.
    """
    document = column(text)
    strict_parsed = F.col("_first_try")
    # Spark returns partial results for some malformed JSON, so revalidate corrupt records.
    members = F.when(
        strict_parsed[CORRUPT_RECORD].isNull() & ~may_have_fraction(document),
        strict_parsed,
    ).when(is_json_object(document), from_exact_json(document, schema))
    return (
        df.withColumn("_first_try", from_strict_json(document, schema))
        .withColumn(MEMBERS_COLUMN, without_pushdown(members))
        .drop("_first_try")
    )


def member(*path: str) -> Column:
    """Return the field at ``path`` in a document parsed by `parse_documents`."""
    return F.col(".".join(map(quote, (MEMBERS_COLUMN, *path))))


def is_object() -> Column:
    """Return whether a document parsed by `parse_documents` is a JSON object."""
    return F.col(MEMBERS_COLUMN).isNotNull()


def is_corrupt() -> Column:
    """Return whether a document parsed by `parse_documents` is malformed or has a type mismatch."""
    return ~is_object() | member(CORRUPT_RECORD).isNotNull()
