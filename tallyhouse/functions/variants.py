"""Helpers for reading JSON objects with an unknown schema as Spark variants."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_member_wins(spark: SparkSession) -> Iterator[None]:
    """Make variant parsing keep a duplicate key's last value instead of rejecting the document.

    This sets a session config, so query plans must be both built and executed inside the block.
    """
    previous_value = spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF)
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, previous_value)


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a variant, or null for other input. Requires `last_member_wins`."""
    return F.when(
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(text)
    )


def variant_to_map(variant: Column, value_type: str = "variant") -> Column:
    """Convert a variant object to a map keyed by field name. Returns null for non-objects."""
    return F.try_variant_get(variant, "$", f"map<string, {value_type}>")


def variant_to_array(variant: Column) -> Column:
    """Convert a variant array to ``array<variant>``. Returns null for non-arrays."""
    return F.try_variant_get(variant, "$", "array<variant>")


def type_name(variant_schema: Column) -> Column:
    """Map ``schema_of_variant`` output to null, boolean, long, double, string, struct or array."""
    return (
        F.when(variant_schema.isNull() | (variant_schema == "VOID"), "null")
        .when(variant_schema == "BIGINT", "long")
        .when(variant_schema.isin("BOOLEAN", "STRING"), F.lower(variant_schema))
        .when(variant_schema.startswith("OBJECT"), "struct")
        .when(variant_schema.startswith("ARRAY"), "array")
        .otherwise("double")
    )
