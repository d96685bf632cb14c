"""Column expressions for JSON strings.

Throughout the library, a string *is a JSON object* if, after any leading whitespace, it starts with
one complete object in strict JSON syntax. Trailing content is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

CORRUPT_RECORD = "_corrupt_record"

_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_RECORD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def from_strict_json(text: Column, schema: StructType) -> Column:
    """Parse JSON into the schema's fields plus `CORRUPT_RECORD`, set to the raw text on error."""
    parse_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD, StringType())]
    )
    return F.from_json(text, parse_schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether the text is a JSON object, validating syntax without materializing values."""
    valid_result = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD))
    return from_strict_json(text, StructType()).eqNullSafe(valid_result)


def is_string_field(text: Column, name: str) -> Column:
    """Check whether a field is a JSON string, as opposed to another type coerced to a string."""
    value = from_strict_json(text, StructType([StructField(name, VariantType())]))[name]
    return F.schema_of_variant(value).eqNullSafe("STRING")


def prepend_json_key(text: Column, name: str, value: Column) -> Column:
    """Insert ``"name":"value"`` as the first field, replacing the text's first character.

    This is plain concatenation with no escaping: ``{}``, leading whitespace or a quote in the
    value produces malformed JSON. An existing field with the same name takes precedence.
    """
    return F.concat(
        F.lit(f'{{"{name}":"'), value, F.lit('", '), F.substr(text, F.lit(2))
    )
