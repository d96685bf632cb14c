"""Slower fallback parser for the rare JSON objects that ``from_json`` does not parse faithfully.

Spark keeps an earlier value of a duplicate key if a later one has the wrong type, and round-trips
numbers with a fraction or exponent through a double. To avoid this, such numbers are first masked
as strings, and keys are deduplicated in the raw text, keeping the last value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.columns import let
from tallyhouse.functions.json_text import CORRUPT_RECORD, from_strict_json

# A Unicode noncharacter, reserved for internal use.
_STRING_MARKER = "\ufdd0"
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?[0-9]++[.eE][-+.eE0-9]++"
_UP_TO_NUMBER = rf'\G((?:"{_STRING_REST}|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)'


def may_have_fraction(text: Column) -> Column:
    """Check whether a JSON object may contain a number with a fraction or exponent.

    There are no false negatives and few false positives. The number must be followed by a JSON
    delimiter, so a time such as "17:05:00.123Z" does not match.
    """
    return text.rlike(rf"[:,\[]\s*+{_NUMBER}\s*+[,\]}}]")


def from_exact_json(text: Column, schema: StructType) -> Column:
    """Parse an object like `from_strict_json`, keeping each key's last value and exact numbers.

    Numbers with a fraction or exponent can only be read as strings.
    """
    masked = F.regexp_replace(
        text, f"{_UP_TO_NUMBER}({_NUMBER})", f'$1"{_STRING_MARKER}$2{_STRING_MARKER}"'
    )
    # Prefix every string with a marker to distinguish it from other values read as strings.
    marked = F.regexp_replace(masked, f'"({_STRING_REST})', f'"{_STRING_MARKER}$1')
    deduped = F.regexp_replace(
        _keep_last_values(marked, [schema]), f'"{_STRING_MARKER}({_STRING_REST})', '"$1'
    )
    # A masked number keeps its own quotes only inside an object or array that is read as a string.
    number_pattern = f"{_STRING_MARKER}({_NUMBER}){_STRING_MARKER}"
    serialized = F.to_json(from_strict_json(deduped, schema))
    unmasked = F.regexp_replace(
        serialized, rf'\\"{number_pattern}\\"|{number_pattern}', "$1$2"
    )

    def restore_corrupt_record(record: Column) -> Column:
        return record.withField(
            CORRUPT_RECORD, F.when(record[CORRUPT_RECORD].isNotNull(), text)
        )

    parse_schema = StructType([*schema, StructField(CORRUPT_RECORD, StringType())])
    reparsed = F.from_json(
        unmasked, parse_schema, {"columnNameOfCorruptRecord": _STRING_MARKER}
    )
    return let(reparsed, restore_corrupt_record)


def _keep_last_values(text: Column, schemas: list[StructType]) -> Column:
    """Rewrite a JSON object with marked strings, keeping the last value of each schema field."""
    fields = [field for schema in schemas for field in schema]
    struct_fields = [
        field for field in fields if isinstance(field.dataType, StructType)
    ]

    def to_json_literal(value: Column) -> Column:
        return F.regexp_replace(F.to_json(F.array(value)), r"\A\[|\]\z", "")

    def serialize_entry(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        value_json = F.when(value.startswith(_STRING_MARKER), to_json_literal(value))
        if struct_fields:
            is_object = value.startswith("{") & key.isin(
                [_STRING_MARKER + field.name for field in struct_fields]
            )
            nested_json = _keep_last_values(
                value, [field.dataType for field in struct_fields]
            )
            value_json = value_json.when(is_object, nested_json)
        return F.concat(to_json_literal(key), F.lit(":"), value_json.otherwise(value))

    def get_first_entry_per_key(entries: Column) -> Column:
        keys = F.lit(sorted({_STRING_MARKER + field.name for field in fields})).cast(
            "array<string>"
        )
        return F.transform(
            keys,
            lambda key: F.get(F.filter(entries, lambda entry: entry["key"] == key), 0),
        )

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(text, "map<string, string>"))
    )
    body = F.concat_ws(
        ",",
        F.transform(let(reversed_entries, get_first_entry_per_key), serialize_entry),
    )
    return F.concat(F.lit("{"), body, F.lit("}"))
