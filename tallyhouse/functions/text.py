"""String matching, name normalization, and strict integer and CSV parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text equals the given ASCII word, ignoring case. Never returns null."""
    return text.isNotNull() & text.rlike(rf"(?i)\A{re.escape(word)}\z")


def fold_name(name: Column) -> Column:
    """Normalize a name to lowercase NFC with trimmed, collapsed whitespace, or null if blank.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF. Apply this
    after aggregating by the raw name, when few rows remain.
    """
    nfc_udf = F.pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    normalized = F.trim(
        F.regexp_replace(F.lower(nfc_udf(name)), r"[ \t\n\x0B\f\r]+", " ")
    )
    return F.when(normalized != "", normalized)


def parse_strict_integer(text: Column, data_type: str) -> Column:
    """Cast ASCII digits with an optional minus sign to ``data_type``.

    Returns null for any other input or on overflow.
    """
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV record into raw fields, to be unquoted with `csv_value`.

    Returns null unless the line has exactly ``num_fields`` correctly quoted fields. ``from_csv``
    cannot validate this because it silently repairs stray and unclosed quotes.
    """
    is_valid = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(
        is_valid, F.when(line.contains('"'), fields).otherwise(F.split(line, ","))
    )


def csv_value(field: Column) -> Column:
    """Unquote a field from `split_csv_fields`. Empty fields become null, quoted or not."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
