"""Flatten arbitrarily nested structs into columns with sanitised names."""

import re
from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column
from pyspark.sql.types import DataType, StructField, StructType

Leaf = tuple[tuple[str, ...], Column]


def get_leaf_fields(struct: Column, schema: StructType) -> list[Leaf]:
    """Return the path and value of each leaf field, cast to its type in ``schema``."""
    return list(
        _iter_leaf_fields(struct.cast(_with_positional_field_names(schema)), schema, ())
    )


def alias_by_path(leaves: Iterable[Leaf], taken: Iterable[str] = ()) -> list[Column]:
    """Alias each leaf column by its path, so that ``a.b`` becomes ``a_b``.

    Names are normalised to lower-case letters, digits and underscores. A name that collides with
    ``taken`` or an earlier alias (e.g. fields that differ only in case) gets a numeric suffix.
    """
    used_names, aliased_columns = set(taken), []
    for path, value in leaves:
        base_name = re.sub(r"[^a-z0-9_]+", "_", "_".join(path).lower()) or "unnamed"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate not in used_names
        )
        used_names.add(name)
        aliased_columns.append(value.alias(name))
    return aliased_columns


def _with_positional_field_names(data_type: DataType) -> DataType:
    """Rename struct fields by position, since Spark resolves field names case-insensitively."""
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(f"_{index}", _with_positional_field_names(field.dataType))
            for index, field in enumerate(data_type)
        ]
    )


def _iter_leaf_fields(
    value: Column, data_type: DataType, path: tuple[str, ...]
) -> Iterator[Leaf]:
    if isinstance(data_type, StructType):
        for index, field in enumerate(data_type):
            yield from _iter_leaf_fields(
                value[f"_{index}"], field.dataType, (*path, field.name)
            )
    else:
        yield path, value
