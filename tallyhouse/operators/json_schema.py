"""Schema inference over every JSON object in the ``document`` column.

Documents are parsed once as variants, exploded to one row per value and immediately aggregated by
path, so no document is shuffled. A mix of longs and doubles widens to double. Any other mix of
types, or an all-null path, falls back to string.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.columns import without_pushdown
from tallyhouse.functions.variants import (
    variant_to_array,
    last_member_wins,
    variant_to_map,
    parse_object,
    type_name,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import materialize

# Minimum share of the average document for a field to become a column. Each object splits its share
# evenly among its fields, so dynamic keys, which are numerous or rare, get a negligible share.
MIN_COLUMN_SHARE = 0.001

# Nesting levels exploded per query plan. Deeper values are materialised for the next pass.
_LEVELS_PER_PASS = 5
# The share of a whole document, as an integer so that sums do not depend on row order.
_SHARE_SCALE = 2**24
_SCALAR_TYPES = {"boolean": BooleanType(), "long": LongType(), "double": DoubleType()}
_JSON_TYPE_NAMES = {"long": "number", "double": "number", "struct": "object"}

# The field names on the path from the document root to a value.
PathSegments = tuple[str, ...]


@dataclass(frozen=True)
class TableLayout:
    """The schema of fields promoted to columns, and the paths of objects with additional fields."""

    schema: StructType
    open_objects: list[PathSegments]


def infer_paths(documents: DataFrame) -> DataFrame:
    """Return every ``path`` in the documents (e.g. ``blocks.values[].day``) and its ``data_type``.

    Descendants of a path that was widened to string are excluded.
    """
    segments = F.col("steps")
    typed_paths = _extract_typed_paths(documents, into_arrays=True).filter(
        F.size(segments) > 0
    )
    types = typed_paths.groupBy(_format_path(segments).alias("path")).agg(
        _merged_type()
    )
    ancestors = F.transform(
        segments, lambda _, depth: _format_path(F.slice(segments, 1, depth))
    )
    path_ancestors = typed_paths.select(
        _format_path(segments).alias("path"), F.explode(ancestors).alias("above")
    )
    string_paths = types.filter(F.col("data_type") == "string").select(
        F.col("path").alias("above")
    )
    excluded_paths = lookup(path_ancestors, string_paths, ["above"], "left_semi")
    return types.join(excluded_paths, "path", "left_anti")


def infer_table_layout(documents: DataFrame) -> TableLayout:
    """Infer a schema of structs and scalars for the fields that meet `MIN_COLUMN_SHARE`.

    Arrays and objects with no qualifying field are typed as strings, so they are read as JSON text.
    Shares at each depth sum to at most 1, which bounds the number of rows collected to the driver.
    """
    typed_paths = _extract_typed_paths(documents, into_arrays=False)
    path_stats = typed_paths.groupBy("steps").agg(
        _merged_type(),
        F.sum("share").alias("share"),
        F.sum("passed_on").alias("passed_on"),
    )
    total_share = typed_paths.filter(F.size("steps") == 0).agg(F.sum("share")).scalar()
    selected_rows = path_stats.filter(
        F.col("share") >= MIN_COLUMN_SHARE * total_share
    ).collect()
    stats_by_path = {tuple(row.steps): row for row in sorted(selected_rows)}
    open_objects = []

    def build_type(segments: PathSegments) -> DataType:
        children = [path for path in stats_by_path if path and path[:-1] == segments]
        if segments and not (
            children and stats_by_path[segments].data_type == "struct"
        ):
            return _SCALAR_TYPES.get(stats_by_path[segments].data_type, StringType())
        if (
            sum(stats_by_path[child].share for child in children)
            < stats_by_path[segments].passed_on
        ):
            open_objects.append(segments)
        return StructType(
            [StructField(child[-1], build_type(child)) for child in children]
        )

    return TableLayout(build_type(()) if stats_by_path else StructType(), open_objects)


def infer_leaf_types(declared_schema: StructType, documents: DataFrame) -> StructType:
    """Type each declared scalar as boolean or long if all its values match, otherwise as string.

    Only declared fields are inspected, so unknown fields cannot grow the merged schema.
    """
    with last_member_wins(documents.sparkSession):
        objects = documents.select(
            without_pushdown(parse_object(F.col("document"))).alias("object")
        )
        values = [
            F.variant_get("object", f"$['{name}']", "variant")
            for name in declared_schema.names
        ]
        merged_schemas = objects.agg(*map(F.schema_of_variant_agg, values)).first()
    inferred_types = [
        DataType.fromDDL(schema.replace("OBJECT<", "STRUCT<"))
        for schema in merged_schemas
    ]
    return _apply_inferred_types(
        declared_schema,
        StructType(list(map(StructField, declared_schema.names, inferred_types))),
    )


def member_counts(documents: DataFrame, example_field: str) -> DataFrame:
    """Count ``documents`` and their ``share`` by top-level ``member_name`` and ``json_type``.

    ``least`` is the minimum string value of ``example_field`` among the documents in each group.
    """
    with last_member_wins(documents.sparkSession):
        members = without_pushdown(variant_to_map(parse_object(F.col("document"))))
        objects = documents.select(members.alias("members")).dropna()
        value = F.col("members")[example_field]
        text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
        # Append a null entry to each document to get the total document count.
        entries = F.array_append(F.map_entries("members"), None)
        exploded = objects.withColumn("text", text).select("text", F.inline(entries))
        typed_entries = exploded.withColumn(
            "schema", without_pushdown(F.schema_of_variant("value"))
        )
        counts = materialize(
            typed_entries.withColumn("json_type", type_name(F.col("schema")))
            .replace(_JSON_TYPE_NAMES, subset="json_type")
            .groupBy(F.col("key").alias("member_name"), "json_type")
            .agg(F.count("*").alias("documents"), F.min("text").alias("least"))
        )
    is_total_row = F.col("member_name").isNull()
    total = counts.filter(is_total_row).agg(F.sum("documents")).scalar()
    return counts.filter(~is_total_row).withColumn("share", F.col("documents") / total)


def _extract_typed_paths(documents: DataFrame, into_arrays: bool) -> DataFrame:
    """Return the observed paths (``steps``), including the root, with their ``data_type``.

    A null path segment represents array elements. ``share`` is the portion of the documents those
    values account for, and ``passed_on`` is how much of that belongs to their children.
    """
    segments, depth = F.col("steps"), F.col("depth")
    is_leaf = depth == F.size(segments)
    container_type = F.when(F.get(segments, depth).isNull(), "array").otherwise(
        "struct"
    )
    return (
        _aggregate_leaves(documents, into_arrays)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .select(
            F.slice(segments, 1, depth).alias("steps"),
            F.when(is_leaf, type_name(F.col("schema")))
            .otherwise(container_type)
            .alias("data_type"),
            "share",
            F.when(is_leaf, 0).otherwise(F.col("share")).alias("passed_on"),
        )
    )


def _aggregate_leaves(documents: DataFrame, into_arrays: bool) -> DataFrame:
    """Sum the ``share`` of leaf values by path (``steps``) and variant ``schema``."""
    with last_member_wins(documents.sparkSession):
        values = documents.select(
            F.array().cast("array<string>").alias("steps"),
            F.lit(_SHARE_SCALE).cast("long").alias("share"),
            without_pushdown(parse_object(F.col("document"))).alias("value"),
            F.lit(True).alias("is_new"),
        ).dropna(subset="value")
        pass_results = []
        while True:
            for _ in range(_LEVELS_PER_PASS):
                values = _explode_one_level(values, into_arrays)
            schema = F.when(~F.col("is_new"), F.schema_of_variant("value")).alias(
                "schema"
            )
            path_shares = values.groupBy("steps", "is_new", schema).agg(
                F.sum("share").alias("share")
            )
            pass_results.append(materialize(path_shares))
            if pass_results[-1].filter("is_new").isEmpty():
                return reduce(DataFrame.union, pass_results).filter(~F.col("is_new"))
            values = materialize(values.filter("is_new"))


def _explode_one_level(values: DataFrame, into_arrays: bool) -> DataFrame:
    """Explode containers flagged ``is_new`` into their children, and flag only those as new."""
    value = F.col("value")
    children = F.map_entries(variant_to_map(value))
    if into_arrays:
        # Pad to at least one entry so that empty arrays still produce an element path.
        array_entries = F.arrays_zip(F.array(F.lit(None)), variant_to_array(value))
        children = F.coalesce(
            children, array_entries.cast("array<struct<key string, value variant>>")
        )
    with_children = values.withColumn("parts", F.when(F.col("is_new"), children))
    segments = F.col("steps")
    child_count = F.size("parts")
    child = F.col("part")
    # Null out the parent value before exploding to avoid copying it into every child row.
    with_child_shares = with_children.select(
        "steps",
        F.when(child_count > 0, F.ceil(F.col("share") / child_count))
        .otherwise(F.col("share"))
        .alias("share"),
        F.when(child_count > 0, None).otherwise(value).alias("value"),
        "parts",
    )
    return with_child_shares.withColumn("part", F.explode_outer("parts")).select(
        F.when(child.isNull(), segments)
        .otherwise(F.array_append(segments, child["key"]))
        .alias("steps"),
        "share",
        F.coalesce(child["value"], value).alias("value"),
        child.isNotNull().alias("is_new"),
    )


def _merged_type() -> Column:
    types = F.sort_array(
        F.collect_set(F.when(F.col("data_type") != "null", F.col("data_type")))
    )
    return (
        F.when(F.size(types) == 1, F.get(types, 0))
        .when(types == F.lit(["double", "long"]), "double")
        .otherwise("string")
        .alias("data_type")
    )


def _format_path(segments: Column) -> Column:
    parts = F.transform(
        segments, lambda segment: F.coalesce(F.concat(F.lit("."), segment), F.lit("[]"))
    )
    return F.when(F.size(segments) > 0, F.substr(F.concat_ws("", parts), F.lit(2)))


def _apply_inferred_types(declared: DataType, inferred: DataType) -> DataType:
    """Apply inferred scalar types to the declared structure.

    ``inferred`` is void where no value was observed, in which case the declared type is kept.
    A type conflict at any level makes the scalars below it fall back to string.
    """
    if inferred == NullType():
        return declared
    if isinstance(declared, StructType):
        inferred_fields, default_type = (
            (inferred, NullType())
            if isinstance(inferred, StructType)
            else ([], inferred)
        )
        types_by_name = {field.name: field.dataType for field in inferred_fields}
        types = [
            _apply_inferred_types(
                field.dataType, types_by_name.get(field.name, default_type)
            )
            for field in declared
        ]
        return StructType(list(map(StructField, declared.names, types)))
    if isinstance(declared, ArrayType):
        element_type = (
            inferred.elementType if isinstance(inferred, ArrayType) else StringType()
        )
        return ArrayType(_apply_inferred_types(declared.elementType, element_type))
    return inferred if inferred in (BooleanType(), LongType()) else StringType()
