"""Jobs that partition the document store snapshot by document kind."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructField, StructType

from tallyhouse.functions.columns import column, sum_or_zero
from tallyhouse.functions.json_text import CORRUPT_RECORD
from tallyhouse.functions.variants import last_member_wins, variant_to_map, parse_object
from tallyhouse.operators.documents import MEMBERS_COLUMN, is_corrupt, parse_documents
from tallyhouse.operators.flattening import Leaf, get_leaf_fields, alias_by_path
from tallyhouse.operators.json_schema import (
    PathSegments,
    TableLayout,
    infer_table_layout,
)
from tallyhouse.plans.subscriptions.documents import SUBSCRIPTION_MARKER
from tallyhouse.sources.datasets import load
from tallyhouse.sources.warehouse import Warehouse

DEVICE_PREFIX = "device_"
ACCOUNT_PREFIX = "account_"
KINDS_WITHOUT_SCHEMA = ("device", "account", "other")


def document_kind() -> Column:
    """Classify a row by its key as 'subscription', 'device', 'account' or 'other'."""
    key = F.col("document_id")
    return (
        F.when(key.contains(SUBSCRIPTION_MARKER), "subscription")
        .when(key.startswith(DEVICE_PREFIX), "device")
        .when(key.startswith(ACCOUNT_PREFIX), "account")
        .otherwise("other")
    )


def split_by_kind(df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with JSON Lines partitioned by kind, and read the result back."""
    classified_df = df.withColumn("kind", document_kind())
    writer = classified_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("kind").json(output_path, ignoreNullFields=False)
    return df.sparkSession.read.schema(classified_df.schema).json(output_path)


def document_split_by_kind(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Export the snapshot as JSON Lines partitioned by kind, and return per-partition statistics.

    Statistics are computed from the written files. Keys and documents are exported unchanged,
    including malformed ones.
    """
    output_dir = (warehouse or Warehouse.fresh(spark)).folder / "documents_by_kind"
    exported_df = split_by_kind(
        load(spark, data_dir, "userdata_entry"), output_dir.path
    )
    return exported_df.groupBy("kind").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("document_id").alias("distinct_keys"),
        F.count_if(F.col("document").isNull()).alias("null_documents"),
        sum_or_zero(F.octet_length("document")).alias("document_bytes"),
    )


def flatten_by_layout(documents_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Flatten each document into its key, one column per leaf field, and ``corrupt_record``.

    Fields without a dedicated column go into a name-to-string map, one per parent object.
    The result must be evaluated inside the `last_member_wins` context.
    """
    schema = StructType(
        [field for field in layout.schema if field.name != CORRUPT_RECORD]
    )
    open_objects = {*layout.open_objects, *([()] if schema != layout.schema else [])}
    leaves = get_leaf_fields(F.col(MEMBERS_COLUMN).dropFields(CORRUPT_RECORD), schema)
    leaves += [_other_members(schema, path) for path in sorted(open_objects)]
    return parse_documents(documents_df, _doubles_to_strings(schema)).select(
        "document_id",
        *alias_by_path(leaves, taken=["document_id", "corrupt_record"]),
        F.when(is_corrupt(), F.col("document")).alias("corrupt_record"),
    )


def document_kinds_inferred_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a flat table for each kind without a known schema, and return column metadata.

    Each schema is inferred from all documents of that kind only. Nested fields become columns such
    as ``firmware_major``, and arrays remain JSON strings. Very sparse fields and dynamic keys are
    stored in a map column such as ``other_members``.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshot_df = load(spark, data_dir, "userdata_entry")
    metadata_dfs = []
    for kind in KINDS_WITHOUT_SCHEMA:
        table_name = f"{kind}_documents"
        documents_df = snapshot_df.filter(document_kind() == kind)
        with last_member_wins(spark):
            flat_df = flatten_by_layout(documents_df, infer_table_layout(documents_df))
            metadata_dfs.append(
                _describe_columns(
                    kind, table_name, warehouse.publish(table_name, flat_df)
                )
            )
    return reduce(DataFrame.union, metadata_dfs)


def _doubles_to_strings(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _doubles_to_strings(f.dataType)) for f in data_type]
        )
    return StringType() if data_type == DoubleType() else data_type


def _other_members(schema: StructType, path: PathSegments) -> Leaf:
    value = parse_object(F.col("document"))
    for segment in path:
        value, schema = variant_to_map(value)[segment], schema[segment].dataType
    extra_fields = F.map_filter(
        variant_to_map(value, "string"), lambda name, _: ~name.isin(schema.names)
    )
    return (*path, "other_members"), F.when(F.size(extra_fields) > 0, extra_fields)


def _describe_columns(kind: str, table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column(name)).alias("filled_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(
        F.lit(kind).alias("kind"),
        F.lit(table_name).alias("table_name"),
        F.inline("entries"),
    )
