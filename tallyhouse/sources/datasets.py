"""Schemas and Parquet loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.columns import with_snake_case_names
from tallyhouse.sources.files import Location


def build_struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TRIP_FIELDS = {
    "trip_id": LongType(),
    "start_date": StringType(),
    "duration": IntegerType(),
    "start_station": StringType(),
    "end_station": StringType(),
    "end_date": StringType(),
    "bike_id": LongType(),
    "rider_type": StringType(),
}

TRIPS_SCHEMA = build_struct_type(**_TRIP_FIELDS)
REVISIONS_SCHEMA = build_struct_type(
    revision_id=LongType(),
    changed_at=TimestampNTZType(),
    load_date=DateType(),
    is_delete=BooleanType(),
    **_TRIP_FIELDS,
)
EXPORT_LINES_SCHEMA = build_struct_type(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)
STATIONS_SCHEMA = build_struct_type(
    station=StringType(),
    city=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    docks=IntegerType(),
)
DOCUMENTS_SCHEMA = build_struct_type(document_id=StringType(), document=StringType())
MUTATIONS_SCHEMA = build_struct_type(
    mutation_id=LongType(),
    document_id=StringType(),
    mutated_at=TimestampNTZType(),
    is_delete=BooleanType(),
    document=StringType(),
)

SNAPSHOT_TABLES = ("trip_data", "trip_data_new")
SCHEMAS = {
    "trip_data": TRIPS_SCHEMA,
    "trip_data_new": TRIPS_SCHEMA,
    "trip_revisions": REVISIONS_SCHEMA,
    "trip_export_lines": EXPORT_LINES_SCHEMA,
    "stations": STATIONS_SCHEMA,
    "userdata_entry": DOCUMENTS_SCHEMA,
    "userdata_mutations": MUTATIONS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, either a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using the schema stored in its files."""
    path = table_path(data_dir, table_name)
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"input table {table_name} is not at {path}")
    return spark.read.parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and apply its declared schema; see `conform_to_schema`."""
    return conform_to_schema(
        load_raw_table(spark, data_dir, table_name),
        SCHEMAS[table_name],
        f"input table {table_name}",
    )


def conform_to_schema(
    raw_df: DataFrame, schema: StructType, source_name: str
) -> DataFrame:
    """Normalize a batch or streaming DataFrame's column names to snake_case and apply ``schema``.

    Passing the schema to the reader instead would silently fill missing columns with nulls.
    """
    normalized_df = with_snake_case_names(raw_df)
    missing_cols = [
        column for column in schema.names if column not in normalized_df.columns
    ]
    if missing_cols:
        raise SchemaMismatchError(f"{source_name} lacks the columns {missing_cols}")
    return normalized_df.to(schema)


def load_snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the base and newer snapshots of the trip table."""
    return load(spark, data_dir, "trip_data"), load(spark, data_dir, "trip_data_new")


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise SchemaMismatchError listing any expected columns that are missing or mistyped."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
