"""Ingest raw lines from CSV trip exports."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import without_pushdown
from tallyhouse.functions.text import split_csv_fields, csv_value, parse_strict_integer
from tallyhouse.plans.trips import TRIP_ID
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.datasets import TRIPS_SCHEMA, load
from tallyhouse.sources.warehouse import Warehouse

HEADER_PREFIX = "trip id,"
TRIPS_TABLE = "trips_exported"
QUARANTINE_TABLE = "export_lines_quarantined"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add the typed trip columns, and a ``reject_reason`` that is null for valid lines.

    Empty lines and header lines are skipped. Values are not trimmed, and dates remain strings.
    """
    line_text = F.col("line_text")
    fields = F.col("fields")
    parsed_columns, parse_failures = {}, []
    for index, field in enumerate(TRIPS_SCHEMA):
        parsed_columns[field.name] = raw = csv_value(F.get(fields, index))
        if field.dataType != StringType():
            parsed_columns[field.name] = parse_strict_integer(
                raw, field.dataType.simpleString()
            )
            parse_failures.append(raw.isNotNull() & F.col(field.name).isNull())
    reject_reason = (
        F.when(fields.isNull(), "bad_fields")
        .when(reduce(or_, parse_failures), "bad_number")
        .when(F.col(TRIP_ID).isNull(), "no_id")
    )
    return (
        _drop_empty_and_header_lines(lines)
        .withColumn(
            "fields", without_pushdown(split_csv_fields(line_text, len(TRIPS_SCHEMA)))
        )
        .withColumns(parsed_columns)
        .withColumn("reject_reason", without_pushdown(reject_reason))
        .drop("fields")
    )


def load_exports(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the lines that are not loaded yet, and return the full trip table.

    Lines are parsed once. Valid and rejected rows are written in one commit and exposed as two
    views over the same directory. Loaded lines are tracked by ``line_id``, so a file can safely be
    delivered in parts or redelivered.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    table = BatchTable(
        warehouse.folder / "export_lines", parse_export_lines(lines).schema
    )
    new_lines = _drop_empty_and_header_lines(table.unseen(lines, "line_id"))
    if not (batch_id := table.next_batch()) or not new_lines.isEmpty():
        raw_text = F.when(is_rejected, F.col("line_text"))
        table.append(
            batch_id, parse_export_lines(new_lines).withColumn("line_text", raw_text)
        )
    views = {
        TRIPS_TABLE: ("* EXCEPT (line_text, reject_reason)", "reject_reason IS NULL"),
        QUARANTINE_TABLE: (
            f"* EXCEPT ({', '.join(TRIPS_SCHEMA.names)})",
            "reject_reason IS NOT NULL",
        ),
    }
    for view, (columns, condition) in views.items():
        warehouse.publish_view(
            view, f"SELECT {columns} FROM ({table.as_sql()}) WHERE {condition}"
        )
    return warehouse.read(TRIPS_TABLE)


def trip_export_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load CSV export lines into a typed trip table and quarantine invalid lines.

    A line is valid if it has exactly eight correctly quoted fields, a trip ID, and integers that
    fit their column types. Previously loaded lines are skipped.
    """
    lines = load(spark, data_dir, "trip_export_lines")
    return load_exports(warehouse or Warehouse.fresh(spark), lines)


def _drop_empty_and_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(
        (F.col("line_text") != "") & ~F.col("line_text").startswith(HEADER_PREFIX)
    )
