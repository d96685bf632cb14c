"""Column profiling with exact statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tallyhouse.functions.columns import column, sum_or_zero


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, empty and distinct counts, range and max length per table and column.

    Integers are compared numerically and all other types as strings. Each table is scanned once,
    and only one count per distinct value is shuffled.
    """
    counts = reduce(
        DataFrame.unionByName, [_value_counts(*entry) for entry in tables.items()]
    )
    number = F.col("number")
    text = F.col("text")
    frequency = F.col("copies")
    string_value = F.coalesce(text, number.cast("string"))
    return counts.groupBy("table_name", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(F.when(string_value.isNull(), frequency)).alias("null_count"),
        sum_or_zero(F.when(text == "", frequency)).alias("empty_count"),
        F.count(string_value).alias("distinct_count"),
        F.coalesce(F.min(text), F.min(number).cast("string")).alias("min_value"),
        F.coalesce(F.max(text), F.max(number).cast("string")).alias("max_value"),
        F.max(F.length(string_value)).alias("max_length"),
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    unpivoted = df.select(F.inline(F.array(*map(_cell, df.schema))))
    counts = unpivoted.groupBy(unpivoted.columns).agg(F.count("*").alias("copies"))
    # Add a zero-count row for every column so that an empty table still has a profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("copies")
    )
    all_counts = counts.unionByName(placeholders, allowMissingColumns=True)
    return all_counts.withColumn("table_name", F.lit(table_name))


def _cell(field: StructField) -> Column:
    value, null = column(field.name), F.lit(None)
    number, text = (
        (value, null) if isinstance(field.dataType, IntegralType) else (null, value)
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )
