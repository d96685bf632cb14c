"""Bucket rows by a small set of sorted range boundaries, without a join or a global sort."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions.columns import columns

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Landmarks:
    """A small sorted list of boundary rows, embedded in the query plan as a literal."""

    names: list[str]
    values: Column
    size: int

    @classmethod
    def collect(cls, df: DataFrame, max_rows: int) -> "Landmarks":
        """Collect up to ``max_rows`` rows as boundaries, sorted by all columns with nulls first."""
        row_array = F.collect_list(F.struct(*columns(df.columns)))
        rows_json, size = (
            df.limit(max_rows)
            .agg(F.to_json(row_array, _TIMESTAMP_FORMAT_OPTIONS), F.count("*"))
            .first()
        )
        values = F.from_json(
            F.lit(rows_json), ArrayType(df.schema), _TIMESTAMP_FORMAT_OPTIONS
        )
        return cls(df.columns, F.sort_array(values), size)

    def passed(self) -> Column:
        """Count the boundaries at or before a row's same-named columns, using binary search."""
        sort_key = F.struct(*columns(self.names))
        strides = [
            2**power for power in reversed(range(max(self.size.bit_length(), 1)))
        ]

        def advance(count: Column, stride: Column) -> Column:
            can_advance = F.get(self.values, count + stride - 1) <= sort_key
            return F.when(can_advance, count + stride).otherwise(count)

        return F.aggregate(F.lit(strides), F.lit(0), advance)
