"""Base class for restartable tables with a directory, a declared schema and whole-part writes."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import column, quote
from tallyhouse.sources.files import MARK_SUCCESS, Location

log = logging.getLogger(__name__)


class StoredTable(ABC):
    """A table whose parts are Parquet directories. Concurrent writers are not supported."""

    def __init__(self, folder: Location, schema: StructType | str):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @abstractmethod
    def as_sql(self) -> str:
        """Return a SQL query for the table's current snapshot, unaffected by later writes."""

    def _select_from(self, folder: Location | None, condition: str = "true") -> str:
        """Build a SELECT of the table's columns from a Parquet directory, or of no rows if None."""
        if folder is None:
            null_exprs = [
                f"NULL::{f.dataType.simpleString()} AS {quote(f.name)}"
                for f in self.schema
            ]
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        columns_sql = ", ".join(map(quote, self.schema.names))
        return f"SELECT {columns_sql} FROM parquet.{quote(folder.absolute().path)} WHERE {condition}"

    def _write_part(self, part: Location, df: DataFrame) -> None:
        """Cast ``df`` to the table's schema and overwrite ``part`` with the result."""
        cast_cols = [
            column(field.name).cast(field.dataType)
            for field in self.schema.toNullable()
        ]
        df.select(cast_cols).write.mode("overwrite").options(**MARK_SUCCESS).parquet(
            part.path
        )
        log.info("stored %s", part.path)

    def _read_parts(self, parts: Iterable[Location]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *[part.path for part in parts]
        )
