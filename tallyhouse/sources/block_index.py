"""An index of records a stream has seen, partitioned so each batch reads only what it needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Location

_BLOCK_COLUMN = "block"


class BlockIndex:
    """An append-only index partitioned by a ``block`` expression, such as a timestamp's date.

    A retried batch may append its rows twice, so readers must tolerate duplicates.
    """

    def __init__(self, folder: Location, schema: StructType | str, block_expr: Column):
        """``block_expr`` must derive a non-null, low-cardinality date or integer from each row."""
        self.folder = folder
        self.schema = schema
        self._block = block_expr.alias(_BLOCK_COLUMN)

    def add(self, df: DataFrame) -> None:
        """Append ``df``, which must contain exactly the schema's columns."""
        partitioned_df = df.select("*", self._block).hint("rebalance", _BLOCK_COLUMN)
        partitioned_df.write.mode("append").partitionBy(_BLOCK_COLUMN).parquet(
            self.folder.path
        )

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the index partitions that the rows of ``df`` map to."""
        blocks = df.select(self._block).distinct().collect()
        requested_partitions = {f"{_BLOCK_COLUMN}={block}" for (block,) in blocks}
        existing_partitions = sorted(
            requested_partitions.intersection(self.folder.names())
        )
        paths = [(self.folder / name).path for name in existing_partitions]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
