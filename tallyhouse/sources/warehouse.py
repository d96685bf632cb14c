"""Manage the catalog database and storage directory where jobs publish their tables."""

import hashlib
import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.functions.columns import column, columns, quote
from tallyhouse.sources import datasets
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.files import MARK_SUCCESS, Location
from tallyhouse.sources.scratch import get_checkpoint_folder, unique_name
from tallyhouse.sources.slots import VersionSlots
from tallyhouse.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

PUBLISH_MODES = ("error", "overwrite", "append")

# Published tables alternate between two directories to avoid overwriting the one being read.
_PUBLISHED_VERSIONS = 2
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "static", **MARK_SUCCESS}


class Warehouse:
    """A database whose tables are Parquet directories under the database's location.

    The directories are the source of truth. Tables that an earlier application wrote with `publish`
    are re-registered in the catalog on demand, so jobs do not need a persistent metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        """Open the database, creating it (at ``location``, if given) if it does not exist."""
        self.spark = spark
        self.database = database
        folder = Location(spark, str(location)).absolute() if location else None
        if not spark.catalog.databaseExists(quote(database)):
            location_clause = (
                f" LOCATION {_sql_string_literal(folder.path)}" if folder else ""
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote(database)}{location_clause}"
            )
        self.folder = folder or Location(spark, self._catalog_location())

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the checkpoint directory, for runs that do not supply one."""
        database = unique_name("tallyhouse")
        return cls(spark, database, (get_checkpoint_folder(spark) / database).path)

    @classmethod
    def of_inputs(cls, spark: SparkSession, data_dir: str, *tables: str) -> "Warehouse":
        """Return a warehouse with the given input tables registered using their raw schemas.

        The database name is derived from the directory and table schemas, so reruns reuse it.
        """
        input_dir = Location(spark, str(data_dir)).absolute().path
        schemas = {
            table: datasets.load_raw_table(spark, input_dir, table).schema
            for table in tables
        }
        fingerprint = hashlib.sha256(repr((input_dir, schemas)).encode()).hexdigest()
        database = f"tallyhouse_inputs_{fingerprint[:16]}"
        warehouse = cls(spark, database, (get_checkpoint_folder(spark) / database).path)
        for table, schema in schemas.items():
            warehouse.attach(table, datasets.table_path(input_dir, table), schema)
        return warehouse

    def name(self, table: str) -> str:
        """Return the table's database-qualified name."""
        return f"{quote(self.database)}.{quote(table)}"

    def read(self, table: str) -> DataFrame:
        self._find(table)
        return self.spark.table(self.name(table))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table)) or bool(
            self.location(table)
        )

    def location(self, table: str) -> Location | None:
        """Return the table's current data directory, or None if it was never published."""
        return self._slots(table).current()

    def publish(
        self,
        table: str,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Save ``df`` as a table and return the saved table with the same column order.

        If the table exists, ``error`` fails and leaves it untouched, ``overwrite`` replaces it
        and ``append`` adds to it. During an overwrite the old version stays readable until the
        write completes, so ``df`` may be derived from it.
        """
        if mode not in PUBLISH_MODES:
            raise ValueError(f"mode must be one of {PUBLISH_MODES}, not {mode!r}")
        if mode != "overwrite" and self._find(table, df.schema, partition_by):
            writer = df.write.format("parquet").mode(mode)
            writer.saveAsTable(self.name(table), partitionBy=list(partition_by) or None)
        else:
            version_dir = self._write_version(table, df, partition_by)
            self._repoint(table, version_dir, df.schema, partition_by)
        log.info("published %s in mode %s", self.name(table), mode)
        return self.spark.table(self.name(table)).select(columns(df.columns))

    def publish_routed(
        self,
        folder: str,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> list[DataFrame]:
        """Overwrite multiple tables in a single pass and return them in the given order.

        ``destination`` gives each row's target table, and ``columns_by_table`` lists each table's
        columns. One write populates all tables, so the input is neither recomputed nor cached.
        """

        def null_if_unused(name: str) -> Column:
            target_tables = [
                table
                for table, col_names in columns_by_table.items()
                if name in col_names
            ]
            return F.when(destination.isin(target_tables), column(name)).alias(name)

        required_cols = dict.fromkeys(
            name for col_names in columns_by_table.values() for name in col_names
        )
        routed_df = df.select(
            *map(null_if_unused, required_cols), destination.alias("destination")
        )
        if partition_by:
            # Rebalance to avoid every task writing a file to every partition.
            routed_df = routed_df.hint("rebalance", "destination", *partition_by)
        version_dir = self._write_version(
            folder, routed_df, ["destination", *partition_by]
        )
        for table, col_names in columns_by_table.items():
            table_dir = version_dir / f"destination={table}"
            table_dir.make_folder()
            schema = StructType([routed_df.schema[name] for name in col_names])
            self._repoint(table, table_dir, schema, partition_by)
            log.info("published %s", self.name(table))
        return [self.spark.table(self.name(table)) for table in columns_by_table]

    def publish_view(self, view: str, query: str) -> None:
        """Create or replace a catalog view for ``query``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {query}")

    def expose(self, name: str, table: StoredTable) -> None:
        """Publish the current snapshot of an incrementally maintained table as a SQL view."""
        self.publish_view(name, table.as_sql())

    def expose_batch(self, name: str, table: BatchTable, batch_id: int) -> None:
        """Register a committed batch in a catalog table partitioned by ``batch``.

        Unlike `expose`, the cost does not grow with the number of batches, which suits streaming.
        """
        batch_ids = [batch_id]
        if not self.spark.catalog.tableExists(self.name(name)):
            schema = StructType([*table.schema, StructField("batch", IntegerType())])
            self._create_external(name, table.folder.path, schema, ["batch"])
            batch_ids = table.batches()
        partition_specs = " ".join(
            f"PARTITION (batch = {value})" for value in batch_ids
        )
        self.spark.sql(
            f"ALTER TABLE {self.name(name)} ADD IF NOT EXISTS {partition_specs}"
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        partitions_to_drop: Iterable[object] = (),
    ) -> None:
        """Overwrite only the partitions in ``df``, then clear and drop ``partitions_to_drop``."""
        name = self.name(table)
        df = df.select(columns(self.read(table).columns))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_col).parquet(self.location(table).path)
        empty_df = df.drop(partition_col).limit(0)
        for value in partitions_to_drop:
            spec = f"PARTITION ({quote(partition_col)} = {_sql_string_literal(value)})"
            self.spark.sql(
                f"INSERT OVERWRITE {name} {spec} TABLE {{nothing}}", nothing=empty_df
            )
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
        self.spark.catalog.recoverPartitions(name)

    def attach(
        self,
        table: str,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register Parquet files as an external table, or refresh the existing catalog entry."""
        name = self.name(table)
        self._create_external(table, path, schema, partition_by)
        if self._is_partitioned(table):
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Set this as the session's current database, restoring the previous one on exit."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(quote(self.database))
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _find(
        self,
        table: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
    ) -> bool:
        """Return whether the table exists, registering it first if it exists only in storage."""
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        if table_dir := self.location(table):
            self.attach(table, table_dir.path, schema, partition_by)
        return bool(table_dir)

    def _slots(self, table: str) -> VersionSlots:
        return VersionSlots(self.folder / table, _PUBLISHED_VERSIONS)

    def _write_version(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> Location:
        slots = self._slots(table)
        version_dir = slots.spare()
        writer = df.write.mode("overwrite").options(**_STATIC_OVERWRITE_OPTIONS)
        writer.parquet(version_dir.path, partitionBy=list(partition_by) or None)
        slots.commit()
        return version_dir

    def _repoint(
        self,
        table: str,
        folder: Location,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        """Point the table at ``folder``. Atomic only if unpartitioned with an unchanged schema."""
        name = self.name(table)
        if self.spark.catalog.tableExists(name):
            schema_matches = (
                self.spark.table(name).schema.simpleString() == schema.simpleString()
            )
            if schema_matches and not partition_by and not self._is_partitioned(table):
                self.spark.sql(
                    f"ALTER TABLE {name} SET LOCATION {_sql_string_literal(folder.path)}"
                )
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.attach(table, folder.path, schema, partition_by)

    def _create_external(
        self,
        table: str,
        path: str,
        schema: StructType | None,
        partition_by: Sequence[str],
    ) -> None:
        schema_ddl = f"({schema.toNullable().toDDL()})" if schema else ""
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} {schema_ddl} USING parquet {partition_clause} "
            f"LOCATION {_sql_string_literal(path)}"
        )

    def _is_partitioned(self, table: str) -> bool:
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE {self.name(table)}").collect()
        return any(row.col_name == "# Partition Information" for row in metadata_rows)

    def _catalog_location(self) -> str:
        metadata_df = self.spark.sql(f"DESCRIBE DATABASE {quote(self.database)}")
        return unquote(
            metadata_df.filter(F.col("info_name") == "Location").first()["info_value"]
        )


def _sql_string_literal(value: object) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
