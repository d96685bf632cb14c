"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_APP_SCRATCH_FOLDER_NAME = f"tallyhouse_scratch_{uuid.uuid4().hex}"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint directory.

    If none is configured, create a scratch directory under the SQL warehouse that is deleted on
    application exit. Clusters whose warehouse is on local disk must configure one explicitly.
    """
    context = spark.sparkContext
    if (
        path := spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or context.getCheckpointDir()
    ):
        return Location(spark, path)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if context.master.partition("[")[0] == "local":
        # In local mode, fall back to the system temp directory if the warehouse is not writable.
        parent_dirs = [warehouse_dir, tempfile.gettempdir()]
    else:
        parent_dirs = [] if warehouse_dir.startswith("file:") else [warehouse_dir]
    for parent_dir in parent_dirs:
        scratch_dir = Location(spark, parent_dir) / _APP_SCRATCH_FOLDER_NAME
        scratch_dir.make_folder()
        if scratch_dir.exists():
            _remove_at_exit(scratch_dir)
            return scratch_dir
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder all executors can reach"
    )


def unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, truncating its lineage.

    Unlike ``checkpoint()``, the output is columnar and has a known size, so downstream joins can
    prune its columns and broadcast it if and only if it is small. The files are deleted on
    application exit.
    """
    scratch_dir = get_checkpoint_folder(rows.sparkSession) / unique_name("rows")
    materialized_df = _write_and_read(rows, scratch_dir)
    _remove_at_exit(scratch_dir)
    return materialized_df


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Like `materialize`, but partition by ``partition_col`` to enable partition pruning."""
    scratch_dir = get_checkpoint_folder(rows.sparkSession) / unique_name("rows")
    rows.write.partitionBy(partition_col).parquet(scratch_dir.path)
    _remove_at_exit(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a scoped `materialize` function whose tables are deleted when the context exits."""
    scratch_dir = get_checkpoint_folder(spark) / unique_name("scratch")
    scratch_dir.make_folder()
    step_counter = count()
    try:
        yield lambda rows: _write_and_read(
            rows, scratch_dir / f"step_{next(step_counter)}"
        )
    finally:
        file_system, path = scratch_dir.resolve()
        file_system.delete(path, True)


def _write_and_read(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.path)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def _remove_at_exit(scratch_dir: Location) -> None:
    file_system, path = scratch_dir.resolve()
    file_system.deleteOnExit(path)
