"""Read a landing directory as a streaming source and run streaming jobs on it."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.errors import InputChangedError
from tallyhouse.operators.counting import content_fingerprint
from tallyhouse.sources.datasets import conform_to_schema, load, table_path
from tallyhouse.sources.files import MARK_SUCCESS, Location

BYTES_PER_BATCH = 16 * 1024**3
# Even a small table is replayed in about this many micro-batches.
MIN_REPLAY_BATCHES = 3

# By default, Spark ignores files with a modification time over a week older than the newest file's.
_MAX_FILE_AGE = "36500d"
_POLL_INTERVAL_SECONDS = 5
# File sizes vary slightly, so a batch needs headroom to fit the expected number of files.
_BATCH_HEADROOM_FACTOR = 1.1


@dataclass(frozen=True)
class Feed:
    """A landing directory, optionally partitioned, for Parquet files that share a schema.

    With a ``poll_interval``, such as "1 minute", a job on the feed runs until it is stopped.
    Otherwise, it processes the available files and returns.
    """

    folder: Location
    bytes_per_batch: int = BYTES_PER_BATCH
    poll_interval: str | None = None

    @classmethod
    def replaying(cls, data_dir: str, table_name: str, job_folder: Location) -> "Feed":
        """Create a feed that replays an input table to backfill a streaming job.

        A directory is read in place. A stream cannot split a file across batches, so a single-file
        table is first staged as smaller files under the job's folder. Replaying different data
        into an existing job raises ``InputChangedError``, because resuming from the checkpoint
        would either skip that data or count it on top of the original input.
        """
        input_df = load(job_folder.spark, data_dir, table_name)
        _validate_input_fingerprint(job_folder, content_fingerprint(input_df))
        folder = Location(job_folder.spark, table_path(data_dir, table_name))
        if not folder.is_folder():
            folder = _stage_input_files(input_df, job_folder / "arrivals")
        target_batch_bytes = _BATCH_HEADROOM_FACTOR * folder.size() / MIN_REPLAY_BATCHES
        return cls(folder, max(1, min(BYTES_PER_BATCH, math.ceil(target_batch_bytes))))

    def read(self, schema: StructType) -> DataFrame:
        """Stream the columns in ``schema``, normalizing their names. Fail if any is missing."""
        reader = self.folder.spark.readStream.schema(self._stored_schema() or schema)
        reader = reader.options(
            maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=self.bytes_per_batch
        )
        return conform_to_schema(
            reader.parquet(self.folder.path), schema, self.folder.path
        )

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        checkpoint: Location,
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID."""
        trigger = {"availableNow": True}
        if self.poll_interval:
            trigger = {"processingTime": self.poll_interval}
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stored_schema(self) -> StructType | None:
        """Infer the files' schema. If there are no files, wait when polling, else return None."""
        while True:
            try:
                return self.folder.spark.read.parquet(self.folder.path).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
            if not self.poll_interval:
                return None
            time.sleep(_POLL_INTERVAL_SECONDS)


def _validate_input_fingerprint(job_folder: Location, fingerprint: str) -> None:
    marker = f"_replaying_{fingerprint}"
    if job_folder.names("_replaying_*") not in ([], [marker]):
        raise InputChangedError(
            f"{job_folder.path} was filled from a table with other rows; "
            "deliver new rows through a feed, or replay into another warehouse"
        )
    (job_folder / marker).touch()


def _stage_input_files(df: DataFrame, folder: Location) -> Location:
    """Stage the input as Parquet only once, because a restarted stream needs the same files."""
    if not folder.is_complete():
        rows_per_file = math.ceil(df.count() / MIN_REPLAY_BATCHES)
        writer = df.write.mode("overwrite").options(**MARK_SUCCESS)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
    return folder
