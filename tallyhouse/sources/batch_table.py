"""An append-only table with exactly-once writes per batch id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.pruning import build_range_filter
from tallyhouse.operators.skew import anti_join
from tallyhouse.sources.files import SUCCESS_MARKER, Location
from tallyhouse.sources.stored_table import StoredTable


class BatchTable(StoredTable):
    """A Parquet table with one partition directory, ``batch=<id>``, per load or micro-batch.

    A batch is committed only once Spark writes its success marker. Readers therefore never see a
    partial batch, failed batches can be retried, and committed batches are immutable.
    """

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        marker_paths = self.folder.names(f"batch=*/{SUCCESS_MARKER}")
        return sorted(
            int(path.removeprefix("batch=").partition("/")[0]) for path in marker_paths
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return self._part(batch_id).is_complete()

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the given batch. This is a no-op if the batch is already committed."""
        if not self.has(batch_id):
            self._write_part(self._part(batch_id), df)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._read_parts(
            map(self._part, self.batches() if batch_ids is None else batch_ids)
        )

    def as_sql(self) -> str:
        batch_ids = self.batches()
        partition_filter = f"batch IN ({', '.join(map(str, batch_ids))})"
        return self._select_from(self.folder if batch_ids else None, partition_filter)

    def unseen(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows whose key is not yet in the table. Keys must be non-null integers."""
        batch_ids = self.batches()
        if not batch_ids:
            return df
        return anti_join(
            df, self.read(batch_ids).filter(build_range_filter(df, key)), [key]
        )

    def _part(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"
