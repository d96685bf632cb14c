"""Upserts and deletes on plain Parquet, with cost proportional to the size of the change set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tallyhouse.functions.columns import column, columns, quote
from tallyhouse.operators.change_feed import (
    IS_DELETE,
    get_latest_per_key,
    filter_newer_changes,
    drop_out_of_order_changes,
)
from tallyhouse.operators.skew import lookup, semi_join, anti_join
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.files import SUCCESS_MARKER, Location
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.versioned_table import VersionedTable

# Compact pending changes into the base once this many batches have accumulated ...
MAX_PENDING_BATCHES = 256
# ... or once they reach both this fraction of the base size and this many bytes.
MAX_PENDING_SHARE = 0.25
MIN_COMPACTION_BYTES = 128 * 1024 * 1024
# A broadcast join collects all pending keys on the driver for every read, so switch to a shuffle
# join once the changes reach both this fraction of the base size and this many bytes.
MIN_SHUFFLED_SHARE = 0.01
MIN_SHUFFLED_BYTES = 8 * 1024 * 1024


class MergeTable(StoredTable):
    """A keyed merge-on-read table, stored as a base snapshot plus batches of pending changes.

    A merge writes only its own changes. Reads reconcile them with the base, keeping the highest
    ``sequence`` per key regardless of arrival order. Deletes are kept as tombstones, so a
    late-arriving older write cannot restore a deleted key. Active files are never modified, so a
    failed merge or compaction leaves the previous state readable.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType | str,
        key: Sequence[str],
        sequence: str,
        is_sorted: bool = False,
    ):
        """``schema`` lists the table's columns, including the key and sequence columns.

        With ``is_sorted``, the base is written in key order so that key filters can skip files.
        """
        super().__init__(folder, schema)
        self.key = list(key)
        self.sequence = sequence
        self._is_sorted = is_sorted
        self._stored = StructType(
            [*self.schema.fields, StructField(IS_DELETE, BooleanType())]
        )
        self._base = VersionedTable(folder / "base", self._stored)

    def create(self, df: DataFrame) -> None:
        """Initialize the table from a snapshot that predates all changes. No-op if a base exists.

        Rows are written without deduplication and with a null sequence.
        """
        metadata_defaults = {self.sequence: F.lit(None), IS_DELETE: F.lit(False)}
        self._replace_base(0, df.withColumns(metadata_defaults))

    def has_merged(self, batch_id: int) -> bool:
        return bool(
            self.folder.names(f"changes/base=*/batch={batch_id}/{SUCCESS_MARKER}")
        )

    def next_batch(self) -> int:
        return max(
            (change_table.next_batch() for change_table in self._all_changes()),
            default=0,
        )

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Commit the latest change per key. Expects the table's columns plus ``is_delete``."""
        self.commit(batch_id, get_latest_per_key(changes_df, self.key, self.sequence))

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have the table's columns and one row per key."""
        self.commit(batch_id, df.withColumn(IS_DELETE, F.lit(False)))

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Write changes already deduplicated by key. No-op if the batch is already committed."""
        if self.has_merged(batch_id):
            return
        self._pending().append(batch_id, changes_df)
        if self._needs_compaction():
            self.compact()

    def effective(
        self,
        changes_df: DataFrame,
        key_filter: Column | None = None,
        per: str | None = None,
    ) -> DataFrame:
        """Return the latest change for each key, if it is newer than the stored record.

        ``key_filter`` prunes the stored rows and must match every key in ``changes_df``.
        ``per`` names a batch column; its batches are evaluated as if merged in ascending order.
        """
        latest_df = get_latest_per_key(
            changes_df, [*self.key, per] if per else self.key, self.sequence
        )
        stored_df = self._pending().read()
        if self._compactions():
            stored_df = stored_df.unionByName(self._base.read())
        newer_df = filter_newer_changes(
            latest_df, _filter_rows(stored_df, key_filter), self.key, self.sequence
        )
        return (
            drop_out_of_order_changes(newer_df, self.key, self.sequence, per)
            if per
            else newer_df
        )

    def as_sql(self) -> str:
        columns_sql, key_sql = (
            ", ".join(map(quote, names)) for names in (self._stored.names, self.key)
        )
        join_condition = " AND ".join(
            f"base.{name} <=> changed.{name}" for name in map(quote, self.key)
        )
        hint = "/*+ MERGE(changed) */" if self._has_many_changes() else ""
        return f"""
            WITH base AS ({self._base.as_sql()}),
            changes AS ({self._pending().as_sql()}),
            changed AS (SELECT DISTINCT {key_sql} FROM changes),
            contenders AS (
                SELECT * FROM changes UNION ALL
                SELECT {hint} * FROM base SEMI JOIN changed ON {join_condition}
                WHERE {quote(self.sequence)} IS NOT NULL AND {self._compactions()} > 0
            ),
            reconciled AS (
                SELECT {hint} * FROM base ANTI JOIN changed ON {join_condition} UNION ALL
                SELECT latest.* FROM (
                    SELECT max_by(struct({columns_sql}), {quote(self.sequence)}) AS latest
                    FROM contenders GROUP BY {key_sql}
                )
            )
            SELECT * EXCEPT ({IS_DELETE}) FROM reconciled WHERE NOT {IS_DELETE}
        """

    def read(
        self, key_filter: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to keys matching ``key_filter``.

        If ``keys`` is given, it must be distinct, and only those keys are reconciled and returned.
        """
        current_df = self._reconciled(key_filter, keys).filter(~F.col(IS_DELETE))
        return current_df.select(columns(self.schema.names))

    def compact(self) -> None:
        """Write a new base that includes the pending changes, so reads no longer need a join."""
        self._replace_base(self._compactions() + 1, self._reconciled())

    def _replace_base(self, version: int, df: DataFrame) -> None:
        self._base.replace(
            version, df.orderBy(columns(self.key)) if self._is_sorted else df
        )

    def _reconciled(
        self, key_filter: Column | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        base_df = _filter_rows(self._base.read(), key_filter, keys)
        pending_table = self._pending()
        if not pending_table.batches():
            return base_df
        changes_df = candidates_df = _filter_rows(
            pending_table.read(), key_filter, keys
        )
        join_changes_df = (
            changes_df.hint("merge")
            if keys is not None or self._has_many_changes()
            else changes_df
        )
        if self._compactions():
            compacted_changes_df = base_df.filter(column(self.sequence).isNotNull())
            candidates_df = changes_df.unionByName(
                semi_join(compacted_changes_df, join_changes_df, self.key)
            )
        latest_df = get_latest_per_key(candidates_df, self.key, self.sequence)
        if self._base.version() is None:
            return latest_df
        return anti_join(base_df, join_changes_df, self.key).unionByName(latest_df)

    def _needs_compaction(self) -> bool:
        if len(self._pending().folder.names()) >= MAX_PENDING_BATCHES:
            return True
        return self._changes_take(MAX_PENDING_SHARE, MIN_COMPACTION_BYTES)

    def _has_many_changes(self) -> bool:
        return self._changes_take(MIN_SHUFFLED_SHARE, MIN_SHUFFLED_BYTES)

    def _changes_take(self, min_base_fraction: float, min_bytes: int) -> bool:
        pending_dir = self._pending().folder
        pending_bytes = pending_dir.size() if pending_dir.exists() else 0
        return (
            pending_bytes >= min_bytes
            and pending_bytes >= min_base_fraction * self._base.size()
        )

    def _compactions(self) -> int:
        """Return the compaction count. The base has no sequence values until first compacted."""
        return self._base.version() or 0

    def _pending(self) -> BatchTable:
        return self._changes(self._compactions())

    def _all_changes(self) -> list[BatchTable]:
        return [
            self._changes(base_version)
            for base_version in (self.folder / "changes").numbers("base=")
        ]

    def _changes(self, base_version: int) -> BatchTable:
        return BatchTable(
            self.folder / "changes" / f"base={base_version}", self._stored
        )


def _filter_rows(
    df: DataFrame, condition: Column | None, keys: DataFrame | None = None
) -> DataFrame:
    filtered_df = df if condition is None else df.filter(condition)
    return (
        filtered_df
        if keys is None
        else lookup(filtered_df, keys, keys.columns, "left_semi")
    )
