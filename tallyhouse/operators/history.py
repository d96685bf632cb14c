"""Build a change history by comparing tracked columns between two snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.functions.fingerprints import row_fingerprint
from tallyhouse.operators.pairing import join_matching_pairs
from tallyhouse.sources.scratch import Materializer, materialize


def snapshot_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    record_date: date | None = None,
    checkpoint: Materializer = materialize,
) -> DataFrame:
    """Return one row per pair of old and new rows with the same key but different tracked values.

    This is an inner join: unmatched and null keys are dropped, and duplicate keys fan out. Only
    the key and fingerprint of the old snapshot are shuffled. See `build_history_rows` for the
    output columns.
    """
    old_df, new_df = _align_snapshot_types(old_df, new_df, key, tracked_columns)
    old_fingerprints = fingerprint_snapshot(old_df, key, tracked_columns)
    changed_df = join_matching_pairs(
        old_fingerprints, new_df, [key], has_changed(key, tracked_columns), checkpoint
    )
    return build_history_rows(changed_df, key, tracked_columns, record_date)


def preview_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    limit: int,
    record_date: date | None = None,
) -> DataFrame:
    """Preview `snapshot_changes` on the first ``limit`` rows of each snapshot.

    Rows are sorted in ascending order by key and tracked columns, with nulls last.
    """
    sort_order = [col.asc_nulls_last() for col in columns([key, *tracked_columns])]
    snapshots = _align_snapshot_types(old_df, new_df, key, tracked_columns)
    old_df, new_df = [
        snapshot.orderBy(sort_order).limit(limit) for snapshot in snapshots
    ]
    changed_df = (
        fingerprint_snapshot(old_df, key, tracked_columns)
        .join(new_df, key)
        .filter(has_changed(key, tracked_columns))
    )
    return build_history_rows(changed_df, key, tracked_columns, record_date)


def fingerprint(key: str, tracked_columns: Sequence[str]) -> Column:
    """Return the hash of the key and tracked columns used for change detection."""
    return row_fingerprint([key, *tracked_columns])


def fingerprint_snapshot(
    snapshot: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Select the key and row fingerprint (``hash_key``) needed to compare with a newer snapshot."""
    return snapshot.select(
        column(key), fingerprint(key, tracked_columns).alias("hash_key")
    )


def has_changed(key: str, tracked_columns: Sequence[str]) -> Column:
    """Return whether a new row differs from the `fingerprint_snapshot` row it is joined to."""
    return F.col("hash_key") != fingerprint(key, tracked_columns)


def build_history_rows(
    changed_df: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    record_date: date | Column | None = None,
) -> DataFrame:
    """Project new rows joined to `fingerprint_snapshot` rows onto the history table schema.

    The columns are the key, the new values as ``<name>_new``, ``record_date`` (a string, today by
    default), ``flag`` ('1') and the old and new fingerprints, ``hash_key`` and ``hash_key_new``.
    """
    date_column = F.current_date() if record_date is None else F.lit(record_date)
    return changed_df.select(
        column(key),
        *[column(name).alias(f"{name}_new") for name in tracked_columns],
        date_column.cast("string").alias("record_date"),
        F.lit("1").alias("flag"),
        "hash_key",
        fingerprint(key, tracked_columns).alias("hash_key_new"),
    )


def _align_snapshot_types(
    old_df: DataFrame, new_df: DataFrame, key: str, tracked_columns: Sequence[str]
) -> list[DataFrame]:
    """Drop null keys and cast both snapshots to common types, as fingerprints depend on types."""
    names = [key, *tracked_columns]
    common_schema = (
        old_df.select(columns(names)).union(new_df.select(columns(names))).schema
    )
    cast_columns = [
        column(name).cast(field.dataType).alias(name)
        for name, field in zip(names, common_schema)
    ]
    return [
        df.filter(column(key).isNotNull()).select(cast_columns)
        for df in (old_df, new_df)
    ]
