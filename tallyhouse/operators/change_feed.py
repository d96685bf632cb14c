"""Change data capture (CDC) feeds: rows with a key, a sequence column and an ``is_delete`` flag."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.operators.skew import lookup

IS_DELETE = "is_delete"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the row with the highest sequence for each key. Sequences must not be null.

    Uses an aggregate instead of a window so each task reduces a hot key to one row pre-shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*columns(value_cols)), column(sequence_col)).alias(
        "_latest"
    )
    return (
        df.groupBy(columns(key_cols))
        .agg(latest)
        .select(*columns(key_cols), "_latest.*")
    )


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Keep changes whose sequence exceeds every sequence for the same key in ``target``."""
    max_sequences = (
        target.filter(column(sequence_col).isNotNull())
        .groupBy(columns(key_cols))
        .agg(F.max(column(sequence_col)).alias("_reached"))
    )
    is_newer = F.col("_reached").isNull() | (column(sequence_col) > F.col("_reached"))
    # Both sides are shuffled anyway, and a broadcast would collect all target keys for each batch.
    return (
        lookup(changes, max_sequences.hint("merge"), key_cols, "left")
        .filter(is_newer)
        .drop("_reached")
    )


def drop_out_of_order_changes(
    changes: DataFrame, key_cols: Sequence[str], sequence_col: str, batch_col: str
) -> DataFrame:
    """Keep changes that are newer than all changes to the same key in earlier batches.

    Expects at most one change per key and batch.
    """
    window = Window.partitionBy(columns(key_cols)).orderBy(column(batch_col))
    prior_max = F.max(column(sequence_col)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.col("_reached").isNull() | (column(sequence_col) > F.col("_reached"))
    return changes.withColumn("_reached", prior_max).filter(is_newer).drop("_reached")
