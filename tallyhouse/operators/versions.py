"""Slowly changing dimension (SCD Type 2) history built from a snapshot and a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns, differs
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.windows import (
    AddMeasures,
    SplitWindow,
    lead_struct,
    previous,
    running_sum,
)


def version_history(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    sequence: str,
    changed_at: str,
) -> DataFrame:
    """Return one row per period in which a key existed with the same tracked values.

    A key's initial state is its greatest snapshot row, if any, and changes apply in sequence order.
    ``version_no`` starts at 1, ``valid_from`` is null for the snapshot's state, and the current
    version has a null ``valid_to`` and ``flag`` set to '1'. Redelivered events are deduplicated.
    """
    tracked_values = F.struct(*columns(tracked_cols))
    initial_states_df = snapshot_df.select(column(key), tracked_values.alias("state"))
    change_events_df = changes_df.select(
        column(key),
        column(sequence).alias("step"),
        column(changed_at).alias("valid_from"),
        F.when(~F.col(IS_DELETE), tracked_values).alias("state"),
    )
    events_df = change_events_df.unionByName(
        initial_states_df, allowMissingColumns=True
    ).filter(column(key).isNotNull())
    has_state = F.col("state").isNotNull()

    def assign_versions(df: DataFrame, add_measures: AddMeasures) -> DataFrame:
        deduplicated_df = df.groupBy(column(key), "step").agg(
            F.max("valid_from").alias("valid_from"), F.max("state").alias("state")
        )
        lagged_df = add_measures(deduplicated_df, before=previous("state"))
        transitions_df = lagged_df.filter(
            differs(F.col("state"), F.col("before.state"))
        ).drop("before")
        version_number = running_sum(has_state.cast("int"))
        return add_measures(
            transitions_df, version_no=version_number, closing=lead_struct("valid_from")
        )

    versions_df = SplitWindow(events_df, [key], ["step"]).apply(
        events_df, assign_versions
    )
    return versions_df.filter(has_state).select(
        column(key),
        F.col("version_no").cast("int"),
        "state.*",
        "valid_from",
        F.col("closing.valid_from").alias("valid_to"),
        F.when(F.col("closing").isNull(), "1").otherwise("0").alias("flag"),
    )
