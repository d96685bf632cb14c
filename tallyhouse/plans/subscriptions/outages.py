"""Identify the subscriptions that should have triggered an alert when a device went offline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.functions.lists import array_contains_ignore_case, array_or_empty
from tallyhouse.functions.schedules import is_within_intervals, to_weekly_intervals
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.documents import member, parse_documents
from tallyhouse.operators.intervals import point_in_time_join
from tallyhouse.operators.skew import semi_join, anti_join
from tallyhouse.operators.windows import SplitWindow, lead_struct, previous
from tallyhouse.plans.subscriptions.documents import (
    SUBSCRIPTION_MARKER,
    list_values,
    deduplicate_documents,
    recorded_schema,
    watched_devices,
)
from tallyhouse.plans.subscriptions.kinds import DEVICE_PREFIX
from tallyhouse.sources.datasets import load, build_struct_type
from tallyhouse.sources.scratch import materialize

ALERT_FLAGS = ["enabled", "wants_offline", "in_schedule"]

_OUTAGE_COLUMNS = ["mutation_id", "serial_number", "mutated_at"]


def device_outages(snapshot_df: DataFrame, mutations_df: DataFrame) -> DataFrame:
    """Return the mutations that change a device's ``online`` field directly from true to false."""
    key = F.col("document_id")
    schema = build_struct_type(online=BooleanType())
    states_df = _materialize_states(
        snapshot_df,
        mutations_df,
        key.startswith(DEVICE_PREFIX),
        schema,
        member("online"),
    )
    window = SplitWindow(states_df, ["document_id"], ["mutation_id"])
    lagged_df = window.add(states_df, DataFrame.distinct, before=previous("state"))
    outages_df = lagged_df.filter(F.col("before.state") & ~F.col("state"))
    serial_number = F.substr(key, F.lit(len(DEVICE_PREFIX) + 1))
    return outages_df.withColumn("serial_number", serial_number).select(_OUTAGE_COLUMNS)


def watch_periods(snapshot_df: DataFrame, mutations_df: DataFrame) -> DataFrame:
    """Return the settings and validity interval per subscription version and monitored device.

    The interval runs from mutation ``since`` (exclusive) to mutation ``until``. A null bound means
    the interval is unbounded on that side.
    """
    blocks = list_values("time_blocks")
    settings = F.struct(
        watched_devices().alias("devices"),
        member("enabled").eqNullSafe(True).alias("enabled"),
        array_contains_ignore_case(list_values("events"), "offline").alias(
            "wants_offline"
        ),
        (F.size(F.array_compact(array_or_empty(blocks))) == 0).alias("is_always_on"),
        to_weekly_intervals(blocks).alias("spans"),
    )
    fields = (
        "device_serial_number",
        "device_serial_numbers",
        "enabled",
        "events",
        "time_blocks",
    )
    is_subscription = F.col("document_id").contains(SUBSCRIPTION_MARKER)
    states_df = _materialize_states(
        snapshot_df, mutations_df, is_subscription, recorded_schema(*fields), settings
    )
    window = SplitWindow(states_df, ["document_id"], ["mutation_id"])
    periods_df = window.add(
        states_df, DataFrame.distinct, closing=lead_struct("mutation_id")
    )
    return periods_df.select(
        "document_id",
        F.col("mutation_id").alias("since"),
        F.col("closing.mutation_id").alias("until"),
        "state.*",
        F.explode("state.devices").alias("serial_number"),
    ).drop("devices")


def device_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device outage to the subscriptions monitoring the device at that time.

    ``should_alert`` is true if, at that time, the subscription was ``enabled``, included the
    'offline' event (``wants_offline``), and had either no time blocks or one covering the outage
    (``in_schedule``). An unmatched outage produces one row with a null ``document_id``.
    """
    snapshot_df, mutations_df = (
        load(spark, data_dir, t) for t in ("userdata_entry", "userdata_mutations")
    )
    outages_df = materialize(device_outages(snapshot_df, mutations_df))
    periods_df = materialize(
        semi_join(
            watch_periods(snapshot_df, mutations_df), outages_df, ["serial_number"]
        )
    )
    joined_df = point_in_time_join(
        outages_df,
        periods_df,
        ["serial_number"],
        at="mutation_id",
        after="since",
        until="until",
    )
    in_schedule = F.col("is_always_on") | is_within_intervals(
        F.col("spans"), F.col("mutated_at")
    )
    matched_df = materialize(
        joined_df.withColumn("in_schedule", in_schedule).select(
            *_OUTAGE_COLUMNS, "document_id", *ALERT_FLAGS
        )
    )
    unmatched_df = anti_join(outages_df, matched_df, ["mutation_id"])
    alerts_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True).fillna(
        False, ALERT_FLAGS
    )
    return alerts_df.withColumn("should_alert", F.least(*ALERT_FLAGS))


def _materialize_states(
    snapshot_df: DataFrame,
    mutations_df: DataFrame,
    key_filter: Column,
    schema: StructType,
    state: Column,
) -> DataFrame:
    """Materialize ``state`` for each snapshot and change feed version matching ``key_filter``.

    Snapshot rows have a null mutation id.
    """
    changes_df = mutations_df.withColumn(
        "document", F.when(~F.col(IS_DELETE), F.col("document"))
    )
    initial_df = deduplicate_documents(snapshot_df.filter(key_filter))
    versions_df = changes_df.filter(key_filter).unionByName(
        initial_df, allowMissingColumns=True
    )
    parsed_df = parse_documents(versions_df, schema)
    mutation_columns = "document_id", "mutation_id", "mutated_at"
    return materialize(parsed_df.select(*mutation_columns, state.alias("state")))
