"""Shuffle-free subscription tables that preserve detail lost in the flat notifications table."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import array_contains_ignore_case, array_or_empty
from tallyhouse.functions.schedules import (
    covered_minutes,
    to_weekly_intervals,
    weekday_code,
)
from tallyhouse.functions.text import parse_strict_integer
from tallyhouse.functions.times import utc_second
from tallyhouse.operators.documents import is_object, member, parse_documents
from tallyhouse.plans.subscriptions.documents import (
    VALUE_LISTS,
    list_values,
    recorded_schema,
    filter_subscription_rows,
    subscriptions,
)
from tallyhouse.plans.subscriptions.flat_row import FLAG_COLUMNS, exact_match_flags
from tallyhouse.sources.datasets import load
from tallyhouse.sources.warehouse import Warehouse

NESTED_TABLE = "subscriptions_nested"
REJECT_TABLE = "subscriptions_rejected"


def subscriptions_nested_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish typed subscriptions with array columns, rejecting any that are not JSON objects.

    Unlike the flat table, this preserves the source key, null and duplicate list values, and every
    time block. A delay or creation time that does not match its exact format becomes null.
    """
    scalar_fields = ["subscription_id", "account_user_id", "name", "enabled"]
    list_fields = (
        "events",
        "notification_types",
        "device_serial_numbers",
        "nest_zone_ids",
        "time_blocks",
    )
    delay_field = "notification_delay_minutes"
    created_field = "created_on_time"
    typed_columns = {
        **{name: member(name) for name in scalar_fields},
        delay_field: parse_strict_integer(member(delay_field), "bigint"),
        created_field: utc_second(member(created_field)),
        **{name: list_values(name) for name in list_fields},
    }
    raw_df = filter_subscription_rows(load(spark, data_dir, "userdata_entry"))
    nested_df, _ = (warehouse or Warehouse.fresh(spark)).publish_routed(
        "subscriptions_typed",
        parse_documents(raw_df, recorded_schema(*typed_columns)).withColumns(
            typed_columns
        ),
        F.when(is_object(), NESTED_TABLE).otherwise(REJECT_TABLE),
        {NESTED_TABLE: ["document_id", *typed_columns], REJECT_TABLE: raw_df.columns},
    )
    return nested_df


def subscription_membership_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event and channel flags by list membership and compare them with the flat table.

    The flat table sets a flag only if the entire list matches, so it sets none for a subscription
    to both Open and Closed. ``differs_from_exact`` marks such rows.
    """
    parsed_df = subscriptions(
        load(spark, data_dir, "userdata_entry"), "events", "notification_types"
    )
    flags = {
        flag: array_contains_ignore_case(list_values(name), value)
        for flag, (name, value) in FLAG_COLUMNS.items()
    }
    has_mismatch = reduce(
        or_,
        [
            F.col(flag) != exact_match
            for flag, exact_match in exact_match_flags().items()
        ],
    )
    flagged_df = parsed_df.withColumns(flags)
    return flagged_df.select(
        "document_id", *flags, has_mismatch.alias("differs_from_exact")
    )


def subscription_time_blocks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a child table with one row per subscription time block.

    The flat table keeps only the first block's times. ``block_no`` is the 1-based position in the
    list; null blocks are dropped but still count towards the position.
    """
    block = F.col("block")
    blocks_df = (
        subscriptions(load(spark, data_dir, "userdata_entry"), "time_blocks")
        .select(
            "document_id",
            F.posexplode(list_values("time_blocks")).alias("index", "block"),
        )
        .filter(block.isNotNull())
        .select(
            "document_id",
            (F.col("index") + 1).alias("block_no"),
            block["day"].alias("day_name"),
            "block.from_time",
            "block.to_time",
            weekday_code(block["day"]).alias("days_of_week"),
        )
    )
    return (warehouse or Warehouse.fresh(spark)).publish(
        "subscription_time_blocks", blocks_df
    )


def subscription_list_bridge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a bridge table with one row per subscription list value, partitioned by list name.

    ``item_no`` is the 1-based position in the list; null values are dropped but still count towards
    the position.
    """
    list_structs = [
        F.struct(
            F.lit(name).alias("list_name"),
            list_values(name).cast("array<string>").alias("items"),
        )
        for name in VALUE_LISTS
    ]
    items_df = (
        subscriptions(load(spark, data_dir, "userdata_entry"), *VALUE_LISTS)
        .select("document_id", F.inline(F.array(*list_structs)))
        .select(
            "document_id", "list_name", F.posexplode("items").alias("index", "item")
        )
        .filter(F.col("item").isNotNull())
        .select(
            "document_id", "list_name", (F.col("index") + 1).alias("item_no"), "item"
        )
    )
    warehouse = warehouse or Warehouse.fresh(spark)
    return warehouse.publish(
        "subscription_list_items", items_df, partition_by=["list_name"]
    )


def subscription_weekly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes per week covered by each schedule, counting overlaps once.

    A block that ends before it starts runs overnight, and Sunday wraps to Monday. A block without
    an exact day name and two ``HH:mm`` times is counted as unusable and adds no minutes.
    """
    blocks = array_or_empty(list_values("time_blocks"))
    intervals = F.col("spans")
    return (
        subscriptions(load(spark, data_dir, "userdata_entry"), "time_blocks")
        .withColumn("spans", to_weekly_intervals(blocks))
        .select(
            "document_id",
            covered_minutes(intervals).alias("covered_minutes"),
            F.size(intervals).alias("usable_blocks"),
            (F.size(blocks) - F.size(intervals)).alias("unusable_blocks"),
        )
    )
