"""Aggregate reports on subscription settings and reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_or_zero
from tallyhouse.functions.lists import lowercase_elements, array_or_empty, value_set
from tallyhouse.operators.documents import member
from tallyhouse.operators.graphs.components import connected_components
from tallyhouse.plans.subscriptions.documents import (
    deduplicate_subscriptions,
    list_values,
    subscriptions,
)
from tallyhouse.plans.subscriptions.flat_row import schedule_columns
from tallyhouse.sources.datasets import load

# 2**15 registers give HyperLogLog a standard error of about 0.6%.
REACH_SKETCH_BITS = 15


def notification_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions and accounts per device type, event and delivery channel.

    A subscription is counted once per distinct (event, channel) pair. Both values are lowercased,
    and an empty list produces a null.
    """

    def explode_distinct(name: str) -> Column:
        return F.explode_outer(value_set(lowercase_elements(list_values(name))))

    fields = "device_type", "enabled", "account_user_id", "events", "notification_types"
    return (
        subscriptions(load(spark, data_dir, "userdata_entry"), *fields)
        .withColumn("event_name", explode_distinct("events"))
        .withColumn("channel", explode_distinct("notification_types"))
        .groupBy(member("device_type").alias("device_type"), "event_name", "channel")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(member("enabled")).alias("enabled_subscriptions"),
            F.count_distinct(member("account_user_id")).alias("accounts"),
        )
    )


def schedule_pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscriptions per weekday code and first time window.

    ``with_other_times`` counts schedules with multiple distinct windows, of which the flat table
    retains only the first.
    """
    blocks = F.array_compact(array_or_empty(list_values("time_blocks")))
    time_windows = F.array_distinct(
        F.transform(blocks, lambda block: block.dropFields("day"))
    )
    return (
        subscriptions(load(spark, data_dir, "userdata_entry"), "time_blocks")
        .withColumns({**schedule_columns(), "windows": F.size(time_windows)})
        .groupBy("days_of_week", "from_time", "to_time")
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("windows") > 1).alias("with_other_times"),
        )
    )


def account_subscription_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's subscriptions, monitored devices and recipients.

    List values are exploded and counted, not collected into sets, to avoid skew on large accounts.
    """
    list_fields = "device_serial_numbers", "recipientUserIds", "email_notification_list"
    time_fields = "created_on_time", "updated_on_time"
    devices, recipients, addresses = map(list_values, list_fields)
    snapshot_df = load(spark, data_dir, "userdata_entry")
    owner = member("account_user_id")
    deduped_df = deduplicate_subscriptions(
        snapshot_df, "account_user_id", "enabled", *list_fields, *time_fields
    )
    facts_df = _explode_facts(
        deduped_df.filter(owner.isNotNull()),
        {
            "account_user_id": owner,
            "enabled": member("enabled"),
            "changed": F.greatest(*map(member, time_fields)),
        },
        devices=devices,
        recipients=recipients,
        email_addresses=F.transform(
            addresses, lambda address: F.trim(F.lower(address))
        ),
    )
    value_counts_df = facts_df.groupBy("account_user_id", "fact", "value").agg(
        F.count("*").alias("rows"),
        F.count_if("enabled").alias("enabled_rows"),
        F.max("changed").alias("changed"),
    )
    is_subscription = F.col("fact") == "subscriptions"
    return value_counts_df.groupBy("account_user_id").agg(
        F.sum(F.when(is_subscription, F.col("rows"))).alias("subscriptions"),
        F.sum(F.when(is_subscription, F.col("enabled_rows"))).alias(
            "enabled_subscriptions"
        ),
        *[
            F.count_if(F.col("fact") == fact).alias(fact)
            for fact in ("devices", "recipients", "email_addresses")
        ],
        F.max("changed").alias("last_change"),
    )


def approx_subscription_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts, devices and recipients of enabled subscriptions per device type.

    Only fixed-size sketches are shuffled, and the total is the union of the per-type sketches.
    """
    list_fields = "device_serial_numbers", "recipientUserIds"
    snapshot_df = load(spark, data_dir, "userdata_entry")
    parsed_df = subscriptions(
        snapshot_df, "device_type", "enabled", "account_user_id", *list_fields
    )
    reach_columns = {
        "accounts": F.array(member("account_user_id")),
        "devices": list_values("device_serial_numbers"),
        "recipients": list_values("recipientUserIds"),
    }
    enabled_df = parsed_df.filter(member("enabled"))
    facts_df = _explode_facts(
        enabled_df, {"device_type": member("device_type")}, **reach_columns
    )
    # Values are hashed first because the sketch would ignore an empty string.
    sketches_df = facts_df.groupBy("device_type", "fact").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("value"), REACH_SKETCH_BITS).alias("sketch"),
    )

    def when_fact(fact: str, column_name: str) -> Column:
        return F.when(F.col("fact") == fact, F.col(column_name))

    return (
        sketches_df.rollup("device_type")
        .agg(
            (F.grouping("device_type") == 1).alias("is_total"),
            sum_or_zero(when_fact("subscriptions", "rows")).alias("subscriptions"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(when_fact(fact, "sketch"))).alias(
                    fact
                )
                for fact in reach_columns
            ],
        )
        .select("is_total", "device_type", "subscriptions", *reach_columns)
    )


def account_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by subscriptions.

    Each subscription adds edges from its owner to its recipients and account users. The group id is
    the component's lowest user id, and an isolated owner forms a singleton group.
    """
    list_fields = "recipientUserIds", "account_users"
    owner = member("account_user_id")
    user_ids = F.concat(
        F.array(owner), *[array_or_empty(list_values(name)) for name in list_fields]
    )
    edges_df = (
        subscriptions(
            load(spark, data_dir, "userdata_entry"), "account_user_id", *list_fields
        )
        .filter(owner.isNotNull())
        .select(owner.alias("source"), F.explode(user_ids).alias("target"))
        .filter(F.col("target").isNotNull())
    )
    components_df = connected_components(edges_df)
    return components_df.selectExpr(
        "node AS user_id", "label AS group_id", "size AS group_size"
    )


def _explode_facts(
    parsed_df: DataFrame, passthrough_columns: dict[str, Column], **arrays: Column
) -> DataFrame:
    """Explode arrays to non-null ``(fact, value)`` rows plus a 'subscriptions' row per document."""
    arrays_by_fact = {"subscriptions": F.array(F.lit("")), **arrays}
    entries = [
        F.struct(F.lit(fact).alias("fact"), values.alias("values"))
        for fact, values in arrays_by_fact.items()
    ]
    return (
        parsed_df.withColumns(passthrough_columns)
        .select(*passthrough_columns, F.inline(F.array(*entries)))
        .select(*passthrough_columns, "fact", F.explode("values").alias("value"))
        .filter(F.col("value").isNotNull())
    )
