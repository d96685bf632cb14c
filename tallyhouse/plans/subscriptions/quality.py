"""Data quality checks for subscription documents: schema, validity and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.functions.json_text import (
    is_json_object,
    is_string_field,
    prepend_json_key,
)
from tallyhouse.functions.lists import lowercase_elements, value_set
from tallyhouse.operators.documents import (
    MEMBERS_COLUMN,
    is_corrupt,
    is_object,
    member,
    parse_documents,
)
from tallyhouse.operators.json_schema import infer_paths, member_counts
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.subscriptions.documents import (
    FLAG_MEMBERS,
    RECORDED_MEMBERS,
    deduplicate_subscriptions,
    list_values,
    recorded_schema,
    filter_subscription_rows,
    subscriptions,
    watched_devices,
)
from tallyhouse.plans.subscriptions.kinds import DEVICE_PREFIX
from tallyhouse.sources.datasets import load
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

ACCEPTED_TABLE = "subscriptions_accepted"
QUARANTINE_TABLE = "subscriptions_quarantined"


def subscription_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema from every subscription document, widening conflicting types.

    Returns one row per ``path``, such as ``time_blocks.values[].day``. Its ``data_type`` is
    'boolean', 'long', 'double', 'string', 'struct' or 'array'.
    """
    return infer_paths(
        filter_subscription_rows(load(spark, data_dir, "userdata_entry"))
    )


def subscription_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per top-level field and JSON type to detect schema drift.

    ``first_created`` is the earliest creation time in each group, showing when the field appeared.
    """
    raw_df = filter_subscription_rows(load(spark, data_dir, "userdata_entry"))
    return member_counts(raw_df, "created_on_time").select(
        "member_name",
        "json_type",
        "documents",
        "share",
        F.col("member_name").isin(*RECORDED_MEMBERS).alias("is_recorded"),
        F.col("least").alias("first_created"),
    )


def with_quarantine_reason(raw_df: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null if the row is valid.

    The checks detect rows that the notifications load would drop or corrupt.
    """
    key = F.col("document_id")
    document = F.col("document")
    embedded_key = member("document_id")
    has_key_conflict = F.when(
        embedded_key != key, is_string_field(document, "document_id")
    )
    reason = (
        F.when(document.isNull(), "null_document")
        .when(~is_object(), "malformed")
        .when(
            ~is_json_object(prepend_json_key(document, "document_id", key)),
            "splice_broken",
        )
        .when(is_corrupt(), "mistyped_flag")
        .when(has_key_conflict, "key_conflict")
    )
    # The embedded key accepts any value, so only the flags can cause a type mismatch.
    schema = recorded_schema(*FLAG_MEMBERS, "document_id")
    return (
        parse_documents(raw_df, schema)
        .withColumn("reason", reason)
        .drop(MEMBERS_COLUMN)
    )


def subscription_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Route subscription rows to the accepted or quarantine table, and return quarantined rows.

    ``reason`` is the first match among 'null_document', 'malformed', 'splice_broken' (valid JSON
    until the load inserts the key), 'mistyped_flag' and 'key_conflict' (the embedded key differs
    from the row key). The job fails if the combined row count differs from the input row count.
    """
    raw_df = filter_subscription_rows(load(spark, data_dir, "userdata_entry"))
    accepted_df, quarantined_df = (warehouse or Warehouse.fresh(spark)).publish_routed(
        "subscriptions_checked",
        with_quarantine_reason(raw_df),
        F.when(F.col("reason").isNull(), ACCEPTED_TABLE).otherwise(QUARANTINE_TABLE),
        {ACCEPTED_TABLE: raw_df.columns, QUARANTINE_TABLE: [*raw_df.columns, "reason"]},
    )
    stored_count = accepted_df.union(quarantined_df.drop("reason")).count()
    expected_count = raw_df.count()
    if stored_count != expected_count:
        raise DataCheckError(
            f"{expected_count} subscription rows were selected, but {stored_count} stored"
        )
    return quarantined_df


def subscription_dangling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid device references in subscriptions.

    A device is 'missing' if the snapshot has no row for its key. It is flagged 'other_owner' if its
    documents specify owners and none of them matches the subscription's owner.
    """
    snapshot_df = load(spark, data_dir, "userdata_entry")
    owner = member("account_user_id").alias("owner")
    key = F.col("document_id")
    references_df = subscriptions(
        snapshot_df, "account_user_id", "device_serial_number", "device_serial_numbers"
    ).select(key, owner, F.explode(watched_devices()).alias("serial_number"))

    devices_df = snapshot_df.filter(key.startswith(DEVICE_PREFIX))
    device_owners_df = (
        parse_documents(devices_df, recorded_schema("account_user_id"))
        .select(
            F.substr(key, F.lit(len(DEVICE_PREFIX) + 1)).alias("serial_number"), owner
        )
        .distinct()
    )
    owner_counts_df = device_owners_df.groupBy("serial_number").agg(
        F.count("owner").alias("owners")
    )

    unmatched_df = lookup(
        references_df, device_owners_df, ["serial_number", "owner"], "left_anti"
    )
    problem = F.when(F.col("owners").isNull(), "missing").when(
        (F.col("owners") > 0) & F.col("owner").isNotNull(), "other_owner"
    )
    return (
        lookup(unmatched_df, owner_counts_df, ["serial_number"], "left")
        .select(key, "serial_number", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def duplicate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions within an account with the same devices, events, channels and schedule.

    Lists are compared as sets. ``keeper_id`` is the lowest key in each group and identifies the
    record to retain.
    """
    list_fields = [
        "device_serial_numbers",
        "events",
        "notification_types",
        "time_blocks",
    ]
    devices, events, channels, blocks = map(list_values, list_fields)
    settings = map(
        value_set,
        (devices, lowercase_elements(events), lowercase_elements(channels), blocks),
    )
    signature = F.unhex(F.sha2(F.to_json(F.struct(*settings)), 256))
    owner = member("account_user_id")
    hashed_df = materialize(
        deduplicate_subscriptions(
            load(spark, data_dir, "userdata_entry"), "account_user_id", *list_fields
        )
        .filter(owner.isNotNull() & (F.size(value_set(devices)) > 0))
        .select(
            "document_id", owner.alias("account_user_id"), signature.alias("signature")
        )
    )
    group_keys = ["account_user_id", "signature"]
    groups_df = hashed_df.groupBy(group_keys).agg(
        F.min("document_id").alias("keeper_id"), F.count("*").alias("group_size")
    )
    return lookup(
        hashed_df, groups_df.filter(F.col("group_size") > 1), group_keys
    ).drop("signature")
