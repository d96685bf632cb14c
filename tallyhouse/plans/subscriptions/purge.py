"""Propagate account deletions to the stored notifications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import joined, array_or_empty, value_set
from tallyhouse.operators.change_feed import IS_DELETE, get_latest_per_key
from tallyhouse.operators.skew import lookup
from tallyhouse.plans.subscriptions.documents import (
    list_values,
    filter_subscription_rows,
    subscriptions,
)
from tallyhouse.plans.subscriptions.flat_row import notification_columns
from tallyhouse.plans.subscriptions.kinds import ACCOUNT_PREFIX
from tallyhouse.sources.datasets import load
from tallyhouse.sources.scratch import scratch_tables
from tallyhouse.sources.warehouse import Warehouse

PURGED_TABLE = "notifications_purged"
LOG_TABLE = "notifications_purge_log"
# Replaces the raw document in ``corrupt_record`` if it references a deleted user.
REDACTED_TEXT = "[purged]"
# Maps each user list field to an array column. Arrays are needed because ids may contain commas.
USER_LISTS = {"recipientUserIds": "recipient_ids", "account_users": "account_user_ids"}


def find_deleted_users(mutations_df: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each account whose latest mutation is a delete."""
    key = F.col("document_id")
    accounts_df = mutations_df.filter(key.startswith(ACCOUNT_PREFIX)).select(
        key, "mutation_id", IS_DELETE
    )
    deleted_df = get_latest_per_key(accounts_df, ["document_id"], "mutation_id").filter(
        IS_DELETE
    )
    return deleted_df.select(
        F.substr(key, F.lit(len(ACCOUNT_PREFIX) + 1)).alias("user_id")
    )


def current_notifications(snapshot_df: DataFrame, mutations_df: DataFrame) -> DataFrame:
    """Flatten the latest version of each subscription and add the `USER_LISTS` array columns.

    Subscriptions whose latest version is not a JSON object are dropped.
    """
    changes_df = mutations_df.withColumn(
        "document", F.when(~F.col(IS_DELETE), F.col("document"))
    )
    versions_df = filter_subscription_rows(
        changes_df.unionByName(snapshot_df, allowMissingColumns=True)
    )
    # Snapshot rows have a null mutation id, so they sort first. The raw document breaks ties.
    latest_document = F.max(F.struct("mutation_id", "document"))["document"].alias(
        "document"
    )
    return subscriptions(
        versions_df.groupBy("document_id").agg(latest_document)
    ).select(
        *notification_columns(F.col("document_id")),
        *[
            array_or_empty(list_values(name)).alias(array_col)
            for name, array_col in USER_LISTS.items()
        ],
    )


def purge_actions(
    notifications_df: DataFrame, deleted_users_df: DataFrame
) -> DataFrame:
    """Return the deleted user ids (``struck``) and ``purge_action`` per affected subscription."""
    user_ids = F.concat(
        F.array("accountuserid", "created_by_user_id"), *USER_LISTS.values()
    )
    user_id = F.explode(value_set(user_ids)).alias("user_id")
    references_df = notifications_df.select("document_id", "accountuserid", user_id)
    is_owner = F.bool_or(F.col("user_id") == F.col("accountuserid"))
    return (
        lookup(references_df, deleted_users_df, ["user_id"], "left_semi")
        .groupBy("document_id")
        .agg(
            F.collect_list("user_id").alias("struck"),
            F.when(is_owner, "removed").otherwise("scrubbed").alias("purge_action"),
        )
    )


def apply_purge(notifications_df: DataFrame, actions_df: DataFrame) -> DataFrame:
    """Drop rows marked 'removed' by `purge_actions` and scrub deleted user ids from the rest."""

    def is_deleted(user_id: Column) -> Column:
        return F.array_contains("struck", user_id).eqNullSafe(True)

    creator = F.col("created_by_user_id")
    corrupt_record = F.col("corrupt_record")
    needs_redaction = corrupt_record.isNotNull() & F.col("struck").isNotNull()
    array_cols = USER_LISTS.values()
    scrubbed = {
        array_col: F.filter(array_col, lambda user_id: ~is_deleted(user_id))
        for array_col in array_cols
    }
    scrubbed["created_by_user_id"] = F.when(~is_deleted(creator), creator)
    scrubbed["corrupt_record"] = F.when(needs_redaction, REDACTED_TEXT).otherwise(
        corrupt_record
    )
    return (
        notifications_df.join(actions_df, "document_id", "left")
        .filter(~F.col("purge_action").eqNullSafe("removed"))
        .withColumns(scrubbed)
        .withColumns(
            {name: joined(F.col(array_col)) for name, array_col in USER_LISTS.items()}
        )
        .select(notifications_df.columns)
    )


def deleted_account_purge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish current subscriptions, drop those owned by deleted users, and scrub their ids.

    Returns each subscription's ``purge_action`` ('removed', 'scrubbed' or 'kept') and remaining
    user references. The log contains only keys and actions, and no file retains a purged row.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    snapshot_df, mutations_df = (
        load(spark, data_dir, t) for t in ("userdata_entry", "userdata_mutations")
    )
    unpurged_df = warehouse.publish(
        PURGED_TABLE, current_notifications(snapshot_df, mutations_df)
    )
    unpurged_location = warehouse.location(PURGED_TABLE)
    with scratch_tables(spark) as materialize:
        actions_df = materialize(
            purge_actions(unpurged_df, find_deleted_users(mutations_df))
        )
        log_df = warehouse.publish(LOG_TABLE, actions_df.drop("struck"))
        purged_df = warehouse.publish(
            PURGED_TABLE, apply_purge(unpurged_df, actions_df)
        )
    # Truncate the unpurged version written by this run, which is the table's only other version.
    purged_df.limit(0).write.mode("overwrite").parquet(unpurged_location.path)
    users_df = purged_df.select(
        "document_id", "accountuserid", "created_by_user_id", *USER_LISTS
    )
    return log_df.join(users_df, "document_id", "full").fillna({"purge_action": "kept"})
