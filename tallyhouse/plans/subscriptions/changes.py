"""Batch CDC jobs for the document store: current notifications and subscription history."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import joined
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.documents import is_object, member, parse_documents
from tallyhouse.operators.skew import semi_join
from tallyhouse.operators.snapshots import explode_changed_fields
from tallyhouse.operators.versions import version_history
from tallyhouse.operators.windows import SplitWindow, previous
from tallyhouse.plans.subscriptions.documents import (
    list_values,
    deduplicate_documents,
    recorded_schema,
    filter_subscription_rows,
)
from tallyhouse.plans.subscriptions.flat_row import notification_columns
from tallyhouse.sources.datasets import load
from tallyhouse.sources.files import Location
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

SCALAR_SETTINGS = ["name", "enabled", "notification_delay_minutes"]
LIST_SETTINGS = ["events", "notification_types", "device_serial_numbers"]
SETTINGS = SCALAR_SETTINGS + LIST_SETTINGS

_MUTATION_COLUMNS = ["document_id", "mutation_id", "mutated_at"]


def open_current_notifications(folder: Location, dump: DataFrame) -> MergeTable:
    """Open the flattened notifications table, initializing it from the dump if it does not exist.

    It has one row per document key, and adds the columns ``mutation_id`` and ``is_malformed``.
    """
    documents = deduplicate_documents(
        filter_subscription_rows(dump).filter(F.col("document").isNotNull())
    )
    cdc_defaults = {"mutation_id": F.lit(None).cast("bigint"), IS_DELETE: F.lit(False)}
    flattened = _flatten_versions(documents.withColumns(cdc_defaults)).drop(IS_DELETE)
    table = MergeTable(folder, flattened.schema, ["document_id"], "mutation_id")
    table.create(flattened)
    return table


def merge_mutations(
    table: MergeTable, mutations: DataFrame, batch_id: int | None = None
) -> None:
    """Merge one change feed batch, parsing only the writes that are newer than the stored rows."""
    changes = table.effective(filter_subscription_rows(mutations))
    table.commit(
        table.next_batch() if batch_id is None else batch_id, _flatten_versions(changes)
    )


def notifications_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Merge the change feed's writes and deletes into the notifications table in batches.

    The table is initialized from the dump, with all notifications columns and one row per document
    key. Only documents that take effect are parsed. Returns a subset of the table's columns.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    folder = warehouse.folder / "notifications_current"
    table = open_current_notifications(folder, load(spark, data_dir, "userdata_entry"))
    for batch in _split_into_ordered_batches(
        load(spark, data_dir, "userdata_mutations"), num_batches
    ):
        merge_mutations(table, batch)
    warehouse.expose("notifications_current", table)
    metadata_columns = ["document_id", "mutation_id", "is_malformed"]
    return table.read().select(
        *metadata_columns, "name", "enabled", "serialnumber", "days_of_week"
    )


def setting_changes(dump: DataFrame, mutations: DataFrame) -> DataFrame:
    """Return one row per write and setting whose value differs from the previous version.

    Deletes and malformed documents have no settings, so they are not compared with the previous
    or next version.
    """
    key = ["document_id"]
    feed = filter_subscription_rows(mutations)
    base_documents = semi_join(filter_subscription_rows(dump), feed, key)
    versions = feed.unionByName(
        deduplicate_documents(base_documents), allowMissingColumns=True
    )
    window = SplitWindow(feed, key, ["mutation_id"])
    with_previous = window.add(
        _parse_settings(versions), DataFrame.distinct, before=previous("settings")
    )
    before = F.col("before.settings")
    after = F.col("settings")
    changed = with_previous.filter(before != after)
    return changed.select(
        *_MUTATION_COLUMNS, explode_changed_fields(before, after, SETTINGS, "setting")
    )


def subscription_change_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the settings changed by each write, ignoring formatting-only changes.

    The settings are name, enabled, delay, events, channels and devices. Each is compared as a
    string with its value in the previous version.
    """
    changes = setting_changes(
        load(spark, data_dir, "userdata_entry"),
        load(spark, data_dir, "userdata_mutations"),
    )
    return (warehouse or Warehouse.fresh(spark)).publish(
        "subscription_change_history", changes
    )


def setting_versions(dump: DataFrame, mutations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each subscription's settings; see `version_history`.

    A write that is not a JSON object is unusable, so it closes the open version like a delete.
    """
    base_documents = deduplicate_documents(filter_subscription_rows(dump))
    documents = filter_subscription_rows(mutations).unionByName(
        base_documents, allowMissingColumns=True
    )
    states = materialize(_parse_settings(documents)).select(
        *_MUTATION_COLUMNS, "settings.*", F.col("settings").isNull().alias(IS_DELETE)
    )
    is_from_dump = F.col("mutation_id").isNull()
    return version_history(
        states.filter(is_from_dump & ~F.col(IS_DELETE)),
        states.filter(~is_from_dump),
        "document_id",
        SETTINGS,
        sequence="mutation_id",
        changed_at="mutated_at",
    )


def subscription_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each subscription's settings with validity intervals for point-in-time lookups."""
    versions = setting_versions(
        load(spark, data_dir, "userdata_entry"),
        load(spark, data_dir, "userdata_mutations"),
    )
    return (warehouse or Warehouse.fresh(spark)).publish(
        "subscription_versions", versions
    )


def _parse_settings(versions: DataFrame) -> DataFrame:
    """Parse each document into a ``settings`` struct, null for deletes and malformed documents."""
    settings = F.struct(
        *[member(name).alias(name) for name in SCALAR_SETTINGS],
        *[joined(list_values(name)).alias(name) for name in LIST_SETTINGS],
    )
    has_settings = is_object() & ~F.col(IS_DELETE).eqNullSafe(True)
    parsed = parse_documents(versions, recorded_schema(*SETTINGS))
    return parsed.select(
        *_MUTATION_COLUMNS, F.when(has_settings, settings).alias("settings")
    )


def _flatten_versions(versions: DataFrame) -> DataFrame:
    """Flatten documents into rows keyed by ``document_id``, treating null documents as deletes."""
    return parse_documents(versions, recorded_schema()).select(
        *notification_columns(F.col("document_id")),
        "mutation_id",
        (~is_object()).alias("is_malformed"),
        (F.col(IS_DELETE) | F.col("document").isNull()).alias(IS_DELETE),
    )


def _split_into_ordered_batches(
    mutations: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Yield the whole feed as consecutive ``mutation_id`` ranges with roughly equal row counts."""
    mutation_id = F.col("mutation_id")
    quantiles = F.percentile_approx(
        mutation_id, [i / num_batches for i in range(num_batches)]
    )
    min_id, boundaries = mutations.agg(F.min(mutation_id), quantiles).first()
    if boundaries is None:
        return
    for start, stop in pairwise([*sorted({min_id, *boundaries[1:]}), None]):
        batch = mutations.filter(mutation_id >= start)
        yield batch if stop is None else batch.filter(mutation_id < stop)
