"""Streaming jobs that consume the document store's change feed.

Each job stores its tables under a single warehouse directory. Its output is registered in the
catalog under the job's name and updated after every micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import is_json_object
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.documents import is_object, parse_documents
from tallyhouse.operators.skew import anti_join
from tallyhouse.plans.subscriptions.documents import (
    deduplicate_documents,
    recorded_schema,
    filter_subscription_rows,
)
from tallyhouse.plans.subscriptions.flat_row import notification_columns
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.block_index import BlockIndex
from tallyhouse.sources.datasets import MUTATIONS_SCHEMA, load
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import Feed

INGEST_JOB = "stream_notifications_ingest"
MIRROR_JOB = "stream_document_store_mirror"
# Mutation IDs that differ only in this many low bits share a partition of the deduplication index.
SEEN_BLOCK_BITS = 24


def run_subscription_ingest_stream(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Deduplicate, flatten and append subscription writes, then return the resulting table.

    The table has ``mutation_id``, ``mutated_at`` and the notification columns. Writes whose
    document is null or not a JSON object go to ``quarantine``, also deduplicated. Duplicates are
    detected with a mutation ID index, from which each batch reads only the partitions it needs.
    """
    folder = warehouse.folder / INGEST_JOB
    output_cols = [
        "mutation_id",
        "mutated_at",
        *notification_columns(F.col("document_id")),
    ]

    def flatten_writes(writes_df: DataFrame) -> DataFrame:
        return (
            parse_documents(writes_df, recorded_schema())
            .filter(is_object())
            .select(output_cols)
        )

    stream_df = (
        filter_subscription_rows(feed.read(MUTATIONS_SCHEMA))
        .filter(~F.col(IS_DELETE))
        .drop(IS_DELETE)
    )
    output_table = BatchTable(
        folder / "notifications", flatten_writes(stream_df).schema
    )
    quarantine_table = BatchTable(folder / "quarantine", stream_df.schema)
    block_expr = F.shiftright("mutation_id", SEEN_BLOCK_BITS)
    dedup_index = BlockIndex(
        folder / "seen", "mutation_id bigint, batch int", block_expr
    )

    def process_batch(writes_df: DataFrame, batch_id: int) -> None:
        seen_ids_df = dedup_index.near(writes_df).filter(F.col("batch") < batch_id)
        new_writes_df = anti_join(writes_df, seen_ids_df, ["mutation_id"])
        output_table.append(batch_id, flatten_writes(new_writes_df.distinct()))
        quarantine_table.append(
            batch_id,
            new_writes_df.filter(~is_json_object(F.col("document"))).distinct(),
        )
        dedup_index.add(writes_df.select("mutation_id", F.lit(batch_id).alias("batch")))
        warehouse.expose_batch(INGEST_JOB, output_table, batch_id)
        warehouse.expose_batch(f"{INGEST_JOB}_quarantine", quarantine_table, batch_id)

    feed.run(stream_df, process_batch, folder / "checkpoint")
    return output_table.read()


def run_store_mirror_stream(
    feed: Feed, warehouse: Warehouse, snapshot_df: DataFrame
) -> DataFrame:
    """Maintain and return a mirror of the document store, with one raw document per key."""
    folder = warehouse.folder / MIRROR_JOB
    schema = "document_id string, document string, mutation_id bigint"
    mirror_table = MergeTable(
        folder / "documents", schema, ["document_id"], "mutation_id"
    )

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        mirror_table.merge(batch_id, changes_df)
        warehouse.expose(MIRROR_JOB, mirror_table)

    stream_df = feed.read(MUTATIONS_SCHEMA).drop("mutated_at")
    mirror_table.create(deduplicate_documents(snapshot_df))
    warehouse.expose(MIRROR_JOB, mirror_table)
    feed.run(stream_df, process_batch, folder / "checkpoint")
    return mirror_table.read()


def stream_notifications_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Flatten subscription writes from the change feed into an append-only table.

    Each write is stored exactly once with all notification columns; only a subset of the columns
    is returned. Writes whose document is not a JSON object are quarantined.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(
        data_dir, "userdata_mutations", warehouse.folder / INGEST_JOB
    )
    mutation_cols = ["mutation_id", "document_id", "mutated_at"]
    settings_cols = [
        "accountuserid",
        "enabled",
        "serialnumber",
        "from_time",
        "to_time",
        "days_of_week",
    ]
    return run_subscription_ingest_stream(feed, warehouse).select(
        *mutation_cols, *settings_cols
    )


def stream_document_store_mirror(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Replicate the document store into a keyed table from its initial snapshot and change feed.

    Documents are neither parsed nor modified. Deletes are kept as tombstones, so a late-arriving
    older write never restores a deleted key.
    """
    warehouse = warehouse or Warehouse.fresh(spark)
    feed = feed or Feed.replaying(
        data_dir, "userdata_mutations", warehouse.folder / MIRROR_JOB
    )
    return run_store_mirror_stream(
        feed, warehouse, load(spark, data_dir, "userdata_entry")
    )
