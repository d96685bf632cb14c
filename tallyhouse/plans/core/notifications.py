"""Rebuild the notifications table: one flat row per subscription document of the store's dump."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import prepend_json_key
from tallyhouse.operators.documents import member, parse_documents
from tallyhouse.operators.json_schema import infer_leaf_types
from tallyhouse.plans.core.command_line import build_job_parser, open_databases
from tallyhouse.plans.subscriptions.documents import (
    recorded_schema,
    filter_subscription_rows,
)
from tallyhouse.plans.subscriptions.flat_row import notification_columns
from tallyhouse.sources.warehouse import Warehouse

NOTIFICATIONS_TABLE = "notifications"
DUMP_TABLE = "userdata_entry"


def flatten_notifications(
    dump_df: DataFrame, infer_types: bool = False, keep_keys: bool = False
) -> DataFrame:
    """Flatten each non-null subscription document into one row, including malformed documents.

    With the recorded schema this is a single pass without a shuffle. ``infer_types`` adds a pass
    to infer the field types; a flag that is then widened to string, such as "yes" or 1, is
    converted instead of lost.

    The store key is injected into the JSON before parsing, so a malformed row has no
    ``document_id`` and its key appears only in ``corrupt_record``. With ``keep_keys`` the JSON is
    parsed unmodified, and every row keeps its store key.
    """
    document_id = F.col("document_id")
    document = F.col("document")
    documents_df = filter_subscription_rows(dump_df).filter(document.isNotNull())
    if not keep_keys:
        documents_df = documents_df.select(
            prepend_json_key(document, "document_id", document_id).alias("document")
        )
        document_id = member("document_id")
    schema = recorded_schema()
    if infer_types:
        schema = infer_leaf_types(schema, documents_df)
    return parse_documents(documents_df, schema).select(
        notification_columns(document_id.cast("string"))
    )


def build_notifications(
    source: Warehouse, target: Warehouse, infer_types: bool = False
) -> DataFrame:
    """Overwrite the target's notifications table from the source's dump."""
    notifications_df = flatten_notifications(source.read(DUMP_TABLE), infer_types)
    return target.publish(NOTIFICATIONS_TABLE, notifications_df)


def notifications_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Flatten every subscription document into the notifications table using the recorded schema.

    Arrays become comma-separated strings, events and channels become flags, and the schedule
    becomes a weekday code. Documents with malformed JSON or type mismatches are kept, with their
    raw text in ``corrupt_record``.
    """
    source = Warehouse.of_inputs(spark, data_dir, DUMP_TABLE)
    return build_notifications(source, warehouse or Warehouse.fresh(spark))


def notifications_rebuild_inferred(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the notifications table with field types inferred from all the documents.

    The columns are the same as with the recorded schema, but values affected by upstream type
    drift are kept where they can be converted.
    """
    source = Warehouse.of_inputs(spark, data_dir, DUMP_TABLE)
    return build_notifications(
        source, warehouse or Warehouse.fresh(spark), infer_types=True
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_job_parser(__doc__, database="warehouse")
    parser.add_argument(
        "--table", default=NOTIFICATIONS_TABLE, help="default: %(default)s"
    )
    parser.add_argument(
        "--dump", default=DUMP_TABLE, help="the dump's name in --source-database"
    )
    parser.add_argument(
        "--infer-types", action="store_true", help="infer the members' types"
    )
    parser.add_argument(
        "--keep-keys", action="store_true", help="give every row its store key"
    )
    options = parser.parse_args(argv)
    source, target = open_databases(options, NOTIFICATIONS_TABLE, DUMP_TABLE)
    notifications_df = flatten_notifications(
        source.read(options.dump), options.infer_types, options.keep_keys
    )
    target.publish(options.table, notifications_df)


if __name__ == "__main__":
    main()
