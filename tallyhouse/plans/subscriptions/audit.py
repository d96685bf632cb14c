"""Data quality audits for the inputs and output of the notifications load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import is_json_object
from tallyhouse.operators.change_feed import IS_DELETE
from tallyhouse.operators.counting import count_by
from tallyhouse.operators.documents import member, parse_documents
from tallyhouse.operators.profiling import profile_tables
from tallyhouse.plans.core.notifications import (
    NOTIFICATIONS_TABLE,
    flatten_notifications,
)
from tallyhouse.plans.subscriptions.documents import recorded_schema
from tallyhouse.plans.subscriptions.kinds import document_kind
from tallyhouse.sources.datasets import load


def document_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document keys that make the notifications load duplicate or skip a subscription.

    A key is listed if it is null, has multiple rows, or has ``missed_subscriptions``: documents of
    type 'subscription' whose key lacks the subscription marker. ``variants`` counts distinct
    document bodies.
    """
    skipped_document = F.when(document_kind() != "subscription", F.col("document"))
    documents = load(spark, data_dir, "userdata_entry").withColumn(
        "passed_over", skipped_document
    )
    is_missed = member("type") == "subscription"
    return (
        parse_documents(documents, recorded_schema("type"), text="passed_over")
        .groupBy("document_id", F.md5("document"))
        .agg(F.count("*").alias("copies"), F.count_if(is_missed).alias("missed"))
        .groupBy("document_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("variants"),
            F.sum("missed").alias("missed_subscriptions"),
        )
        .filter("document_id IS NULL OR row_count > 1 OR missed_subscriptions > 0")
    )


def mutation_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and malformed change feed records per commit day and document kind.

    ``delivered`` counts all rows; the other counts are deduplicated. A write is malformed if its
    document is null or not a JSON object.
    """
    is_malformed = ~F.col(IS_DELETE) & ~is_json_object(F.col("document"))
    feed = load(spark, data_dir, "userdata_mutations").select(
        "mutation_id",
        "document_id",
        IS_DELETE,
        is_malformed.alias("is_broken"),
        F.col("mutated_at").cast("date").alias("commit_day"),
    )
    return (
        count_by(feed, feed.columns, "deliveries")
        .groupBy("commit_day", document_kind().alias("kind"))
        .agg(
            F.sum("deliveries").alias("delivered"),
            F.count("*").alias("mutations"),
            F.count_if(IS_DELETE).alias("deletes"),
            F.count_if("is_broken").alias("broken_writes"),
            F.count_distinct("document_id").alias("distinct_keys"),
        )
    )


def notifications_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns a rebuild would write, to detect JSON fields dropped upstream."""
    flattened = flatten_notifications(load(spark, data_dir, "userdata_entry"))
    return profile_tables({NOTIFICATIONS_TABLE: flattened})
