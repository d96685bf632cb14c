"""Group exact duplicates, merge the groups into clusters, and keep one document per cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, columns
from tallyhouse.llm.support.joins import broadcast_if_small, text_digest
from tallyhouse.llm.support.tasks import text_or_empty
from tallyhouse.operators.graphs.edges import (
    add_reverse_edges,
    canonicalize_labels,
    relabel,
)
from tallyhouse.operators.skew import lookup
from tallyhouse.sources.scratch import Materializer, materialize


def to_node_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Project the documents to an integer ``node`` and a non-null ``text``."""
    node = column(key).cast("long").alias("node")
    return documents.select(node, text_or_empty(column(text)).alias("text"))


class ExactDuplicateGroups:
    """Summaries of all texts, with one representative row per group of exact duplicates."""

    def __init__(self, texts: DataFrame, summary: Column, keep: Materializer):
        """Materialize ``summary``, a struct with at least ``size``, for each `to_node_texts` row.

        Rows with a null node or a size of 0 are never treated as duplicates.
        """
        digest = text_digest(F.col("text"))
        row_id = F.monotonically_increasing_id()
        annotated_df = texts.withColumns(
            {"digest": digest, "row": row_id, "summary": summary}
        )
        self._summaries = keep(
            annotated_df.select("node", "digest", "row", "summary.*")
        )
        self._takes_part = F.col("node").isNotNull() & (F.col("size") > 0)
        eligible_df = self._summaries.filter(self._takes_part).select(
            "node", "digest", "row", "size"
        )
        representatives = eligible_df.groupBy("digest").agg(
            F.min(F.struct("node", "row")).alias("first")
        )
        self._rows = keep(
            lookup(eligible_df, representatives, ["digest"]).drop("digest")
        )

    def originals(self) -> DataFrame:
        """Return one summary per distinct text, keyed by the smallest ``node`` with that text."""
        duplicate_rows = self._rows.filter(F.col("row") != F.col("first.row")).select(
            "row"
        )
        summaries = self._summaries.filter(self._takes_part)
        return summaries.join(
            broadcast_if_small(duplicate_rows), "row", "left_anti"
        ).drop("row", "digest")

    def classes(self, labels: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size`` and ``component_id`` (its cluster's smallest id).

        ``labels`` gives the component of each of the `originals` that matches another.
        """
        clustered_df = self._rows.select(
            "node", "size", F.col("first.node").alias("component_id")
        )
        clustered_df = relabel(
            clustered_df, canonicalize_labels(labels), "component_id"
        )
        ineligible_df = self._summaries.filter(~self._takes_part).select(
            "node", "size", "node"
        )
        return materialize(
            clustered_df.union(ineligible_df).withColumnRenamed("node", "doc_id")
        )

    def membership(self, edges: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``original_id`` and match count, ``n_links``.

        ``edges`` lists each matching pair of `originals` once, as ``source`` and ``target``.
        """
        eligible_df = self._rows.select(
            "node", "size", F.col("first.node").alias("source")
        )
        group_sizes = eligible_df.groupBy("source").agg(
            F.count_distinct("node").alias("documents")
        )
        neighbor_sizes = lookup(
            add_reverse_edges(edges),
            group_sizes.toDF("target", "documents"),
            ["target"],
        )
        by_source = group_sizes.union(
            neighbor_sizes.select(group_sizes.columns)
        ).groupBy("source")
        match_counts = lookup(
            eligible_df,
            by_source.agg((F.sum("documents") - 1).alias("n_links")),
            ["source"],
        )
        ineligible_df = self._summaries.filter(~self._takes_part).select(
            "node", "size", "node", F.lit(0)
        )
        return materialize(
            match_counts.union(ineligible_df).toDF(
                "doc_id", "size", "original_id", "n_links"
            )
        )


def deduplicate_by_cluster(
    documents: DataFrame, clusters: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    If several rows share that id, the one with the greatest JSON representation is kept. Rows with
    a null id belong to no cluster and are all kept.
    """
    is_representative = F.col("doc_id") == F.col("component_id")
    by_id = clusters.dropna(subset="doc_id").groupBy(F.col("doc_id").alias(key))
    id_stats = by_id.agg(
        F.max(is_representative).alias("_stays"), F.count("*").alias("_rows")
    )
    duplicate_ids = materialize(
        id_stats.filter(~F.col("_stays") | (F.col("_rows") > 1))
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        joined_df = documents.join(
            broadcast_if_small(ids.select(column(key))), key, how
        )
        return joined_df.select(columns(documents.columns))

    unique_df = filter_by_ids(duplicate_ids, "left_anti")
    tied_ids = duplicate_ids.filter("_stays")
    if tied_ids.isEmpty():
        return unique_df
    row_struct = F.struct(*columns(documents.columns))
    max_row = F.max_by(row_struct, F.to_json(row_struct)).alias("_row")
    resolved_df = filter_by_ids(tied_ids, "left_semi").groupBy(column(key)).agg(max_row)
    return unique_df.union(resolved_df.select("_row.*"))
