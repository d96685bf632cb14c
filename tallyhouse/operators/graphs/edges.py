"""Common transformations on edge tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup

ENDPOINT_COLUMNS = ("source", "target")


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears as a source or target."""
    return edges.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node")).distinct()


def build_self_loops(nodes: DataFrame) -> DataFrame:
    """Return a self-loop for every node."""
    return nodes.select(
        [F.col("node").alias(endpoint) for endpoint in ENDPOINT_COLUMNS]
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge together with its reverse."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_columns = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    return edges.select(
        F.inline(F.array(F.struct(*ENDPOINT_COLUMNS), reverse_edge)), *other_columns
    )


def relabel(df: DataFrame, labels: DataFrame, *column_names: str) -> DataFrame:
    """Replace nodes in the given columns with their ``label``, leaving unmatched nodes as is."""
    for name in column_names:
        mapping = labels.select(
            F.col("node").alias(name), F.col("label").alias("_label")
        )
        joined = lookup(df, mapping, [name], "left")
        df = joined.withColumn(name, F.coalesce("_label", name)).drop("_label")
    return df


def canonicalize_labels(members: DataFrame) -> DataFrame:
    """Replace each ``label`` with the minimum ``node`` in its group and add the group ``size``."""
    groups = members.groupBy("label").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return (
        lookup(members, groups, ["label"])
        .withColumn("label", F.col("lowest"))
        .drop("lowest")
    )
