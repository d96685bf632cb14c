"""Join helpers that avoid shuffling document text when the other side can be broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import lookup, shuffle_partitions

# At tens of bytes per item, this keeps the join's hash table under 100 MB.
MAX_BROADCAST_ITEMS = 1_000_000
# A text requested by more rows than this is replicated across several tasks.
REQUESTS_PER_COPY = 256


def broadcast_if_small(table: DataFrame, num_items: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table is small; larger tables fall back to a shuffle join.

    ``num_items`` is the number of fixed-size values in the table and defaults to its row count.
    The table should be materialized, since counting triggers a scan.
    """
    num_items = table.count() if num_items is None else num_items
    return F.broadcast(table) if num_items <= MAX_BROADCAST_ITEMS else table


def with_texts(requests: DataFrame, count: int, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto at most ``count`` distinct requests, using ``node`` as the join key.

    Requests for a hot key are small before the join but large after it, a skew that adaptive query
    execution cannot detect. The join is therefore salted unless the requests can be broadcast.
    """
    if count <= MAX_BROADCAST_ITEMS:
        return texts.join(F.broadcast(requests), "node")
    num_tasks = shuffle_partitions(texts.sparkSession)
    num_copies = F.least(F.ceil(F.count("*") / REQUESTS_PER_COPY), F.lit(num_tasks))
    copy_counts = requests.groupBy("node").agg(num_copies.alias("copies"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    salt = F.pmod(F.xxhash64(*requests.columns), "copies")
    replicas = (
        texts.join(copy_counts, "node").withColumn("copy", all_salts).drop("copies")
    )
    salted = (
        lookup(requests, copy_counts, ["node"]).withColumn("copy", salt).drop("copies")
    )
    return (
        replicas.repartition(num_tasks, "node", "copy")
        .join(salted, ["node", "copy"])
        .drop("copy")
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest to use as a join key for matching identical texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))
