"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except packing preserve the input columns, regardless of their names. Empty input produces empty
output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import get_vocabulary_path
from tallyhouse.llm.language_id import detect_language, train_language_model
from tallyhouse.llm.packing.sequences import pack_documents
from tallyhouse.llm.pii.spans import detect_pii, mask_spans
from tallyhouse.llm.similarity.classes import deduplicate_by_cluster
from tallyhouse.llm.similarity.jaccard import cluster_by_jaccard
from tallyhouse.llm.toxicity.classifier import (
    THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.sources.datasets import load_raw_table
from tallyhouse.sources.scratch import materialize, unique_name

MIN_LANGUAGE_SCORE = 0.9
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``data_dir``.

    Scores depend only on the text, so duplicate rows are treated alike. Null and empty texts are
    kept.
    """
    training_tables = [
        load_raw_table(spark, data_dir, name) for name in ("documents", "labels")
    ]
    toxicity = score_toxicity(
        spark, F.col("text"), train_toxicity_model(*training_tables)
    )
    return docs.filter(toxicity["score"] < THRESHOLD)


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that have no letters or do not confidently match a corpus language.

    The model is trained on documents with a ``lang`` label, but a null ``lang`` does not cause a
    row to be dropped. If no document is labelled, only texts without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(
        detect_language(spark, F.col("text"), model)["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster at 80% Jaccard similarity of 5-word shingles and keep each cluster's smallest id.

    Duplicate rows are kept once. Rows without an id or without words are not clustered and pass
    through unchanged.
    """
    return deduplicate_by_cluster(
        docs, cluster_by_jaccard(docs, width=5, threshold=0.8)
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags such as '[EMAIL]' and update ``n_chars`` for the masked documents.

    No rows are dropped, and rows without PII are unchanged.
    """
    spans_col = unique_name("spans")
    annotated = detect_pii(docs, output=spans_col).documents
    masked = annotated.withColumn("text", mask_spans(F.col("text"), F.col(spans_col)))
    if "n_chars" in docs.columns:
        length = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        masked = masked.withColumn("n_chars", length)
    return masked.drop(spans_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning segments with token ``ids`` and their checksum."""
    vocabulary_path = get_vocabulary_path(PACKING_VOCABULARY)
    segments = pack_documents(
        docs, vocabulary_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    placement_cols = "doc_tokens", "sequence_id", "offset"
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, *placement_cols, "ids"
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each intermediate result."""
    *upstream_stages, final_stage = stages
    docs = load_raw_table(spark, data_dir, "documents")
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
