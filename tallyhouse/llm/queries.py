"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import in_fold, get_vocabulary_path
from tallyhouse.llm.fingerprints.documents import cluster_by_edit_distance
from tallyhouse.llm.language_id import detect_language, train_language_model
from tallyhouse.llm.licenses.scan import scan_licenses
from tallyhouse.llm.pieces.codec import SentencePieceCodec
from tallyhouse.llm.pii.mentions import BASE_RULES
from tallyhouse.llm.pii.spans import detect_pii
from tallyhouse.llm.sharding import shuffle_into_shards
from tallyhouse.llm.similarity.jaccard import cluster_by_jaccard
from tallyhouse.llm.stages import pack_sequences
from tallyhouse.llm.top_k_search import quantize, top_k_by_inner_product
from tallyhouse.llm.toxicity.classifier import (
    THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.sources.datasets import load_raw_table

PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard threshold 0.85 on 4-word shingles."""
    return cluster_by_jaccard(
        load_raw_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector by quantized inner product."""
    embeddings = load_raw_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    hits = top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
    return hits.withColumnRenamed("candidate_id", "vec_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    documents = load_raw_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 2, 4)
    prediction = detect_language(
        spark, F.col("text"), train_language_model(documents.filter(~held_out))
    )
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    language = F.col("guess.language").alias("lang_pred")
    return predictions.select("doc_id", "held_out", language, "guess.score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into eight shards of equal row count and return the assignments.

    ``law`` names the balancing criterion. ``grown_shard`` is null because a random shuffle is not
    stable when a shard is added.
    """
    documents = load_raw_table(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents, shards=8, is_stored=True).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base-rule matches."""
    documents = load_raw_table(spark, data_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detect_pii(documents).documents.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document and locate its toxic sentences, holding out 20% of the labels."""
    documents = load_raw_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 0, 5)
    labels = load_raw_table(spark, data_dir, "labels").filter(~held_out)
    toxicity = score_toxicity(
        spark, F.col("text"), train_toxicity_model(documents, labels)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.alias("finding")
    )
    predicted = (F.col("finding.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "finding.score", predicted, "finding.sentences"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece with a digest of its ids."""
    return pack_sequences(
        spark, load_raw_table(spark, data_dir, "documents"), data_dir
    ).drop("ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licences whose text or notice appears in each document."""
    return scan_licenses(load_raw_table(spark, data_dir, "documents"))


def edit_distance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose edit distance is at most 2% of their length."""
    return cluster_by_edit_distance(load_raw_table(spark, data_dir, "documents"))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document and check whether decoding reproduces the original text."""
    codec = SentencePieceCodec(spark, get_vocabulary_path(PIECE_MODEL))
    text = F.coalesce("text", F.lit(""))
    tokenized = load_raw_table(spark, data_dir, "documents").select(
        "doc_id",
        F.sha2(text, 256).alias("text_sha256"),
        codec.round_trip(text).alias("coded"),
    )
    return tokenized.withColumn("decoded_sha256", F.sha2("coded.decoded", 256)).select(
        "doc_id",
        "coded.ids",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        "decoded_sha256",
        (F.col("decoded_sha256") == F.col("text_sha256")).alias("round_trip"),
    )
