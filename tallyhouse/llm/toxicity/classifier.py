"""Toxicity classification by multiple-instance learning: document labels train a sentence scorer.

A document is a bag of sentences and is toxic if any sentence is, so a single insult is not diluted
in a long text and can be located from the sentence scores. Spark counts words and stems in the
labelled sample and reduces each document to the cues (features associated with toxicity) in its
sentences. The weights are fitted on these compact bags and broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.support.joins import broadcast_if_small
from tallyhouse.llm.support.tasks import (
    to_list_array,
    map_batches,
    map_texts,
    share,
    chunk_texts,
    text_or_empty,
)
from tallyhouse.llm.toxicity.noisy_or import (
    Bags,
    fit_noisy_or,
    hazard,
    hazard_to_probability,
)
from tallyhouse.llm.toxicity.sentences import Sentences
from tallyhouse.sources.scratch import Materializer, scratch_tables

EXAMPLES_PER_CLASS = 20_000
THRESHOLD = 0.5

# A cue's minimum toxic document frequency, and its minimum lift over its rate in clean documents.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_LIFT = 2.5

_COUNT_CHUNK_BYTES = 2 * 1024 * 1024
_RESULT_SCHEMA = (
    "score double, sentences array<struct<start long, end long, score double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence classifier: sorted word and stem hashes, their log-odds weights, and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity ``score`` and flagged ``sentences``."""
        sentences = Sentences(texts)
        hits, cue_ids = sentences.find(self.cues)
        hazards = hazard(
            self.bias + np.bincount(hits, self.weights[cue_ids], len(sentences.owner))
        )
        scores = hazard_to_probability(
            np.bincount(sentences.owner, hazards, len(texts)).astype(float)
        )

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, sentences.owner, hazards)
        is_most_toxic = (hazards == max_hazards[sentences.owner]) & (
            scores[sentences.owner] >= THRESHOLD
        )
        flagged = np.flatnonzero(
            is_most_toxic | (hazard_to_probability(hazards) >= THRESHOLD)
        )
        spans = pa.StructArray.from_arrays(
            [
                sentences.starts[flagged],
                sentences.ends[flagged],
                hazard_to_probability(hazards[flagged]),
            ],
            ["start", "end", "score"],
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(flagged, sentences.offsets)
        )
        return pa.StructArray.from_arrays(
            [scores, spans_by_text], ["score", "sentences"]
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Train a model on ``documents`` joined to their binary ``labels`` on ``key_col``.

    Training uses a stratified sample of at most ``examples_per_class`` whole documents per label,
    selected by key hash and reweighted to the original class distribution.

    Rows without a key, a label or any words are ignored, as are other columns. Duplicate keys count
    once, with their greatest label and text. Without toxic examples, the model flags nothing.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        labels_df = labels.select(
            column(key_col), column(label_col).cast("boolean")
        ).toDF("key", "toxic")
        sample = materialize(_sample_labels(labels_df, examples_per_class, materialize))
        texts = documents.select(column(key_col), text_or_empty(column(text_col))).toDF(
            "key", "text"
        )
        joined = texts.join(broadcast_if_small(sample, 2 * examples_per_class), "key")
        examples = materialize(
            joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))
        )
        cues = _select_candidate_cues(examples)
        weights, bias = fit_noisy_or(_collect_bags(examples, cues), len(cues))
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with the text's ``score`` from 0 to 1 and its flagged ``sentences``.

    Sentences that reach `THRESHOLD` are flagged. If only the text as a whole reaches it, the
    top-scoring sentences are flagged. Each has a ``score``, a ``start`` and an exclusive ``end``
    in code points. Null texts and texts without words score 0.
    """
    broadcast_model = share(spark, model)
    return map_texts(
        spark, text, lambda texts: broadcast_model.value.assess(texts), _RESULT_SCHEMA
    )


def _sample_labels(
    labels: DataFrame, max_per_class: int, materialize: Materializer
) -> DataFrame:
    """Sample up to ``max_per_class`` keys per label, with a sample weight in ``importance``."""
    deduplicated = materialize(
        labels.dropna().groupBy("key").agg(F.max("toxic").alias("toxic"))
    )
    class_counts = dict(deduplicated.groupBy("toxic").count().collect())
    toxic, clean = [
        deduplicated.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_per_class)
        .withColumn(
            "importance", F.lit(max(1.0, class_counts.get(label, 0) / max_per_class))
        )
        for label in (True, False)
    ]
    return toxic.union(clean)


def _select_candidate_cues(examples: DataFrame) -> np.ndarray:
    """Return sorted hashes of features overrepresented in toxic documents. Training prunes them."""
    is_toxic = F.col("toxic")
    num_toxic, num_clean = examples.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    partial_counts = map_batches(
        examples.select("toxic", "text"),
        _count_features,
        "feature long, toxic long, clean long",
    )
    counts = (
        partial_counts.groupBy("feature")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )
    expected_count = F.col("clean") * (num_toxic / max(num_clean, 1))
    min_count = F.greatest(F.lit(MIN_CUE_DOCUMENTS), MIN_CUE_LIFT * expected_count)
    candidates = counts.filter(F.col("toxic") >= min_count)
    return np.sort(
        candidates.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and clean document frequencies, per chunk of documents."""
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES):
            sentences = Sentences(batch["text"][chunk])
            sentence_indices, hashes = sentences.features()
            features, feature_ids = np.unique(
                hashes.view(np.int64), return_inverse=True
            )
            pairs = np.sort(
                sentences.owner[sentence_indices] * len(features) + feature_ids
            )
            distinct_pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            doc_indices, feature_ids = np.divmod(distinct_pairs, max(len(features), 1))
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[doc_indices]
            toxic_freq = np.bincount(feature_ids[is_toxic], minlength=len(features))
            clean_freq = np.bincount(feature_ids[~is_toxic], minlength=len(features))
            yield pa.record_batch(
                {"feature": features, "toxic": toxic_freq, "clean": clean_freq}
            )


def _collect_bags(examples: DataFrame, cues: np.ndarray) -> Bags:
    """Collect the sample as bags in key order, reducing texts to sentence counts and cue ids."""

    def encode_bags(texts: pa.Array) -> pa.StructArray:
        sentences = Sentences(texts)
        sentence_indices, cue_ids = sentences.find(cues)
        offsets = np.searchsorted(sentence_indices, sentences.offsets)
        is_first = np.diff(sentence_indices, prepend=-1) > 0
        counts = np.diff(sentences.offsets)
        fields = [
            counts,
            to_list_array(cue_ids, offsets),
            to_list_array(is_first, offsets),
        ]
        return pa.StructArray.from_arrays(
            fields, ["sentences", "cues", "opens_sentence"]
        )

    bag_schema = "sentences long, cues array<long>, opens_sentence array<boolean>"
    bag = map_texts(examples.sparkSession, F.col("text"), encode_bags, bag_schema)
    encoded = examples.withColumn("bag", bag)
    non_empty = encoded.select("key", "toxic", "importance", "bag.*").filter(
        "sentences > 0"
    )
    bags = non_empty.toArrow().sort_by("key")
    hits = bags["cues"].combine_chunks()
    is_first_hit = (
        bags["opens_sentence"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    bag_of_instance = hits.value_parent_indices().to_numpy()[is_first_hit]
    num_with_cues = np.bincount(bag_of_instance, minlength=len(bags))
    return Bags(
        labels=bags["toxic"].to_numpy(),
        importance=bags["importance"].to_numpy(),
        plain_instances=bags["sentences"].to_numpy() - num_with_cues,
        bag_of_instance=bag_of_instance,
        instance_of_hit=np.cumsum(is_first_hit) - 1,
        cue_of_hit=hits.flatten().to_numpy(),
    )
