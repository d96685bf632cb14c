"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, and only counts are shuffled. The matrix of
log-probabilities has a fixed size per language; it is broadcast, so prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.support.tasks import (
    map_batches,
    map_texts,
    share,
    chunk_texts,
    text_or_empty,
)
from tallyhouse.llm.support.texts import CharacterBuffer

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
# Each language takes 1 MB of the broadcast matrix.
MAX_LANGUAGES = 256

_SPACE = np.uint32(ord(" "))
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# An extra bucket per language stores its number of texts.
_TEXT_COUNT_INDEX = BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log-prior and n-gram bucket log-probabilities per language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely ``language``, with its posterior as ``score``."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        buckets, offsets = _hash_ngrams(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        if self.languages and len(nonempty):
            # Multiply the sparse text-by-bucket counts by the matrix, one language at a time.
            log_likelihoods = [
                np.add.reduceat(
                    row.take(buckets).sum(axis=0), offsets[nonempty], dtype=np.float64
                )
                for row in self.log_probabilities
            ]
            # Each character was counted once per n-gram length, but is only one observation.
            joint = np.array(log_likelihoods).T / MAX_NGRAM_LENGTH + self.log_priors
            predictions[nonempty] = np.array(self.languages, object)[
                joint.argmax(axis=1)
            ]
            scores[nonempty] = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(
                axis=1
            )
        fields = {"language": pa.array(predictions, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()


def train_language_model(
    examples: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train a model on the full text of every row with a language label and at least one letter.

    Duplicate rows count each time, and other columns are ignored. Without usable rows the model has
    no languages. ``smoothing`` is the probability mass spread uniformly over all buckets, so an
    unseen n-gram penalises every language equally. More than `MAX_LANGUAGES` raises `ValueError`.
    """
    labelled_df = examples.filter(column(lang_col).isNotNull()).select(
        column(lang_col).cast("string").alias("language"),
        text_or_empty(column(text_col)).alias("text"),
    )
    label_rows = (
        labelled_df.select("language").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"column {lang_col!r} has more than {MAX_LANGUAGES} different values"
        )
    languages = sorted(label for (label,) in label_rows)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for label in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], label))
                _accumulate_ngram_counts(counts[languages.index(label.as_py())], texts)
        indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": indices.astype(np.int32), "times": counts.take(indices)}
        )

    partial_counts_df = map_batches(labelled_df, count_ngrams, "cell int, times long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    )
    counts = np.zeros((len(languages), BUCKETS + 1), np.float32)
    counts.put(totals["cell"].to_numpy(), totals["times"].to_numpy())
    return _build_model_from_counts(languages, counts, smoothing)


def detect_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return a struct of the full text's most likely ``language`` and its ``score`` from 0 to 1.

    A text that is null or has no letters gets 'und' with score 0, as does every text if the model
    has no languages. Ties are broken by language name, ascending.
    """
    broadcast = share(spark, model)
    return map_texts(
        spark,
        text,
        lambda texts: broadcast.value.identify(texts),
        "language string, score double",
    )


def _build_model_from_counts(
    languages: list[str], counts: np.ndarray, smoothing: float
) -> LanguageModel:
    observed = np.flatnonzero(counts[:, _TEXT_COUNT_INDEX])
    text_counts = counts[observed, _TEXT_COUNT_INDEX]
    ngram_counts = counts[observed, :BUCKETS]
    probs = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / BUCKETS
    labels = [languages[i] for i in observed]
    return LanguageModel(labels, np.log(text_counts / text_counts.sum()), np.log(probs))


def _accumulate_ngram_counts(counts: np.ndarray, texts: pa.Array) -> None:
    for chunk in chunk_texts(texts):
        buckets, offsets = _hash_ngrams(texts[chunk])
        counts[:BUCKETS] += np.bincount(buckets.ravel(), minlength=BUCKETS)
        counts[_TEXT_COUNT_INDEX] += np.count_nonzero(np.diff(offsets))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets indexed by n-gram length and end position, and each text's offset.

    Texts are normalised to lower-case words, each followed by one space. An n-gram that would begin
    before the start of its text is left-padded with spaces.
    """
    characters = CharacterBuffer(pc.utf8_lower(texts))
    is_letter = characters.is_letter()
    char_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    codes = np.where(is_letter, characters.codes, _SPACE).take(char_indices)
    offsets = np.searchsorted(char_indices, characters.offsets)
    starts = offsets[offsets < len(codes)]

    buckets = np.empty((MAX_NGRAM_LENGTH, len(codes)), np.intp)
    hashes = np.zeros_like(codes)
    for row in buckets:
        hashes = (hashes ^ (hashes >> 15) ^ codes) * _HASH_MULTIPLIER
        row[:] = hashes >> (32 - BUCKET_BITS)
        codes = np.roll(codes, 1)
        codes[starts] = _SPACE
    return buckets, offsets
