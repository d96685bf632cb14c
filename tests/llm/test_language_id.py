"""Test language identification: held-out accuracy, a naive Bayes reference, and edge cases."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language_id
from tallyhouse.llm.language_id import detect_language, train_language_model
from tallyhouse.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, write_tables

EXAMPLES = [
    ("en", "The cat sat on the mat."),
    ("en", "The cat sat on the mat."),
    ("de", "Die Katze saß auf der Matte!"),
    ("xx", "1234"),
    ("yy", None),
    (None, "le chat"),
]


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").withColumn(
        "language", F.lit(1)
    )


def get_char_ngrams(text):
    normalized = "".join(f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
    padded = f"   {normalized}"
    return [
        padded[end - size : end]
        for end in range(4, len(padded) + 1)
        for size in range(1, 5)
    ]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    model = train_language_model(create_examples_df(spark, EXAMPLES), smoothing=0.5)
    assert model.languages == ["de", "en"]
    texts = ["at", "Matte cat", "t, e"]
    for text, prediction in zip(texts, model.identify(pa.array(texts)).to_pylist()):
        joint_scores = {}
        for language in model.languages:
            training_texts = [example for lang, example in EXAMPLES if lang == language]
            counts = Counter(
                ngram
                for example in training_texts
                for ngram in get_char_ngrams(example)
            )
            unseen_prob = 1 / language_id.BUCKETS
            likelihoods = [
                counts[ngram] / counts.total() + unseen_prob
                for ngram in get_char_ngrams(text)
            ]
            joint_scores[language] = len(training_texts) * math.prod(likelihoods) ** (
                1 / 4
            )
        assert prediction["language"] == max(joint_scores, key=joint_scores.get)
        assert prediction["score"] == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
        )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    model = train_language_model(create_examples_df(spark, EXAMPLES))
    texts = [*EDGE_CASE_TEXTS, "the cat sat " * 50_000 + "die Katze saß auf " * 100_000]
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        detect_language(spark, F.col("text"), model)
    )
    for text, (prediction,) in zip(texts, predictions_df.collect(), strict=True):
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.language in model.languages and 0.5 <= prediction.score <= 1
            )
        else:
            assert prediction == ("und", 0)
    assert prediction.language == "de"


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    tied_model = train_language_model(
        create_examples_df(spark, [("b", "same"), ("a", "same")])
    )
    assert tied_model.identify(pa.array(["same"])).to_pylist() == [
        {"language": "a", "score": 0.5}
    ]
    empty_model = train_language_model(create_examples_df(spark, []))
    assert empty_model.identify(pa.array(["same"])).to_pylist() == [
        {"language": "und", "score": 0}
    ]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="more than 256"):
        train_language_model(
            spark.range(300).selectExpr("id AS lang", "'word' AS text")
        )


def test_held_out_accuracy_meets_threshold(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in sample.rows("documents")}
    rows = document_languages(spark, sample.dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    ids = range(40)
    langs = [
        "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else "open" for doc_id in ids
    ]
    documents = pa.table({"doc_id": ids, "text": langs, "lang": langs})
    data_dir = write_tables(tmp_path, documents=documents)
    assert {row.lang_pred for row in document_languages(spark, data_dir).collect()} == {
        "open"
    }
