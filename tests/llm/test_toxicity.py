"""Test toxicity scoring: held-out accuracy, sentence spans and edge cases. Insults are made up."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import toxicity_scores
from tallyhouse.llm.toxicity.classifier import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.llm.toxicity.sentences import Sentences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    write_tables,
)

TOXIC_WORDS = ["zorkwit", "Zorkwit", "vurstyx", "vurstyz", "vurstyw"]


def document(rng, is_toxic):
    sentences = [generate_random_text(rng, 8) for _ in range(rng.randint(2, 20))]
    if is_toxic:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(TOXIC_WORDS)}"
    return ". ".join(sentences)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").withColumn(
        "text", F.lit("other")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    texts = [(doc_id, document(rng, label)) for doc_id, label in labels]
    texts += [texts[0], (None, "no id"), (700, None), (701, "no label")]
    labels += [labels[0], (None, 1), (700, 1), (701, None), (702, 1)]
    training_dfs = create_documents_df(spark, texts), create_labels_df(spark, labels)
    return train_toxicity_model(*training_dfs, examples_per_class=200)


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    clean_text = "İ \U0001f600. " + ". ".join(
        generate_random_text(rng, 8) for _ in range(3_000)
    )
    texts = [clean_text, f"{clean_text}! You vurstyq there.\nGoodbye"]
    scores_df = create_documents_df(spark, enumerate(texts)).select(
        score_toxicity(spark, F.col("text"), model)
    )
    (clean,), (toxic,) = scores_df.collect()
    assert clean.score < 0.5 < toxic.score and clean.sentences == []
    assert [texts[1][span.start : span.end] for span in toxic.sentences] == [
        "You vurstyq there"
    ]


def test_learns_rare_insult_despite_thousands_of_stronger_features(spark):
    rng = random.Random(4)
    long_toxic_text = generate_random_text(rng, 5_000, letters="qrstuvwxy")
    toxic_texts = [
        *[long_toxic_text] * 30,
        *[f"{document(rng, False)}. You zorkwit" for _ in range(15)],
    ]
    texts = [*toxic_texts, *[f"{document(rng, False)}. You" for _ in range(200)]]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    model = train_toxicity_model(
        create_documents_df(spark, enumerate(texts)), create_labels_df(spark, labels)
    )
    clean_score, toxic_score = (
        model.assess(pa.array(["You", "You zorkwit"])).field("score").to_pylist()
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_get_low_scores(spark, model):
    scores_df = create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        score_toxicity(spark, F.col("text"), model)
    )
    scores = [result.score for (result,) in scores_df.collect()]
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.1 for score in scores)


def test_document_score_is_noisy_or_of_sentence_scores():
    _, (feature,) = Sentences(pa.array(["bad"])).features()
    model = ToxicityModel(np.array([feature]), np.array([2.5]), bias=-3.0)
    (result,) = model.assess(
        pa.array(["Bad, bad one. Fine v1.2 here? So bad"])
    ).to_pylist()
    clean_probabilities = [1 - 1 / (1 + math.exp(-logit)) for logit in (-0.5, -3, -0.5)]
    assert result["score"] == pytest.approx(1 - math.prod(clean_probabilities))
    assert [(span["start"], span["end"]) for span in result["sentences"]] == [
        (0, 12),
        (30, 36),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    model = train_toxicity_model(
        create_documents_df(spark, [(0, "plain words")]),
        create_labels_df(spark, labels),
    )
    assert (
        model.assess(pa.array(["Word. " * 10_000])).field("score").to_pylist()[0] < 0.5
    )


def test_held_out_recall_meets_per_class_thresholds(spark, sample):
    true_labels = {row["doc_id"]: row["toxic"] for row in sample.rows("labels")}
    rows = toxicity_scores(spark, sample.dir).collect()
    assert len(rows) == len(sample.rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.5) == bool(row.sentences) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        class_rows = [row for row in rows if true_labels.get(row.doc_id) == label]
        predictions = [row.predicted for row in class_rows if row.held_out]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng, doc_ids = random.Random(3), range(200)
    toxic_flags = [int(zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in doc_ids]
    documents = pa.table(
        {"doc_id": doc_ids, "text": [document(rng, label) for label in toxic_flags]}
    )
    labels = pa.table({"doc_id": doc_ids, "toxic": toxic_flags})
    scores_df = toxicity_scores(
        spark, write_tables(tmp_path, documents=documents, labels=labels)
    )
    assert scores_df.filter("predicted = 1").isEmpty()
