"""Test edit fingerprints against a step-by-step random walk and edit distance against full DP."""

import random
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import walks
from tallyhouse.llm.fingerprints.documents import (
    cluster_by_edit_distance,
    compute_fingerprint,
    fingerprint_similarity,
)
from tallyhouse.llm.fingerprints.edit_distance import edit_distance, batch_edit_distance
from tallyhouse.llm.queries import edit_distance_classes
from tallyhouse.llm.similarity import linking
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    compute_component_ids,
)


def by_full_table(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def edited(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "\U0001f600"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def embeddings(text):
    """Yield the characters emitted by each random walk, using seed 0."""
    for should_advance in (
        np.random.default_rng(0).random((walks.WALKS, 512, 256)) < 0.5
    ):
        embedding, pos = [], 0
        while pos < len(text):
            embedding.append(text[pos])
            pos += should_advance[(len(embedding) - 1) % 512, ord(text[pos]) % 256]
        yield embedding


def test_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(400):
        left = "".join(rng.choices("ab", k=rng.randint(0, 40)))
        right = edited(rng, left, rng.randint(0, 25))
        expected = by_full_table(left, right)
        assert (
            edit_distance(left, right, expected)
            == edit_distance(right, left, 99)
            == expected
        )
        assert edit_distance(left, right, expected - 1) is None


def test_batch_edit_distance_computes_pairs_independently():
    rng = random.Random(8)
    left_texts = [
        "".join(rng.choices("ab ", k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    right_texts = [edited(rng, left, rng.randint(0, 20)) for left in left_texts]
    distances = np.array(list(map(by_full_table, left_texts, right_texts)))
    limits = distances + rng.choices([-5, -1, 0, 1, 60], k=len(distances))
    assert (
        batch_edit_distance(left_texts, right_texts, limits)
        == np.where(distances <= limits, distances, -1)
    ).all()
    assert len(batch_edit_distance([], [], limits[:0])) == 0


def test_fingerprint_is_independent_of_other_texts_in_batch():
    rng = random.Random(2)
    embedding = walks.EditEmbedding(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *[generate_random_text(rng, rng.randint(1, 200)) for _ in range(40)],
    ]
    unbatched = [embedding.fingerprints(pa.array([text]))[0] for text in texts]
    assert (embedding.fingerprints(pa.array(texts)) == unbatched).all()
    assert (
        len({fingerprint.tobytes() for fingerprint in unbatched}) == len(texts)
        and not unbatched[0].any()
    )


def test_fingerprint_similarity_approximates_embedding_match_rate(spark):
    rng = random.Random(3)
    text = generate_random_text(rng, 300)
    candidates = [
        text,
        text[:900],
        generate_random_text(rng, 300),
        *[edited(rng, text, n) for n in (1, 3, 10, 30)],
    ]
    fingerprint_cols = [
        compute_fingerprint(spark, text_col)
        for text_col in (F.col("text"), F.lit(text))
    ]
    fingerprints_df = (
        create_documents_df(spark, enumerate(candidates))
        .select(*fingerprint_cols)
        .toDF("one", "other")
    )
    for candidate, (estimate,) in zip(
        candidates,
        fingerprints_df.select(fingerprint_similarity(*fingerprints_df)).collect(),
    ):
        match_rates = [
            sum(map(str.__eq__, left, right)) / max(len(left), len(right))
            for left, right in zip(embeddings(text), embeddings(candidate))
        ]
        assert estimate == pytest.approx(np.mean(match_rates), abs=0.1)


def test_suffix_of_long_text_affects_fingerprint(spark):
    rng = random.Random(4)
    prefix = generate_random_text(rng, 100_000)
    texts = [
        None,
        "",
        f"{prefix} {generate_random_text(rng, 10_000)}",
        f"{prefix} {generate_random_text(rng, 10_000)}",
    ]
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select(compute_fingerprint(spark, F.col("text")))
        .collect()
    )
    assert rows[0] == rows[1] == (bytes(128),) and rows[2] != rows[3]


def test_banding_finds_near_duplicates_without_false_positives(spark):
    rng = random.Random(5)
    originals = [generate_random_text(rng, 200) for _ in range(40)]
    similar, dissimilar = (
        [edited(rng, text, num_edits) for text in originals] for num_edits in (3, 60)
    )
    texts = dict(
        enumerate(
            [*originals, *similar, *dissimilar, *[originals[0]] * 30, *EDGE_CASE_TEXTS]
        )
    )
    clusters_df = cluster_by_edit_distance(
        create_documents_df(
            spark, [*texts.items(), (None, originals[0]), (0, originals[0])]
        )
    )
    actual = {row.doc_id: row.component_id for row in clusters_df.collect()}
    assert clusters_df.count() == len(texts) + 2 and actual.pop(None) is None

    def is_match(left, right):
        limit = max(len(left or ""), len(right or "")) // 50
        return left and right and edit_distance(left, right, limit) is not None

    expected = compute_component_ids(texts, is_match)
    assert all(expected[doc_id] == expected[actual[doc_id]] for doc_id in texts)
    assert sum(actual[40 + doc_id] == doc_id for doc_id in range(40)) >= 38


def test_long_texts_match_up_to_edit_limit(spark):
    rng, texts, expected = random.Random(6), [], []
    for length in (50, 1_500, 5_000, 20_000, 100_000):
        text = generate_random_text(rng, length // 3)[:length]
        at_limit = "".join(f"{text[pos : pos + 49]}#" for pos in range(0, length, 50))
        over_limit = f"%{at_limit[1:].replace('#', '%')}"
        expected += [len(texts)] * 3 + [len(texts) + 3]
        texts += [text, edited(rng, text, length * 19 // 1_000), at_limit, over_limit]
    rows = sorted(
        cluster_by_edit_distance(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.component_id for row in rows] == expected


@pytest.mark.parametrize("share", [0, 0.1, 0.7])
def test_clusters_match_brute_force_with_custom_edit_limits(spark, share):
    rng = random.Random(7)
    originals = [
        "ab" * 60,
        "c" * 90,
        *[generate_random_text(rng, rng.randint(1, 20)) for _ in range(10)],
    ]
    variants = [edited(rng, text, int(share * len(text))) for text in originals]
    texts = dict(enumerate([*originals, *variants, *EDGE_CASE_TEXTS[2:]]))

    def is_match(left, right):
        return by_full_table(left, right) <= share * max(len(left), len(right))

    rows = cluster_by_edit_distance(
        create_documents_df(spark, texts.items()), share
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == compute_component_ids(
        texts, is_match
    )


def test_near_threshold_texts_are_not_shuffled_once_per_pair(spark, monkeypatch):
    rng = random.Random(9)
    request_counts = []
    original_with_texts = linking.with_texts
    base_text = generate_random_text(rng, 100)[:525]

    def spy_with_texts(requests_df, *args):
        request_counts.append(requests_df.count())
        return original_with_texts(requests_df, *args)

    monkeypatch.setattr(linking, "with_texts", spy_with_texts)
    # The limit is ten edits, and most of these pairs exceed it only slightly.
    texts = dict(enumerate(edited(rng, base_text, 10) for _ in range(300)))
    rows = cluster_by_edit_distance(create_documents_df(spark, texts.items())).collect()

    pairs = list(combinations(texts.values(), 2))
    matching_pairs = set(
        compress(pairs, batch_edit_distance(*zip(*pairs), np.full(len(pairs), 10)) >= 0)
    )
    expected = compute_component_ids(texts, lambda *pair: pair in matching_pairs)
    assert 100 < len(set(expected.values())) < 280
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert sum(request_counts) < 15 * len(texts)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(create_documents_df(spark, [])).isEmpty()


def test_sample_duplicates_share_a_cluster(spark, sample):
    results_by_id = {
        row.doc_id: row for row in edit_distance_classes(spark, sample.dir).collect()
    }
    component_by_text = {}
    for row in sample.rows("documents"):
        result = results_by_id[row["doc_id"]]
        assert result.n_chars == len(row["text"])
        assert (
            component_by_text.setdefault(row["text"], result.component_id)
            == result.component_id
        )
    assert (
        0.8 * len(component_by_text)
        < len(set(component_by_text.values()))
        < len(component_by_text)
    )
