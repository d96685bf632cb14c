"""Test the Jaccard similarity join against brute-force Python and SQL reference implementations."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import near_duplicate_components
from tallyhouse.llm.similarity import components, linking, rarity
from tallyhouse.llm.similarity.classes import deduplicate_by_cluster
from tallyhouse.llm.similarity.jaccard import (
    JaccardMatcher,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from tallyhouse.llm.similarity.shingles import SortedSets
from tallyhouse.llm.support import joins
from tallyhouse.sources.scratch import materialize
from tallyhouse.sql_definitions import load_sql_definition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    run_duckdb_query,
    compute_component_ids,
)
from tests.support.tables import assert_same_rows


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_components(texts, width, threshold):
    def is_match(left, right):
        return left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        )

    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    component_ids = compute_component_ids(shingle_sets, is_match)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_ids[doc_id],
        }
        for doc_id in texts
    ]


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicate_texts(rng):
    """Generate near duplicates above and below any similarity threshold.

    Also include a chain of successive edits, texts that share a passage, and edge cases.
    """
    passage = generate_random_text(rng, 60)
    chain = [generate_random_text(rng, 150)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "two blanks and A TAIL",
        "É",
        "é",
        *chain,
    ]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(0, 30))}" for _ in range(40)
    ]
    for num_words in (12, 45, 92, 130, 400):
        base_text = generate_random_text(rng, num_words)
        texts += [
            edited(rng, base_text, rng.randint(0, 1 + num_words // 25))
            for _ in range(35)
        ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_clusters_match_brute_force(spark):
    texts = generate_near_duplicate_texts(random.Random(1))
    long_text = generate_random_text(random.Random(2), 100_000)
    texts |= {2**62: long_text, 2**62 + 1: f"{long_text} and more"}
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts.items()), width=4, threshold=0.85
    )
    assert_same_rows(clusters_df, brute_force_components(texts, 4, 0.85))


def test_large_input_code_paths_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", 0)
    monkeypatch.setattr(rarity, "CROWDED_COUNT", 10)
    monkeypatch.setattr(linking, "GLANCE_BLOCK", 1)
    monkeypatch.setattr(linking, "GRID_BLOCK", 8)
    monkeypatch.setattr(linking, "FIRST_PROPOSALS", 1)
    monkeypatch.setattr(linking, "PROPOSAL_GROWTH", 4)
    # With the prefilter disabled, most candidate pairs fail verification, forcing extra passes.
    monkeypatch.setattr(
        JaccardMatcher, "screen", lambda self, bits, left, right: left > 0
    )
    texts = generate_near_duplicate_texts(random.Random(3))
    clusters_df = cluster_by_jaccard(
        create_documents_df(spark, texts.items()), sketch_bits=16
    )
    assert_same_rows(clusters_df, brute_force_components(texts, 5, 0.8))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_handled(spark):
    words = generate_random_text(random.Random(4), 30).split()
    base_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words[:20], words[:17], words[4:20])
    )
    rows = [
        (5, base_text),
        (5, base_text),
        (6, at_threshold),
        (7, below_threshold),
        (None, base_text),
        (8, ""),
        (9, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    clusters_df = cluster_by_jaccard(documents_df, width=1, threshold=0.85)
    expected = [(5, 20, 5), (5, 20, 5), (6, 17, 5), (7, 16, 7), (None, 20, None)]
    expected += [(8, 0, 8), (9, 0, 9)]
    assert_same_rows(
        clusters_df, [dict(zip(clusters_df.columns, row)) for row in expected]
    )
    deduplicated_df = deduplicate_by_cluster(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "5",
        "7",
        "8",
        "9",
        "None",
    ]


@pytest.mark.parametrize("is_huge", [False, True])
def test_pairs_and_link_counts_match_brute_force(spark, monkeypatch, is_huge):
    if is_huge:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", 0)
        monkeypatch.setattr(joins, "REQUESTS_PER_COPY", 2)
        monkeypatch.setattr(linking, "GLANCE_BLOCK", 1)
        monkeypatch.setattr(linking, "GRID_BLOCK", 8)
    texts = generate_near_duplicate_texts(random.Random(8))
    shingle_sets = {
        doc_id: shingles
        for doc_id, text in texts.items()
        if (shingles := get_shingles(text, 5))
    }
    original_ids = {
        left: min(right for right in shingle_sets if texts[right] == texts[left])
        for left in shingle_sets
    }
    expected_pairs, link_counts = [], Counter()
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left] | shingle_sets[right])
        if 5 * overlap >= 4 * union:
            link_counts.update((left, right))
            if (original_ids[left], original_ids[right]) == (left, right):
                expected_pairs.append(
                    {"source": left, "target": right, "similarity": overlap / union}
                )
    duplicate_id = expected_pairs[0]["source"]
    rows = [
        *texts.items(),
        (duplicate_id, texts[duplicate_id]),
        (None, texts[duplicate_id]),
    ]
    expected_documents = [
        {
            "doc_id": doc_id,
            "n_shingles": len(get_shingles(text, 5)),
            "original_id": original_ids.get(doc_id, doc_id),
            "n_links": link_counts[doc_id],
        }
        for doc_id, text in rows
    ]
    result = find_jaccard_pairs(create_documents_df(spark, rows))
    assert_same_rows(result.pairs, expected_pairs)
    assert_same_rows(result.documents, expected_documents)


def test_empty_input_returns_no_pairs(spark):
    result = find_jaccard_pairs(create_documents_df(spark, []))
    assert result.pairs.isEmpty() and result.documents.isEmpty()


def test_large_near_duplicate_cluster_needs_few_verifications(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_verified = linking._verified
    base_text = generate_random_text(rng, 150)

    def spy_verified(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verified(candidates_df, *args)

    monkeypatch.setattr(linking, "_verified", spy_verified)
    texts = [base_text] * 1_000 + [edited(rng, base_text, 1) for _ in range(3_000)]
    clusters_df = cluster_by_jaccard(create_documents_df(spark, enumerate(texts)))
    assert clusters_df.groupBy("component_id").count().collect() == [(0, 4_000)]
    assert sum(candidate_counts) < 4 * 3_000


@pytest.mark.parametrize("passage_stands_alone", [False, True])
def test_shared_passage_does_not_trigger_all_pairs_screening(
    spark, monkeypatch, passage_stands_alone
):
    rng = random.Random(7)
    grid_row_counts = []
    original_grid = linking._grid
    passage = generate_random_text(rng, 170)

    def spy_grid(members, labels):
        grid_row_counts.append(original_grid(members, labels).count())
        return original_grid(members, labels)

    monkeypatch.setattr(linking, "_grid", spy_grid)
    texts = [f"{passage} {generate_random_text(rng, 30)}" for _ in range(4_000)] + [
        passage
    ] * passage_stands_alone
    clusters_df = (
        cluster_by_jaccard(create_documents_df(spark, enumerate(texts)))
        .select("component_id")
        .distinct()
    )
    assert clusters_df.count() == (1 if passage_stands_alone else 4_000)
    # Each text is in about 16 tiles. All-pairs screening would replicate it to 16 cells per tile.
    assert sum(grid_row_counts) < 20 * len(texts)


def test_hot_key_text_lookup_is_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ITEMS", 0)
    texts_df = spark.range(100).selectExpr("id AS node", "concat('text ', id) AS text")
    requests_df = spark.range(20_000).selectExpr(
        "id AS pair", "IF(id < 50, id, 0) AS node"
    )
    joined_df = joins.with_texts(requests_df, 20_000, texts_df).withColumn(
        "task", F.spark_partition_id()
    )
    rows = joined_df.collect()
    assert sorted(row.pair for row in rows) == list(range(20_000))
    assert all(row.text == f"text {row.node}" for row in rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2


def test_sample_clusters_match_sql_reference(spark, sample):
    expected = run_duckdb_query(
        load_sql_definition(near_duplicate_components), sample.dir, "documents"
    )
    assert_same_rows(near_duplicate_components(spark, sample.dir), expected)


@pytest.mark.parametrize("words", [1, 16])
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(words):
    rng = np.random.default_rng(6)
    values = rng.integers(2**62, size=400)
    for shift in (0, 1, 10, 100):
        sets = SortedSets.of(
            np.append(values[:300], values[shift:][:300]), np.array([300, 300])
        )
        bitmaps = sets.bitmaps(np.array([words, words])).to_pylist()
        left, right = (int.from_bytes(bitmap, "big") for bitmap in bitmaps)
        assert min(shift, 1) <= (left ^ right).bit_count() <= 2 * shift


def test_connected_components_when_edges_exceed_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 400)
    chain_df = spark.range(1_000).selectExpr("id AS source", "id + 1 AS target")
    star_df = spark.range(2_001, 2_500).selectExpr("2000L AS source", "id AS target")
    labels_df = components.connected_components(
        materialize(chain_df.union(star_df)), materialize
    )
    stats_df = (
        labels_df.groupBy("label")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("label")
    )
    assert sorted(stats_df.collect()) == [(0, 1_000, 1_001), (2_000, 2_499, 500)]
