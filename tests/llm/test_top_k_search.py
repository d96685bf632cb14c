"""Test exact top-k search against a brute-force Python reference and the SQL definition."""

import math
import random

import pyarrow as pa
import pytest

from tallyhouse.llm import top_k_search
from tallyhouse.llm.queries import nearest_embeddings
from tallyhouse.llm.top_k_search import top_k_by_inner_product
from tallyhouse.sql_definitions import load_sql_definition
from tests.llm.support import run_duckdb_query, write_tables
from tests.support.tables import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string, tile string"


def create_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "other", "columns") for row in rows], VECTOR_SCHEMA
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in queries.items():
        scores = {
            candidate_id: min(
                max(sum(a * b for a, b in zip(query_vector, vector)), -(2**63)),
                2**63 - 1,
            )
            for candidate_id, vector in candidates.items()
            if candidate_id != query_id
        }
        for rank, candidate_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], start=1
        ):
            yield {
                "query_id": query_id,
                "rank": rank,
                "candidate_id": candidate_id,
                "score": scores[candidate_id],
            }


@pytest.mark.parametrize(
    "largest", [2, 2**20, 2**40], ids=["many ties", "64 bits", "overflow"]
)
def test_search_over_many_tiles_matches_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(top_k_search, "QUERIES_PER_BLOCK", 20)
    monkeypatch.setattr(top_k_search, "CANDIDATES_PER_BLOCK", 70)
    monkeypatch.setattr(top_k_search, "QUERIES_PER_PASS", 7)
    monkeypatch.setattr(top_k_search, "DENSE_SHARE", 0.25)
    rng = random.Random(1)

    def generate_vector():
        return [
            rng.choice([0, rng.randint(-largest, largest)])
            for _ in range(rng.randint(0, 9))
        ]

    candidates = {
        vec_id: [1, -1, 2] if vec_id % 3 == 0 else generate_vector()
        for vec_id in range(-20, 180)
    }
    queries = {vec_id: candidates[vec_id] for vec_id in range(-20, 180, 5)}
    edge_case_rows = [(None, [9]), (999, None), (0, candidates[0])]
    dfs = [
        create_vectors_df(spark, [*vectors.items(), *edge_case_rows])
        for vectors in (queries, candidates)
    ]
    assert_same_rows(
        top_k_by_inner_product(*dfs, k=6), brute_force_top_k(queries, candidates, 6)
    )


def test_empty_inputs_return_no_hits(spark):
    vectors_df = create_vectors_df(spark, [(1, [1]), (2, [None, 2])])
    empty_df = create_vectors_df(spark, [])
    assert top_k_by_inner_product(vectors_df, empty_df, 3).isEmpty()
    assert top_k_by_inner_product(empty_df, vectors_df, 3).isEmpty()
    self_matches_df = top_k_by_inner_product(vectors_df, vectors_df, 1, skip_own=False)
    assert sorted(self_matches_df.collect()) == [(1, 1, 1, 1), (2, 1, 2, 4)]


def test_excludes_invalid_vectors(spark, tmp_path):
    vectors = {
        0: [0.5, -0.01],
        1: [0.01, 0.3],
        20: [math.nan, 1],
        3: [None, 1],
        40: None,
    }
    vectors |= {5: [-math.inf, 1], 6: [0.5, -0.01]}
    embeddings = pa.array(vectors.values(), pa.list_(pa.float32()))
    table = pa.table({"vec_id": list(vectors), "embedding": embeddings})
    hits_df = nearest_embeddings(spark, write_tables(tmp_path, embeddings=table))
    assert sorted(hits_df.collect()) == [(0, 1, 6, 32 * 32 + 1), (0, 2, 1, -19)]


def test_sample_embeddings_match_sql_definition(spark, sample):
    expected = run_duckdb_query(
        load_sql_definition(nearest_embeddings), sample.dir, "embeddings"
    )
    assert_same_rows(nearest_embeddings(spark, sample.dir), expected)
