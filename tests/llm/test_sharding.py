"""Test that sharding produces exact shard sizes and assigns rows uniformly at random."""

import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import sharding
from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support.tables import (
    collect_as_dicts,
    assert_same_rows,
    get_executed_plan,
    settings,
)


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    counts = Counter(
        sample_multivariate_hypergeometric(np.array([5, 0, 7]), 4, rng)[0]
        for _ in range(6_000)
    )
    for k in range(5):
        expected_probability = comb(5, k) * comb(7, 4 - k) / comb(12, 4)
        assert counts[k] / 6_000 == pytest.approx(expected_probability, abs=0.02)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    source_sizes = np.array([10**12, 0, 1, 3 * 10**9, 77])
    target_sizes = np.array([source_sizes.sum() - 10**11 - 5, 5, 0, 10**11])
    matrix = np.array(
        [
            CommunicationMatrix(source_sizes, target_sizes, 3).row(i)
            for i in range(len(source_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_row_assignments_are_uniformly_distributed():
    def sample_assignment(seed):
        matrix = CommunicationMatrix(np.array([2, 1, 2]), np.array([3, 2]), seed)
        return tuple(np.concatenate([matrix.destinations(i) for i in range(3)]))

    counts = Counter(map(sample_assignment, range(3_000)))
    assert len(counts) == comb(5, 2)
    assert all(count == pytest.approx(300, abs=60) for count in counts.values())


@pytest.mark.parametrize("copies", [0, 3, 200])
def test_shard_sizes_are_exact_with_edge_case_and_duplicate_rows(spark, copies):
    rows = [(None, "the same row")] * copies + list(
        enumerate([*EDGE_CASE_TEXTS, "long " * 500_000])
    )
    documents_df = create_documents_df(spark, rows if copies else [])
    sharded_df = shuffle_into_shards(
        documents_df.selectExpr("*", "'old' AS Shard"), shards=16
    )
    assert_same_rows(sharded_df.drop("shard", "slot"), collect_as_dicts(documents_df))
    assert sorted(
        sharded_df.select("shard", "slot").collect()
    ) == expected_shard_positions(documents_df.count(), 16)


def test_order_is_shuffled_deterministic_and_preserved_on_write(spark, tmp_path):
    def shuffle_with_seed(seed):
        sharded_df = shuffle_into_shards(
            spark.range(0, 4_001, 1, 5), 2, seed, is_stored=True
        )
        return sharded_df, [
            row.id for row in sharded_df.orderBy("shard", "slot").collect()
        ]

    sharded_df, shuffled_ids = shuffle_with_seed(1)
    assert shuffled_ids == shuffle_with_seed(1)[1] != shuffle_with_seed(2)[1]
    assert abs(np.corrcoef(shuffled_ids, range(4_001))[0, 1]) < 0.06
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 8
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == shuffled_ids


@pytest.mark.parametrize("rows", [2, 4])
def test_raises_when_partition_size_changes_after_counting(rows):
    matrix = CommunicationMatrix(np.array([3]), np.array([3]), 0)
    with pytest.raises(RuntimeError, match="other partitions"):
        list(
            sharding._route_partition_rows(
                iter([pa.array(range(rows))]), matrix, np.array([0])
            )
        )


def test_sample_documents_are_sharded_with_single_shuffle(spark, sample):
    sharded_df = document_shards(spark, sample.dir)
    texts = {row["doc_id"]: row["text"].encode() for row in sample.rows("documents")}
    rows = sharded_df.collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(texts), 8
    )
    assert get_executed_plan(sharded_df).count("- Exchange ") == 1
