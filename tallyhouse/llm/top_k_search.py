"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of a query
block and a candidate block forms a tile. Each tile builds an inverted index of its candidates, with
one posting list per component. Weighted postings are accumulated term by term into dense score
arrays, and a partial sort selects each query's top k. Spark then merges the per-tile results.
Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.support.tasks import positions_within_runs
from tallyhouse.operators.skew import shuffle_partitions

QUERIES_PER_BLOCK = 8_192
CANDIDATES_PER_BLOCK = 8_192
# Number of queries scored together, chosen so that their score arrays fit in the CPU cache.
QUERIES_PER_PASS = 32
# Posting lists covering more than this fraction of a block are stored densely, without row indices.
DENSE_SHARE = 0.1

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "candidate_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class _Postings:
    """A term's posting list: its ``rows``, ``weights`` and ``largest`` absolute weight."""

    rows: np.ndarray | slice
    weights: np.ndarray
    largest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, num_rows: int) -> "_Postings":
        max_abs_weight = max(int(weights.max()), -int(weights.min()))
        weights = weights.astype(_select_integer_dtype(max_abs_weight))
        if len(rows) <= DENSE_SHARE * num_rows:
            return cls(rows, weights, max_abs_weight)
        dense_weights = np.zeros(num_rows, weights.dtype)
        dense_weights[rows] = weights
        return cls(slice(None), dense_weights, max_abs_weight)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    is_valid = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    key: str = "vec_id",
    vector_col: str = "vector",
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``candidate_id``, ``score``.

    Both inputs need an integer ``key`` and an integer array ``vector_col``; other columns are
    ignored. Ties go to the smaller id, and ``skip_own`` excludes candidates with the query's id.
    Rows with a null id or vector are dropped, and duplicate ids keep only the greatest vector.
    Null components count as 0, and shorter vectors are zero-padded. Scores are exact, but clamped
    to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    candidate_blocks = max(1, math.ceil(candidates.count() / CANDIDATES_PER_BLOCK))
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce partitions.
    num_tasks = 4 * min(
        query_blocks * candidate_blocks, shuffle_partitions(queries.sparkSession)
    )

    def assign_tiles(df: DataFrame, start: Column, step: int, count: int) -> DataFrame:
        vectors = df.select(
            column(key).cast("long").alias("id"), column(vector_col).alias("vector")
        )
        deduplicated = (
            vectors.dropna().groupBy("id").agg(F.max("vector").alias("vector"))
        )
        tile_ids = F.sequence(start, start + step * (count - 1), F.lit(step)).cast(
            "array<int>"
        )
        return deduplicated.withColumn("tile", F.explode(tile_ids)).repartition(
            num_tasks, "tile"
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        tile_hits = pa.Table.from_batches(
            _search_tile(left, right, k, skip_own), _HITS_SCHEMA
        )
        return tile_hits.combine_chunks()

    id_hash = F.xxhash64("id")
    query_tiles = assign_tiles(
        queries, F.pmod(id_hash, query_blocks) * candidate_blocks, 1, candidate_blocks
    )
    candidate_tiles = assign_tiles(
        candidates, F.pmod(id_hash, candidate_blocks), candidate_blocks, query_blocks
    )
    cogrouped = query_tiles.groupBy("tile").cogroup(candidate_tiles.groupBy("tile"))
    hits = cogrouped.applyInArrow(
        search, "query_id long, candidate_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "candidate_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "candidate_id", "score")


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, skip_own: bool
) -> Iterator[pa.RecordBatch]:
    if not len(candidates):
        return
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    index = {
        term: _Postings.of(rows, weights, len(candidates))
        for term, (rows, weights) in _build_inverted_index(candidates["vector"]).items()
    }
    for start in range(0, len(queries), QUERIES_PER_PASS):
        query_batch = queries.slice(start, QUERIES_PER_PASS)
        scores = _accumulate_scores(query_batch["vector"], index, len(candidates))
        rows, cols = _select_top_k(scores, k + skip_own)
        pairs = query_batch["id"].to_numpy()[rows], candidate_ids[cols]
        hits = pa.record_batch(
            [*pairs, scores[rows, cols].astype(np.int64)], schema=_HITS_SCHEMA
        )
        yield hits.filter(pairs[0] != pairs[1]) if skip_own else hits


def _build_inverted_index(
    vectors: pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to the row indices and weights of its nonzero entries."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = pc.list_flatten(vectors).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = positions_within_runs(lengths)
    nonzero = np.flatnonzero(weights)
    term_order = nonzero[np.argsort(terms[nonzero], kind="stable")]
    unique_terms, starts = np.unique(terms[term_order], return_index=True)
    groups = np.split(term_order, starts[1:])
    return {
        term: (rows[group], weights[group])
        for term, group in zip(unique_terms.tolist(), groups)
    }


def _accumulate_scores(
    queries: pa.ChunkedArray, index: dict[int, _Postings], size: int
) -> np.ndarray:
    """Score every query against each of the ``size`` candidates in the index."""
    matches = [
        (*entry, index[term])
        for term, entry in _build_inverted_index(queries).items()
        if term in index
    ]
    bound = sum(
        max(map(abs, weights.tolist())) * postings.largest
        for _, weights, postings in matches
    )
    scores = np.zeros((len(queries), size), _select_integer_dtype(bound))
    for rows, weights, postings in matches:
        query_weights = np.zeros((len(queries), 1), scores.dtype)
        query_weights[rows, 0] = weights
        scores[:, postings.rows] += query_weights * postings.weights
    if scores.dtype == object:
        return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return scores


def _select_integer_dtype(magnitude: int) -> type:
    return np.int32 if magnitude < 2**31 else np.int64 if magnitude < 2**63 else object


def _select_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top scores; ties go to the lowest column."""
    kth = max(0, scores.shape[1] - count)
    cutoffs = np.partition(scores, kth, axis=1)[:, kth]
    rows, cols = np.nonzero(scores >= cutoffs[:, None])
    ties_last = np.lexsort((scores[rows, cols] == cutoffs[rows], rows))
    selected = ties_last[positions_within_runs(np.bincount(rows)) < count]
    return rows[selected], cols[selected]
