"""Cluster similar texts into connected components without enumerating all pairs of a large group.

A tile is a group of texts with the same blocking key, and two texts can match only if they share a
tile. Within tiles, a cheap prefilter compares signatures, and each text selects its top few
candidates outside its own component. Only those pairs are verified on the full texts, so a group of
a million near duplicates costs about two million verifications.

A text that exceeds the candidate limit forms a provisional cluster, called a family, with the
candidates that it did select. Passes repeat until no candidate outside a family is deferred. The
components within each family are then compared, with texts shuffled in blocks rather than once per
pair. No match is ever missed, and many texts just below the threshold cost comparisons but little
shuffle volume.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.similarity.components import (
    connected_components,
    find_component_roots,
)
from tallyhouse.llm.support.joins import with_texts
from tallyhouse.llm.support.tasks import (
    CHUNK_BYTES,
    to_bytes_and_offsets,
    chunk_by_size,
    map_batches,
    positions_within_runs,
)
from tallyhouse.operators.graphs.edges import ENDPOINT_COLUMNS, relabel
from tallyhouse.operators.skew import lookup, shuffle_partitions
from tallyhouse.sources.scratch import Materializer

# The first pass compares only within random blocks of a tile, which connects most of a large group.
GLANCE_BLOCK = 32
# A large group spans many tiles. The first pass uses only this many per node, and later passes do
# not emit a pair from any other tile if it shares one of these.
LEADING_TILES = 4
# Later passes split a tile into blocks of this size, and compare each pair of blocks in one cell.
GRID_BLOCK = 256
FIRST_PROPOSALS = 2
# Later passes multiply the first pass's candidate limit by this factor.
PROPOSAL_GROWTH = 8
# A text is replicated to one cell per block of its family. A family has at most this many blocks,
# unless they would then be too large for a task's memory.
FAMILY_BLOCKS = 16
FAMILY_BLOCK_BYTES = 4 * 1024 * 1024
SMALLEST_FAMILY_BLOCK = 64

_EDGE_SCHEMA = "source long, target long"
_PIVOT_SAMPLING_INTERVAL = 8
_MAX_PAIRS_PER_BATCH = 250_000
_MAX_PAIR_BYTES_PER_BATCH = 1024 * 1024


class Matcher(Protocol):
    """A text similarity criterion. Both methods are vectorized over pairs."""

    def screen(
        self, differences: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return which pairs may match, given their sizes and differing bits per signature word."""

    def verify(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return which pairs of texts actually match."""


def cluster_within_tiles(
    members: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    matcher: Matcher,
    keep: Materializer,
) -> DataFrame:
    """Return the component ``label`` of each ``node`` that matches at least one other.

    ``members`` has distinct rows of ``tile`` and ``node``, with the node's ``size`` and ``reach``,
    the largest size that it could match. ``signatures`` is joined on the shared columns and adds a
    ``signature`` of whole 64-bit words. ``texts`` has each ``node``'s ``text``. Any shared column
    other than ``node`` and ``size`` must be constant within a tile.
    """
    members = keep(_drop_singleton_tiles(members))
    proposals = keep(
        _propose_candidates(
            _build_first_pass_cells(members), signatures, matcher, FIRST_PROPOSALS
        )
    )
    edges = keep(_verified(proposals, texts, matcher))
    family_edges = keep(_get_family_edges(proposals))
    small_tile_members = _get_unresolved_members(
        members.filter(~_is_large_tile()), proposals
    )
    members = unresolved_df = members.filter(_is_large_tile()).unionByName(
        small_tile_members
    )
    max_candidates = FIRST_PROPOSALS * PROPOSAL_GROWTH
    while True:
        families = connected_components(edges.union(family_edges), keep)
        proposals = keep(
            _propose_candidates(
                _grid(unresolved_df, families), signatures, matcher, max_candidates
            )
        )
        deferred_proposals = proposals.filter("is_held_back")
        if not proposals.isEmpty():
            complete_proposals = proposals.join(deferred_proposals, "node", "left_anti")
            edges = edges.union(keep(_verified(complete_proposals, texts, matcher)))
        if deferred_proposals.isEmpty():
            break
        family_edges = family_edges.union(keep(_get_family_edges(proposals)))
        unresolved_df = _get_unresolved_members(unresolved_df, proposals)

    labels = connected_components(edges, keep)
    if family_edges.isEmpty():
        return labels
    signature_keys = members.select(_shared_columns(members, signatures)).distinct()
    cells = keep(
        _build_family_cells(
            keep(_assign_family_tiles(signature_keys, families, texts)), labels
        )
    )
    if cells.isEmpty():
        return labels
    spanning_edges = keep(_verify_pairs_in_cells(cells, signatures, texts, matcher))
    return connected_components(edges.union(spanning_edges), keep)


def find_candidate_pairs(
    members: DataFrame, signatures: DataFrame, matcher: Matcher, keep: Materializer
) -> DataFrame:
    """Return the distinct pairs (``source`` < ``target``) that share a tile and pass the prefilter.

    The inputs are as in `cluster_within_tiles`. Large tiles are split into cells of bounded size.
    """
    members = keep(_drop_singleton_tiles(members))
    empty_labels = members.select("node", F.col("node").alias("label")).limit(0)
    candidates = _screen_candidates(
        _grid(members, empty_labels), signatures, matcher, math.inf
    )
    return keep(
        candidates.filter("node < partner")
        .select("node", "partner")
        .toDF(*ENDPOINT_COLUMNS)
        .distinct()
    )


def map_text_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of distinct pairs, with their texts as ``left`` and ``right``.

    ``pairs`` must be materialized.
    """

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                pc.binary_length(batch["left"]).to_numpy(), CHUNK_BYTES
            ):
                yield func(batch[row_slice])

    endpoints = pairs.distinct().withColumn(
        "node", F.explode(F.array(*ENDPOINT_COLUMNS))
    )
    endpoint_texts = with_texts(endpoints, 2 * pairs.count(), texts)
    left, right = [
        F.max(F.when(F.col("node") == F.col(name), F.col("text")))
        for name in ENDPOINT_COLUMNS
    ]
    text_pairs = endpoint_texts.groupBy(*ENDPOINT_COLUMNS).agg(
        left.alias("left"), right.alias("right")
    )
    return map_batches(text_pairs, map_chunks, schema)


def _drop_singleton_tiles(members: DataFrame) -> DataFrame:
    """Drop single-member tiles, and add each remaining tile's size and smallest member."""
    tile_stats = members.groupBy("tile").agg(
        F.count("*").alias("tile_size"),
        F.min(F.struct("size", "node")).alias("smallest"),
    )
    # Also prune texts that share a passage but have too much unique content to match any member.
    non_singleton_df = lookup(members, tile_stats.filter("tile_size > 1"), ["tile"])
    return _with_earlier_tiles(
        non_singleton_df.filter("smallest.size <= reach").drop("reach")
    )


def _is_large_tile() -> Column:
    return F.col("tile_size") > GLANCE_BLOCK


def _with_earlier_tiles(members: DataFrame) -> DataFrame:
    """Add ``earlier``, the node's leading large tiles that precede this one, padded with nulls."""
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("tile")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    large_tile = F.when(_is_large_tile(), F.col("tile"))
    leading_tiles = [
        F.nth_value(large_tile, i + 1, ignoreNulls=True) for i in range(LEADING_TILES)
    ]
    return members.withColumn(
        "earlier", F.array(*[tile.over(preceding_window) for tile in leading_tiles])
    )


def _get_unresolved_members(members: DataFrame, proposals: DataFrame) -> DataFrame:
    """Return the members whose node has deferred candidates.

    A screened pair remains unverified only if both of its nodes have deferred candidates.
    """
    return members.join(proposals.filter("is_held_back"), "node", "left_semi")


def _get_family_edges(proposals: DataFrame) -> DataFrame:
    """Return the proposals of nodes with deferred candidates, as edges that define families."""
    return (
        _get_unresolved_members(proposals, proposals)
        .select("node", "partner")
        .toDF(*ENDPOINT_COLUMNS)
    )


def _shared_columns(members: DataFrame, signatures: DataFrame) -> list[str]:
    return [name for name in signatures.columns if name in members.columns]


def _count_blocks(num_rows: Column, size: Column | int) -> Column:
    return F.ceil(num_rows / size)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("tile", "node"), num_blocks)


def _build_first_pass_cells(members: DataFrame) -> DataFrame:
    """Assign each member of a small or leading tile to one cell.

    Two members are compared if both label and side differ. A sample of a large tile's members also
    copies the tile's smallest member into their cell as a pivot, since it may be their only match.
    """
    num_blocks = _count_blocks(F.col("tile_size"), GLANCE_BLOCK)
    member = F.struct("size", "node")
    includes_pivot = (num_blocks > 1) & (
        F.pmod(F.xxhash64("node", "tile"), _PIVOT_SAMPLING_INTERVAL) == 0
    )
    cell_entries = F.when(includes_pivot, F.array(member, "smallest")).otherwise(
        F.array(member)
    )
    first_pass_df = members.filter(
        ~_is_large_tile() | F.col("earlier")[LEADING_TILES - 1].isNull()
    )
    null_tiles = F.array_repeat(F.lit(None).cast("long"), LEADING_TILES)
    assigned_df = first_pass_df.withColumns(
        {"cell": _assign_block(num_blocks), "earlier": null_tiles}
    )
    exploded_df = assigned_df.select(
        *assigned_df.drop("size", "node").columns, F.inline(cell_entries)
    )
    return exploded_df.withColumns({"label": F.col("node"), "side": F.col("node")})


def _grid(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the cells for signature comparison. See `_build_cells`."""
    return _build_cells(members, labels, F.lit(GRID_BLOCK))


def _assign_family_tiles(
    members: DataFrame, families: DataFrame, texts: DataFrame
) -> DataFrame:
    """Group family members with comparable signatures into a ``tile``, and add text ``bytes``."""
    labelled_df = relabel(members.withColumn("tile", F.col("node")), families, "tile")
    tiled_df = labelled_df.withColumn(
        "tile", F.xxhash64(*labelled_df.drop("node", "size").columns)
    )
    text_lengths = texts.groupBy("node").agg(
        F.max(F.octet_length("text")).alias("bytes")
    )
    return lookup(tiled_df, text_lengths, ["node"])


def _build_family_cells(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build the cells for full-text comparison, with a block size that grows with the family."""
    max_lengths = members.groupBy("tile").agg(F.max("bytes").alias("longest"))
    target_size = F.greatest(
        F.ceil(F.col("tile_size") / FAMILY_BLOCKS), F.lit(SMALLEST_FAMILY_BLOCK)
    )
    block_size = F.least(
        target_size, F.ceil(FAMILY_BLOCK_BYTES / (F.col("longest") + 1))
    )
    cells = _build_cells(lookup(members, max_lengths, ["tile"]), labels, block_size)
    return cells.select(*members.drop("bytes").columns, "cell", "label", "side")


def _build_cells(
    members: DataFrame, labels: DataFrame, block_size: Column
) -> DataFrame:
    """Replicate members into cells so that each unconnected pair in a tile is compared once.

    A cell has two blocks of about ``block_size`` members. A tile's largest component gets dedicated
    blocks, which are never compared with each other.
    """
    labelled_df = relabel(members.withColumn("label", F.col("node")), labels, "label")
    component_sizes = labelled_df.groupBy("tile", "label").agg(
        F.count("*").alias("size")
    )
    tile_stats = component_sizes.groupBy("tile").agg(
        F.max(F.struct("size", "label")).alias("main"), F.sum("size").alias("tile_size")
    )
    multi_component_df = lookup(
        labelled_df.drop("tile_size"),
        tile_stats.filter("main.size < tile_size"),
        ["tile"],
    )

    is_split = F.col("tile_size") > block_size
    is_main = is_split & (F.col("label") == F.col("main.label"))
    num_main_rows = F.when(is_split, F.col("main.size")).otherwise(0)
    num_main_blocks = _count_blocks(num_main_rows, block_size)
    num_other_blocks = _count_blocks(F.col("tile_size") - num_main_rows, block_size)
    main_block_id = F.when(is_main, num_other_blocks + _assign_block(num_main_blocks))
    num_paired_blocks = num_other_blocks + F.when(is_main, 0).otherwise(num_main_blocks)
    assigned_df = multi_component_df.withColumn(
        "own", main_block_id.otherwise(_assign_block(num_other_blocks))
    )
    replicated_df = assigned_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
    )
    return replicated_df.withColumns(
        {
            "cell": F.shiftleft(F.least("own", "other"), 32)
            + F.greatest("own", "other"),
            "side": F.when(F.col("own") == F.col("other"), F.col("node")).otherwise(
                F.col("own")
            ),
        }
    )


def _propose_candidates(
    cells: DataFrame, signatures: DataFrame, matcher: Matcher, max_candidates: int
) -> DataFrame:
    """Return each ``node``'s top candidates, plus the next one, if any, flagged ``is_held_back``."""
    candidates = _screen_candidates(cells, signatures, matcher, max_candidates + 1)
    # Filtering on a rank lets each task apply the limit before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("node").orderBy("preference", "partner")
    )
    top_candidates = candidates.withColumn("place", rank).filter(
        F.col("place") <= max_candidates + 1
    )
    return top_candidates.select(
        "node", "partner", (F.col("place") > max_candidates).alias("is_held_back")
    ).distinct()


def _screen_candidates(
    cells: DataFrame, signatures: DataFrame, matcher: Matcher, count: float
) -> DataFrame:
    """Return each ``node``'s top ``count`` candidates that pass the prefilter, per chunk of cells."""
    cell_signatures = cells.join(signatures, _shared_columns(cells, signatures))
    schema = "node long, partner long, preference long"
    return _map_cells(
        cell_signatures,
        "earlier",
        lambda chunk: _select_top_candidates(chunk, matcher, count),
        schema,
    )


def _map_cells(
    cell_signatures: DataFrame,
    extra: str,
    func: Callable[[pa.ListArray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to chunks of cells that have the same signature width.

    Each cell is a list of member structs that include the column named by ``extra``.
    """

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in batch["width"].unique():
                same_width_cells = batch["members"].filter(
                    pc.equal(batch["width"], width)
                )
                sizes = same_width_cells.value_lengths().to_numpy().astype(np.int64)
                for row_slice in chunk_by_size(
                    sizes * sizes // 2, _MAX_PAIRS_PER_BATCH
                ):
                    yield func(same_width_cells[row_slice])

    member = F.struct("node", "label", "side", "size", "signature", extra)
    by_cell = cell_signatures.groupBy(
        "tile", "cell", F.length("signature").alias("width")
    )
    return map_batches(
        by_cell.agg(F.collect_list(member).alias("members")), map_chunks, schema
    )


def _iter_screened_pairs(
    cells: pa.ListArray, matcher: Matcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of member index pairs that pass the prefilter, with their Hamming distances."""
    members = cells.flatten()
    labels, sides, sizes = (
        members.field(name).to_numpy() for name in ("label", "side", "size")
    )
    signatures = (
        to_bytes_and_offsets(members.field("signature"))[0]
        .view(np.uint64)
        .reshape(len(sizes), -1)
    )
    positions = positions_within_runs(cells.value_lengths().to_numpy())
    for row_slice in chunk_by_size(positions, _MAX_PAIRS_PER_BATCH):
        left_indices = np.repeat(
            np.arange(row_slice.start, row_slice.stop), positions[row_slice]
        )
        pairs = np.stack(
            [
                left_indices,
                left_indices - 1 - positions_within_runs(positions[row_slice]),
            ]
        )
        pairs = pairs[:, np.not_equal(*labels[pairs]) & np.not_equal(*sides[pairs])]

        distances = np.empty(pairs.shape[1], np.int64)
        for pair_slice in chunk_by_size(
            np.full(len(distances), signatures[0].nbytes), _MAX_PAIR_BYTES_PER_BATCH
        ):
            differences = np.bitwise_count(
                np.bitwise_xor(*signatures.take(pairs[:, pair_slice], axis=0))
            )
            is_candidate = matcher.screen(differences, *sizes[pairs[:, pair_slice]])
            distances[pair_slice] = np.where(
                is_candidate, differences.sum(axis=1, dtype=np.int64), -1
            )
        yield pairs[:, distances >= 0], distances[distances >= 0]


def _select_top_candidates(
    cells: pa.ListArray, matcher: Matcher, count: float
) -> pa.RecordBatch:
    """Prefilter the pairs in each cell, and keep each node's top ``count`` candidates."""
    members = cells.flatten()
    nodes = members.field("node").to_numpy()
    pairs, distances = map(np.hstack, zip(*_iter_screened_pairs(cells, matcher)))
    is_new_pair = ~_shares_earlier_tile(members.field("earlier"), *pairs)
    endpoints = nodes[pairs[:, is_new_pair]]
    node = endpoints.ravel()
    partner = endpoints[::-1].ravel()
    # Prefer smaller node ids to closer matches, so that candidates extend beyond a dense family.
    preference = np.tile(distances[is_new_pair], 2) + (partner > node) * 2**32
    sort_indices = np.lexsort((partner, preference, node))
    candidates = np.stack([node, partner, preference])[:, sort_indices]
    candidates = candidates[:, np.diff(candidates, prepend=-1).any(axis=0)]
    top_candidates = candidates[
        :,
        positions_within_runs(np.unique(candidates[0], return_counts=True)[1]) < count,
    ]
    return pa.record_batch(list(top_candidates), ["node", "partner", "preference"])


def _shares_earlier_tile(
    earlier: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return which pairs of members have an ``earlier`` tile in common."""
    flat_tiles = earlier.flatten()
    tiles = flat_tiles.fill_null(0).to_numpy().reshape(len(earlier), -1)
    is_valid = flat_tiles.is_valid().to_numpy(zero_copy_only=False).reshape(tiles.shape)
    both_valid = is_valid[left, :, None] & is_valid[right, None]
    return (both_valid & (tiles[left, :, None] == tiles[right, None])).any(axis=(1, 2))


def _verified(proposals: DataFrame, texts: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the proposed pairs that match, as ``source`` and ``target``.

    Only the texts of proposed pairs are shuffled.
    """

    def verify_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(ENDPOINT_COLUMNS).filter(
            matcher.verify(batch["left"], batch["right"])
        )

    active_proposals = proposals.filter(~F.col("is_held_back"))
    pairs = active_proposals.select(
        F.least("node", "partner"), F.greatest("node", "partner")
    ).toDF(*ENDPOINT_COLUMNS)
    return map_text_pairs(pairs, texts, verify_pairs, _EDGE_SCHEMA)


def _verify_pairs_in_cells(
    cells: DataFrame, signatures: DataFrame, texts: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return enough edges to connect all matching pairs compared in the materialized cells."""
    cell_nodes = cells.select("tile", "cell", "node").distinct()
    cell_texts = with_texts(cell_nodes, cells.count(), texts)
    cell_signatures = cells.join(signatures, _shared_columns(cells, signatures))
    combined_df = cell_signatures.unionByName(cell_texts, allowMissingColumns=True)
    # Cells are compute-heavy for their size, so AQE must not coalesce these partitions.
    repartitioned_df = combined_df.repartition(
        shuffle_partitions(cells.sparkSession), "tile", "cell"
    )
    # Use a window rather than a join to avoid a second shuffle of the texts.
    node_text = F.max("text").over(Window.partitionBy("tile", "cell", "node"))
    members = repartitioned_df.withColumn("text", node_text).dropna(subset="signature")
    return _map_cells(
        members,
        "text",
        lambda chunk: _find_spanning_edges(chunk, matcher),
        _EDGE_SCHEMA,
    )


def _find_spanning_edges(cells: pa.ListArray, matcher: Matcher) -> pa.RecordBatch:
    """Verify the pairs that pass the prefilter, nearest first, skipping any already connected."""
    members = cells.flatten()
    nodes = members.field("node").to_numpy()
    texts = members.field("text")
    text_lengths = pc.binary_length(texts).to_numpy()
    labels = np.unique(members.field("label").to_numpy(), return_inverse=True)[1]
    edges = [np.empty((2, 0), np.int64)]
    for candidates, distances in _iter_screened_pairs(cells, matcher):
        sorted_pairs = candidates[:, np.argsort(distances)]
        for pair_slice in chunk_by_size(text_lengths[sorted_pairs[0]], CHUNK_BYTES):
            pairs = sorted_pairs[:, pair_slice][
                :, np.not_equal(*labels[sorted_pairs[:, pair_slice]])
            ]
            if pairs.size:
                edges.append(pairs[:, matcher.verify(*map(texts.take, pairs))])
                labels = find_component_roots(len(labels), labels[edges[-1]])[labels]
    return pa.record_batch(list(nodes[np.hstack(edges)]), list(ENDPOINT_COLUMNS))
