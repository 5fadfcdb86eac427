"""Exact Jaccard verification of candidates. Tasks count matching pairs instead of emitting them.

A candidate group that is too large for one task is partitioned into tiles, with one task per tile
pair. A task returns at most one row per set, however many links that set has.
Clique members are never compared with one another; see :mod:`crowds`.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import positions_within_groups, slices_by_size
from larder.llm.jaccard import crowds
from larder.llm.jaccard.components import local_roots
from larder.session import spread
from larder.sources.folders import materialized

_CELL_KEYS = ("component", "low", "high")

# Each set counts as at least this many n-grams, which bounds the number of sets per tile.
_MIN_TILE_CAPACITY = 500
# This many matrix product cells cost as much as enumerating one pair that shares an n-gram.
_CELLS_PER_PAIR = 1000
_COLUMNS_AT_ONCE = 1024
_PAIRS_AT_ONCE = 500_000


def verify_candidates(
    candidates: DataFrame, shingles: Column, threshold: float, tile_sets: int
) -> DataFrame:
    """Verify ``candidates`` (``node, component, size, copies``) by comparing their ``shingles``.

    Returns ``node, other, links``. A node's ``links`` sum to the total ``copies`` of all other
    sets similar to it. The edges from ``node`` to ``other`` form the same connected components as
    the similar pairs.
    """

    def verify_tile_pair(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by([("tile", "ascending"), ("node", "ascending")])
        nodes = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        low = sets["low"][0].as_py()
        high = sets["high"][0].as_py()
        split_idx = np.count_nonzero(sets["tile"].to_numpy() == low)
        left = slice(0, split_idx)
        right = slice(0 if low == high else split_idx, len(nodes))
        left_idx, right_idx = _similar_pairs(
            sets["shingles"].combine_chunks(), left, right, threshold
        )
        link_counts = np.bincount(left_idx, copies[right_idx], len(nodes))
        link_counts += np.bincount(right_idx, copies[left_idx], len(nodes))
        roots = nodes[local_roots(len(nodes), left_idx, right_idx)]
        result = {"node": nodes, "other": roots, "links": link_counts.astype(np.int64)}
        return pa.table(result).filter(link_counts > 0)

    tile_fraction = F.greatest("size", F.lit(_MIN_TILE_CAPACITY)) / (
        tile_sets * _MIN_TILE_CAPACITY
    )
    large_components = (
        candidates.groupBy("component")
        .agg(F.sum(tile_fraction).alias("room"))
        .filter("room > 1")
    )
    large_component_sets = candidates.join(
        materialized(large_components), "component", "left_semi"
    )
    clique_members = crowds.find_clique_members(
        large_component_sets, shingles, threshold
    )

    marked = candidates.join(
        clique_members.select("node", F.lit(True).alias("is_close")), "node", "left"
    )
    replicated = _replicate_to_tile_pairs(
        marked.fillna({"is_close": False}), tile_fraction, shingles
    )
    tile_pairs = spread(replicated, _CELL_KEYS).groupBy(*_CELL_KEYS)
    verified_links = tile_pairs.applyInArrow(
        verify_tile_pair, "node long, other long, links long"
    )
    return verified_links.union(crowds.clique_links(clique_members))


def _replicate_to_tile_pairs(
    marked: DataFrame, tile_fraction: Column, shingles: Column
) -> DataFrame:
    """Replicate each set once per tile it must be compared with. Clique tiles are numbered last."""
    in_clique = F.col("is_close")
    tile = F.col("tile")
    other_tile = F.col("facing")
    tile_counts = marked.groupBy("component").agg(
        F.ceil(F.sum(F.when(in_clique, 0).otherwise(tile_fraction))).alias(
            "loose_tiles"
        ),
        F.ceil(F.sum(F.when(in_clique, tile_fraction).otherwise(0))).alias(
            "close_tiles"
        ),
    )
    n_regular = F.col("loose_tiles")
    n_clique = F.col("close_tiles")
    node_hash = F.xxhash64("node")
    assigned_tile = F.when(
        in_clique, n_regular + F.pmod(node_hash, n_clique)
    ).otherwise(F.pmod(node_hash, n_regular))
    n_replicas = F.when(in_clique, n_regular).otherwise(n_regular + n_clique)
    return (
        marked.join(materialized(tile_counts.filter(n_regular > 0)), "component")
        .withColumns({"tile": assigned_tile, "shingles": shingles})
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns(
            {"low": F.least(tile, other_tile), "high": F.greatest(tile, other_tile)}
        )
        .select(*_CELL_KEYS, "tile", "node", "copies", "shingles")
    )


def _similar_pairs(
    sets: pa.ListArray, left: slice, right: slice, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices (i, j) of similar sets, with i in ``left``, j in ``right`` and i < j."""
    sizes = pc.list_value_length(sets).to_numpy()
    encoded = sets.flatten().dictionary_encode()
    columns = encoded.indices.to_numpy()
    offsets = np.append(0, np.cumsum(sizes))

    def to_coo_indices(side: slice) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(side.stop - side.start, dtype=np.int32).repeat(sizes[side])
        return rows, columns[offsets[side.start] : offsets[side.stop]]

    overlaps = np.zeros((len(sizes[left]), len(sizes[right])), np.int32)
    _add_overlaps(
        overlaps, to_coo_indices(left), to_coo_indices(right), len(encoded.dictionary)
    )
    is_similar = overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if left == right else is_similar
    )
    return left_idx, right_idx + right.start


def _add_overlaps(
    overlaps: np.ndarray,
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    vocab_size: int,
) -> None:
    """Add ``left @ right.T`` to ``overlaps`` in place, for binary matrices given as COO indices.

    Frequent n-grams use dense matrix multiplication. For rare ones, the pairs are enumerated.
    """
    doc_freqs = [
        np.bincount(columns, minlength=vocab_size) for _, columns in (left, right)
    ]
    is_frequent = doc_freqs[0] * doc_freqs[1] * _CELLS_PER_PAIR > overlaps.size
    dense_columns = np.where(
        is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1
    )

    def to_dense_block(
        rows: np.ndarray, columns: np.ndarray, n_rows: int, start: int
    ) -> np.ndarray:
        block_columns = dense_columns[columns] - start
        in_block = (block_columns >= 0) & (block_columns < _COLUMNS_AT_ONCE)
        matrix = np.zeros((n_rows, _COLUMNS_AT_ONCE), np.float32)
        matrix[rows[in_block], block_columns[in_block]] = 1
        return matrix

    for start in range(0, np.count_nonzero(is_frequent), _COLUMNS_AT_ONCE):
        product = (
            to_dense_block(*left, overlaps.shape[0], start)
            @ to_dense_block(*right, overlaps.shape[1], start).T
        )
        overlaps += product.astype(np.int32)

    posting_counts = np.where(is_frequent, 0, doc_freqs[1])
    posting_offsets = np.cumsum(posting_counts) - posting_counts
    is_rare = ~is_frequent[right[1]]
    postings = right[0][is_rare][np.argsort(right[1][is_rare])]
    rows, columns = (indices[posting_counts[left[1]] > 0] for indices in left)
    for batch in slices_by_size(posting_counts[columns], _PAIRS_AT_ONCE):
        counts = posting_counts[columns[batch]]
        right_rows = postings[
            posting_offsets[columns[batch]].repeat(counts)
            + positions_within_groups(counts)
        ]
        np.add.at(
            overlaps.ravel(),
            rows[batch].repeat(counts) * overlaps.shape[1] + right_rows,
            np.int32(1),
        )
