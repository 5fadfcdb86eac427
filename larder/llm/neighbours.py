"""Approximate nearest neighbour search using stable projections (Sun et al., "SRS", 2014).

Vectors are projected onto a few random Gaussian directions, so the ratio of squared projected
distance to squared true distance follows a chi-square distribution. Each query scans candidates
from a kd-tree in order of projected distance and computes their exact distances. It stops early
once the next projected distance is so large that the candidate is very unlikely to be in the top k.

Vectors are hash-partitioned into shards of bounded size. Partitioning by id avoids skew from
duplicate vectors. Every query block is searched against every shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.ordering import top_n_per_group
from larder.session import spread
from larder.settings import SEED

_LEAF_SIZE = 128
_FIRST_BATCH, _LARGEST_BATCH = 32, 1024


class KdTree:
    """A kd-tree that recursively splits points at the median of their widest dimension."""

    def __init__(self, points: np.ndarray):
        self._points = points
        self._leaves = list(self._split(np.arange(len(points))))
        self._lows = np.array([points[leaf].min(axis=0) for leaf in self._leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in self._leaves])

    def _split(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        if len(rows) <= _LEAF_SIZE:
            yield rows
            return
        points, mid = self._points[rows], len(rows) // 2
        partitioned = rows[
            np.argpartition(points[:, np.ptp(points, axis=0).argmax()], mid)
        ]
        yield from self._split(partitioned[:mid])
        yield from self._split(partitioned[mid:])

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices in ascending order of distance from ``point``.

        Each batch comes with a lower bound on the squared distance of all remaining rows. Leaves
        are visited in order of bounding-box distance, and a row is emitted once no unvisited
        leaf can contain a closer one.
        """
        box_distances = _squared_norms(np.clip(point, self._lows, self._highs) - point)
        order = np.argsort(box_distances)
        lower_bounds = np.append(box_distances[order], np.inf)
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        num_visited, batch_size = 0, _FIRST_BATCH
        while num_visited < len(order):
            leaves = order[num_visited : 2 * num_visited + 1]
            num_visited += len(leaves)
            new_rows = np.concatenate([self._leaves[leaf] for leaf in leaves])
            rows = np.append(rows, new_rows)
            distances = np.append(
                distances, _squared_norms(self._points.take(new_rows, axis=0) - point)
            )
            pending = distances > lower_bounds[num_visited]
            ready = np.flatnonzero(~pending)
            ready = ready[np.argsort(distances[ready])]
            while len(ready) > batch_size:
                yield rows[ready[:batch_size]], distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_BATCH)
            yield rows[ready], lower_bounds[num_visited]
            rows = rows[pending]
            distances = distances[pending]


def chi_square_quantile(degrees_of_freedom: int, probability: float) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(x: float) -> float:
        shapes = [degrees_of_freedom / 2 + term for term in range(int(x) + 100)]
        return sum(
            math.exp(s * math.log(x / 2) - x / 2 - math.lgamma(s + 1)) for s in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    num_projections: int = 12,
    confidence: float = 0.99,
    shard_size: int = 16_384,
    seed: int = SEED,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each true neighbour
    is found with a probability of at least ``confidence``. ``score`` is the exact Euclidean
    distance, and ties are broken by the smaller id. Each task holds about ``shard_size`` vectors
    and as many queries.

    A query never matches its own id or a vector of a different dimension. Rows are dropped if the
    id is null, or the vector is null, empty, all zero, or has a null or non-finite component. Rows
    are deduplicated by id, keeping the lexicographically smallest vector.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1")
    stop_ratio = chi_square_quantile(num_projections, confidence)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            results += _search_shard(shard, block, k, num_projections, stop_ratio, seed)
        columns = [np.concatenate(parts) for parts in zip(*results)]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    num_shards, num_blocks = (
        max(math.ceil(df.count() / shard_size), 1) for df in (vectors_df, queries_df)
    )
    group_keys = ["length", "shard", "block"]
    shards_df = _clean_vectors(vectors_df).select(
        "*",
        _hash_partition_id(num_shards, "shard"),
        _explode_partition_ids(num_blocks, "block"),
    )
    query_blocks_df = _clean_vectors(queries_df).select(
        "*",
        _explode_partition_ids(num_shards, "shard"),
        _hash_partition_id(num_blocks, "block"),
    )
    candidates_df = (
        spread(shards_df, group_keys)
        .groupBy(*group_keys)
        .cogroup(spread(query_blocks_df, group_keys).groupBy(*group_keys))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    ranked_df = top_n_per_group(
        candidates_df, ["query_id"], ["score", "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(vector).alias("vector"))
        .withColumn("length", F.size("vector"))
    )


def _hash_partition_id(num_partitions: int, col_name: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int").alias(col_name)


def _explode_partition_ids(num_partitions: int, col_name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1))).alias(col_name)


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    num_projections: int,
    stop_ratio: float,
    seed: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's id with the ids and distances of its nearest neighbours in the shard."""
    ids, vectors = _as_matrix(shard)
    projection_matrix = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], num_projections)
    )
    tree = KdTree(vectors @ projection_matrix)
    for query_id, query in zip(*_as_matrix(block)):
        tolerance = 1e-20 * (query @ query)
        top_k = np.empty(0, np.int64)
        distances = np.empty(0)
        for rows, lower_bound in tree.nearest_first(query @ projection_matrix):
            rows = rows[ids[rows] != query_id]
            batch_distances = np.sqrt(
                _squared_norms(vectors.take(rows, axis=0) - query)
            )
            in_radius = batch_distances <= (
                distances[-1] if len(top_k) == k else np.inf
            )
            top_k = np.append(top_k, rows[in_radius])
            distances = np.append(distances, batch_distances[in_radius])
            order = np.lexsort((top_k, distances))[:k]
            top_k, distances = top_k[order], distances[order]
            if (
                len(top_k) == k
                and lower_bound > stop_ratio * distances[-1] ** 2 + tolerance
            ):
                break
        yield np.full(len(top_k), query_id), ids[top_k], distances


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["id"].to_numpy(), values.reshape(table.num_rows, -1)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
