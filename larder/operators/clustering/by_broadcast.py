"""Lloyd's algorithm with broadcast centres. All starts share each pass over the points.

Callers must first check that the centres fit within ``MAX_CENTRE_CELLS``.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.sparse import TIE_TOLERANCE, SparseRows, distance_terms
from larder.operators.clustering.points import (
    CENTRE_SCHEMA,
    MEMBER_SCHEMA,
    Points,
    Run,
    deserialize_batches,
)

# Broadcast limit on starts * clusters * features: 32 MB of doubles.
MAX_CENTRE_CELLS = 4_000_000

# Up to this many rows, partial aggregates are merged on the driver to avoid a shuffle.
_MAX_FETCHED_ROWS = 2_000_000

_CELLS_PER_BLOCK = 400_000
_MIN_BLOCK_ROWS = 256

# A cluster's stats row holds the sum of its points, its cost, its size, and the sums of the four
# 16-bit parts of its members' ID hashes. The last five are exact and act as a membership checksum.
_COST, _SIZE = -6, -5


def iterate(
    points: Points,
    initial_centres: DataFrame,
    starts: Sequence[int],
    max_iterations: int,
) -> list[Run]:
    """Run each start until its assignments stop changing or ``max_iterations`` is reached."""
    current = _collect_centres(
        initial_centres.where(F.col("start").isin(*starts)), points.width
    )
    previous, checksums, runs = {}, {}, {}
    for iteration in range(max_iterations + 1):
        for start, stats in _tallies(points, current).items():
            centres, sizes = current.pop(start), stats[:, _SIZE]
            converged = np.array_equal(stats[:, _SIZE:], checksums.get(start))
            if iteration > 0 and (converged or iteration == max_iterations):
                runs[start] = Run(
                    cost=float(stats[:, _COST].sum()),
                    sizes={
                        cluster: int(size) for cluster, size in enumerate(sizes) if size
                    },
                    members=partial(
                        _assign_clusters, points, previous.pop(start), centres
                    ),
                    centres=partial(_centres_to_dataframe, points, centres),
                )
            else:
                previous[start], checksums[start] = centres, stats[:, _SIZE:]
                current[start] = (
                    stats[:, :_COST] / np.where(sizes > 0, sizes, np.nan)[:, None]
                )
        if not current:
            break
    return [runs[start] for start in starts]


def nearest(points: Points, centres: DataFrame) -> DataFrame:
    """Assign each point to its nearest centre, returning (user_id, cluster, squared_distance)."""
    (matrix,) = _collect_centres(
        centres.withColumn("start", F.lit(0)), points.width
    ).values()
    return _assign_clusters(points, matrix, matrix)


def _collect_centres(centres: DataFrame, num_features: int) -> dict[int, np.ndarray]:
    """Collect one centre matrix per start, with a row per cluster ID. Unused rows are NaN."""
    matrices = {}
    for start, group in centres.toArrow().to_pandas().groupby("start"):
        matrix = matrices[start] = np.full(
            (group["cluster"].max() + 1, num_features), np.nan
        )
        matrix[group["cluster"].unique()] = 0.0
        matrix[group["cluster"], group["feature_index"]] = group["value"]
    return matrices


def _tallies(points: Points, current: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each start, assign every point to its nearest centre and aggregate per-cluster stats."""
    stats_width = points.width - _COST
    cluster_counts = [len(centres) for centres in current.values()]
    end_offsets = np.cumsum(cluster_counts)
    broadcast_centres = points.rows.sparkSession.sparkContext.broadcast(
        np.concatenate([*current.values()])
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _accumulate_cluster_stats(
            deserialize_batches(batches), broadcast_centres.value, cluster_counts
        )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_stats = points.packed.mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    if points.tasks * end_offsets[-1] * stats_width > _MAX_FETCHED_ROWS:
        partial_stats = partial_stats.groupBy("cell").agg(F.sum("total").alias("total"))
    stats_table = partial_stats.toArrow()
    broadcast_centres.destroy()
    totals = np.bincount(
        stats_table["cell"].to_numpy(),
        stats_table["total"].to_numpy(),
        end_offsets[-1] * stats_width,
    )
    return dict(
        zip(current, np.split(totals.reshape(-1, stats_width), end_offsets[:-1]))
    )


def _accumulate_cluster_stats(
    batches: Iterator[pa.RecordBatch],
    centres: np.ndarray,
    cluster_counts: Sequence[int],
) -> np.ndarray:
    """Compute one partition's cluster stats. ``cluster_counts`` splits ``centres`` by start."""
    terms = distance_terms(centres)
    num_features = centres.shape[1]
    sums = np.zeros(centres.shape)
    metrics = np.zeros((len(centres), -_COST))
    block_size = max(_CELLS_PER_BLOCK // (len(centres) + num_features), _MIN_BLOCK_ROWS)
    shapes = [(len(list(group)), count, -1) for count, group in groupby(cluster_counts)]
    split_indices = np.cumsum([num_starts * count for num_starts, count, _ in shapes])[
        :-1
    ]
    for batch in batches:
        for offset in range(0, len(batch), block_size):
            block = batch.slice(offset, block_size)
            rows = SparseRows.from_arrow(block).for_products(num_features)
            scores = rows.excesses(*terms)
            scores_by_start = (
                part.reshape(shape)
                for part, shape in zip(np.split(scores, split_indices), shapes)
            )
            metrics[:, _COST] += np.concatenate(
                [_one_hot_nearest(rows, part) for part in scores_by_start]
            )
            hash_parts = block["ticket"].to_numpy().view(np.uint16).reshape(-1, 4)
            metrics[:, _SIZE:] += scores @ np.column_stack(
                [np.ones(len(block)), hash_parts]
            )
            rows.add_to(sums, scores)
    return np.hstack([sums, metrics])


def _one_hot_nearest(rows: SparseRows, scores: np.ndarray) -> np.ndarray:
    """Overwrite ``scores`` in place with a one-hot encoding of each row's nearest centre.

    On input, ``scores`` holds squared distances minus ``rows.norms``, indexed by (start, cluster,
    row). Ties go to the lowest cluster ID. Returns the rows' contribution to each cluster's cost.
    """
    min_scores = scores.min(axis=1, keepdims=True)
    distances = np.maximum(min_scores + rows.norms, 0.0)
    is_nearest = scores <= min_scores + (distances + rows.norms) * TIE_TOLERANCE
    if np.count_nonzero(is_nearest) != min_scores.size:
        is_nearest = (
            is_nearest.argmax(axis=1, keepdims=True)
            == np.arange(is_nearest.shape[1])[:, None]
        )
    scores[:] = is_nearest
    return (scores @ distances.transpose(0, 2, 1)).ravel()


def _assign_clusters(
    points: Points, assigning: np.ndarray, measuring: np.ndarray
) -> DataFrame:
    """Assign clusters using the ``assigning`` centres and compute distances using ``measuring``."""
    broadcast_centres = points.rows.sparkSession.sparkContext.broadcast(
        (assigning, measuring)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = SparseRows.from_arrow(batch)
            assignment_distances, output_distances = map(
                rows.distances, broadcast_centres.value
            )
            clusters = rows.nearest(assignment_distances).astype(np.int32)
            squared_distances = output_distances[clusters, np.arange(len(clusters))]
            yield pa.record_batch(
                {
                    "user_id": batch["user_id"],
                    "cluster": clusters,
                    "squared_distance": squared_distances,
                }
            )

    return points.rows.mapInArrow(assign_partition, MEMBER_SCHEMA)


def _centres_to_dataframe(points: Points, centres: np.ndarray) -> DataFrame:
    cluster, feature_index = np.nonzero(~np.isnan(centres))
    columns = {
        "cluster": cluster,
        "feature_index": feature_index,
        "value": centres[cluster, feature_index],
    }
    return points.rows.sparkSession.createDataFrame(pa.table(columns), CENTRE_SCHEMA)
