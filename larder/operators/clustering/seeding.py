"""Greedy k-means++ initialization for multiple starts (Arthur and Vassilvitskii, 2007).

Every draw samples from all points. One pass over the points adds a centre to each start: it
evaluates the cost of a few candidate centres and, for each one, samples the next round's
candidates in advance. Sampling is weighted by squared distance and uses priorities derived from
user ID hashes, so it is independent of row order and partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.sparse import TIE_TOLERANCE, SparsePoint, SparseRows
from larder.operators.clustering.points import (
    CENTRE_SCHEMA,
    Points,
    deserialize_batches,
)

_ENTRY_SCHEMA = (
    "start long, option long, draw long, cost double, priority double, "
    "positions array<long>, coordinates array<double>"
)

# Number of starts whose centre distances are computed in a single matrix multiplication.
_STARTS_PER_PRODUCT = 10


class _SeedingState(NamedTuple):
    """A start's chosen centres, its candidates for the next one, and how many to sample next."""

    chosen: list[SparsePoint]
    proposed: list[SparsePoint]
    draws: int


def seed_centres(
    points: Points, cluster_counts: Sequence[int], seed: int
) -> tuple[DataFrame, int]:
    """Select distinct points as initial centres, with one start per entry in ``cluster_counts``.

    Returns (start, cluster, feature_index, value) rows and the largest number of centres in any
    start. If that number is below a requested cluster count, it is the number of distinct points.
    """
    states = {start: _SeedingState([], [], 1) for start in range(len(cluster_counts))}
    centres_by_start = {}
    while states:
        for start, samples_by_candidate in _sample_candidates(
            points, states, seed
        ).items():
            chosen, candidates, _ = states.pop(start)
            costs = np.array(
                [
                    samples_by_candidate[idx][0].cost
                    for idx in sorted(samples_by_candidate)
                ]
            )
            best_idx = (costs <= costs.min() * (1 + 1e-9)).argmax()
            chosen = chosen + candidates[best_idx : best_idx + 1]
            samples = [
                row for row in samples_by_candidate[best_idx] if row.priority > 0
            ]
            if samples and len(chosen) < cluster_counts[start]:
                candidates = [
                    (np.array(row.positions), np.array(row.coordinates))
                    for row in samples
                ]
                states[start] = _SeedingState(
                    chosen, candidates, 2 + int(math.log(cluster_counts[start]))
                )
            else:
                centres_by_start[start] = chosen

    centre_frames = [
        pd.DataFrame(
            {
                "start": start,
                "cluster": cluster,
                "feature_index": indices,
                "value": values,
            }
        )
        for start, chosen in centres_by_start.items()
        for cluster, (indices, values) in enumerate(chosen)
    ]
    table = pa.Table.from_pandas(pd.concat(centre_frames), preserve_index=False)
    initial_centres = points.rows.sparkSession.createDataFrame(
        table, f"start int, {CENTRE_SCHEMA}"
    )
    return initial_centres, max(map(len, centres_by_start.values()))


def _sample_candidates(
    points: Points, states: dict[int, _SeedingState], seed: int
) -> dict[int, dict[int, list[Row]]]:
    """Return each draw's sampled point by start and candidate, with that candidate's ``cost``."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in deserialize_batches(batches):
            rows = SparseRows.from_arrow(batch)
            id_hashes = batch["ticket"].to_numpy()
            positions = batch["positions"].cast(pa.list_(pa.int64()))
            for (start, state), min_distances in zip(
                states.items(), _nearest_squared_distances(rows, list(states.values()))
            ):
                rng = np.random.default_rng(
                    [seed, start, len(state.chosen), state.draws]
                )
                salted_hashes = id_hashes ^ rng.integers(2**63, size=(state.draws, 1))
                random_values = (
                    pd.util.hash_array(salted_hashes.ravel()) >> np.uint64(12)
                ) + 0.5
                priorities = min_distances[:, None] / -np.log(
                    random_values.reshape(salted_hashes.shape) / 2**52
                )
                candidate_idx, draw_idx = np.indices(priorities.shape[:2]).reshape(
                    2, -1
                )
                sampled_idx = priorities.argmax(axis=2).ravel()
                yield pa.record_batch(
                    {
                        "start": np.full(len(draw_idx), start),
                        "option": candidate_idx,
                        "draw": draw_idx,
                        "cost": min_distances.sum(axis=1)[candidate_idx],
                        "priority": priorities[candidate_idx, draw_idx, sampled_idx],
                        "positions": positions.take(sampled_idx),
                        "coordinates": batch["coordinates"].take(sampled_idx),
                    }
                )

    samples = (
        points.packed.mapInArrow(sample_partition, _ENTRY_SCHEMA)
        .groupBy("start", "option", "draw")
        .agg(
            F.sum("cost").alias("cost"),
            F.max(F.struct("priority", "positions", "coordinates")).alias("winner"),
        )
        .select("start", "option", "draw", "cost", "winner.*")
    )
    samples_by_start = defaultdict(lambda: defaultdict(list))
    for row in sorted(samples.collect()):
        samples_by_start[row.start][row.option].append(row)
    return samples_by_start


def _nearest_squared_distances(
    rows: SparseRows, states: Sequence[_SeedingState]
) -> Iterator[np.ndarray]:
    """Yield each row's squared distance to its nearest centre, by start and candidate.

    Rows that coincide with a centre get exactly 0.
    """
    for offset in range(0, len(states), _STARTS_PER_PRODUCT):
        batch_states = states[offset : offset + _STARTS_PER_PRODUCT]
        centres = [
            point for state in batch_states for point in state.chosen + state.proposed
        ]
        if not centres:
            yield from np.ones((len(batch_states), 1, len(rows.lengths)))
            continue
        remaining_distances = rows.distances_to(centres)
        for state in batch_states:
            split_indices = np.cumsum([len(state.chosen), len(state.proposed)])
            chosen_distances, candidate_distances, remaining_distances = np.split(
                remaining_distances, split_indices
            )
            min_distances = np.minimum(
                candidate_distances, chosen_distances.min(axis=0, initial=np.inf)
            )
            yield np.where(
                min_distances > TIE_TOLERANCE * rows.norms, min_distances, 0.0
            )
