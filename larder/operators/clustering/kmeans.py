"""K-means with random or warm starts, and assignment of points to existing centres."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.clustering import by_broadcast, by_join
from larder.operators.clustering.points import (
    CENTRE_SCHEMA,
    MEMBER_SCHEMA,
    Points,
    Run,
    compute_cluster_means,
    compute_cluster_sums,
)
from larder.operators.clustering.seeding import seed_centres
from larder.settings import KMEANS_MAX_ITERATIONS, KMEANS_STARTS, SEED
from larder.sources.folders import materialized


@dataclass(frozen=True)
class Clustering:
    """A k-means result: ``members`` (user_id, cluster, squared_distance) and their ``centres``."""

    members: DataFrame
    centres: DataFrame

    def numbered_by_size(self) -> Clustering:
        """Renumber the clusters from 0 by descending size, breaking ties by smallest user ID."""
        sort_keys = (
            self.members.groupBy("cluster")
            .agg((-F.count("*")).alias("rank"), F.min("user_id").alias("user_id"))
            .select("rank", "user_id", "cluster")
        )
        old_ids = F.lit([row.cluster for row in sorted(sort_keys.collect())]).cast(
            "array<int>"
        )
        new_id = (F.array_position(old_ids, F.col("cluster")) - 1).cast("int")
        return Clustering(
            self.members.withColumn("cluster", new_id),
            self.centres.withColumn("cluster", new_id),
        )


def cluster(
    points: Points,
    count: int,
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_MAX_ITERATIONS,
    seed: int = SEED,
) -> Clustering:
    """Run several starts to convergence or ``max_iterations`` and return the lowest-cost result.

    No cluster is left empty, provided there are at least ``count`` distinct points.
    """
    if not points.count:
        return _empty_clustering(points)
    with _cached(points):
        initial_centres, num_distinct = seed_centres(points, [count] * starts, seed)
        runs = _iterate(points, initial_centres, [count] * starts, max_iterations)
        best_run = _fill_empty_clusters(
            points, _lowest_cost_run(runs), min(count, num_distinct), max_iterations
        )
        return Clustering(
            materialized(best_run.members()), best_run.centres()
        ).numbered_by_size()


def sweep_cluster_counts(
    points: Points,
    cluster_counts: Sequence[int],
    starts: int = KMEANS_STARTS,
    max_iterations: int = KMEANS_MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Run]:
    """Return the lowest-cost run for each cluster count up to the number of distinct points."""
    if not points.count:
        return {}
    counts_by_start = [
        count for count in sorted(set(cluster_counts)) for _ in range(starts)
    ]
    with _cached(points):
        initial_centres, num_distinct = seed_centres(points, counts_by_start, seed)
        counts_by_start = [count for count in counts_by_start if count <= num_distinct]
        runs = _iterate(points, initial_centres, counts_by_start, max_iterations)
        return {
            counts_by_start[i]: _fill_empty_clusters(
                points,
                _lowest_cost_run(runs[i : i + starts]),
                counts_by_start[i],
                max_iterations,
            )
            for i in range(0, len(counts_by_start), starts)
        }


def refine(
    points: Points,
    assignments: DataFrame,
    count: int,
    max_iterations: int = KMEANS_MAX_ITERATIONS,
) -> Clustering:
    """Warm-start k-means from (user_id, cluster) ``assignments`` with cluster IDs below ``count``.

    Cluster IDs are preserved, and clusters that become empty are dropped.
    """
    if not points.count:
        return _empty_clustering(points)
    with _cached(points):
        run = _run_from_assignments(points, assignments, count, max_iterations)
        return Clustering(materialized(run.members()), run.centres())


def assign(points: Points, centres: DataFrame, count: int) -> DataFrame:
    """Return (user_id, cluster, squared_distance) for the nearest of at most ``count`` centres."""
    if not points.count:
        return _empty_clustering(points).members
    if not points.width:
        raise ValueError(
            "there are no centres to assign to: the training saw no customers"
        )
    can_broadcast = count * points.width <= by_broadcast.MAX_CENTRE_CELLS
    return (by_broadcast if can_broadcast else by_join).nearest(points, centres)


@contextmanager
def _cached(points: Points) -> Iterator[None]:
    points.packed.persist()
    try:
        yield
    finally:
        points.packed.unpersist()
        points.rows.unpersist()


def _iterate(
    points: Points,
    initial_centres: DataFrame,
    cluster_counts: Sequence[int],
    max_iterations: int,
) -> list[Run]:
    """Batch starts to fit the broadcast limit, falling back to joins if a single one exceeds it."""
    starts = range(len(cluster_counts))
    starts_per_pass = by_broadcast.MAX_CENTRE_CELLS // (
        max(cluster_counts, default=1) * points.width
    )
    if cluster_counts and not starts_per_pass:
        points.rows.persist()
        return by_join.iterate(points, initial_centres, starts, max_iterations)
    runs = []
    for offset in starts[:: starts_per_pass or 1]:
        batch_starts = starts[offset : offset + starts_per_pass]
        runs += by_broadcast.iterate(
            points, initial_centres, batch_starts, max_iterations
        )
    return runs


def _run_from_assignments(
    points: Points, assignments: DataFrame, count: int, max_iterations: int
) -> Run:
    sums = materialized(compute_cluster_sums(points.rows.join(assignments, "user_id")))
    initial_centres = compute_cluster_means(sums).withColumn("start", F.lit(0))
    (run,) = _iterate(points, initial_centres, [count], max_iterations)
    return run


def _lowest_cost_run(runs: Sequence[Run]) -> Run:
    """Return the first lowest-cost run, allowing for rounding that varies with partitioning."""
    min_cost = min(run.cost for run in runs)
    return next(run for run in runs if run.cost <= min_cost + 1e-9 * (1 + min_cost))


def _fill_empty_clusters(
    points: Points, run: Run, count: int, max_iterations: int
) -> Run:
    """Reseed and rerun, up to ``max_iterations`` times, until ``count`` clusters have members."""
    for _ in range(max_iterations):
        if len(run.sizes) == count:
            break
        run = _run_from_assignments(
            points, _reseed_empty_cluster(run, count), count, max_iterations
        )
    return run


def _reseed_empty_cluster(run: Run, count: int) -> DataFrame:
    """Return the assignments with the point farthest from its centre moved to an empty cluster."""
    members = materialized(run.members())
    farthest_user_id = (
        members.orderBy(F.desc("squared_distance"), "user_id").first().user_id
    )
    empty_cluster = min(set(range(count)) - set(run.sizes))
    new_cluster = F.when(F.col("user_id") == farthest_user_id, empty_cluster).otherwise(
        F.col("cluster")
    )
    return members.select("user_id", new_cluster.alias("cluster"))


def _empty_clustering(points: Points) -> Clustering:
    spark = points.rows.sparkSession
    return Clustering(
        spark.createDataFrame([], MEMBER_SCHEMA),
        spark.createDataFrame([], CENTRE_SCHEMA),
    )
