"""Tests for broadcast and join-based k-means on synthetic points."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from larder.functions import sparse
from larder.operators.clustering import by_broadcast, kmeans
from larder.operators.clustering.points import CENTRE_SCHEMA, Points
from tests import brute_force
from tests.comparing import assert_results_equal, to_sorted_tuples


@pytest.fixture(params=["fetched", "shuffled", "joined"])
def every_way(request, monkeypatch):
    """Lower the size thresholds to exercise each k-means execution strategy."""
    if request.param == "shuffled":
        monkeypatch.setattr(by_broadcast, "_MAX_FETCHED_ROWS", 0)
    if request.param == "joined":
        monkeypatch.setattr(by_broadcast, "MAX_CENTRE_CELLS", 0)


def create_points(spark, matrix, tasks=3):
    matrix, rows = np.array(matrix, float), []
    for i, vector in enumerate(matrix):
        indices = sorted({0, *np.flatnonzero(vector).tolist()})
        rows.append((f"u{i:04d}", indices, vector[indices].tolist()))
    schema = "user_id string, positions array<int>, coordinates array<double>"
    return Points(
        spark.createDataFrame(rows, schema).repartition(tasks), *matrix.shape, tasks
    )


def create_cluster_assignments(spark, clusters):
    rows = [(f"u{i:04d}", int(cluster)) for i, cluster in enumerate(clusters)]
    return spark.createDataFrame(rows, "user_id string, cluster int")


def labels(clustering):
    return [cluster for _, cluster, _ in to_sorted_tuples(clustering.members)]


def generate_sparse_matrix(num_rows, num_cols):
    rng = np.random.default_rng(5)
    return rng.normal(size=(num_rows, num_cols)) * (
        rng.random((num_rows, num_cols)) < 0.4
    )


def test_finds_well_separated_clusters_and_numbers_them_by_size(spark, every_way):
    true_labels = np.repeat([2, 0, 1, 3], [10, 30, 20, 10])
    matrix = 50 * np.eye(6)[true_labels] + generate_sparse_matrix(70, 6)
    assert labels(kmeans.cluster(create_points(spark, matrix), 4, starts=2)) == list(
        true_labels
    )


@pytest.mark.parametrize("iterations", [2, 300])
def test_refine_matches_reference_lloyd_algorithm(spark, every_way, iterations):
    matrix = pd.DataFrame(generate_sparse_matrix(40, 5))
    initial_labels = pd.Series(np.arange(40) % 3 * 2)
    result = kmeans.refine(
        create_points(spark, matrix),
        create_cluster_assignments(spark, initial_labels),
        5,
        iterations,
    )
    expected = brute_force.run_kmeans(matrix, initial_labels, iterations)
    means = matrix.groupby(expected).mean()
    assert labels(result) == list(expected)
    assert [row[2] for row in to_sorted_tuples(result.centres)] == pytest.approx(
        means.values.ravel()
    )
    distances = np.square(matrix.values - means.loc[expected].values).sum(axis=1)
    assert [row[2] for row in to_sorted_tuples(result.members)] == pytest.approx(
        distances
    )


def test_drops_empty_clusters_and_breaks_ties_by_lowest_id(spark, every_way):
    points = create_points(spark, [[0.1], [0.1], [0.7], [0.7], [9.3], [9.3]])
    result = kmeans.refine(
        points, create_cluster_assignments(spark, [0, 1, 1, 2, 4, 3]), 5
    )
    assert labels(result) == [0, 0, 2, 2, 3, 3]


def test_clusters_are_independent_of_partitioning_and_restart_batching(
    spark, monkeypatch
):
    matrix = generate_sparse_matrix(900, 8)
    expected = kmeans.cluster(create_points(spark, matrix, tasks=1), 3, starts=3)
    monkeypatch.setattr(by_broadcast, "MAX_CENTRE_CELLS", 2 * 3 * 8)
    actual = kmeans.cluster(create_points(spark, matrix, tasks=7), 3, starts=3)
    assert_results_equal(actual.members, expected.members)


def test_iteration_broadcasts_each_centre_once_and_uses_packed_batches(
    spark, monkeypatch
):
    points = create_points(spark, generate_sparse_matrix(200, 8))
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(centres):
        broadcast_sizes.append(len(centres))
        return original_broadcast(centres)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    kmeans.sweep_cluster_counts(points, [2, 3], starts=2, max_iterations=2)
    assert max(broadcast_sizes) == 2 * (2 + 3)
    assert points.packed.count() == points.tasks


@pytest.mark.parametrize("cells_per_entry", [0, 100])
def test_sparse_and_dense_cluster_stats_match_reference(monkeypatch, cells_per_entry):
    monkeypatch.setattr(sparse, "_CELLS_PER_ENTRY", cells_per_entry)
    matrix = generate_sparse_matrix(300, 7)
    indices_per_row = [np.union1d([0], np.flatnonzero(vector)) for vector in matrix]
    values = [vector[indices] for vector, indices in zip(matrix, indices_per_row)]
    batch = pa.record_batch(
        {"ticket": range(300), "positions": indices_per_row, "coordinates": values}
    )
    centres = np.vstack([matrix[[0, 1, 2, 2, 3]], np.full(7, np.nan), matrix[4]])
    stats = by_broadcast._accumulate_cluster_stats(iter([batch]), centres, [2, 2, 3])
    for run_centres, run_stats in zip(
        np.split(centres, [2, 4]), np.split(stats, [2, 4])
    ):
        distances = np.square(matrix[:, None] - run_centres).sum(axis=2)
        for cluster, cluster_stats in enumerate(run_stats):
            members = np.flatnonzero(np.nanargmin(distances, axis=1) == cluster)
            expected_metrics = [
                distances[members, cluster].sum(),
                len(members),
                members.sum(),
                0,
                0,
                0,
            ]
            assert cluster_stats == pytest.approx(
                [*matrix[members].sum(axis=0), *expected_metrics]
            )


def test_more_restarts_do_not_increase_cost(spark):
    points = create_points(spark, generate_sparse_matrix(200, 8))
    multi_start, single_start = (
        kmeans.sweep_cluster_counts(points, [5], starts)[5] for starts in (6, 1)
    )
    assert multi_start.cost <= single_start.cost


def test_rare_points_among_duplicates_get_own_clusters(spark):
    points = create_points(spark, [[1, 0]] * 3_000 + [[1, 0.001], [1, 0.002]])
    assert labels(kmeans.cluster(points, 8))[-3:] == [0, 1, 2]
    assert set(kmeans.sweep_cluster_counts(points, [2, 3, 4])) == {2, 3}


def test_reinitializes_cluster_left_empty_by_every_restart(spark, monkeypatch):
    initial_centres = [(0, 0, 0, 0.0), (0, 1, 0, 10.0), (0, 2, 0, 1_000.0)]
    initial_centres_df = spark.createDataFrame(
        initial_centres, f"start int, {CENTRE_SCHEMA}"
    )
    monkeypatch.setattr(kmeans, "seed_centres", lambda *_: (initial_centres_df, 5))
    points = create_points(spark, [[0], [1], [10], [11], [20]])
    assert labels(kmeans.cluster(points, 3, starts=1)) == [0, 0, 1, 1, 2]


def test_assigns_every_point_to_nearest_centre(spark):
    matrix = pd.DataFrame(generate_sparse_matrix(3_000, 3))
    assignments = pd.Series(
        labels(kmeans.cluster(create_points(spark, matrix), 5, starts=2))
    )
    distances = brute_force.squared_distances(
        matrix, matrix.groupby(assignments).mean()
    )
    assert list(distances.idxmin(axis=1)) == list(assignments)


def test_initial_centres_are_sampled_from_all_points(spark):
    centres_df, _ = kmeans.seed_centres(
        create_points(spark, np.arange(2_000)[:, None]), [2] * 400, seed=1
    )
    centres_by_start = centres_df.toPandas().pivot(
        index="start", columns="cluster", values="value"
    )
    assert len(np.unique(centres_by_start)) > 600
    assert np.histogram(centres_by_start[0], 4, (0, 2_000))[0].min() > 70
    assert (centres_by_start[0] - centres_by_start[1]).abs().mean() > 900
