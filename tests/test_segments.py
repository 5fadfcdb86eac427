"""Tests for the segmentation jobs, checked against dense feature matrices."""

import logging
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from larder.operators.clustering import by_broadcast
from larder.operators.segments import SegmentationModel
from larder.plans import customers, customers_sql, recommendations, segments
from tests import brute_force
from tests.brute_force import BEFORE_CUTOFF, squared_distances
from tests.comparing import assert_results_equal, index_by_key, records, run_sql


def to_pandas_by_user(df):
    return df.toPandas().set_index("user_id", verify_integrity=True).sort_index()


def compute_squared_centroid_distances(points, clusters):
    return ((points - points.groupby(clusters).transform("mean")) ** 2).sum(axis=1)


@pytest.fixture(scope="module")
def points(source):
    return brute_force.z_scores(brute_force.clean_events(source))


@pytest.fixture(scope="module")
def members(spark, source):
    return to_pandas_by_user(
        SegmentationModel.learn(customers.clean_user_events(spark, source)).members
    )


@pytest.fixture(scope="module")
def store(source, tmp_path_factory):
    return str(tmp_path_factory.mktemp("segments"))


@pytest.fixture(scope="module")
def assigned(spark, source, store):
    return to_pandas_by_user(segments.assign_new_customers(spark, source, store))


def test_segments_converge_to_low_cost_kmeans_solution(points, members):
    assert list(members.index) == list(points.index)
    distances = compute_squared_centroid_distances(points, members["cluster"])
    assert list(members["squared_distance"]) == pytest.approx(list(distances), abs=1e-8)
    min_distances = squared_distances(
        points, points.groupby(members["cluster"]).mean()
    ).min(axis=1)
    assert (distances <= min_distances + 1e-9).mean() >= 0.995
    assert distances.sum() <= brute_force.median_kmeans_cost(points, 8)

    sort_keys = [
        (-len(group), min(group.index)) for _, group in members.groupby("cluster")
    ]
    assert set(members["cluster"]) == set(range(8)) and sort_keys == sorted(sort_keys)


def test_training_recovers_from_lost_cached_blocks_and_shuffle_files(
    spark, messy, monkeypatch
):
    events_df = customers.clean_user_events(spark, messy)
    expected_df = SegmentationModel.learn(events_df, 3).members
    original_tallies = by_broadcast._tallies
    spark_env = spark._jsc.sc().env()
    evicted_rdd_ids = []

    def simulate_executor_loss(*args):
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_tallies(*args)

    monkeypatch.setattr(by_broadcast, "_tallies", simulate_executor_loss)
    assert_results_equal(SegmentationModel.learn(events_df, 3).members, expected_df)
    assert evicted_rdd_ids


def test_profiles_aggregate_cluster_members(spark, source, points, members):
    user_profiles = (
        run_sql(customers_sql.USER_PROFILES, source).to_pandas().set_index("user_id")
    )
    profiles = index_by_key(segments.segment_profiles(spark, source), "cluster")
    assert len(profiles) == 8
    for cluster, group in user_profiles.groupby(members["cluster"]):
        assert profiles[cluster] == {
            "cluster": cluster,
            "user_count": len(group),
            "avg_total_spent": pytest.approx(group["total_spent"].mean()),
            "avg_orders_count": pytest.approx(group["orders_count"].mean()),
            **{
                f"top_{name}": min(group[name].mode())
                for name in brute_force.DEMOGRAPHIC_COLUMNS
            },
            "centre": pytest.approx(list(points.loc[group.index].mean()), abs=1e-10),
        }


def test_fixed_initialization_matches_reference_lloyd_algorithm(spark, source, points):
    initial_clusters_query = f"""
        SELECT user_id, code % 8 AS cluster
        FROM ({customers_sql.USER_PROFILES}) JOIN ({customers_sql.LABEL_DICTIONARIES})
          ON feature = 'area' AND label = area
    """
    initial_clusters = (
        run_sql(initial_clusters_query, source)
        .to_pandas()
        .set_index("user_id")["cluster"]
        .sort_index()
    )
    result = to_pandas_by_user(segments.segments_from_given_start(spark, source))
    expected = brute_force.run_kmeans(points, initial_clusters)
    assert result["start_cluster"].to_dict() == initial_clusters.to_dict()
    assert result["cluster"].to_dict() == expected.to_dict()
    distances = list(compute_squared_centroid_distances(points, expected))
    assert list(result["squared_distance"]) == pytest.approx(distances, abs=1e-8)


def test_sweep_cost_matches_reported_centroids(spark, source, points):
    rows = index_by_key(segments.segment_count_sweep(spark, source), "k")
    assert set(rows) == {2, 4, 6, 8, 10, 12}
    for k, row in rows.items():
        distances = squared_distances(
            points, pd.DataFrame(row["centres"], columns=points.columns)
        )
        sizes = list(np.bincount(distances.idxmin(axis=1), minlength=k))
        assert row["sizes"] == sizes == sorted(sizes, reverse=True)
        assert row["user_count"] == len(points)
        assert row["cost"] == pytest.approx(distances.min(axis=1).sum())
        assert row["cost"] <= 1.02 * brute_force.median_kmeans_cost(points, k)
        assert row["baseline_cost"] == pytest.approx((points.values**2).sum())
        assert row["explained"] == pytest.approx(1 - row["cost"] / row["baseline_cost"])


def test_new_customers_are_assigned_to_nearest_trained_centroid(source, assigned):
    history = brute_force.clean_events(source, BEFORE_CUTOFF)
    events = brute_force.clean_events(source)
    train_points = brute_force.z_scores(history)
    new_points = brute_force.z_scores(
        events[~events["user_id"].isin(train_points.index)], training=history
    )
    assert list(assigned.index[~assigned["is_new"]]) == list(train_points.index)
    assert list(assigned.index[assigned["is_new"]]) == list(new_points.index) != []

    train_members = assigned.loc[train_points.index]
    new_members = assigned.loc[new_points.index]
    train_distances = list(
        compute_squared_centroid_distances(train_points, train_members["cluster"])
    )
    assert list(train_members["squared_distance"]) == pytest.approx(
        train_distances, abs=1e-8
    )
    distances = squared_distances(
        new_points, train_points.groupby(train_members["cluster"]).mean()
    )
    assert list(new_members["cluster"]) == list(distances.idxmin(axis=1))
    assert list(new_members["squared_distance"]) == pytest.approx(
        list(distances.min(axis=1))
    )


def test_assign_new_customers_is_idempotent(
    spark, source, store, assigned, monkeypatch
):
    monkeypatch.setattr(
        SegmentationModel, "learn", lambda *_: pytest.fail("the store was not used")
    )
    assert to_pandas_by_user(
        segments.assign_new_customers(spark, source, store)
    ).equals(assigned)


def test_migration_counts_transitions_between_old_and_new_clusters(
    spark, source, members, assigned
):
    old_clusters = assigned["cluster"].where(~assigned["is_new"], -1)
    transitions = Counter(zip(old_clusters, members["cluster"]))
    sizes = Counter(old_clusters)
    rows = index_by_key(
        segments.segment_migration(spark, source), "old_cluster", "new_cluster"
    )
    assert {key: row["user_count"] for key, row in rows.items()} == transitions
    assert all(
        row["share_of_old"] == transitions[key] / sizes[key[0]]
        for key, row in rows.items()
    )


def test_holdout_counts_hits_for_cluster_and_global_top_items(
    spark, source, assigned, caplog
):
    clusters = assigned.loc[~assigned["is_new"], "cluster"].to_dict()
    history = brute_force.clean_events(source, BEFORE_CUTOFF)
    holdout = brute_force.clean_events(
        source, f"NOT {BEFORE_CUTOFF} AND item_id IS NOT NULL"
    )
    cluster_rankings = brute_force.rank_items_by_cluster(history, clusters)
    global_ranking = brute_force.rank_items_by_cluster(
        history, dict.fromkeys(clusters, 0)
    )[0]
    expected = []
    for user, purchased_ids in holdout.groupby("user_id")["item_id"].agg(set).items():
        if user in clusters:
            top_rankings = (cluster_rankings[clusters[user]][:3], global_ranking[:3])
            hits = [
                sum(item_id in purchased_ids for item_id, *_ in ranking)
                for ranking in top_rankings
            ]
            expected.append((user, clusters[user], len(purchased_ids), *hits))

    with caplog.at_level(logging.INFO, "larder"):
        rows = records(recommendations.recommendation_holdout_hits(spark, source))
    assert sorted(tuple(row.values()) for row in rows) == expected
    assert f"'hit_rate': {np.mean([row[3] > 0 for row in expected])}" in caplog.text
