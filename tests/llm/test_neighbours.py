"""Tests for nearest neighbour search using stable random projections."""

import math

import numpy as np
import pytest

from larder.llm import neighbours
from larder.llm.neighbours import KdTree, find_nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def group_neighbours_by_query(df) -> dict[int, list]:
    rows_by_query = {}
    for row in df.orderBy("query_id", "rank").collect():
        rows_by_query.setdefault(row.query_id, []).append(row)
    return rows_by_query


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(3000, 4))
    distances = ((points - 0.3) ** 2).sum(axis=1)
    visited = []
    for indexes, lower_bound in KdTree(points).nearest_first(np.full(4, 0.3)):
        visited += indexes.tolist()
        assert (np.delete(distances, visited) >= lower_bound - 1e-12).all()
    assert visited == np.argsort(distances).tolist()


def test_chi_square_quantiles_match_reference_values():
    assert neighbours.chi_square_quantile(12, 0.99) == pytest.approx(26.217, abs=1e-3)
    assert neighbours.chi_square_quantile(1, 0.95) == pytest.approx(3.841, abs=1e-3)


@pytest.mark.parametrize("spread", [0, 6])
def test_recall_against_brute_force_over_many_shards_and_blocks(spark, spread):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 32)) + spread * rng.normal(size=(20, 32)).repeat(
        100, axis=0
    )
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 4 = 0")
    rows_by_query = group_neighbours_by_query(
        find_nearest_neighbours(vectors, queries, shard_size=400)
    )
    hits = 0
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            distances[[r.vec_id for r in rows]]
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(distances)[1:11]))
    assert len(rows_by_query) == 500 and hits >= 0.99 * 5000


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors = spark.createDataFrame(
        [(n, [1.0, 2.0, 3.0]) for n in range(900)], VECTORS_SCHEMA
    )
    rows_by_query = group_neighbours_by_query(
        find_nearest_neighbours(vectors, vectors.filter("vec_id = 2"), shard_size=300)
    )
    assert [(row.vec_id, row.score) for row in rows_by_query[2]] == [
        (n, 0) for n in range(11) if n != 2
    ]


def test_excludes_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate([[1.0, 0.0], [4.0, 4.0], *invalid]),
        (1, [4.0, 4.0]),
        (None, [1.0, 0.1]),
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    actual = find_nearest_neighbours(vectors, vectors).collect()
    assert sorted(map(tuple, actual)) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert find_nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert find_nearest_neighbours(vectors, vectors.limit(0)).collect() == []
