"""Join-based Lloyd's algorithm, for catalogs so large that the centres cannot be broadcast."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.sparse import TIE_TOLERANCE
from larder.operators.clustering.points import (
    Points,
    Run,
    explode_coordinates,
    compute_cluster_means,
    compute_cluster_sums,
)
from larder.operators.joins import join_lookup
from larder.sources.folders import (
    materialized,
    create_scratch_folder,
    scratch_scope,
    write_table,
)


def iterate(
    points: Points,
    initial_centres: DataFrame,
    starts: Sequence[int],
    max_iterations: int,
) -> list[Run]:
    """Run each start until its assignments stop changing or ``max_iterations`` is reached.

    All starts share each pass, so a centre has the global ID ``start * stride + cluster``. Each
    iteration is materialized to truncate the lineage, and only a start's final one is retained.
    """
    spark, runs = points.rows.sparkSession, {}
    output_folder = create_scratch_folder(spark)
    stride = initial_centres.agg(F.max("cluster")).first()[0] + 1
    initial_centres = initial_centres.filter(F.col("start").isin(*starts))
    centres = initial_centres.withColumn(
        "cluster", F.col("start") * stride + F.col("cluster")
    )
    with scratch_scope(spark):
        distances = materialized(
            _compute_distances(points, centres, stride).drop("distances")
        )
        for iteration in range(1, max_iterations + 1):
            active_starts = [start for start in starts if start not in runs]
            if not active_starts:
                break
            members = distances.filter(F.col("start").isin(active_starts))
            members = members.select("user_id", "start", "nearest.cluster")
            centres = materialized(
                compute_cluster_means(
                    compute_cluster_sums(points.rows.join(members, "user_id"))
                )
            )
            distances = _compute_distances(points, centres, stride).join(
                members, ["user_id", "start"]
            )
            distances = materialized(distances)
            cluster_stats = _tallies(distances)
            for start in active_starts:
                start_stats = [
                    row for row in cluster_stats if row.number // stride == start
                ]
                if iteration == max_iterations or not any(
                    row.arrivals for row in start_stats
                ):
                    global_ids = range(start * stride, (start + 1) * stride)
                    runs[start] = _write_run(
                        points,
                        distances,
                        centres,
                        start_stats,
                        global_ids,
                        f"{output_folder}/{start}",
                    )
    return [runs[start] for start in starts]


def nearest(points: Points, centres: DataFrame) -> DataFrame:
    """Assign each point to its nearest centre, returning (user_id, cluster, squared_distance)."""
    return _compute_distances(points, centres).select("user_id", "nearest.*")


def _compute_distances(
    points: Points, centres: DataFrame, stride: int | None = None
) -> DataFrame:
    """Compute the squared ``distances`` to all centres and the ``nearest``, per user and ``start``.

    Each coordinate joins to a single pivoted row with every centre's value for that feature, so
    no task needs to hold a whole centre.
    """
    centre_norms = dict(
        sorted(centres.groupBy("cluster").agg(F.sum(F.col("value") ** 2)).collect())
    )
    centres_by_feature = (
        centres.groupBy("feature_index")
        .pivot("cluster", list(centre_norms))
        .sum("value")
    )
    x = F.col("coordinate")

    def build_distance_struct(cluster: int) -> Column:
        squared_distance = (
            F.sum(x * (x - 2 * F.coalesce(str(cluster), F.lit(0.0))))
            + centre_norms[cluster]
        )
        squared_distance = F.greatest(squared_distance, F.lit(0.0))
        return F.struct(
            F.lit(cluster).alias("cluster"), squared_distance.alias("squared_distance")
        )

    distances_by_start = [
        F.struct(
            F.lit(start).alias("start"),
            F.array(*map(build_distance_struct, clusters)).alias("distances"),
        )
        for start, clusters in groupby(
            centre_norms, lambda cluster: cluster // stride if stride else 0
        )
    ]
    user_distances = (
        join_lookup(
            explode_coordinates(points.rows), centres_by_feature, ["feature_index"]
        )
        .groupBy("user_id")
        .agg(F.sum(x * x).alias("norm"), F.array(*distances_by_start).alias("starts"))
        .select("user_id", "norm", F.inline("starts"))
    )
    min_distance = F.array_min("distances.squared_distance")
    tie_threshold = min_distance + (min_distance + F.col("norm")) * TIE_TOLERANCE
    nearest_centres = F.filter(
        "distances", lambda entry: entry["squared_distance"] <= tie_threshold
    )
    return user_distances.select(
        "user_id", "start", "distances", nearest_centres[0].alias("nearest")
    )


def _write_run(
    points: Points,
    distances: DataFrame,
    centres: DataFrame,
    cluster_stats: Sequence[Row],
    global_ids: range,
    folder: str,
) -> Run:
    """Write the members and centres for one start's ``global_ids`` to ``folder``; return its run."""

    def write_clusters(df: DataFrame, path: str) -> DataFrame:
        df = df.filter(F.col("cluster").between(global_ids[0], global_ids[-1]))
        return write_table(
            df.withColumn("cluster", F.col("cluster") - global_ids[0]), path
        )

    squared_distance = F.map_from_entries("distances")[F.col("cluster")].alias(
        "squared_distance"
    )
    members = write_clusters(
        distances.select("user_id", "cluster", squared_distance), f"{folder}/members"
    )
    centres = write_clusters(centres, f"{folder}/centres")
    return Run(
        cost=sum(row.cost for row in cluster_stats),
        sizes={row.number - global_ids[0]: row.size for row in cluster_stats},
        members=lambda: members,
        centres=lambda: _densify_centres(centres, points.width),
    )


def _tallies(distances: DataFrame) -> list[Row]:
    """Collect the size, cost and number of newly assigned points for each non-empty cluster."""
    return (
        distances.groupBy(F.col("nearest.cluster").alias("number"))
        .agg(
            F.count("*").alias("size"),
            F.sum("nearest.squared_distance").alias("cost"),
            F.count_if(F.col("nearest.cluster") != F.col("cluster")).alias("arrivals"),
        )
        .collect()
    )


def _densify_centres(centres: DataFrame, num_features: int) -> DataFrame:
    feature_indices = F.explode(F.sequence(F.lit(0), F.lit(num_features - 1))).alias(
        "feature_index"
    )
    grid = centres.filter("feature_index = 0").select("cluster", feature_indices)
    return grid.join(centres, grid.columns, "left").fillna({"value": 0.0})
