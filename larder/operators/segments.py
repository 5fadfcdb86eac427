"""Train, profile and compare customer segmentations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.clustering import kmeans
from larder.operators.features import CustomerFeatures, standardize_centres
from larder.operators.purchases import DEMOGRAPHIC_COLUMNS
from larder.settings import SEED, NUM_SEGMENTS
from larder.sources.folders import materialized

NO_CLUSTER = -1

_SWEEP_SCHEMA = (
    "k int, user_count bigint, baseline_cost double, cost double, explained double, "
    "sizes array<bigint>"
)


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted segmentation, with the features and scaler used to train it."""

    features: CustomerFeatures
    scaler: DataFrame
    members: DataFrame
    centres: DataFrame

    @classmethod
    def learn(
        cls,
        cleaned_events: DataFrame,
        num_clusters: int = NUM_SEGMENTS,
        seed: int = SEED,
    ) -> SegmentationModel:
        """Cluster the customers in the cleaned events on their standardized features."""
        features = CustomerFeatures.learn(cleaned_events)
        scaler = materialized(features.scaler())
        clustering = kmeans.cluster(features.points(scaler), num_clusters, seed=seed)
        return cls(features, scaler, clustering.members, clustering.centres)

    def components(self) -> dict[str, DataFrame]:
        """Return the model artifacts to persist for assigning customers to segments later."""
        return {
            "kmeans_model": self.centres,
            "scaler": self.scaler,
            "label_encoders": self.features.labels,
            "user_clusters": self.members,
        }

    def profiles(self) -> DataFrame:
        """Return each segment's size, mean spend and orders, most frequent labels, and centre."""
        customers = self.features.profiles.join(self.members, "user_id")
        averages = customers.groupBy("cluster").agg(
            F.count("*").alias("user_count"),
            F.avg("total_spent").alias("avg_total_spent"),
            F.avg("orders_count").alias("avg_orders_count"),
        )
        sort_key = F.struct((-F.col("count")).alias("rank"), "label")
        top_labels = [
            F.min(F.when(F.col("feature") == name, sort_key))["label"].alias(
                f"top_{name}"
            )
            for name in DEMOGRAPHIC_COLUMNS
        ]
        modes = (
            customers.unpivot("cluster", list(DEMOGRAPHIC_COLUMNS), "feature", "label")
            .groupBy("cluster", "feature", "label")
            .count()
            .groupBy("cluster")
            .agg(*top_labels)
        )
        centres = standardize_centres(self.centres, self.scaler)
        return averages.join(modes, "cluster").join(centres, "cluster")


def refine_clusters(
    features: CustomerFeatures, initial_groups: DataFrame, num_clusters: int
) -> DataFrame:
    """Run k-means from ``initial_groups`` and return each customer's initial and final cluster."""
    points = features.points(materialized(features.scaler()))
    members = kmeans.refine(points, initial_groups, num_clusters).members
    return initial_groups.withColumnRenamed("cluster", "start_cluster").join(
        members, "user_id"
    )


def assign_groups_by_label(
    features: CustomerFeatures, feature: str, num_groups: int
) -> DataFrame:
    """Group customers by the label code of a demographic column, modulo ``num_groups``."""
    codes = features.labels.filter(F.col("feature") == feature).withColumnRenamed(
        "label", feature
    )
    encoded = features.profiles.join(codes, feature)
    return encoded.select("user_id", (F.col("code") % num_groups).alias("cluster"))


def count_sweep(features: CustomerFeatures, cluster_counts: Sequence[int]) -> DataFrame:
    """Run k-means for each cluster count and report the share of variance explained."""
    scaler = materialized(features.scaler())
    runs = kmeans.sweep_cluster_counts(features.points(scaler), cluster_counts)
    baseline_cost = float(
        features.customer_count * scaler.filter("std_value > 0").count()
    )
    metrics, centres = [], []
    for k, run in runs.items():
        clusters_by_size = sorted(
            run.sizes, key=lambda cluster: (-run.sizes[cluster], cluster)
        )
        sizes = [run.sizes[cluster] for cluster in clusters_by_size]
        explained = 1 - run.cost / baseline_cost
        metrics.append(
            (k, features.customer_count, baseline_cost, run.cost, explained, sizes)
        )
        size_rank = F.array_position(F.lit(clusters_by_size), F.col("cluster"))
        centres.append(run.centres().withColumns({"k": F.lit(k), "cluster": size_rank}))

    summary = scaler.sparkSession.createDataFrame(metrics, _SWEEP_SCHEMA)
    if not centres:
        return summary.withColumn("centres", F.lit(None).cast("array<array<double>>"))
    sorted_centres = F.sort_array(F.collect_list(F.struct("cluster", "centre")))[
        "centre"
    ]
    centres_by_k = standardize_centres(
        reduce(DataFrame.union, centres), scaler
    ).groupBy("k")
    return summary.join(centres_by_k.agg(sorted_centres.alias("centres")), "k")


def count_cluster_migrations(
    old_members: DataFrame, new_members: DataFrame
) -> DataFrame:
    """Count ``new_members`` by old and new cluster, using ``NO_CLUSTER`` if there is no old one."""
    old = old_members.select("user_id", F.col("cluster").alias("old_cluster"))
    new = new_members.select("user_id", F.col("cluster").alias("new_cluster"))
    old_size = F.sum("user_count").over(Window.partitionBy("old_cluster"))
    return (
        new.join(old, "user_id", "left")
        .fillna({"old_cluster": NO_CLUSTER})
        .groupBy("old_cluster", "new_cluster")
        .agg(F.count("*").alias("user_count"))
        .withColumn("share_of_old", F.col("user_count") / old_size)
    )
