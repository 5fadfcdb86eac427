"""Incrementally update customer segments from the purchase stream between training runs.

This applies MacQueen's sequential k-means to each micro-batch. Customers with new purchases have
their features recomputed and are assigned to the nearest centroid. Their old feature vector is
subtracted from their old cluster's sums and the new one is added to their new cluster's, so every
centroid stays the exact mean of its members without rescanning other customers. The encoders and
scaler from training are reused.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import maintained, purchases
from larder.operators.clustering import kmeans
from larder.operators.clustering.points import (
    compute_cluster_means,
    compute_cluster_sums,
)
from larder.operators.features import CustomerFeatures
from larder.plans.customers import clean_user_events
from larder.plans.segments import get_or_train_segments
from larder.session import run_concurrently
from larder.settings import AS_OF
from larder.sources.folders import create_scratch_folder
from larder.sources.keyed_table import KeyedTable
from larder.sources.recommender_store import Recommender
from larder.sources.versions import BatchFolder, pin_settings
from larder.streaming.feeds import Feed


def stream_segment_updates(
    spark: SparkSession,
    source: str,
    feed: Feed,
    store: str | None = None,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update cluster assignments and centroids as purchases arrive; return the latest assignments.

    ``source`` holds the purchases up to training time, which form batch 0, and ``feed`` holds later
    ones. ``trained_cluster`` is null for new customers. ``centre_shift`` is how far the customer's
    centroid has drifted since training; when it grows large, retrain and start a new ``output``.
    Without a ``store``, the trained model is also saved under ``output``.
    """
    output = output or create_scratch_folder(spark)
    history = clean_user_events(spark, source)
    trained = get_or_train_segments(history, store or output, as_of)
    pin_settings(spark, output, training=trained.path.rpartition("/")[2])
    segments = LiveSegments(trained, spark, output)
    segments.absorb(history, 0)
    event_stream = purchases.clean_events(feed.read(spark, "user_events"))
    feed.for_each_batch(
        event_stream, output, lambda events, batch: segments.absorb(events, batch + 1)
    )
    return segments.memberships()


class LiveSegments:
    """A trained segmentation, updated incrementally through state tables under ``folder``."""

    def __init__(self, trained: Recommender, spark: SparkSession, folder: str):
        self.spark, self.trained = spark, trained
        self.profiles = KeyedTable(spark, f"{folder}/profiles", ["user_id"])
        self.units = KeyedTable(spark, f"{folder}/units", ["user_id", "item_id"])
        self.members = KeyedTable(spark, f"{folder}/members", ["user_id"])
        self.sums = BatchFolder(spark, f"{folder}/sums")

    def absorb(self, events: DataFrame, batch: int) -> None:
        """Apply a batch of cleaned events. On replay, only uncommitted steps are rerun."""
        events = purchases.filter_known_customers(events)
        units = purchases.aggregate_units_bought(events)
        run_concurrently(
            self.spark,
            lambda: maintained.merge_purchases(self.profiles, events, batch),
            lambda: self.units.merge(units, batch, _sum_columns("total_purchases")),
        )
        if self.members.needs(batch):
            self.members.upsert(self._placed_again(batch), batch)
        if self.sums.needs(batch):
            with self.sums.new_version() as path:
                self._sums_after(batch).write.parquet(path)

    def centres(self) -> DataFrame:
        """Return the current centroids as (cluster, feature_index, value)."""
        if self.sums.is_empty():
            return self.trained.components["kmeans_model"]
        return compute_cluster_means(self._current_sums())

    def memberships(self) -> DataFrame:
        """Return each customer's trained and current cluster, with the latter's size and drift."""
        components = self.trained.components
        negated_centroids = components["kmeans_model"].withColumn(
            "value", -F.col("value")
        )
        shifts = (
            self.centres()
            .unionByName(negated_centroids)
            .groupBy("cluster", "feature_index")
            .agg(F.sum("value").alias("change"))
            .groupBy("cluster")
            .agg(F.sqrt(F.sum(F.col("change") ** 2)).alias("centre_shift"))
        )
        sizes = self._current_sums().filter("feature_index = 0")
        trained_assignments = components["user_clusters"].selectExpr(
            "user_id", "cluster AS trained_cluster"
        )
        return (
            self.members.read()
            .join(trained_assignments, "user_id", "left")
            .join(F.broadcast(shifts.join(sizes, "cluster")), "cluster")
            .selectExpr(
                "user_id",
                "trained_cluster",
                "cluster",
                "last_batch",
                "entries AS segment_size",
                "centre_shift",
            )
        )

    def _placed_again(self, batch: int) -> DataFrame:
        scaler = self.trained.components["scaler"]
        updated_profiles = self.profiles.changed_in(batch)
        points = CustomerFeatures.encoded_as(
            updated_profiles.select(*purchases.profile_columns()),
            (
                self.units.find(updated_profiles.select("user_id"), batch)
                if batch
                else self.units.read(batch)
            ),
            self.trained.components["label_encoders"],
            scaler,
        ).points(scaler)
        assignments = kmeans.assign(
            points, self.centres(), self.trained.metadata.n_clusters
        )
        clusters = assignments.select(
            "user_id", "cluster", F.lit(batch).alias("last_batch")
        )
        return points.rows.join(clusters, "user_id")

    def _current_sums(self) -> DataFrame:
        return self.spark.read.parquet(self.sums.latest().path)

    def _sums_after(self, batch: int) -> DataFrame:
        updated_members = self.members.changed_in(batch)
        if not batch:
            return compute_cluster_sums(updated_members)
        member_versions = updated_members.unionByName(
            self.members.find(updated_members.select("user_id"), batch - 1)
        )
        deltas = compute_cluster_sums(
            member_versions,
            weight=F.when(F.col("last_batch") == batch, 1).otherwise(-1),
        )
        combined = deltas.unionByName(self._current_sums())
        return combined.groupBy("cluster", "feature_index").agg(
            *_sum_columns("total", "entries")
        )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
