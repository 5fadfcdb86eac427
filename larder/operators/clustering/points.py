"""Sparse input points for clustering, and their per-cluster sums and means."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = "user_id string, cluster int, squared_distance double"
CENTRE_SCHEMA = "cluster int, feature_index int, value double"


@dataclass(frozen=True)
class Points:
    """``count`` sparse vectors with ``width`` features, as (user_id, positions, coordinates) rows.

    Omitted coordinates are 0. Feature index 0 is stored in every row. ``tasks`` is the number of
    partitions.
    """

    rows: DataFrame
    count: int
    width: int
    tasks: int

    @cached_property
    def packed(self) -> DataFrame:
        """The points as one serialized Arrow batch per row, with user IDs hashed to ``ticket``.

        This avoids per-row conversion on each pass. Tasks read it with :func:`deserialize_batches`.
        """
        hashed_points = self.rows.select(
            F.xxhash64("user_id").alias("ticket"), "positions", "coordinates"
        )
        return hashed_points.mapInArrow(_serialize_batches, "batch binary")


@dataclass(frozen=True)
class Run:
    """The result of a single k-means start.

    ``sizes`` and ``cost`` are based on each point's nearest centre. The DataFrames are built
    lazily, only for the selected run: ``members`` is (user_id, cluster, squared_distance), and
    ``centres`` is the cluster means as (cluster, feature_index, value), with a row per feature.
    """

    cost: float
    sizes: dict[int, int]
    members: Callable[[], DataFrame]
    centres: Callable[[], DataFrame]


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (ticket, positions, coordinates) batches from a partition of :attr:`Points.packed`."""
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def explode_coordinates(df: DataFrame) -> DataFrame:
    """Explode sparse vectors into (feature_index, coordinate) rows, preserving other columns."""
    entry = F.inline(F.arrays_zip("positions", "coordinates")).alias(
        "feature_index", "coordinate"
    )
    return df.select("*", entry).drop("positions", "coordinates")


def compute_cluster_sums(df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Sum the weighted coordinates (``total``) and weights (``entries``) by cluster and feature."""
    return (
        explode_coordinates(df)
        .groupBy("cluster", "feature_index")
        .agg(
            F.sum(F.col("coordinate") * weight).alias("total"),
            F.sum(F.lit(weight)).alias("entries"),
        )
    )


def compute_cluster_means(sums: DataFrame) -> DataFrame:
    """Return the sparse mean of each non-empty cluster as (cluster, feature_index, value).

    ``entries`` at feature index 0 is the cluster size, so only one row per cluster is broadcast.
    """
    sizes = sums.filter("feature_index = 0 AND entries > 0").selectExpr(
        "cluster", "entries AS size"
    )
    sums_with_sizes = sums.join(F.broadcast(sizes), "cluster")
    return sums_with_sizes.selectExpr(
        "cluster", "feature_index", "total / size AS value"
    )
