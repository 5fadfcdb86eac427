"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed partitions, and prefer shuffled hash joins when all partitions are small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use RocksDB because streaming state can outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterations and micro-batches repeat the same plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Aggregation uses over ten times as much memory as its input's file or shuffle size.
_SMALL_TASK_BYTES = 16 << 20
_SMALL_TASK_ROWS = 500_000


def build_session(
    name: str = "larder", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on them."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: one per core.

    A cluster may still be scaling up, so it uses at least ``spark.sql.shuffle.partitions`` tasks.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all cores, for compute-heavy work on small data.

    Otherwise, adaptive query execution would coalesce partitions by size and leave most cores idle.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def build_small_task_session(spark: SparkSession, rows: int) -> SparkSession:
    """Return a copy of the session tuned for high-cardinality aggregation over ``rows`` rows.

    Larger inputs produce more tasks instead of larger ones. The original session is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.defaultCatalog", spark.catalog.currentCatalog())
    for key in "files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes":
        session.conf.set(f"spark.sql.{key}", _SMALL_TASK_BYTES)
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows // _SMALL_TASK_ROWS
    )
    for key in "shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum":
        session.conf.set(f"spark.sql.{key}", num_partitions)
    return session


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, so files do not accumulate."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
