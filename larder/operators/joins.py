"""Lookup joins that handle skewed join keys."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.folders import materialized

_KEY_HASH_COLUMN = "_key_hash"


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, allowing skew join optimization.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions across
    tasks, but only when both sides come directly from a shuffle. A table just aggregated by the
    same keys does not, so the key hash is added to the join keys to force that shuffle.
    """
    return (
        _with_key_hash(df, keys)
        .join(_with_key_hash(table, keys), [*keys, _KEY_HASH_COLUMN], how)
        .drop(_KEY_HASH_COLUMN)
    )


@contextmanager
def resident(
    table: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache the table for a stream and yield a function that looks up the rows matching a batch.

    The table stays partitioned by its keys, so no batch reshuffles it. Joining a full batch would
    send all rows of a hot key to one task, so only the batch's distinct keys are joined.
    """
    partition_cols = [*keys, _KEY_HASH_COLUMN]
    cached = (
        _with_key_hash(table, keys)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .persist()
    )

    def get_matching_rows(batch: DataFrame) -> DataFrame:
        return materialized(
            join_lookup(batch.select(*keys).distinct(), cached, keys, "inner")
        )

    try:
        cached.count()
        yield get_matching_rows
    finally:
        cached.unpersist()


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df
        if _KEY_HASH_COLUMN in df.columns
        else df.withColumn(_KEY_HASH_COLUMN, F.xxhash64(*keys))
    )
