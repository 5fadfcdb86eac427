"""Ranks and running totals for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup
from larder.sources.folders import materialized


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    first: int = 1,
) -> DataFrame:
    """Add a row number within each group, starting at ``first``. Group keys must not be null.

    A window sorts each group in one task, so it is used only if the rows fit in one task anyway.
    """
    df = materialized(df)
    if len(df.inputFiles()) > 1:
        return materialized(
            _with_distributed_row_number(df, group_cols, order_by, rank_col, first)
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.coalesce(1).withColumn(rank_col, row_number + (first - 1))


def _with_distributed_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    first: int,
) -> DataFrame:
    """Number rows per range partition, offset by the group's row count in earlier partitions."""
    sorted_df = materialized(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    offset_keys = [*group_cols, "_task"]
    running_count = F.sum("length").over(
        Window.partitionBy(*group_cols).orderBy("_task")
    )
    offsets = (
        sorted_df.groupBy(*offset_keys)
        .agg(F.count("*").alias("length"), F.min("_row").alias("first_row"))
        .select(
            *offset_keys,
            (running_count - F.col("length") - F.col("first_row")).alias("_shift"),
        )
    )
    row_number = (F.col("_row") + F.col("_shift") + first).cast("int")
    return sorted_df.join(offsets, offset_keys).select(
        *df.columns, row_number.alias(rank_col)
    )


def totals_so_far(
    marks: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
    slice_width: int,
) -> DataFrame:
    """Return running sums and maxima of ``marks`` as of each distinct key and ``at`` in ``probes``.

    Rows with an equal ``at`` are included. The inputs are unioned into one timeline to avoid a
    range join. The timeline is split into buckets of ``slice_width`` that are aggregated
    separately, so the window over a whole key processes only one row per bucket.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    aggregates = [agg(name).alias(name) for name, agg in agg_funcs.items()]
    bucket_keys = [*keys, "_slice"]
    timeline = materialized(
        marks.unionByName(
            probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*keys, "at")
        .agg(F.max("_probe").alias("_probe"), *aggregates)
        .withColumn("_slice", F.floor(F.col("at") / slice_width))
    )

    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        timeline.groupBy(*bucket_keys)
        .agg(*aggregates)
        .select(
            *bucket_keys,
            *(agg(n).over(prior_window).alias(f"_{n}") for n, agg in agg_funcs.items()),
        )
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = timeline.withColumns(
        {name: agg(name).over(bucket_window) for name, agg in agg_funcs.items()}
    ).filter("_probe")

    return join_lookup(running_totals, prior_totals, bucket_keys).select(
        *keys,
        "at",
        *(F.coalesce(F.col(n) + F.col(f"_{n}"), n, f"_{n}").alias(n) for n in sums),
        *(F.greatest(n, f"_{n}").alias(n) for n in maxima),
    )
