"""Histogram and kernel density estimate of weekly demand.

Both are computed from a frequency table of the weekly counts. Counts that sum to n have fewer than
sqrt(2n) distinct values, so that table stays small at any scale.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.folders import materialized

_MIN_DENSITY = 1e-12


def _value_counts(weekly_df: DataFrame) -> DataFrame:
    value = F.col("total_orders").alias("value")
    return materialized(weekly_df.groupBy(value).agg(F.count("*").alias("frequency")))


def histogram(weekly_df: DataFrame, bins: int) -> DataFrame:
    """Compute an equal-width histogram over the range of weekly counts, including empty bins."""
    spark = weekly_df.sparkSession
    frequencies = _value_counts(weekly_df)
    min_value, max_value = frequencies.agg(F.min("value"), F.max("value")).first()
    if min_value is None:
        schema = "bin int, lower_edge double, upper_edge double, frequency bigint"
        return spark.createDataFrame([], schema)

    if min_value == max_value:
        min_value = min_value - 0.5
        max_value = max_value + 0.5
        bin_index = F.lit(bins // 2)
    else:
        bin_index = F.expr(
            f"least({bins} * (value - {min_value}) div {max_value - min_value}, {bins - 1})"
        )
    bin_counts = frequencies.groupBy(bin_index.alias("id")).agg(
        F.sum("frequency").alias("frequency")
    )
    value_range = max_value - min_value
    return (
        spark.range(bins)
        .join(bin_counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            (min_value + F.col("id") * value_range / bins).alias("lower_edge"),
            (min_value + (F.col("id") + 1) * value_range / bins).alias("upper_edge"),
            F.coalesce("frequency", F.lit(0)).alias("frequency"),
        )
    )


def kernel_density(weekly_df: DataFrame, num_points: int) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over the counts' range."""
    frequencies = _value_counts(weekly_df)
    value = F.col("value").cast("decimal(19, 0)")
    min_value, max_value, count, total, sum_squares = frequencies.agg(
        F.min("value"),
        F.max("value"),
        F.sum("frequency"),
        F.sum(value * F.col("frequency")),
        F.sum(value * value * F.col("frequency")),
    ).first()
    if min_value == max_value:
        return weekly_df.sparkSession.createDataFrame(
            [], "grid_index int, x double, density double"
        )

    variance = (count * int(sum_squares) - int(total) ** 2) / (count * (count - 1))
    bandwidth = math.sqrt(variance) * count**-0.2
    x = min_value + F.col("grid_index").cast("double") * (max_value - min_value) / (
        num_points - 1
    )
    kernel = F.exp(-F.pow((F.col("x") - F.col("value")) / bandwidth, 2) / 2)
    density = F.sum(kernel * F.col("frequency")) / (
        count * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        frequencies.withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .withColumn("x", x)
        .groupBy("grid_index", "x")
        .agg(F.when(density >= _MIN_DENSITY, density).otherwise(0.0).alias("density"))
    )
