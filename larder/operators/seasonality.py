"""Classical additive decomposition of demand into trend, seasonal and residual components."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.demand import SERIES_KEYS, WEEK_KEYS
from larder.operators.series import DemandSeries

# Values below these thresholds are floating-point noise in a series the decomposition fits exactly.
_MIN_VARIANCE = 1e-12
_MIN_STDDEV = 1e-9


def decompose(series: DemandSeries, period: int) -> DataFrame:
    """Return the panel with ``trend``, ``seasonal`` and ``residual`` columns.

    The result is empty with fewer than two full periods. The trend is a centred moving average over
    one period, with half-weighted endpoints if the period is even. It uses running totals, so its
    cost does not grow with the period. Every window stays within a series, so none needs a shuffle.
    """
    if period < 2:
        raise ValueError("a period is at least two weeks long")
    time_window = Window.partitionBy(*SERIES_KEYS).orderBy("t")
    phase_window = Window.partitionBy(*SERIES_KEYS, F.col("t") % period)
    series_window = Window.partitionBy(*SERIES_KEYS)

    def rolling_sum(preceding: int, following: int) -> Column:
        end_total = F.lead("so_far", following).over(time_window)
        return end_total - F.lag("so_far", preceding + 1, 0).over(time_window)

    outer_offset = period // 2
    inner_offset = (period - 1) // 2
    moving_avg = (
        rolling_sum(outer_offset, inner_offset)
        + rolling_sum(inner_offset, outer_offset)
    ) / (2 * period)
    detrended = F.col("total_orders") - F.col("trend")
    first_period_means = F.when(F.col("t") < period, F.col("phase_mean"))
    return (
        series.with_history(min_weeks=2 * period)
        .panel()
        .withColumn("so_far", F.sum("total_orders").over(time_window))
        .withColumn("trend", F.when(F.col("t") >= outer_offset, moving_avg))
        .withColumn("phase_mean", F.avg(detrended).over(phase_window))
        .withColumn(
            "seasonal",
            F.col("phase_mean") - F.avg(first_period_means).over(series_window),
        )
        .withColumn("residual", detrended - F.col("seasonal"))
        .drop("so_far", "phase_mean")
    )


def compute_component_strengths(components: DataFrame) -> DataFrame:
    """Compute the seasonal and trend strength of each series, from 0 to 1.

    Strength is the share of variance explained, as defined by Wang, Smith and Hyndman (2006).
    """

    def compute_strength(component: str) -> Column:
        combined_variance = F.var_pop(F.col(component) + F.col("residual"))
        strength = F.greatest(
            F.lit(0.0), 1 - F.try_divide(F.var_pop("residual"), combined_variance)
        )
        return F.when(combined_variance >= _MIN_VARIANCE, strength).alias(
            f"{component}_strength"
        )

    return components.groupBy(*SERIES_KEYS).agg(
        compute_strength("seasonal"),
        compute_strength("trend"),
        (F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"),
    )


def detect_anomalies(components: DataFrame, z_threshold: float) -> DataFrame:
    """Return weeks whose absolute residual exceeds ``z_threshold`` standard deviations.

    The standard deviation is computed over each series' residuals.
    """
    residual_stddev = F.col("spread")
    return (
        components.withColumn(
            "spread", F.stddev_pop("residual").over(Window.partitionBy(*SERIES_KEYS))
        )
        .filter(
            (residual_stddev >= _MIN_STDDEV)
            & (F.abs("residual") > residual_stddev * z_threshold)
        )
        .select(
            *WEEK_KEYS,
            "total_orders",
            (F.col("trend") + F.col("seasonal")).alias("expected"),
            (F.col("residual") / residual_stddev).alias("score"),
        )
    )
