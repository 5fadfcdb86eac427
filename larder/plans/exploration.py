"""Exploratory analysis jobs for demand distribution, seasonality and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import distribution, seasonality
from larder.plans.demand import load_demand_series, weekly_demand
from larder.settings import MIN_NONZERO_WEEKS, WEEKS_PER_YEAR


def demand_histogram(spark: SparkSession, source: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of weekly demand with equal-width bins."""
    return distribution.histogram(weekly_demand(spark, source), bins)


def demand_density(spark: SparkSession, source: str, points: int = 200) -> DataFrame:
    """Compute a kernel density estimate of weekly demand."""
    return distribution.kernel_density(weekly_demand(spark, source), points)


def seasonal_decomposition_yearly(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each series into additive trend, 52-week seasonal and residual components."""
    return seasonality.decompose(load_demand_series(spark, source), WEEKS_PER_YEAR)


def seasonal_decomposition_12_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Decompose each series into additive trend, 12-week seasonal and residual components."""
    return seasonality.decompose(load_demand_series(spark, source), 12)


def _decompose_eligible_series(
    spark: SparkSession, source: str, period: int
) -> DataFrame:
    series = load_demand_series(spark, source).with_history(MIN_NONZERO_WEEKS)
    return seasonality.decompose(series, period)


def seasonal_strength(
    spark: SparkSession, source: str, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Compute the seasonal and trend strength of each eligible series, for model selection."""
    return seasonality.compute_component_strengths(
        _decompose_eligible_series(spark, source, period)
    )


def demand_anomalies(
    spark: SparkSession,
    source: str,
    period: int = WEEKS_PER_YEAR,
    deviations: float = 3.0,
) -> DataFrame:
    """Detect outliers in eligible series after removing trend and seasonality."""
    return seasonality.detect_anomalies(
        _decompose_eligible_series(spark, source, period), deviations
    )
