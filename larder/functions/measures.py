"""Numeric column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and then subtracting this constant rounds a value to a multiple of 2**-20.
_GRID_SHIFT = 1.5 * 2.0**32


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def is_positive(value: Column) -> Column:
    """Check that the value is positive and not NaN, since Spark orders NaN above every number."""
    return (value > 0) & ~F.isnan(value)


def finite_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, NaN, infinities and non-numeric strings with 0."""
    number = value.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def money_sum(amount: Column) -> Column:
    """Sum doubles deterministically, regardless of row order.

    Each amount is split into a high-order part and a small remainder, both of which sum exactly at
    typical monetary magnitudes (Demmel and Nguyen, 2013). Customers with identical purchases
    therefore get identical spend, without the overhead or range limit of decimals.
    """
    high_part = (amount + _GRID_SHIFT) - _GRID_SHIFT
    return F.sum(high_part) + F.sum(F.nanvl(amount - high_part, F.lit(0.0)))


def array_sum(values: Column) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def mean_absolute_error(actuals: Column, predictions: Column) -> Column:
    """Compute the mean absolute error between two arrays of equal length."""
    errors = F.zip_with(
        actuals, predictions, lambda actual, predicted: F.abs(actual - predicted)
    )
    return array_sum(errors) / F.size(actuals)


def popularity_score(units: Column, buyers: Column) -> Column:
    """Compute ``0.7 * units + 0.3 * buyers``, using integer weights so equal scores tie exactly."""
    return (units * 7 + buyers * 3) / 10


def as_prediction(forecast: Column) -> Column:
    """Round a raw forecast to two decimals for display, replacing negatives and NaN with 0."""
    return F.greatest(F.lit(0.0), F.round(F.nanvl(forecast, F.lit(0.0)), 2))


def percentage_change(difference: Column, base: Column) -> Column:
    """Return ``difference`` as a percentage of ``base``, or null if ``base`` is 0."""
    return F.try_divide(difference * 100, base)
