"""Distributed ARIMA fitting, with one model per demand series.

Spark distributes the series across tasks, and each task processes a block of them as one matrix.
A model is a plain row holding ``ar``, ``ma``, ``sigma2``, its initial forecasts and the
``recursion`` coefficients that extend them, so forecasting needs neither Python nor the series.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import arma
from larder.operators.series import DemandSeries
from larder.settings import FIT_MAX_ITERATIONS, FORECAST_STEPS
from larder.sources.folders import materialized
from larder.sources.schemas import to_ddl

log = logging.getLogger(__name__)

# Number of series times number of weeks. Fitting a block of this size uses about 100 MB.
VALUES_PER_BLOCK = 200_000

# Differenced demand is close to an MA(1) process, so the optimizer starts from the best of these
# coefficients and can only improve on that model.
_INITIAL_MA_GUESSES = (-0.5, 0.0, 0.3, 0.55, 0.7, 0.8, 0.88, 0.94, 0.985)
_SEASONAL_MA_GUESS = 0.5

_STATE_COLUMNS = {
    "sigma2": "double",
    "aic": "double",
    "forecast": "array<double>",
    "recursion": "array<double>",
}
_FIT_COLUMNS = {"ar": "array<double>", "ma": "array<double>", "converged": "boolean"}
_ERROR_COLUMNS = {"std_errors": "array<double>", "total_std_error": "double"}


@dataclass(frozen=True)
class Order:
    """ARIMA(p, d, q) without a constant.

    A nonzero ``season`` (the period in weeks) adds one difference and one MA term at that lag. The
    model's ``ma`` then holds the product of both MA polynomials, starting at lag 1.
    """

    p: int = 2
    d: int = 1
    q: int = 2
    season: int = 0

    @classmethod
    def of(cls, ar: Sequence[float], ma: Sequence[float]) -> Order:
        """Infer the order (p, 1, q) from the coefficients. The AR part must be stationary."""
        if (np.abs(np.roots([1.0, *np.negative(ar)])) >= 1).any():
            raise ValueError(f"the AR weights {list(ar)} are not stationary")
        return cls(len(ar), 1, len(ma))

    @property
    def size(self) -> int:
        """The number of coefficients to estimate."""
        return self.p + self.q + bool(self.season)

    def differencing(self) -> np.ndarray:
        """Return the differencing lag polynomial that makes a series stationary."""
        polynomial = np.ones((1, 1))
        for lag in [1] * self.d + [self.season] * bool(self.season):
            polynomial = arma.multiply_polynomials(
                polynomial, _single_lag_polynomial(lag, -np.ones(1))
            )
        return polynomial

    def coefficients(self, pacf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert the optimizer's partial autocorrelations to ``ar`` and ``ma`` coefficients."""
        ma = -arma.pacf_to_ar(pacf[self.p : self.p + self.q])
        if self.season:
            ma = arma.multiply_polynomials(
                arma.lag_polynomial(ma), _single_lag_polynomial(self.season, -pacf[-1])
            )[1:]
        return arma.pacf_to_ar(pacf[: self.p]), ma + 0.0

    def guesses(self) -> np.ndarray:
        """Return the optimizer's initial guesses, one per column."""
        guesses = np.zeros((self.size, len(_INITIAL_MA_GUESSES) if self.q else 1))
        if self.q:
            guesses[self.p] = _INITIAL_MA_GUESSES
        if self.season:
            guesses[-1] = _SEASONAL_MA_GUESS
        return guesses


def fit_all(
    series: DemandSeries,
    order: Order = Order(),
    steps: int = FORECAST_STEPS,
    max_iterations: int = FIT_MAX_ITERATIONS,
) -> DataFrame:
    """Fit every series by exact maximum likelihood, recording failures in the ``error`` column.

    ``converged`` is false if the optimizer does not converge within ``max_iterations``.
    """
    block_fn = partial(_fit_block, order, steps, max_iterations)
    models = _apply_in_blocks(
        _to_series_arrays(series),
        ["total_orders"],
        block_fn,
        _FIT_COLUMNS | _STATE_COLUMNS,
    )
    return models.withColumn("last_week", series.last_week())


def fit(
    series: DemandSeries, order: Order = Order(), steps: int = FORECAST_STEPS
) -> DataFrame:
    """Fit every series and return the successful models, each with at least ``steps`` forecasts."""
    return _drop_failed_models(fit_all(series, order, steps))


def apply_coefficients_to_all(
    series: DemandSeries, order: Order = Order(), steps: int = FORECAST_STEPS
) -> DataFrame:
    """Like :func:`fit_all`, but use each series' existing ``ar`` and ``ma`` without refitting."""
    block_fn = partial(_forecast_block, order, steps)
    models = _apply_in_blocks(
        _to_series_arrays(series),
        ["total_orders", "ar", "ma"],
        block_fn,
        _STATE_COLUMNS,
    )
    return models.withColumn("last_week", series.last_week())


def apply_coefficients(
    series: DemandSeries, order: Order = Order(), steps: int = FORECAST_STEPS
) -> DataFrame:
    """Run :func:`apply_coefficients_to_all` and keep only the models that produce a forecast."""
    return _drop_failed_models(apply_coefficients_to_all(series, order, steps))


def _drop_failed_models(models: DataFrame) -> DataFrame:
    """Drop rows with an error, logging their count and one example."""
    models = materialized(models)
    has_error = F.col("error").isNotNull()
    example = F.when(has_error, F.struct("place_id", "item_id", "error"))
    error_count, example = models.agg(F.count("error"), F.min(example)).first()
    if error_count:
        log.warning("%d series got no model, such as %s", error_count, example.asDict())
    return models.where(~has_error).drop("error")


def with_std_errors(models: DataFrame, steps: int, order: Order = Order()) -> DataFrame:
    """Add the exact ``std_errors`` of the next ``steps`` weeks, and the ``total_std_error``."""
    input_cols = ["ar", "ma", "sigma2", "training_data_points"]
    block_fn = partial(_std_error_block, order, steps)
    return _apply_in_blocks(models, input_cols, block_fn, _ERROR_COLUMNS).drop("error")


def _to_series_arrays(series: DemandSeries) -> DataFrame:
    return series.arrays().withColumn("training_data_points", F.lit(len(series.weeks)))


def _apply_in_blocks(
    df: DataFrame,
    input_cols: Sequence[str],
    block_fn: Callable[..., dict[str, np.ndarray]],
    output_schema: dict[str, str],
) -> DataFrame:
    """Apply ``block_fn`` to blocks of equal-length series and add the ``output_schema`` columns.

    A failing block is bisected until the bad row is isolated, so the other rows still succeed.
    """

    def process_block(block: pd.DataFrame) -> Iterator[pd.DataFrame]:
        try:
            with np.errstate(all="ignore"):
                results = block_fn(
                    *(np.stack(block[name]).T.astype(float) for name in input_cols)
                )
        except (ArithmeticError, IndexError, ValueError) as exc:
            if len(block) > 1:
                yield from process_block(block.iloc[: len(block) // 2])
                yield from process_block(block.iloc[len(block) // 2 :])
            else:
                yield block.assign(**dict.fromkeys(output_schema), error=str(exc))
        else:
            yield block.assign(
                **{name: list(results[name].T) for name in output_schema}, error=None
            )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for num_weeks, group in batch.groupby("training_data_points"):
                block_size = max(VALUES_PER_BLOCK // max(num_weeks, 1), 1)
                for offset in range(0, len(group), block_size):
                    yield from process_block(group.iloc[offset : offset + block_size])

    return df.mapInPandas(
        process_partition, to_ddl(dict(df.dtypes) | output_schema | {"error": "string"})
    )


def _single_lag_polynomial(lag: int, weight: np.ndarray) -> np.ndarray:
    return arma.lag_polynomial(
        np.concatenate([np.zeros((lag - 1, len(weight))), weight[None]])
    )


def _apply_differencing(order: Order, demand: np.ndarray) -> np.ndarray:
    polynomial = order.differencing()
    if len(demand) < len(polynomial) - 1:
        raise ValueError("the series is too short to difference")
    return arma.multiply_polynomials(demand, polynomial)[
        len(polynomial) - 1 : len(demand)
    ]


def _invert_differencing(
    order: Order, demand: np.ndarray, differences: np.ndarray
) -> np.ndarray:
    """Convert future ``differences`` back to demand levels, continuing from ``demand``."""
    weights = -order.differencing()[:, 0]
    lags = np.flatnonzero(weights)[1:]
    levels = list(demand[-len(weights) :])
    for difference in differences:
        levels.append(difference + sum(weights[lag] * levels[-lag] for lag in lags))
    return np.array(levels[-len(differences) :])


def _fit_block(
    order: Order, steps: int, max_iterations: int, demand: np.ndarray
) -> dict[str, np.ndarray]:
    pacf, converged = arma.maximize_likelihood(
        _apply_differencing(order, demand),
        order.guesses(),
        order.coefficients,
        max_iterations,
    )
    ar, ma = order.coefficients(pacf)
    state = _forecast_block(order, steps, demand, ar, ma)
    return {"ar": ar, "ma": ma, "converged": converged, **state}


def _forecast_block(
    order: Order, steps: int, demand: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> dict[str, np.ndarray]:
    recursion = -arma.multiply_polynomials(
        arma.lag_polynomial(-ar), order.differencing()
    )[1:]
    zero_shocks = np.zeros((max(steps, len(recursion), len(ma)), 1))
    residuals, variance_inflation, forecast_diffs = arma.run_filter(
        _apply_differencing(order, demand), ar, ma, zero_shocks
    )
    forecast = _invert_differencing(order, demand, forecast_diffs)
    if not np.isfinite(forecast).all():
        raise ValueError("the model gives no finite forecast")
    num_weeks = residuals.shape[1]
    mean_square = np.square(residuals).sum(axis=1) / max(num_weeks, 1)
    deviance = num_weeks * (np.log(2 * np.pi * mean_square) + 1)
    return {
        "sigma2": mean_square / variance_inflation,
        "aic": np.where(mean_square > 0, deviance + 2 * (order.size + 1), np.nan),
        "forecast": forecast,
        "recursion": recursion,
    }


def _std_error_block(
    order: Order,
    steps: int,
    ar: np.ndarray,
    ma: np.ndarray,
    sigma2: np.ndarray,
    weeks: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute standard errors from unit impulse responses, with a model copy per forecast week."""
    zero_demand = np.zeros((int(weeks[0]), steps * len(sigma2)))
    shocks = np.repeat(np.eye(steps), len(sigma2), axis=1)
    tiled_coefficients = np.tile(ar, steps), np.tile(ma, steps)
    *_, differences = arma.run_filter(
        _apply_differencing(order, zero_demand), *tiled_coefficients, shocks
    )
    responses = _invert_differencing(order, zero_demand, differences).reshape(
        steps, steps, len(sigma2)
    )
    return {
        "std_errors": np.sqrt(sigma2 * np.square(responses).sum(axis=1)),
        "total_std_error": np.sqrt(
            sigma2 * np.square(responses.sum(axis=0)).sum(axis=0)
        ),
    }
