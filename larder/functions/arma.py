"""Exact Gaussian ARMA filtering and estimation for a batch of time series within one task.

The last array axis indexes series and the first indexes weeks or lags, so each step is vectorized
across series. The result for a series is independent of the others in its batch.
"""

from collections.abc import Callable

import numpy as np

# Bounding partial autocorrelations strictly inside (-1, 1) keeps every model stationary and
# invertible.
_MAX_PARTIAL_AUTOCORRELATION = 0.999
_CONVERGENCE_TOLERANCE = 1e-4
_FINITE_DIFFERENCE_STEP = 1e-6

Coefficients = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def lag_polynomial(coefs: np.ndarray) -> np.ndarray:
    """Return the coefficients of ``1 + coefs[0] B + coefs[1] B^2 + ...``."""
    return np.concatenate([np.ones((1, coefs.shape[1])), coefs])


def multiply_polynomials(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the product of two polynomials."""
    product = np.zeros((len(left) + len(right) - 1, left.shape[1]))
    for power in np.flatnonzero(right.any(axis=1)):
        product[power : power + len(left)] += left * right[power]
    return product


def pacf_to_ar(pacf: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations to stationary AR coefficients (Monahan, 1984)."""
    coefs = pacf[:0]
    for partial_corr in pacf:
        coefs = np.concatenate([coefs - partial_corr * coefs[::-1], partial_corr[None]])
    return coefs


def _autocovariances(ar: np.ndarray, ma: np.ndarray, max_lag: int) -> np.ndarray:
    theta = lag_polynomial(ma)
    psi = theta.copy()
    gamma = np.zeros((max_lag + 1, ar.shape[1]))
    for lag in range(len(theta)):
        psi[lag] += sum(coef * lagged for coef, lagged in zip(ar, psi[:lag][::-1]))
        gamma[: len(theta) - lag] += theta[lag:] * psi[lag]
    size = len(ar) + 1
    equations = np.tile(np.eye(size), (ar.shape[1], 1, 1))
    for ar_lag, coef in enumerate(ar, 1):
        equations[:, np.arange(size), np.abs(np.arange(size) - ar_lag)] -= coef[:, None]
    gamma[:size] = np.linalg.solve(equations, gamma[:size].T[..., None])[..., 0].T
    for lag in range(size, max_lag + 1):
        gamma[lag] += sum(coef * lagged for coef, lagged in zip(ar, gamma[:lag][::-1]))
    return gamma


def run_filter(
    values: np.ndarray, ar: np.ndarray, ma: np.ndarray, shocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the Kalman filter and return one-step residuals, variance scale factors and forecasts.

    Residuals have one row per series and are scaled so that minimizing their sum of squares
    maximizes the likelihood. Their mean square is the noise variance times the scale factor
    (Ansley, 1979). ``shocks`` are the standardized innovations for future weeks; zeros give the
    mean forecast. Uses the fast recursions of Morf, Sidhu and Kailath (1974).
    """
    n_obs = len(values)
    state_dim = max(len(ar), len(ma), 1)
    n_series = values.shape[1]
    n_steps = n_obs + len(shocks)
    gamma = _autocovariances(ar, ma, state_dim)
    state = np.zeros((n_steps + state_dim, 2, n_series))
    predicted, cov_factor = state[:, 0], state[:, 1]
    variance, gain, cov_factor[:state_dim] = gamma[0], gamma[1:], gamma[1:]
    residuals = np.empty((n_obs, n_series))
    sqrt_det = np.ones(n_series)
    for week in range(n_steps):
        for lag, coef in enumerate(ar, 1):
            state[week + state_dim] += coef * state[week + state_dim - lag]
        std = np.sqrt(variance)
        if week < n_obs:
            innovation = np.divide(
                values[week] - predicted[week], std, out=residuals[week]
            )
            sqrt_det *= std
        else:
            innovation = shocks[week - n_obs]
            predicted[week] += innovation * std
        lookahead = slice(week + 1, week + 1 + state_dim)
        predicted[lookahead] += gain * (innovation / std)
        reflection_coef = cov_factor[week] / variance
        gain_correction = reflection_coef * cov_factor[lookahead]
        cov_factor[lookahead] -= reflection_coef * gain
        gain -= gain_correction
        variance -= reflection_coef * cov_factor[week]
    scale = sqrt_det ** (1 / max(n_obs, 1))
    return (
        np.multiply(residuals.T, scale[:, None], order="C"),
        scale**2,
        predicted[n_obs:n_steps],
    )


def maximize_likelihood(
    values: np.ndarray,
    start_params: np.ndarray,
    to_coefs: Coefficients,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum-likelihood partial autocorrelations and a convergence flag for each series.

    Each series starts from its best column of ``start_params`` and takes bounded
    Levenberg-Marquardt steps. It is removed from the active set once its likelihood converges.
    """

    def compute_residuals(candidates: np.ndarray, series_idx: np.ndarray) -> np.ndarray:
        tiled_values = np.tile(values[:, series_idx], candidates.shape[1])
        coefs = to_coefs(candidates.reshape(n_params, tiled_values.shape[1]))
        residuals, *_ = run_filter(tiled_values, *coefs, tiled_values[:0])
        return residuals.reshape(candidates.shape[1], len(series_idx), len(values))

    n_params = len(start_params)
    n_series = values.shape[1]
    active = np.flatnonzero(values.any(axis=0) & (n_params > 0))
    best, trial = np.zeros((2, n_params, n_series))
    start_residuals = compute_residuals(
        np.repeat(start_params[..., None], len(active), axis=2), active
    )
    trial[:, active] = start_params[
        :, np.square(start_residuals).sum(axis=2).argmin(axis=0)
    ]
    loss = np.full(n_series, np.inf)
    damping = np.full(n_series, 0.01)
    gradient = np.zeros((n_series, n_params))
    hessian = np.zeros((n_series, n_params, n_params))

    for _ in range(max_iterations):
        if not len(active):
            break
        perturbations = (
            _FINITE_DIFFERENCE_STEP * np.eye(n_params, n_params + 1, 1)[..., None]
        )
        residuals = compute_residuals(trial[:, None, active] + perturbations, active)
        residuals[1:] -= residuals[0]
        gram = residuals.transpose(1, 0, 2) @ residuals.transpose(1, 2, 0)
        trial_loss = gram[:, 0, 0]
        loglik_gain = len(values) / 2 * np.log(loss[active] / trial_loss)
        improved = loglik_gain > 0
        improved_idx = active[improved]
        best[:, improved_idx], loss[improved_idx] = (
            trial[:, improved_idx],
            trial_loss[improved],
        )
        gradient[improved_idx] = gram[improved, 0, 1:] / _FINITE_DIFFERENCE_STEP
        hessian[improved_idx] = gram[improved, 1:, 1:] / _FINITE_DIFFERENCE_STEP**2
        damping[active] *= np.where(improved, 0.25, 6.0)
        active = active[~(np.abs(loglik_gain) < _CONVERGENCE_TOLERANCE)]

        params = best[:, active].T
        is_free = (np.abs(params) < _MAX_PARTIAL_AUTOCORRELATION) | (
            params * gradient[active] >= 0
        )
        system = hessian[active] * is_free[:, :, None] * is_free[:, None, :]
        system += (damping * loss)[active, None, None] * np.eye(n_params)
        step = np.linalg.solve(system, (gradient[active] * is_free)[..., None])[..., 0]
        trial[:, active] = np.clip(
            params - step, -_MAX_PARTIAL_AUTOCORRELATION, _MAX_PARTIAL_AUTOCORRELATION
        ).T
    return best, ~np.isin(np.arange(n_series), active)
