"""Brute-force reference models using full covariance matrices and dense feature matrices."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from larder.plans import customers_sql, demand_sql
from tests.comparing import records, run_sql

DEMOGRAPHIC_COLUMNS = ["age_group", "area", "gender", "country"]
BEFORE_CUTOFF = "coalesce(event_time < TIMESTAMP '2024-12-12 12:00:00', true)"


def demand_series(data_dir: str, line_filter: str = "true") -> tuple[dict, list]:
    """Return the zero-filled demand per (place, item) and the sorted week start dates."""
    lines_cte = f"WITH order_items AS (FROM main.order_items WHERE {line_filter})"
    series, weeks = defaultdict(list), set()
    for row in records(
        run_sql(f"{lines_cte} FROM ({demand_sql.DEMAND_PANEL}) ORDER BY t", data_dir)
    ):
        series[row["place_id"], row["item_id"]].append(row["total_orders"])
        weeks.add(row["week_starting"])
    return {key: np.array(values, float) for key, values in series.items()}, sorted(
        weeks
    )


def filter_eligible_series(series: dict) -> dict:
    """Return the series with at least 20 non-zero weeks."""
    return {
        key: values for key, values in series.items() if np.count_nonzero(values) >= 20
    }


def arma_covariance(ar, ma, size: int) -> np.ndarray:
    """Return the covariance matrix of ``size`` consecutive ARMA values with unit noise variance."""
    state_dim = max(len(ar), len(ma) + 1)
    loading = np.r_[1.0, ma, np.zeros(state_dim - len(ma) - 1)]
    transition = np.eye(state_dim, k=1)
    transition[: len(ar), 0] = ar
    if len(ar):
        system = np.eye(state_dim**2) - np.kron(transition, transition)
        cov_column = np.linalg.solve(system, np.outer(loading, loading).ravel())[
            :state_dim
        ]
    else:
        cov_column = np.correlate(loading, loading, "full")[state_dim - 1 :]
    autocov = np.zeros(size)
    for lag in range(size if len(ar) else min(size, state_dim)):
        autocov[lag], cov_column = cov_column[0], transition @ cov_column
    return autocov[np.abs(np.subtract.outer(np.arange(size), np.arange(size)))]


def log_likelihood(values: np.ndarray, ar, ma) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's Gaussian profile log-likelihood and maximum-likelihood variance."""
    num_obs = values.shape[-1]
    chol = np.linalg.cholesky(arma_covariance(ar, ma, num_obs))
    variance = np.square(np.linalg.solve(chol, values.T)).mean(axis=0)
    return (
        -num_obs / 2 * (np.log(2 * np.pi * variance) + 1) - np.log(np.diag(chol)).sum(),
        variance,
    )


def difference_series(demand: np.ndarray, lags=(1,)) -> np.ndarray:
    """Difference the series at each of the given lags."""
    for lag in lags:
        demand = demand[lag:] - demand[:-lag]
    return demand


def forecast(demand: np.ndarray, ar, ma, steps: int, lags=(1,)) -> np.ndarray:
    """Return the conditional mean for each of the next ``steps`` weeks."""
    if lags:
        extended = list(demand)
        for diff in forecast(
            difference_series(demand, lags[:1]), ar, ma, steps, lags[1:]
        ):
            extended.append(extended[-lags[0]] + diff)
        return np.array(extended[len(demand) :])
    num_obs = len(demand)
    joint_cov = arma_covariance(ar, ma, num_obs + steps)
    return joint_cov[num_obs:, :num_obs] @ np.linalg.solve(
        joint_cov[:num_obs, :num_obs], demand
    )


def std_errors(num_weeks: int, ar, ma, sigma2: float, steps: int) -> np.ndarray:
    """Return the conditional standard deviation for each of the next ``steps`` weeks."""
    chol = np.linalg.cholesky(arma_covariance(ar, ma, num_weeks - 1 + steps))[
        -steps:, -steps:
    ]
    return np.sqrt(sigma2 * np.square(chol.cumsum(axis=0)).sum(axis=1))


def total_std_error(num_weeks: int, ar, ma, sigma2: float, steps: int) -> float:
    """Return the conditional standard deviation of the total over the next ``steps`` weeks."""
    chol = np.linalg.cholesky(arma_covariance(ar, ma, num_weeks - 1 + steps))[
        -steps:, -steps:
    ]
    return np.sqrt(sigma2) * np.linalg.norm(np.arange(steps, 0, -1) @ chol)


def check_gains_over_baseline(fits: list[tuple[np.ndarray, dict]]) -> np.ndarray:
    """Validate each (demand, model) and return log-likelihood gains over the best ARIMA(0,1,1)."""
    nonconstant_diffs, log_liks = [], []
    for demand, model in fits:
        ar = model["ar"]
        ma = model["ma"]
        diffs = np.diff(demand)
        assert (np.abs(np.roots([1, *np.negative(ar)])) < 1).all()
        assert (np.abs(np.roots([1, *ma])) < 1).all()
        if not diffs.any():
            assert (
                not any(ar + ma)
                and model.get("aic") is None
                and not model.get("sigma2")
            )
            continue
        log_lik, variance = log_likelihood(diffs, ar, ma)
        if "aic" in model:
            assert abs(model["aic"] - (2 * (len(ar + ma) + 1) - 2 * log_lik)) < 1e-4
        if "sigma2" in model:
            assert abs(model["sigma2"] / variance - 1) < 1e-6
        nonconstant_diffs.append(diffs)
        log_liks.append(log_lik)
    grid = np.sin(np.linspace(-np.pi / 2, np.pi / 2, 200))
    baseline = np.max(
        [log_likelihood(np.array(nonconstant_diffs), [], [ma1])[0] for ma1 in grid],
        axis=0,
    )
    return np.array(log_liks) - baseline


def assert_good_fits(fits: list[tuple[np.ndarray, dict]]) -> None:
    """Assert no model is clearly worse than the best ARIMA(0,1,1) and most are clearly better."""
    gains = check_gains_over_baseline(fits)
    assert gains.min() > -0.5
    assert (gains > 0.1).mean() > 0.5


def clean_events(data_dir: str, condition: str = "true") -> pd.DataFrame:
    """Return the valid events that match the SQL condition."""
    query = f"FROM ({customers_sql.CLEAN_USER_EVENTS}) WHERE {condition}"
    return run_sql(query, data_dir).to_pandas()


def z_scores(
    events: pd.DataFrame, training: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Return a dense feature row per customer, with encoding and scaling fit on ``training``."""
    training = events if training is None else training
    item_ids = sorted(
        training.dropna(subset=["user_id", "item_id"])["item_id"].unique()
    )

    def build_features(pdf: pd.DataFrame) -> pd.DataFrame:
        by_user = pdf.sort_values(
            ["event_time", *DEMOGRAPHIC_COLUMNS, "orders_count"]
        ).groupby("user_id")
        profile = by_user[[*DEMOGRAPHIC_COLUMNS, "orders_count"]].first()
        for column in DEMOGRAPHIC_COLUMNS:
            codes = {
                label: code for code, label in enumerate(sorted(set(training[column])))
            }
            profile[column] = profile[column].map(codes).fillna(len(codes))
        profile["spent"] = (
            by_user["total_spent"].agg(lambda amounts: sum(amounts)).replace(np.inf, 0)
        )
        units = pdf.pivot_table("quantity", "user_id", "item_id", "sum").reindex(
            columns=item_ids
        )
        return profile.join(units).fillna(0).astype(float)

    train_features = build_features(training)
    return (build_features(events) - train_features.mean()) / train_features.std(
        ddof=0
    ).where(train_features.nunique() > 1, np.inf)


def squared_distances(points: pd.DataFrame, centroids: pd.DataFrame) -> pd.DataFrame:
    """Return squared Euclidean distances, with a row per point and a column per centroid."""
    diffs = points.to_numpy()[:, None] - centroids[points.columns].to_numpy()
    return pd.DataFrame(np.square(diffs).sum(axis=2), points.index, centroids.index)


def run_kmeans(
    points: pd.DataFrame, labels: pd.Series, max_iter: int = 300
) -> pd.Series:
    """Run k-means from the given cluster labels and return the final labels."""
    for _ in range(max_iter):
        new_labels = (
            squared_distances(points, points.groupby(labels).mean())
            .round(9)
            .idxmin(axis=1)
        )
        if (new_labels == labels).all():
            break
        labels = new_labels
    return labels


def median_kmeans_cost(points: pd.DataFrame, num_clusters: int) -> float:
    """Return the median cost of five k-means++ runs, each with a single initialization."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(5):
        centroids = points.sample(1, random_state=rng)
        while len(centroids) < num_clusters:
            sq_dists = squared_distances(points, centroids).min(axis=1)
            centroids = pd.concat(
                [centroids, points.sample(1, weights=sq_dists, random_state=rng)]
            )
        labels = run_kmeans(points, squared_distances(points, centroids).idxmin(axis=1))
        costs.append(
            squared_distances(points, points.groupby(labels).mean()).min(axis=1).sum()
        )
    return float(np.median(costs))


def rank_items_by_cluster(
    events: pd.DataFrame, cluster_by_user: dict
) -> dict[int, list[tuple[int, int, int]]]:
    """Return each cluster's (item, units, buyers) tuples in descending order of popularity."""
    units, buyers = Counter(), defaultdict(set)
    for event in events.dropna(subset=["user_id", "item_id"]).itertuples():
        units[cluster_by_user[event.user_id], int(event.item_id)] += event.quantity
        buyers[cluster_by_user[event.user_id], int(event.item_id)].add(event.user_id)
    ranked = defaultdict(list)
    for key in sorted(
        units, key=lambda key: (-7 * units[key] - 3 * len(buyers[key]), key)
    ):
        ranked[key[0]].append((key[1], units[key], len(buyers[key])))
    return ranked
