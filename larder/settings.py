"""Default business parameters, which can be overridden through job arguments."""

from datetime import datetime, timezone

# Default as-of time, used when the caller passes none. Jobs never read the wall clock, so reruns
# are deterministic.
AS_OF = datetime(2025, 1, 11, 12, tzinfo=timezone.utc)

# Demand and forecasts
FORECAST_STEPS = 12
MIN_NONZERO_WEEKS = 20
DEMAND_WEEKS_BACK = 4
WEEKS_PER_YEAR = 52
BACKTEST_WEEKS = (12, 24, 36)
# A fit still improving after this many optimizer iterations is kept and marked as not converged.
FIT_MAX_ITERATIONS = 200

# Customer segments
NUM_SEGMENTS = 8
KMEANS_STARTS = 10
KMEANS_MAX_ITERATIONS = 300
SEED = 42

# Recommendations
ACTIVITY_DAYS_BACK = 30
TOP_N = 3
MAX_TOP_N = 10
