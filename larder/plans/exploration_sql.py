"""The results of :mod:`larder.plans.exploration` in DuckDB SQL."""

from larder.plans.demand_sql import DEMAND_PANEL, WEEKLY_DEMAND

DEMAND_HISTOGRAM = f"""
    WITH extremes AS (
        SELECT total_orders AS v, min(total_orders) OVER () AS lo, max(total_orders) OVER () AS hi
        FROM ({WEEKLY_DEMAND})
    ),
    filled AS (
        SELECT CASE WHEN lo = hi THEN 25 ELSE least(50 * (v - lo) // (hi - lo), 49) END AS bin,
               count(*) AS frequency
        FROM extremes
        GROUP BY ALL
    ),
    bins AS (
        SELECT unnest(range(50)) AS bin, lo - pad AS lo, hi + pad AS hi
        FROM (SELECT DISTINCT lo, hi, CAST(lo = hi AS DOUBLE) / 2 AS pad FROM extremes)
    )
    SELECT CAST(bin AS INTEGER) AS bin, lo + bin * (hi - lo) / 50 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, coalesce(frequency, 0) AS frequency
    FROM bins LEFT JOIN filled USING (bin)
"""

DEMAND_DENSITY = f"""
    WITH described AS (
        SELECT total_orders AS v, min(total_orders) OVER () AS lo, max(total_orders) OVER () AS hi,
               stddev_samp(total_orders) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM ({WEEKLY_DEMAND})
    ),
    grid AS (
        SELECT *, unnest(range(200)) AS i
        FROM (SELECT v, lo, hi, h, count(*) AS n FROM described WHERE lo < hi GROUP BY ALL)
    ),
    curve AS (
        SELECT i, x, sum(n * exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) / sum(n) AS y
        FROM (SELECT *, lo + i * (hi - lo) / 199 AS x FROM grid)
        GROUP BY i, x
    )
    SELECT CAST(i AS INTEGER) AS grid_index, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density
    FROM curve
"""


def _build_decomposition_sql(period: int) -> str:
    half_period = period // 2
    return f"""
        WITH trended AS (
            SELECT *, count(*) OVER (PARTITION BY place_id, item_id) AS weeks,
                   (sum(total_orders) OVER (w ROWS BETWEEN {half_period} PRECEDING AND {half_period} FOLLOWING)
                    - lag(total_orders, {half_period}) OVER w / 2
                    - lead(total_orders, {half_period}) OVER w / 2) / {period} AS trend
            FROM ({DEMAND_PANEL})
            WINDOW w AS (PARTITION BY place_id, item_id ORDER BY t)
        ),
        phases AS (
            SELECT place_id, item_id, t % {period} AS phase, avg(total_orders - trend) AS effect
            FROM trended
            GROUP BY ALL
        ),
        centred AS (
            SELECT *, effect - avg(effect) OVER (PARTITION BY place_id, item_id) AS seasonal
            FROM phases
        )
        SELECT place_id, item_id, week_starting, t, total_orders, trend, seasonal,
               total_orders - trend - seasonal AS residual
        FROM (SELECT *, t % {period} AS phase FROM trended WHERE weeks >= {2 * period})
        JOIN centred USING (place_id, item_id, phase)
    """


SEASONAL_DECOMPOSITION_YEARLY = _build_decomposition_sql(52)

SEASONAL_DECOMPOSITION_12_WEEKS = _build_decomposition_sql(12)

SEASONAL_STRENGTH = f"""
    WITH variances AS (
        SELECT place_id, item_id, var_pop(residual) AS noise,
               var_pop(seasonal + residual) AS with_season, var_pop(trend + residual) AS with_trend,
               max(seasonal) - min(seasonal) AS seasonal_range
        FROM ({SEASONAL_DECOMPOSITION_YEARLY})
        GROUP BY place_id, item_id
        HAVING count(*) FILTER (total_orders > 0) >= 20
    )
    SELECT place_id, item_id,
           if(with_season < 1e-12, NULL, greatest(0, 1 - noise / with_season)) AS seasonal_strength,
           if(with_trend < 1e-12, NULL, greatest(0, 1 - noise / with_trend)) AS trend_strength,
           seasonal_range
    FROM variances
"""

DEMAND_ANOMALIES = f"""
    WITH parts AS ({SEASONAL_DECOMPOSITION_YEARLY}),
    spreads AS (
        SELECT place_id, item_id, stddev_pop(residual) AS spread
        FROM parts
        GROUP BY place_id, item_id
        HAVING count(*) FILTER (total_orders > 0) >= 20
    )
    SELECT place_id, item_id, week_starting, total_orders, trend + seasonal AS expected,
           residual / spread AS score
    FROM parts JOIN spreads USING (place_id, item_id)
    WHERE spread >= 1e-9 AND abs(residual) > 3 * spread
"""
