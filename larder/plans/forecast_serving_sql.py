"""The result of :mod:`larder.plans.forecast_serving` that needs no model, in DuckDB SQL."""

from larder.plans.demand_sql import SERIES_ELIGIBILITY

FORECAST_REQUEST_TRIAGE = f"""
    SELECT r.request_id, r.place_id, r.item_id, coalesce(r.steps, 12) AS steps,
           coalesce(s.nonzero_weeks, 0) AS nonzero_weeks,
           CASE WHEN coalesce(r.place_id, 0) = 0 OR coalesce(r.item_id, 0) = 0 THEN 'missing_id'
                WHEN r.steps < 1 THEN 'bad_steps'
                WHEN s.nonzero_weeks IS NULL THEN 'unknown_series'
                WHEN s.nonzero_weeks < 20 THEN 'short_history'
                ELSE 'ok' END AS outcome
    FROM forecast_requests r LEFT JOIN ({SERIES_ELIGIBILITY}) s USING (place_id, item_id)
"""
