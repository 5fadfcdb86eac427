"""Check that each job with a SQL equivalent matches its reference query."""

import pytest

from larder.plans import (
    customers,
    customers_sql,
    demand,
    demand_sql,
    exploration,
    exploration_sql,
    forecast_serving,
    forecast_serving_sql,
    quality,
    quality_sql,
    recommendations,
    recommendations_sql,
)
from tests.comparing import assert_results_equal, run_sql

SQL_BY_TRANSFORM = {
    demand.enriched_order_lines: demand_sql.ENRICHED_ORDER_LINES,
    demand.weekly_demand: demand_sql.WEEKLY_DEMAND,
    demand.weekly_fulfilled_demand: demand_sql.WEEKLY_FULFILLED_DEMAND,
    demand.weekly_demand_after_cutoff: demand_sql.WEEKLY_DEMAND_AFTER_CUTOFF,
    demand.merge_weekly_demand: demand_sql.MERGED_WEEKLY_DEMAND,
    demand.demand_panel: demand_sql.DEMAND_PANEL,
    demand.demand_panel_full_calendar: demand_sql.DEMAND_PANEL_FULL_CALENDAR,
    demand.series_eligibility: demand_sql.SERIES_ELIGIBILITY,
    demand.requested_series_history: demand_sql.REQUESTED_SERIES_HISTORY,
    demand.demand_by_instant: demand_sql.DEMAND_BY_INSTANT,
    demand.recent_weekly_demand: demand_sql.RECENT_WEEKLY_DEMAND,
    demand.current_weekly_demand: demand_sql.CURRENT_WEEKLY_DEMAND,
    demand.demand_at_request_time: demand_sql.DEMAND_AT_REQUEST_TIME,
    exploration.demand_histogram: exploration_sql.DEMAND_HISTOGRAM,
    exploration.demand_density: exploration_sql.DEMAND_DENSITY,
    exploration.seasonal_decomposition_yearly: exploration_sql.SEASONAL_DECOMPOSITION_YEARLY,
    exploration.seasonal_decomposition_12_weeks: exploration_sql.SEASONAL_DECOMPOSITION_12_WEEKS,
    exploration.seasonal_strength: exploration_sql.SEASONAL_STRENGTH,
    exploration.demand_anomalies: exploration_sql.DEMAND_ANOMALIES,
    forecast_serving.forecast_request_triage: forecast_serving_sql.FORECAST_REQUEST_TRIAGE,
    customers.clean_user_events: customers_sql.CLEAN_USER_EVENTS,
    customers.user_profiles: customers_sql.USER_PROFILES,
    customers.merge_user_profiles: customers_sql.MERGED_USER_PROFILES,
    customers.user_item_purchases: customers_sql.USER_ITEM_PURCHASES,
    customers.label_dictionaries: customers_sql.LABEL_DICTIONARIES,
    customers.user_feature_vectors: customers_sql.USER_FEATURE_VECTORS,
    customers.feature_scaler: customers_sql.FEATURE_SCALER,
    customers.standardized_features: customers_sql.STANDARDIZED_FEATURES,
    customers.item_details: customers_sql.ITEM_DETAILS,
    customers.item_popularity: customers_sql.ITEM_POPULARITY,
    customers.recent_user_activity: customers_sql.RECENT_USER_ACTIVITY,
    customers.activity_at_request_time: customers_sql.ACTIVITY_AT_REQUEST_TIME,
    recommendations.demographic_item_ranking: recommendations_sql.DEMOGRAPHIC_ITEM_RANKING,
    recommendations.recommendation_request_triage: (
        recommendations_sql.RECOMMENDATION_REQUEST_TRIAGE
    ),
    recommendations.recommender_store_summary: recommendations_sql.RECOMMENDER_STORE_SUMMARY,
    recommendations.similar_dishes: recommendations_sql.SIMILAR_DISHES,
    recommendations.recommender_drift_report: recommendations_sql.LABEL_DRIFT,
    quality.distinct_statuses: quality_sql.DISTINCT_STATUSES,
    quality.stage_counts: quality_sql.STAGE_COUNTS,
    quality.source_quality_audit: quality_sql.SOURCE_QUALITY_AUDIT,
}


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("job", SQL_BY_TRANSFORM)
def test_job_matches_reference_sql(runs, request, job, tables):
    expected = run_sql(SQL_BY_TRANSFORM[job], request.getfixturevalue(tables))
    assert_results_equal(runs[job, tables].result(), expected)
