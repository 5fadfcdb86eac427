"""The results of :mod:`larder.plans.quality` in DuckDB SQL."""

from larder.plans.customers_sql import (
    CLEAN_USER_EVENTS,
    parse_timestamp_sql,
    is_positive_sql,
)
from larder.plans.demand_sql import SERIES_ELIGIBILITY, WEEKLY_DEMAND

DISTINCT_STATUSES = """
    SELECT 'food_orders' AS source, status, count(*) AS row_count FROM food_orders GROUP BY status
    UNION ALL SELECT 'order_items', status, count(*) FROM order_items GROUP BY status
"""

STAGE_COUNTS = f"""
    SELECT 'places' AS stage, count(*) AS row_count FROM places
    UNION ALL SELECT 'orders', count(*) FROM food_orders
    UNION ALL SELECT 'order_items', count(*) FROM order_items
    UNION ALL SELECT 'weekly_records', count(*) FROM ({WEEKLY_DEMAND})
    UNION ALL SELECT 'forecast_models', count(*) FROM ({SERIES_ELIGIBILITY}) WHERE eligible
    UNION ALL SELECT 'catalog_items', count(*) FROM catalog_items WHERE {is_positive_sql('price')}
    UNION ALL SELECT 'user_events', count(*) FROM ({CLEAN_USER_EVENTS})
    UNION ALL SELECT 'users', count(DISTINCT user_id) FROM ({CLEAN_USER_EVENTS})
"""

_DUPLICATE_ID_COUNT = "count(id) - count(DISTINCT id)"


def _count_violations_sql(condition: str) -> str:
    return f"count(*) - count(*) FILTER ({condition})"


def _count_duplicate_rows_sql(table: str) -> str:
    return f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


_QUALITY_CHECKS = [
    ("places", "repeated_id", _DUPLICATE_ID_COUNT),
    ("food_orders", "repeated_id", _DUPLICATE_ID_COUNT),
    ("food_orders", "null_created", _count_violations_sql("created IS NOT NULL")),
    (
        "food_orders",
        "unknown_place",
        _count_violations_sql("place_id IN (SELECT id FROM places)"),
    ),
    ("order_items", "repeated_row", _count_duplicate_rows_sql("order_items")),
    ("order_items", "null_item", _count_violations_sql("item_id IS NOT NULL")),
    (
        "order_items",
        "unknown_order",
        _count_violations_sql("order_id IN (SELECT id FROM food_orders)"),
    ),
    ("catalog_items", "repeated_id", _DUPLICATE_ID_COUNT),
    ("catalog_items", "bad_price", _count_violations_sql(is_positive_sql("price"))),
    (
        "catalog_items",
        "bad_time",
        _count_violations_sql(f"{parse_timestamp_sql('availabletime')} IS NOT NULL"),
    ),
    ("user_events", "repeated_row", _count_duplicate_rows_sql("user_events")),
    ("user_events", "null_visitor", _count_violations_sql("visitorid IS NOT NULL")),
    (
        "user_events",
        "unknown_item",
        _count_violations_sql("item_id IN (SELECT id FROM catalog_items)"),
    ),
    (
        "user_events",
        "bad_price",
        _count_violations_sql(is_positive_sql("originalprice")),
    ),
    ("user_events", "bad_quantity", _count_violations_sql(is_positive_sql("quantity"))),
    (
        "user_events",
        "bad_time",
        _count_violations_sql(f"{parse_timestamp_sql('eventtime')} IS NOT NULL"),
    ),
]

SOURCE_QUALITY_AUDIT = "\nUNION ALL ".join(
    f"SELECT '{table}' AS source, '{issue}' AS issue, {count_sql} AS row_count FROM {table}"
    for table, issue, count_sql in _QUALITY_CHECKS
)
