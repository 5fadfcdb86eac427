"""The results of :mod:`larder.plans.demand` as plain joins in DuckDB SQL."""

_ORDER_TIME = "make_timestamp(o.created * 1000000)"
_MONDAY = f"CAST(date_trunc('week', {_ORDER_TIME}) AS DATE)"
_SUNDAY_WEEK = f"strftime({_ORDER_TIME}, '%Y-W%U')"
_IS_RECENT = f"l.status = 'Fulfilled' AND {_ORDER_TIME} >= TIMESTAMP '2024-12-14'"

_LINES_AT_KNOWN_PLACES = """
    order_items l JOIN food_orders o ON l.order_id = o.id JOIN places p ON o.place_id = p.id
    WHERE l.item_id IS NOT NULL AND o.created IS NOT NULL
"""
_LINES_AT_ANY_PLACE = """
    order_items l JOIN food_orders o ON l.order_id = o.id
    WHERE l.item_id IS NOT NULL AND o.place_id IS NOT NULL
"""

ENRICHED_ORDER_LINES = f"""
    SELECT o.id AS id_order, {_ORDER_TIME} AS created_order, o.status AS status_order, o.place_id,
           l.id AS id_item, make_timestamp(l.created * 1000000) AS created_item,
           l.status AS status_item, l.title, l.item_id,
           p.title AS title_place, p.latitude, p.longitude
    FROM order_items l JOIN food_orders o ON l.order_id = o.id JOIN places p ON o.place_id = p.id
"""

WEEKLY_DEMAND = f"""
    SELECT o.place_id, l.item_id, {_MONDAY} AS week_starting, count(*) AS total_orders
    FROM {_LINES_AT_KNOWN_PLACES}
    GROUP BY ALL
"""

WEEKLY_FULFILLED_DEMAND = f"""
    SELECT o.place_id, l.item_id, {_MONDAY} AS week_starting, count(*) AS total_orders,
           count(*) FILTER (l.status = 'Fulfilled') AS fulfilled_orders,
           count(*) FILTER (l.status = 'Fulfilled') / count(*) AS fulfilled_share
    FROM {_LINES_AT_KNOWN_PLACES}
    GROUP BY ALL
"""

WEEKLY_DEMAND_AFTER_CUTOFF = f"""
    SELECT * FROM ({WEEKLY_DEMAND}) WHERE week_starting > DATE '2022-05-01'
"""

MERGED_WEEKLY_DEMAND = f"""
    WITH batched AS (
        SELECT o.place_id, l.item_id, {_MONDAY} AS week_starting,
               CASE WHEN l.created >= epoch(DATE '2025-01-01') THEN 2
                    WHEN l.created >= epoch(DATE '2024-12-01') THEN 1
                    ELSE 0 END AS batch
        FROM {_LINES_AT_KNOWN_PLACES}
    )
    SELECT place_id, item_id, week_starting, count(*) AS total_orders,
           min(batch) AS first_batch, max(batch) AS last_batch
    FROM batched
    GROUP BY ALL
"""


def _build_panel_sql(week_starts_sql: str) -> str:
    return f"""
        WITH weekly AS ({WEEKLY_DEMAND}),
        series AS (
            SELECT place_id, item_id, (SELECT {week_starts_sql} FROM weekly) AS mondays
            FROM (SELECT DISTINCT place_id, item_id FROM weekly)
        ),
        cells AS (
            SELECT place_id, item_id, CAST(unnest(mondays) AS DATE) AS week_starting,
                   CAST(generate_subscripts(mondays, 1) - 1 AS INTEGER) AS t
            FROM series
        )
        SELECT place_id, item_id, week_starting, t, coalesce(total_orders, 0) AS total_orders
        FROM cells LEFT JOIN weekly USING (place_id, item_id, week_starting)
    """


DEMAND_PANEL = _build_panel_sql("list_sort(list(DISTINCT week_starting))")

DEMAND_PANEL_FULL_CALENDAR = _build_panel_sql(
    "generate_series(min(week_starting), max(week_starting), INTERVAL 7 DAY)"
)

SERIES_ELIGIBILITY = f"""
    SELECT place_id, item_id, CAST(count(*) AS INTEGER) AS nonzero_weeks,
           min(week_starting) AS first_week, max(week_starting) AS last_week,
           CAST(sum(total_orders) AS BIGINT) AS total_orders, count(*) >= 20 AS eligible
    FROM ({WEEKLY_DEMAND})
    GROUP BY place_id, item_id
"""

REQUESTED_SERIES_HISTORY = f"""
    SELECT place_id, item_id, list(week_starting ORDER BY t) AS weeks,
           list(total_orders ORDER BY t) AS total_orders
    FROM ({DEMAND_PANEL}) SEMI JOIN forecast_requests USING (place_id, item_id)
    GROUP BY place_id, item_id
"""

DEMAND_BY_INSTANT = f"""
    SELECT o.place_id, l.item_id, {_ORDER_TIME} AS ordered_at, count(*) AS line_count
    FROM {_LINES_AT_ANY_PLACE} AND {_IS_RECENT}
    GROUP BY ALL
"""

RECENT_WEEKLY_DEMAND = f"""
    SELECT o.place_id, l.item_id, CAST(year({_ORDER_TIME}) AS INTEGER) AS order_year,
           CAST(strftime({_ORDER_TIME}, '%U') AS INTEGER) AS week_number,
           {_SUNDAY_WEEK} AS week_label,
           count(*) AS weekly_orders, count(DISTINCT o.created) AS order_instants
    FROM {_LINES_AT_ANY_PLACE} AND {_IS_RECENT}
    GROUP BY ALL
"""

_LATEST_WEEK = """
    coalesce(arg_max(lines, week), 0) AS current_weekly_orders,
    coalesce(max(week), 'No recent data') AS latest_week,
    max(week) IS NOT NULL AS data_available
"""

CURRENT_WEEKLY_DEMAND = f"""
    WITH weeks AS (
        SELECT o.place_id, l.item_id, CASE WHEN {_IS_RECENT} THEN {_SUNDAY_WEEK} END AS week,
               count(*) AS lines
        FROM {_LINES_AT_ANY_PLACE}
        GROUP BY ALL
    )
    SELECT place_id, item_id, {_LATEST_WEEK} FROM weeks GROUP BY place_id, item_id
"""

DEMAND_AT_REQUEST_TIME = f"""
    WITH sold AS (
        SELECT o.place_id, l.item_id, {_ORDER_TIME} AS ordered, {_SUNDAY_WEEK} AS week
        FROM {_LINES_AT_ANY_PLACE} AND l.status = 'Fulfilled'
    ),
    asked AS (
        SELECT request_id, place_id, item_id, make_timestamp(epoch_us(received)) AS received
        FROM forecast_requests
        WHERE place_id <> 0 AND item_id <> 0
    ),
    weeks AS (
        SELECT r.request_id, r.place_id, r.item_id, s.week, count(*) AS lines
        FROM asked r LEFT JOIN sold s
          ON s.place_id = r.place_id AND s.item_id = r.item_id
         AND s.ordered BETWEEN date_trunc('day', r.received) - INTERVAL 28 DAY AND r.received
        GROUP BY ALL
    )
    SELECT request_id, place_id, item_id, {_LATEST_WEEK}
    FROM weeks
    GROUP BY request_id, place_id, item_id
"""
