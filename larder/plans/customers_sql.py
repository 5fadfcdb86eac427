"""The results of :mod:`larder.plans.customers` in DuckDB SQL."""


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if malformed."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""make_timestamp(epoch_us(TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{datetime_pattern}(Z|[+-]\d\d(:?\d\d)?)') THEN {expr}
        WHEN regexp_full_match({expr}, '{datetime_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN {expr} || 'T00:00:00Z'
    END AS TIMESTAMPTZ)))"""


def is_positive_sql(expr: str) -> str:
    """Return a SQL predicate that checks for a positive number; null and NaN evaluate to false."""
    return f"coalesce({expr} > 0 AND NOT isnan({expr}), false)"


IS_VALID_EVENT = f"{is_positive_sql('originalprice')} AND {is_positive_sql('quantity')}"

CLEAN_USER_EVENTS = f"""
    SELECT visitorid AS user_id, item_id, quantity, originalprice,
           quantity * originalprice AS total_spent, {parse_timestamp_sql('eventtime')} AS event_time,
           coalesce(age_group, 'Unknown') AS age_group, coalesce(area, 'Unknown') AS area,
           coalesce(gender, 'Unknown') AS gender, coalesce(country, 'Unknown') AS country,
           coalesce(orders_count, 0) AS orders_count
    FROM user_events
    WHERE {IS_VALID_EVENT}
"""

USER_PROFILES = f"""
    SELECT user_id, age_group, area, gender, country, orders_count,
           sum(total_spent) OVER (PARTITION BY user_id) AS total_spent
    FROM ({CLEAN_USER_EVENTS})
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY event_time NULLS LAST, age_group, area, gender, country, orders_count
    ) = 1
"""

MERGED_USER_PROFILES = f"""
    WITH batched AS (
        SELECT user_id, CASE WHEN event_time >= TIMESTAMP '2024-12-01' THEN 1
                             WHEN event_time >= TIMESTAMP '2024-01-01' THEN 0
                             ELSE 2 END AS batch
        FROM ({CLEAN_USER_EVENTS})
    ),
    spans AS (
        SELECT user_id, min(batch) AS first_batch, max(batch) AS last_batch
        FROM batched
        GROUP BY user_id
    )
    SELECT * FROM ({USER_PROFILES}) JOIN spans USING (user_id)
"""

USER_ITEM_PURCHASES = f"""
    SELECT user_id, item_id, CAST(sum(quantity) AS BIGINT) AS total_purchases
    FROM ({CLEAN_USER_EVENTS})
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_id, item_id
"""

_UNPIVOT_DEMOGRAPHICS = """
    unnest(['age_group', 'area', 'gender', 'country']) AS feature,
    unnest([age_group, area, gender, country]) AS label
"""

LABEL_DICTIONARIES = f"""
    SELECT feature, label,
           CAST(row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS INTEGER) AS code,
           count(*) AS event_count
    FROM (SELECT {_UNPIVOT_DEMOGRAPHICS} FROM ({CLEAN_USER_EVENTS}))
    GROUP BY feature, label
"""

# Dense feature matrix in long format: one row per customer and feature, including zeros.
_FEATURE_MATRIX = f"""
    WITH profiles AS ({USER_PROFILES}),
    bought AS ({USER_ITEM_PURCHASES}),
    given AS (
        SELECT user_id, feature, CAST(code AS DOUBLE) AS amount
        FROM (SELECT user_id, {_UNPIVOT_DEMOGRAPHICS} FROM profiles)
        JOIN ({LABEL_DICTIONARIES}) USING (feature, label)
        UNION ALL SELECT user_id, 'orders_count', orders_count FROM profiles
        UNION ALL SELECT user_id, 'total_spent', total_spent FROM profiles
        UNION ALL SELECT user_id, 'item_' || item_id, total_purchases FROM bought
    ),
    layout AS (
        SELECT user_id, list_concat(
            ['age_group', 'area', 'gender', 'country', 'orders_count', 'total_spent'],
            (SELECT list('item_' || item_id ORDER BY item_id)
             FROM (SELECT DISTINCT item_id FROM bought))
        ) AS features
        FROM profiles
    ),
    slots AS (
        SELECT user_id, unnest(features) AS feature,
               CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS feature_index
        FROM layout
    )
    SELECT user_id, feature_index, feature, if(isfinite(amount), amount, 0) AS amount
    FROM slots LEFT JOIN given USING (user_id, feature)
"""

USER_FEATURE_VECTORS = f"""
    SELECT user_id, CAST(count(*) AS INTEGER) AS vector_size,
           coalesce(list(feature_index ORDER BY feature_index) FILTER (amount <> 0), [])
               AS positions,
           coalesce(list(amount ORDER BY feature_index) FILTER (amount <> 0), []) AS amounts
    FROM ({_FEATURE_MATRIX})
    GROUP BY user_id
"""

FEATURE_SCALER = f"""
    SELECT feature_index, feature, favg(amount) AS mean_value,
           if(min(amount) = max(amount), 0, stddev_pop(amount)) AS std_value,
           count(*) FILTER (amount <> 0) AS nonzero_users
    FROM ({_FEATURE_MATRIX})
    GROUP BY feature_index, feature
"""

STANDARDIZED_FEATURES = f"""
    WITH scores AS (
        SELECT user_id, feature, if(std_value = 0, 0, (amount - mean_value) / std_value) AS z
        FROM ({_FEATURE_MATRIX}) JOIN ({FEATURE_SCALER}) USING (feature)
    )
    SELECT user_id,
           max(z) FILTER (feature = 'age_group') AS z_age_group,
           max(z) FILTER (feature = 'area') AS z_area,
           max(z) FILTER (feature = 'gender') AS z_gender,
           max(z) FILTER (feature = 'country') AS z_country,
           max(z) FILTER (feature = 'orders_count') AS z_orders_count,
           max(z) FILTER (feature = 'total_spent') AS z_total_spent,
           fsum(z * z) AS squared_norm
    FROM scores
    GROUP BY user_id
"""

ITEM_SALES = f"""
    SELECT item_id, CAST(sum(quantity) AS BIGINT) AS total_purchases,
           count(DISTINCT user_id) AS unique_users,
           CAST(0.7 * sum(quantity) + 0.3 * count(DISTINCT user_id) AS DOUBLE) AS popularity_score
    FROM ({CLEAN_USER_EVENTS})
    WHERE item_id IS NOT NULL
    GROUP BY item_id
"""

ITEM_DETAILS = f"""
    SELECT c.id AS item_id, title, price, currencycode,
           CASE WHEN available_hour BETWEEN 5 AND 11 THEN 'Morning'
                WHEN available_hour BETWEEN 12 AND 17 THEN 'Afternoon'
                WHEN available_hour BETWEEN 18 AND 23 THEN 'Evening'
                WHEN available_hour BETWEEN 0 AND 4 THEN 'Night'
                ELSE 'Unknown' END AS time_of_day,
           coalesce(total_purchases, 0) AS total_purchases,
           coalesce(unique_users, 0) AS unique_users
    FROM (SELECT *, hour({parse_timestamp_sql('availabletime')}) AS available_hour FROM catalog_items) c
    LEFT JOIN ({ITEM_SALES}) s ON s.item_id = c.id
    WHERE {is_positive_sql('price')}
"""

ITEM_POPULARITY = f"""
    SELECT *,
           CAST(row_number() OVER (ORDER BY popularity_score DESC, item_id) AS INTEGER)
               AS overall_rank,
           EXISTS (FROM catalog_items WHERE id = item_id AND {is_positive_sql('price')}) AS in_catalog
    FROM ({ITEM_SALES})
"""

_TIMED_EVENTS = f"""
    SELECT *, {parse_timestamp_sql('eventtime')} AS event_time,
           if(isnan(originalprice), NULL, originalprice) AS price
    FROM user_events
"""

_ACTIVITY_AGGREGATES = """
    count(DISTINCT item_id) AS unique_items_purchased,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(quantity * price) AS total_spent,
    avg(price) AS avg_item_price, max(event_time) AS last_purchase_date
"""

RECENT_USER_ACTIVITY = f"""
    WITH recent AS (
        SELECT visitorid, {_ACTIVITY_AGGREGATES},
               max(struct_pack(
                   event_time,
                   age_group := coalesce(age_group, 'Unknown'), area := coalesce(area, 'Unknown'),
                   gender := coalesce(gender, 'Unknown'), country := coalesce(country, 'Unknown'),
                   total_orders := coalesce(orders_count, 0)
               )) AS latest
        FROM ({_TIMED_EVENTS})
        WHERE event_time >= TIMESTAMP '2024-12-12 12:00:00'
        GROUP BY visitorid
    )
    SELECT visitorid AS user_id, unique_items_purchased, total_quantity, total_spent,
           avg_item_price, last_purchase_date,
           latest.age_group, latest.area, latest.gender, latest.country, latest.total_orders,
           latest IS NOT NULL AS data_available,
           if(latest IS NULL, 'No recent activity found for this customer', NULL) AS message
    FROM (SELECT DISTINCT visitorid FROM user_events WHERE visitorid IS NOT NULL)
    LEFT JOIN recent USING (visitorid)
"""

ACTIVITY_AT_REQUEST_TIME = f"""
    SELECT request_id, customer_id, count(event_time) > 0 AS data_available, {_ACTIVITY_AGGREGATES}
    FROM (SELECT *, make_timestamp(epoch_us(received)) AS asked FROM recommendation_requests)
    LEFT JOIN ({_TIMED_EVENTS})
      ON visitorid = customer_id AND event_time BETWEEN asked - INTERVAL 720 HOUR AND asked
    GROUP BY request_id, customer_id
"""
