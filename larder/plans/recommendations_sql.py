"""The results of :mod:`larder.plans.recommendations` that need no clustering, in DuckDB SQL."""

from larder.plans.customers_sql import (
    CLEAN_USER_EVENTS,
    IS_VALID_EVENT,
    ITEM_DETAILS,
    USER_ITEM_PURCHASES,
    USER_PROFILES,
)

DEMOGRAPHIC_ITEM_RANKING = f"""
    WITH sales AS (
        SELECT p.age_group, p.country, item_id, CAST(sum(quantity) AS BIGINT) AS total_purchases,
               count(DISTINCT user_id) AS unique_users,
               0.7 * sum(quantity) + 0.3 * count(DISTINCT user_id) AS score
        FROM ({CLEAN_USER_EVENTS}) JOIN ({USER_PROFILES}) p USING (user_id)
        WHERE item_id IS NOT NULL
        GROUP BY ALL
    ),
    described AS (
        SELECT item_id, title, price, time_of_day
        FROM ({ITEM_DETAILS})
        QUALIFY row_number() OVER (
            PARTITION BY item_id ORDER BY price, title NULLS LAST, time_of_day
        ) = 1
    )
    SELECT age_group, country,
           CAST(row_number() OVER (
               PARTITION BY age_group, country ORDER BY score DESC, item_id
           ) AS INTEGER) AS segment_rank,
           item_id, total_purchases, unique_users, CAST(score AS DOUBLE) AS popularity_score,
           coalesce(title, 'Food Item ' || item_id) AS title, coalesce(price, 0) AS price,
           coalesce(time_of_day, 'Any') AS time_of_day
    FROM sales LEFT JOIN described USING (item_id)
    QUALIFY segment_rank <= 10
"""

RECOMMENDATION_REQUEST_TRIAGE = f"""
    WITH parsed AS (
        SELECT request_id, customer_id,
               if(regexp_full_match(top_n, ' *[+-]?[0-9]+ *'), TRY_CAST(top_n AS DOUBLE), 3) AS n
        FROM recommendation_requests
    )
    SELECT request_id, customer_id, CAST(if(n < 1, NULL, least(n, 10)) AS INTEGER) AS top_n,
           CASE WHEN n < 1 THEN 'bad_top_n'
                WHEN NOT EXISTS (FROM user_events WHERE visitorid = customer_id) THEN 'never_seen'
                WHEN EXISTS (FROM user_events WHERE visitorid = customer_id AND {IS_VALID_EVENT})
                THEN 'ok'
                ELSE 'no_valid_purchase' END AS outcome
    FROM parsed
"""

RECOMMENDER_STORE_SUMMARY = f"""
    SELECT '20250111_120000' AS model_version, '2025-01-11T12:00:00' AS training_date,
           8 AS n_clusters, 42 AS random_state, 'recommendation_models/' AS model_path,
           (SELECT count(DISTINCT user_id) FROM ({CLEAN_USER_EVENTS})) AS total_users,
           (SELECT count(*) FROM ({ITEM_DETAILS})) AS total_items,
           ['cluster_recommendations', 'item_details', 'kmeans_model', 'label_encoders', 'scaler',
            'user_clusters'] AS components
"""

SIMILAR_DISHES = f"""
    WITH units AS (
        SELECT user_id, item_id, total_purchases
               / sqrt(sum(total_purchases ** 2) OVER (PARTITION BY item_id)) AS weight
        FROM ({USER_ITEM_PURCHASES})
    ),
    pairs AS (
        SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS shared_users,
               sum(a.weight * b.weight) AS similarity
        FROM units a JOIN units b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL
    ),
    titles AS (
        SELECT item_id AS similar_item_id, title
        FROM ({ITEM_DETAILS})
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY price, title NULLS LAST) = 1
    )
    SELECT item_id,
           CAST(row_number() OVER (
               PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id
           ) AS INTEGER) AS pick,
           similar_item_id, shared_users, similarity,
           coalesce(title, 'Food Item ' || similar_item_id) AS title
    FROM pairs LEFT JOIN titles USING (similar_item_id)
    QUALIFY pick <= 10
"""

LABEL_DRIFT = f"""
    WITH labelled AS (
        SELECT coalesce(event_time >= TIMESTAMP '2024-12-12 12:00:00', false) AS recent,
               unnest(['age_group', 'area', 'gender', 'country', 'item_id']) AS feature,
               unnest([age_group, area, gender, country,
                       coalesce(CAST(item_id AS VARCHAR), 'Unknown')]) AS label
        FROM ({CLEAN_USER_EVENTS})
    ),
    counts AS (
        SELECT feature, label, count(*) FILTER (NOT recent) AS history_events,
               count(*) FILTER (recent) AS recent_events
        FROM labelled
        GROUP BY ALL
    ),
    changes AS (
        SELECT *, history_events = 0 AS unseen,
               recent_events / nullif(sum(recent_events) OVER own, 0)
               - history_events / nullif(sum(history_events) OVER own, 0) AS share_change
        FROM counts
        WINDOW own AS (PARTITION BY feature)
    )
    SELECT *, sum(abs(share_change)) OVER (PARTITION BY feature) / 2 AS feature_drift FROM changes
"""
