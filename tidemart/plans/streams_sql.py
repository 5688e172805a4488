"""DuckDB SQL queries for the final output of the streaming plans."""

from tidemart.plans.shared_sql import (
    DELIVERIES,
    PRICE_FACTOR_EXPR,
    LANDED,
    LATEST_CHANGES,
    AFTER_IMAGE_VALUES,
    SESSION_COLUMNS,
    SESSIONS,
    USER_SESSION_WINDOW,
    CAST_TO_TYPED,
    parse_amount_sql,
)

_CREATED_SESSIONS = f"""(FROM (SELECT * {CAST_TO_TYPED} FROM {LANDED} WHERE op = 'c')
                WHERE session_start IS NOT NULL)"""

STREAMED_LAKE = f"SELECT msg_partition, msg_offset, {SESSION_COLUMNS}, msg_date AS event_date FROM {LANDED}"

SOFT_DELETE_REPLICA = f"""
    SELECT user_id, session_id, {AFTER_IMAGE_VALUES}, lsn, op = 'd' AS is_deleted
    FROM (SELECT * REPLACE (if(op = 'd', NULL, new) AS new) FROM {LATEST_CHANGES})
"""

CHANGE_DELIVERIES = f"""
    SELECT user_id, session_id, lsn, op, msg_partition, msg_offset FROM {DELIVERIES}
"""

PRICE_ALERTS = f"""
    SELECT msg_partition, msg_offset, user_id, session_id, name_link,
           {parse_amount_sql("purchase_amount")} AS amount,
           CASE WHEN purchase_amount IS NULL THEN 'missing'
                WHEN amount IS NULL THEN 'unreadable'
                WHEN amount < 500 * factor THEN 'too_low'
                WHEN amount > 10000 * factor THEN 'too_high' END AS alert
    FROM (SELECT *, {PRICE_FACTOR_EXPR} AS factor FROM {LANDED})
    WHERE action_type = 'calculation' AND factor IS NOT NULL AND alert IS NOT NULL
"""

TRAFFIC_WINDOWS = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, session_start) - to_minutes(back) AS window_start,
           traffic_source, count(*) AS sessions,
           count(*) FILTER (action_type = 'calculation') AS calculations,
           count(*) FILTER (action_type = 'add to cart') AS carts
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {_CREATED_SESSIONS}) GROUP BY ALL
"""

CLOSED_DAYS = f"""
    SELECT session_start::DATE AS session_date, device,
           count(*) FILTER (msg_time < session_start::DATE + INTERVAL 26 HOUR) AS on_time,
           count(*) - on_time AS late
    FROM {_CREATED_SESSIONS} GROUP BY 1, 2
"""

BURSTS = f"""
    WITH marked AS (
        SELECT *, session_start > lag(session_start) OVER ({USER_SESSION_WINDOW}) + INTERVAL 30 MINUTE AS opens
        FROM {SESSIONS})
    SELECT user_id, min(session_start) AS first_start, max(session_start) AS last_start,
           count(*) AS sessions, count(*) FILTER (action_type = 'add to cart') AS carts,
           coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2) AS amount
    FROM (SELECT *, count(*) FILTER (opens) OVER ({USER_SESSION_WINDOW}) AS burst FROM marked)
    GROUP BY user_id, burst
"""

QUOTE_OUTCOMES = f"""
    SELECT user_id, session_id, name_link, session_start AS quote_start, purchase_amount,
           (SELECT min(cart.session_start) FROM {SESSIONS} AS cart
            WHERE cart.action_type = 'add to cart' AND cart.user_id = quote.user_id
              AND cart.name_link = quote.name_link AND cart.session_start > quote.session_start
              AND cart.session_start <= quote.session_start + INTERVAL 60 MINUTE) AS cart_start
    FROM {SESSIONS} AS quote WHERE action_type = 'calculation' AND name_link IS NOT NULL
"""
