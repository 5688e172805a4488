"""DuckDB reference queries for the dashboard plans."""

from tidemart.plans.shared_sql import SESSIONS, USER_SESSION_WINDOW, date_spine_sql

_DATE_SPINE = date_spine_sql(SESSIONS, "session_start::DATE")
_SESSIONS_WITH_MONTH = f"(SELECT *, date_trunc('month', session_start)::DATE AS session_month FROM {SESSIONS})"
_TOTAL_AMOUNT = "coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2)"
_QUOTES = (
    f"(FROM {SESSIONS} WHERE action_type = 'calculation' AND name_link IS NOT NULL)"
)
_CARTS = (
    f"(FROM {SESSIONS} WHERE action_type = 'add to cart' AND name_link IS NOT NULL)"
)

SEGMENT_CUBE = f"""
    SELECT session_month, grouping(traffic_source, device, name_link)::INT AS rolled_up,
           traffic_source, device, name_link, count(*) AS sessions,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (action_type = 'calculation') AS calculations,
           count(*) FILTER (action_type = 'add to cart') AS carts,
           carts / sessions AS cart_rate, {_TOTAL_AMOUNT} AS amount
    FROM {_SESSIONS_WITH_MONTH} GROUP BY session_month, CUBE (traffic_source, device, name_link)
"""

DURATION_PERCENTILES = """
    SELECT device, traffic_source, len(lengths) AS sessions,
           lengths[(sessions * 50 + 99) // 100] AS p50_us,
           lengths[(sessions * 90 + 99) // 100] AS p90_us,
           lengths[(sessions * 99 + 99) // 100] AS p99_us, bounce_rate
    FROM (SELECT device, traffic_source, list(us ORDER BY us) AS lengths,
                 avg((us < 16000000)::INT) AS bounce_rate
          FROM (SELECT *, epoch_us(session_end) - epoch_us(session_start) AS us FROM action_users)
          WHERE us >= 0 GROUP BY ALL)
"""

CONCURRENT_SESSIONS = f"""
    WITH hourly AS (
        SELECT *, unnest(range(date_trunc('hour', session_start), session_end,
                               INTERVAL 1 HOUR)) AS hour_start
        FROM {SESSIONS} WHERE session_end > session_start),
    levels AS (
        SELECT hour_start, moment, count(*) AS open_sessions,
               count(*) FILTER (session_start <= moment AND moment < session_end) AS level
        FROM (SELECT DISTINCT hour_start, greatest(hour_start, session_start) AS moment FROM hourly)
        JOIN hourly USING (hour_start) GROUP BY ALL)
    SELECT hour_start, open_sessions, level AS peak, moment AS peak_at FROM levels
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY level DESC, moment) = 1
"""

VOLUME_ANOMALIES = f"""
    WITH series AS (
        SELECT channel, day, count(user_id) AS sessions
        FROM (SELECT channel, unnest((SELECT list(day) FROM {_DATE_SPINE})) AS day
              FROM (SELECT DISTINCT traffic_source AS channel FROM action_users))
        LEFT JOIN {SESSIONS}
            ON traffic_source IS NOT DISTINCT FROM channel AND session_start::DATE = day
        GROUP BY ALL),
    compared AS (
        SELECT today.channel AS traffic_source, today.day AS session_date, today.sessions,
               median(earlier.sessions)::DOUBLE AS expected
        FROM series AS today JOIN series AS earlier
            ON today.channel IS NOT DISTINCT FROM earlier.channel
           AND today.day - earlier.day IN (7, 14, 21, 28)
        GROUP BY ALL HAVING count(*) = 4)
    SELECT *, CASE WHEN sessions > 2 * expected AND sessions - expected >= 10 THEN 'spike'
                   WHEN sessions < expected / 2 AND expected - sessions >= 10 THEN 'drop'
                   ELSE 'normal' END AS verdict
    FROM compared
"""

ACTIVE_USERS = f"""
    WITH active AS (
        SELECT *, lag(active_on) OVER (PARTITION BY user_id ORDER BY active_on) AS previous
        FROM (SELECT DISTINCT user_id, session_start::DATE AS active_on FROM {SESSIONS}))
    SELECT day AS session_date,
           count(DISTINCT user_id) FILTER (active_on = day) AS users_1d,
           count(DISTINCT user_id) FILTER (active_on > day - 7) AS users_7d,
           count(DISTINCT user_id) AS users_30d,
           count(*) FILTER (active_on = day AND previous IS NULL) AS new_users,
           count(*) FILTER (active_on = day AND previous < day - 30) AS revived_users
    FROM {_DATE_SPINE} LEFT JOIN active ON active_on BETWEEN day - 29 AND day GROUP BY ALL
"""

COHORT_RETENTION = f"""
    WITH placed AS (
        SELECT *, date_trunc('week', first(session_start) OVER ({USER_SESSION_WINDOW}))::DATE AS cohort_week,
               first(traffic_source) OVER ({USER_SESSION_WINDOW}) AS first_source
        FROM {SESSIONS}),
    sized AS (
        SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week, first_source) AS size
        FROM placed)
    SELECT cohort_week, first_source, ((session_start::DATE - cohort_week) // 7)::INT AS week_no,
           max(size) AS cohort_users, count(DISTINCT user_id) AS active_users,
           active_users / cohort_users AS retention, {_TOTAL_AMOUNT} AS amount
    FROM sized GROUP BY 1, 2, 3
"""

RFM_SCORES = f"""
    WITH users AS (
        SELECT user_id,
               (max(max(session_start)::DATE) OVER () - max(session_start)::DATE)::INT
                   AS recency_days,
               count(*) AS sessions, {_TOTAL_AMOUNT} AS amount, count(*) OVER () AS n
        FROM {SESSIONS} GROUP BY user_id)
    SELECT * EXCLUDE (n),
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY sessions) - 1) // n)::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // n)::INT AS m_score
    FROM users
"""

ROBOT_USERS = f"""
    SELECT user_id, count(*) AS sessions,
           count(DISTINCT date_trunc('hour', session_start)) AS active_hours,
           max(in_hour) AS peak_sessions,
           first(session_start ORDER BY in_hour DESC, session_start) AS peak_start,
           peak_sessions >= 20 OR active_hours >= 500 AS is_robot
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(session_start)
                                   RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
          FROM {SESSIONS})
    GROUP BY user_id
"""

AMOUNT_TREND = f"""
    WITH series AS (
        SELECT product AS name_link, day AS session_date, {_TOTAL_AMOUNT} AS amount
        FROM (SELECT name_link AS product, unnest((SELECT list(day) FROM {_DATE_SPINE})) AS day
              FROM (SELECT DISTINCT name_link FROM action_users WHERE name_link IS NOT NULL))
        LEFT JOIN {SESSIONS} ON name_link = product AND session_start::DATE = day
        GROUP BY product, day),
    summed AS (
        SELECT *, (sum(amount) OVER (PARTITION BY name_link ORDER BY session_date
                                     ROWS 6 PRECEDING))::DECIMAL(28, 2) AS amount_7d,
               (sum(amount) OVER (PARTITION BY name_link, date_trunc('month', session_date)
                                  ORDER BY session_date))::DECIMAL(28, 2) AS month_to_date
        FROM series)
    SELECT *, amount_7d / nullif(lag(amount_7d, 7) OVER (PARTITION BY name_link
                                                         ORDER BY session_date), 0) AS week_ratio
    FROM summed
"""

TOP_USERS = f"""
    SELECT session_month, name_link,
           (row_number() OVER (product ORDER BY amount DESC, user_id))::INT AS place,
           user_id, quotes, amount, amount / nullif(sum(amount) OVER product, 0) AS share
    FROM (SELECT session_month, name_link, user_id, count(*) AS quotes, {_TOTAL_AMOUNT} AS amount
          FROM {_SESSIONS_WITH_MONTH} WHERE name_link IS NOT NULL AND purchase_amount IS NOT NULL GROUP BY ALL)
    WINDOW product AS (PARTITION BY session_month, name_link)
    QUALIFY place <= 10
"""

FUNNEL = f"""
    WITH views AS (
        SELECT user_id, name_link, min(session_start) AS viewed_at FROM {SESSIONS}
        WHERE action_type = 'view' AND name_link IS NOT NULL GROUP BY ALL),
    quoted AS (
        SELECT views.*, min(session_start) FILTER (session_start > viewed_at) AS quoted_at
        FROM views LEFT JOIN {_QUOTES} USING (user_id, name_link) GROUP BY ALL),
    steps AS (
        SELECT quoted.*, min(session_start) FILTER (session_start > quoted_at) AS carted_at
        FROM quoted LEFT JOIN {_CARTS} USING (user_id, name_link) GROUP BY ALL)
    SELECT name_link, count(*) AS viewed,
           count(*) FILTER (quoted_at <= viewed_at + INTERVAL 168 HOUR) AS calculated,
           count(*) FILTER (carted_at <= viewed_at + INTERVAL 168 HOUR) AS carted,
           carted / viewed AS conversion
    FROM steps GROUP BY name_link
"""

ABANDONED_QUOTES = f"""
    WITH last AS (
        SELECT user_id, name_link, session_id, session_start, purchase_amount,
               count(*) OVER interest AS quotes, min(purchase_amount) OVER interest AS lowest_amount
        FROM {_QUOTES}
        WINDOW interest AS (PARTITION BY user_id, name_link)
        QUALIFY row_number() OVER (interest ORDER BY session_start DESC, session_id DESC) = 1)
    SELECT * FROM last
    WHERE session_start <= (SELECT max(session_start) FROM {SESSIONS}) - INTERVAL 168 HOUR
      AND NOT EXISTS (FROM {_CARTS} AS cart
                      WHERE cart.user_id = last.user_id AND cart.name_link = last.name_link
                        AND cart.session_start >= last.session_start)
"""

CART_VALUES = f"""
    WITH valued AS (
        SELECT cart.session_start::DATE AS session_date, cart.name_link, quote.purchase_amount
        FROM {_CARTS} AS cart LEFT JOIN {_QUOTES} AS quote
            ON quote.user_id = cart.user_id AND quote.name_link = cart.name_link
           AND quote.purchase_amount IS NOT NULL AND quote.session_start <= cart.session_start
           AND quote.session_start >= cart.session_start - INTERVAL 720 HOUR
        QUALIFY row_number() OVER (PARTITION BY cart.user_id, cart.session_id
                                   ORDER BY quote.session_start DESC, quote.session_id DESC) = 1)
    SELECT session_date, name_link, count(*) AS carts, count(purchase_amount) AS valued_carts,
           {_TOTAL_AMOUNT} AS cart_value
    FROM valued GROUP BY ALL
"""

AFFINITY = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY name_link) AS holders,
               count(DISTINCT user_id) OVER () AS n
        FROM (SELECT user_id, name_link FROM {_QUOTES}
              UNION SELECT user_id, name_link FROM {_CARTS}))
    SELECT one.name_link AS product, other.name_link AS other_product, count(*) AS users,
           users / one.n AS support, users / one.holders AS confidence,
           confidence / (other.holders / one.n) AS lift
    FROM items AS one JOIN items AS other USING (user_id)
    WHERE one.name_link != other.name_link
    GROUP BY 1, 2, one.n, one.holders, other.holders HAVING count(*) * 100 >= one.n
"""

VISITS = f"""
    WITH marked AS (
        SELECT *, greatest(session_start, session_end) AS ended,
               coalesce(session_start - INTERVAL 30 MINUTE > max(ended) OVER (
                   {USER_SESSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
        FROM {SESSIONS})
    SELECT user_id, visit_no, min(session_start) AS visit_start, max(ended) AS visit_end,
           count(*) AS sessions, count(DISTINCT name_link) AS products,
           first(traffic_source ORDER BY session_start, session_id) AS entry_source,
           last(action_type ORDER BY session_start, session_id) AS exit_action
    FROM (SELECT *, count(*) FILTER (opens) OVER ({USER_SESSION_WINDOW}) AS visit_no FROM marked)
    GROUP BY ALL
"""

TRANSITIONS = f"""
    WITH steps AS (
        SELECT user_id, name_link AS from_product, action_type AS from_action,
               lead(name_link) OVER timeline AS to_product,
               lead(action_type) OVER timeline AS to_action,
               lead(device) OVER timeline != device AS switched
        FROM action_users WINDOW timeline AS ({USER_SESSION_WINDOW})
        QUALIFY lead(session_id) OVER timeline IS NOT NULL)
    SELECT from_product, from_action, to_product, to_action, count(*) AS transitions,
           count(DISTINCT user_id) AS users, count(*) FILTER (switched) AS device_switches,
           count(*) / sum(count(*)) OVER (PARTITION BY from_product, from_action) AS share
    FROM steps GROUP BY 1, 2, 3, 4
"""

TOUCH_ATTRIBUTION = f"""
    WITH journeys AS (
        SELECT *, count(*) FILTER (action_type = 'add to cart') OVER (
            {USER_SESSION_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS carts_left
        FROM {SESSIONS}),
    touches AS (
        SELECT * FROM journeys WHERE carts_left > 0
        QUALIFY session_start >= max(session_start) OVER (PARTITION BY user_id, carts_left)
                                 - INTERVAL 720 HOUR)
    SELECT traffic_source, count(*) FILTER (place = 1) AS first_touch,
           count(*) FILTER (place = n) AS last_touch, sum(1 / n) AS linear_credit
    FROM (SELECT traffic_source, count(*) OVER journey AS n,
                 row_number() OVER (journey ORDER BY session_start, session_id) AS place
          FROM touches WINDOW journey AS (PARTITION BY user_id, carts_left))
    GROUP BY ALL
"""
