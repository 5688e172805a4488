"""DuckDB reference queries for the mart plans."""

from tidemart.plans.analytics_sql import ROBOT_USERS
from tidemart.plans.shared_sql import (
    CURRENT_VERSIONS,
    HAS_SESSION_KEY,
    LANDED,
    parse_amount_sql,
    date_spine_sql,
    utc_date_sql,
    mart_totals_sql,
)
from tidemart.plans.staging_sql import ACCEPTED_ROWS

_COUNT_MART_TEMPLATE = """
    SELECT event_date AS load_date, {label}, count(*)::INT AS users_amount
    FROM lake_sessions GROUP BY ALL
"""

DEVICE_MART = _COUNT_MART_TEMPLATE.format(label="device")
ACTION_MART = _COUNT_MART_TEMPLATE.format(label="action_type")
TRAFFIC_MART = _COUNT_MART_TEMPLATE.format(label="traffic_source")

PURCHASES_MART = f"""
    SELECT event_date AS load_date, name_link AS name_product,
           count(purchase_amount)::INT AS product_count,
           coalesce(sum({parse_amount_sql("purchase_amount")}), 0)::DOUBLE AS product_amount
    FROM lake_sessions WHERE name_link IS NOT NULL GROUP BY ALL
"""

ALL_DAYS_TOTALS = mart_totals_sql("FROM lake_sessions")

TOTALS_WITHOUT_ROBOTS = mart_totals_sql(
    f"FROM lake_sessions ANTI JOIN (FROM ({ROBOT_USERS}) WHERE is_robot) USING (user_id)"
)

LAST_DAY_TOTALS = mart_totals_sql(
    "FROM lake_sessions WHERE event_date = (SELECT max(event_date) FROM lake_sessions)"
)

BACKFILLED_TOTALS = mart_totals_sql(f"FROM {CURRENT_VERSIONS}")

BATCH_TOTALS = mart_totals_sql(
    f"""SELECT batch_date AS event_date, * REPLACE (purchase_amount::VARCHAR AS purchase_amount)
        FROM ({ACCEPTED_ROWS})"""
)

_FILL_NULL_LABELS_TEMPLATE = """
    SELECT mart, load_date, coalesce(label, '') AS label, sum(row_count)::BIGINT AS row_count,
           sum(amount) AS amount
    FROM ({totals}) GROUP BY 1, 2, 3
"""

_STORED_TOTALS = """
    SELECT 'purchases' AS mart, load_date, name_product AS label,
           product_count::BIGINT AS row_count, product_amount AS amount FROM data_mart_purchases
    UNION ALL SELECT 'device', load_date, device, users_amount, NULL FROM data_mart_device
    UNION ALL SELECT 'action', load_date, action_type, users_amount, NULL FROM data_mart_acton
    UNION ALL SELECT 'traffic', load_date, traffic_source, users_amount, NULL FROM data_mart_traffic
"""

LABELLED_BATCH_TOTALS = _FILL_NULL_LABELS_TEMPLATE.format(totals=BATCH_TOTALS)

HISTORY_AND_LAKE_TOTALS = f"""
    {_STORED_TOTALS} UNION ALL {_FILL_NULL_LABELS_TEMPLATE.format(totals=ALL_DAYS_TOTALS)}
"""

MONTHLY_TOTALS = f"""
    WITH days AS (
        SELECT *, date_trunc('month', load_date)::DATE AS month_start FROM ({_STORED_TOTALS})
        QUALIFY row_number() OVER (PARTITION BY mart, load_date, label
                                   ORDER BY row_count DESC, amount DESC) = 1),
    whole AS (
        SELECT mart, month_start, count(DISTINCT load_date)::INT AS mart_days,
               sum(row_count) AS total
        FROM days GROUP BY 1, 2),
    months AS (
        SELECT mart, month_start, label, sum(row_count)::BIGINT AS row_count, sum(amount) AS amount,
               mart_days, sum(row_count) / mart_days AS daily_mean,
               sum(row_count) / nullif(total, 0) AS share
        FROM days JOIN whole USING (mart, month_start) GROUP BY 1, 2, 3, mart_days, total)
    SELECT this.*, this.daily_mean / nullif(previous.daily_mean, 0) AS month_ratio
    FROM months AS this LEFT JOIN months AS previous
      ON (this.mart, this.label) = (previous.mart, previous.label)
     AND this.month_start = previous.month_start + INTERVAL 1 MONTH
"""

MESSAGE_TOTALS = mart_totals_sql(f"SELECT msg_date AS event_date, * FROM {LANDED}")

REPLAYED_TOTALS = mart_totals_sql(
    f"""FROM (SELECT DISTINCT {utc_date_sql("msg_time")} AS event_date FROM change_log)
        JOIN {LANDED} ON msg_date BETWEEN event_date - 6 AND event_date"""
)

APPENDED_DEVICE_MART = f"FROM data_mart_device UNION ALL {DEVICE_MART}"

MONTHLY_TRAFFIC_MART = f"""
    SELECT strftime(load_date, '%Y%m')::INT AS load_month, *
    FROM (FROM data_mart_traffic UNION ALL {TRAFFIC_MART})
"""

REFRESHED_ACTION_MART = f"""
    FROM data_mart_acton WHERE load_date NOT IN (SELECT event_date FROM lake_sessions)
    UNION ALL {ACTION_MART}
"""

MART_CONSISTENCY = f"""
    WITH stored(mart, day, label, n) AS (
        SELECT 'device', load_date, device, users_amount FROM data_mart_device UNION ALL
        SELECT 'action', load_date, action_type, users_amount FROM data_mart_acton UNION ALL
        SELECT 'traffic', load_date, traffic_source, users_amount FROM data_mart_traffic UNION ALL
        SELECT 'purchase', load_date, name_product, product_count FROM data_mart_purchases UNION ALL
        SELECT NULL, event_date, NULL, 1 FROM lake_sessions)
    SELECT day AS load_date,
           (sum(n) FILTER (mart IS NULL))::BIGINT AS lake_rows,
           (sum(n) FILTER (mart = 'device'))::BIGINT AS device_total,
           (sum(n) FILTER (mart = 'action'))::BIGINT AS action_total,
           (sum(n) FILTER (mart = 'traffic'))::BIGINT AS traffic_total,
           (sum(n) FILTER (mart = 'purchase'))::BIGINT AS purchase_total,
           CASE WHEN count(mart) = 0 THEN 'missing'
                WHEN count(DISTINCT mart) < 4 THEN 'partial'
                WHEN count(DISTINCT mart || ':' || label) < count(mart) THEN 'doubled'
                WHEN device_total != action_total OR device_total != traffic_total
                     OR device_total != lake_rows THEN 'mismatch'
                ELSE 'ok' END AS status
    FROM {date_spine_sql("stored", "day")} LEFT JOIN stored USING (day)
    GROUP BY day
"""

OVERFLOWS = f"""
    SELECT event_date AS load_date, name_link AS name_product,
           coalesce(sum({parse_amount_sql("purchase_amount")}), 0)::DECIMAL(28, 2) AS true_amount,
           if(abs(true_amount) >= 100000000, 0, true_amount)::DECIMAL(10, 2) AS legacy_amount,
           abs(true_amount) >= 100000000 AS overflowed
    FROM lake_sessions WHERE name_link IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_COUNTS = f"""
    SELECT mart, event_date AS load_date, label, count(*) AS users_amount,
           count(DISTINCT row(user_id, session_id)) FILTER ({HAS_SESSION_KEY}) AS sessions,
           count(DISTINCT user_id) AS users
    FROM (SELECT *, unnest(['device', 'action', 'traffic']) AS mart,
                 unnest([device, action_type, traffic_source]) AS label
          FROM lake_sessions)
    GROUP BY ALL
"""
