"""DuckDB reference queries for the landing plans."""

from tidemart.plans.shared_sql import (
    CAST_TO_TEXT,
    HAS_SESSION_KEY,
    LANDED,
    SESSION_COLUMNS,
    SESSIONS,
    utc_date_sql,
    utc_timestamp_sql,
)
from tidemart.plans.staging_sql import ACCEPTED_ROWS, SESSIONS_WITHIN_LIMITS

_LAST_DAY = f"(SELECT max({utc_date_sql('msg_time')}) FROM change_log)"

SNAPSHOT_FIELDS = f"SELECT 'r' AS op, * {CAST_TO_TEXT} FROM {SESSIONS}"

SNAPSHOT_AFTER_LOAD = f"""
    SELECT 'r' AS op, 1::BIGINT AS lsn, * {CAST_TO_TEXT}
    FROM ({SESSIONS_WITHIN_LIMITS} UNION ALL SELECT {SESSION_COLUMNS} FROM ({ACCEPTED_ROWS}))
"""

MESSAGES_SINCE_MIDNIGHT = f"""
    SELECT msg_partition, msg_offset, {utc_timestamp_sql("log.msg_time")} AS msg_time,
           try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
    FROM change_log AS log
    WHERE msg_offset >= (SELECT min(msg_offset) FROM change_log AS other
                         WHERE other.msg_partition = log.msg_partition
                           AND {utc_date_sql("other.msg_time")} = {_LAST_DAY})
"""

AFTER_IMAGES = f"SELECT {SESSION_COLUMNS} FROM {LANDED}"

LANDED_LOG = f"SELECT {SESSION_COLUMNS}, {_LAST_DAY} AS event_date FROM {LANDED}"

LANDED_EVENTS = "SELECT *, (SELECT max(ts)::DATE FROM events) AS event_date FROM events"

INCREMENTAL_RANGES = f"""
    SELECT event_date, msg_partition, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, count(*) AS landed_rows,
           count(*) FILTER ({HAS_SESSION_KEY}) AS keyed_rows
    FROM (SELECT *, min(msg_date) OVER (PARTITION BY msg_partition
                                        ORDER BY msg_offset DESC) AS event_date
          FROM {LANDED})
    GROUP BY ALL
"""

DAY_SIZES_AFTER_REPLACEMENT = f"""
    SELECT event_date, count(*) AS total_rows, count(*) FILTER ({HAS_SESSION_KEY}) AS keyed_rows,
           count(DISTINCT row(user_id, session_id)) FILTER ({HAS_SESSION_KEY}) AS sessions
    FROM (SELECT event_date, user_id, session_id FROM lake_sessions WHERE event_date != {_LAST_DAY}
          UNION ALL
          SELECT msg_date, user_id, session_id FROM {LANDED} WHERE msg_date = {_LAST_DAY})
    GROUP BY ALL
"""

WIDENED_LAKE = f"""
    SELECT {SESSION_COLUMNS}, doc ->> '$.payload.after.promo_code' AS promo_code,
           CASE WHEN json_type(doc, '$.payload.after.in_app') = 'BOOLEAN'
                THEN (doc ->> '$.payload.after.in_app') = 'true' END AS in_app,
           msg_date AS event_date
    FROM {LANDED}
    UNION ALL BY NAME FROM lake_sessions
"""
