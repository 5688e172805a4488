"""DuckDB reference queries for the lake plans."""

from tidemart.plans.shared_sql import (
    CAST_TO_TEXT,
    CURRENT_VERSIONS,
    IS_EMPTY_ROW,
    HAS_SESSION_KEY,
    LATEST_CHANGES,
    SESSION_COLUMNS,
    SESSIONS,
    SESSION_VALUE_COLUMNS,
    CAST_TO_TYPED,
    date_spine_sql,
)

_NON_NULL_COUNT = """((session_start IS NOT NULL)::INT + (session_end IS NOT NULL)::INT
              + (purchase_amount IS NOT NULL)::INT)"""

LAST_DAY_ROWS = """
    SELECT * FROM lake_sessions WHERE event_date = (SELECT max(event_date) FROM lake_sessions)
"""

TYPED_VIEW = f"""
    SELECT {SESSION_COLUMNS}, event_date, filled - {_NON_NULL_COUNT} AS unreadable
    FROM (SELECT * {CAST_TO_TYPED} FROM (SELECT *, {_NON_NULL_COUNT} AS filled FROM lake_sessions))
"""

LOAD_AUDIT = f"""
    WITH judged AS (
        SELECT event_date AS day,
               CASE WHEN {IS_EMPTY_ROW} THEN 'empty'
                    WHEN row_number() OVER (PARTITION BY {SESSION_COLUMNS}, event_date) > 1 THEN 'doubled'
                    WHEN event_date = min(event_date) OVER (PARTITION BY {SESSION_COLUMNS}) THEN 'new'
                    ELSE 'replayed' END AS kind
        FROM lake_sessions)
    SELECT day AS event_date, count(kind) AS total_rows,
           count(*) FILTER (kind = 'empty') AS empty_rows,
           count(*) FILTER (kind = 'new') AS new_rows,
           count(*) FILTER (kind = 'replayed') AS replayed_rows,
           count(*) FILTER (kind = 'doubled') AS doubled_rows
    FROM {date_spine_sql("lake_sessions", "event_date")} LEFT JOIN judged USING (day) GROUP BY ALL
"""

LATE_ARRIVALS = f"""
    WITH keys AS (
        SELECT min(session_start)::DATE AS session_date,
               (min(event_date) - session_date)::INT AS days_late
        FROM (SELECT * {CAST_TO_TYPED} FROM lake_sessions)
        WHERE {HAS_SESSION_KEY} AND session_start IS NOT NULL GROUP BY user_id, session_id)
    SELECT session_date, days_late, count(*) AS sessions, max(share) AS share_landed
    FROM (SELECT *, cume_dist() OVER (PARTITION BY session_date ORDER BY days_late) AS share
          FROM keys)
    GROUP BY ALL
"""

COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT *, count(value) OVER (PARTITION BY event_date, column_name, value) AS frequency
        FROM (SELECT * REPLACE (user_id::VARCHAR AS user_id) FROM lake_sessions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN ({SESSION_COLUMNS})))
    SELECT event_date, column_name, count(*) AS total_rows, count(*) - count(value) AS null_values,
           count(*) FILTER (value = '') AS empty_values, count(DISTINCT value) AS distinct_values,
           max(length(value))::INT AS max_length,
           first(value ORDER BY frequency DESC, value) AS top_value, max(frequency) AS top_count
    FROM cells GROUP BY ALL
"""

RECONCILIATION = f"""
    WITH source AS (SELECT user_id, session_id, struct_pack({SESSION_VALUE_COLUMNS}) AS truth FROM {SESSIONS}),
    landed AS (SELECT user_id, session_id, struct_pack({SESSION_VALUE_COLUMNS}) AS copy, event_date
               FROM (SELECT * {CAST_TO_TYPED} FROM lake_sessions) WHERE {HAS_SESSION_KEY})
    SELECT user_id, session_id,
           CASE WHEN count(event_date) = 0 THEN 'missing_in_lake'
                WHEN count(truth) = 0 THEN 'not_in_source' ELSE 'differs' END AS finding,
           count(event_date) AS lake_rows, max(event_date) AS last_landed
    FROM source FULL JOIN landed USING (user_id, session_id)
    GROUP BY 1, 2 HAVING bool_and(truth IS DISTINCT FROM copy)
"""

DISTINCT_ROWS = f"""
    SELECT {SESSION_COLUMNS}, min(event_date) AS event_date, count(*) AS copies
    FROM lake_sessions WHERE NOT {IS_EMPTY_ROW} GROUP BY ALL
"""

CURRENT_SESSIONS = f"""
    SELECT {SESSION_COLUMNS}, session_start::DATE AS session_date, event_date AS first_landed
    FROM (SELECT * {CAST_TO_TYPED} FROM {CURRENT_VERSIONS})
"""

PURGE_COUNTS = f"""
    SELECT event_date, count(*) AS rows_before, count(op) AS rows_removed,
           count(*) - count(op) AS rows_after
    FROM lake_sessions
    LEFT JOIN (FROM {LATEST_CHANGES} WHERE op = 'd') USING (user_id, session_id)
    GROUP BY ALL
"""

ROWS_AFTER_ERASURE = "FROM lake_sessions ANTI JOIN erasure_requests USING (user_id)"

REPAIRED_ROWS = f"""
    SELECT * {CAST_TO_TEXT}, (SELECT max(event_date) + 1 FROM lake_sessions) AS event_date
    FROM (SELECT {SESSION_COLUMNS} FROM {SESSIONS}
          EXCEPT SELECT {SESSION_COLUMNS} FROM (SELECT * {CAST_TO_TYPED} FROM lake_sessions))
"""
