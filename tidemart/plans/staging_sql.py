"""DuckDB SQL equivalents of the staging plans."""

from tidemart.plans.shared_sql import (
    BATCHES,
    PRICE_FACTOR_EXPR,
    HAS_SESSION_KEY,
    SESSION_COLUMNS,
    SESSIONS,
)

_WITHIN_LIMITS = """length(session_id) <= 255 AND coalesce(length(traffic_source), 0) <= 100
           AND coalesce(length(device), 0) <= 100 AND coalesce(length(action_type), 0) <= 50"""

ACCEPTED_ROWS = f"""
    SELECT * FROM {BATCHES} ANTI JOIN action_users USING (user_id, session_id)
    WHERE {HAS_SESSION_KEY} AND session_start IS NOT NULL AND session_end IS NOT NULL AND {_WITHIN_LIMITS}
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY batch_date, row_no) = 1
"""

LOADED_SOURCE_TABLE = f"""
    SELECT {SESSION_COLUMNS} FROM {SESSIONS} UNION ALL SELECT {SESSION_COLUMNS} FROM ({ACCEPTED_ROWS})
"""

SESSIONS_WITHIN_LIMITS = (
    f"SELECT {SESSION_COLUMNS} FROM {SESSIONS} WHERE {_WITHIN_LIMITS}"
)

COLUMN_VIOLATIONS = """
    WITH checked AS (
        SELECT batch_date, row_no,
               user_id IS NULL AS user_id_null,
               session_id IS NULL AS session_id_null,
               session_start IS NULL AS session_start_null,
               session_end IS NULL AS session_end_null,
               coalesce(length(session_id), 0) > 255 AS session_id_length,
               coalesce(length(traffic_source), 0) > 100 AS traffic_source_length,
               coalesce(length(device), 0) > 100 AS device_length,
               coalesce(length(action_type), 0) > 50 AS action_type_length
        FROM session_batches)
    SELECT batch_date, rule, count(*) AS rows_checked, count(*) FILTER (broken) AS violations,
           min(row_no) FILTER (broken) AS first_row_no
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (batch_date, row_no)) INTO NAME rule VALUE broken)
    GROUP BY ALL
"""

KEY_CONFLICTS = f"""
    SELECT user_id, session_id, count(batch_date) AS batch_rows,
           count(*) > count(batch_date) AS in_source, count(DISTINCT row({SESSION_COLUMNS})) AS versions,
           min(batch_date) AS first_batch, max(batch_date) AS last_batch
    FROM (FROM session_batches UNION ALL BY NAME FROM action_users)
    WHERE {HAS_SESSION_KEY} GROUP BY ALL HAVING count(*) > 1
"""

RULE_VIOLATIONS = f"""
    WITH described AS (
        SELECT *, {PRICE_FACTOR_EXPR} AS factor,
               name_link IS NOT NULL AND coalesce(action_type = 'calculation', false) AS is_quote
        FROM {SESSIONS})
    SELECT * FROM (
        SELECT user_id, session_id, unnest([
            CASE WHEN name_link IS NOT NULL AND session_end < session_start + INTERVAL 16 SECOND
                 THEN 'short_with_product' END,
            CASE WHEN name_link IS NULL AND action_type IS DISTINCT FROM 'view'
                 THEN 'action_without_product' END,
            CASE WHEN purchase_amount IS NOT NULL AND NOT is_quote THEN 'amount_without_quote' END,
            CASE WHEN purchase_amount IS NULL AND is_quote THEN 'quote_without_amount' END,
            CASE WHEN name_link IS NOT NULL AND factor IS NULL THEN 'unknown_product' END,
            CASE WHEN is_quote AND purchase_amount NOT BETWEEN 500 * factor AND 10000 * factor
                 THEN 'amount_out_of_range' END]) AS rule
        FROM described)
    WHERE rule IS NOT NULL
"""
