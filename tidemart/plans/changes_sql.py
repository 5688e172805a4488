"""DuckDB reference queries for the change log plans."""

from tidemart.plans.shared_sql import (
    CHANGES,
    DELIVERIES,
    LATEST_CHANGES,
    MESSAGES,
    AFTER_IMAGE_VALUES,
    SESSIONS,
    CAST_TO_TYPED,
    parse_amount_sql,
    mart_totals_sql,
    utc_timestamp_sql,
)
from tidemart.schemas import SESSION_FIELDS, SESSION_VALUE_FIELDS

MESSAGE_STATUSES = f"""
    SELECT msg_partition, msg_offset,
           CASE WHEN msg_value IS NULL THEN 'tombstone'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'broken'
                WHEN json_type(doc, '$.payload') IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
                WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
                WHEN image.user_id IS NULL OR image.session_id IS NULL THEN 'no_key'
                WHEN lsn IS NULL THEN 'no_position'
                ELSE 'ok' END AS status
    FROM (SELECT *, if(op = 'd', old, new) AS image FROM {MESSAGES})
"""

RECOVERED_CHANGES = f"""
    WITH bare AS MATERIALIZED (
        FROM change_log SEMI JOIN (FROM ({MESSAGE_STATUSES}) WHERE status = 'no_payload')
        USING (msg_partition, msg_offset))
    SELECT * FROM (
        WITH change_log AS (
            SELECT * REPLACE (encode('{{"payload":' || decode(msg_value) || '}}') AS msg_value)
            FROM bare)
        SELECT msg_partition, msg_offset, user_id, session_id, lsn, op FROM {DELIVERIES})
"""

LATEST_STATE = f"SELECT new.*, lsn, changes FROM {LATEST_CHANGES} WHERE op != 'd'"

_APPLY_LATEST_CHANGES = f"""
    SELECT * FROM {SESSIONS} ANTI JOIN last USING (user_id, session_id)
    UNION ALL SELECT * {CAST_TO_TYPED} FROM (SELECT new.* FROM last WHERE op != 'd')
"""

MERGED_REPLICA = f"WITH last AS MATERIALIZED {LATEST_CHANGES} {_APPLY_LATEST_CHANGES}"

TABLE_AT_LAST_MIDNIGHT = f"""
    WITH last AS MATERIALIZED (
        FROM {DELIVERIES}
        WHERE epoch_ms(committed_ms) < (SELECT max({utc_timestamp_sql("msg_time")})::DATE FROM change_log)
        QUALIFY row_number() OVER (PARTITION BY user_id, session_id
                                   ORDER BY lsn DESC, msg_partition, msg_offset) = 1)
    {_APPLY_LATEST_CHANGES}
"""

VERSION_HISTORY = f"""
    SELECT user_id, session_id, {AFTER_IMAGE_VALUES}, lsn,
           (count(*) FILTER (op != 'd') OVER in_order)::INT AS version_no,
           epoch_ms(committed_ms) AS valid_from,
           epoch_ms(lead(committed_ms) OVER in_order) AS valid_to,
           lead(lsn) OVER in_order AS next_lsn, lead(op) OVER in_order AS next_op,
           next_lsn IS NULL AS is_current
    FROM {CHANGES}
    WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY lsn)
    QUALIFY op != 'd'
"""

DAILY_BALANCES = f"""
    WITH dated AS MATERIALIZED (
        SELECT user_id, session_id, lsn, op, epoch_ms(committed_ms)::DATE AS day,
               new.name_link AS name_link, {parse_amount_sql("new.purchase_amount")} AS purchase_amount
        FROM {CHANGES} WHERE committed_ms IS NOT NULL),
    tables_by_day AS (
        SELECT * FROM (FROM dated UNION ALL BY NAME FROM action_users)
        JOIN (SELECT DISTINCT day AS as_of FROM dated) ON day IS NULL OR day <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, user_id, session_id
                                   ORDER BY lsn DESC NULLS LAST) = 1)
    SELECT as_of, name_link, count(*) AS sessions,
           coalesce(sum(purchase_amount), 0)::DECIMAL(28, 2) AS amount
    FROM tables_by_day WHERE op IS DISTINCT FROM 'd' GROUP BY ALL
"""

FIELD_CHANGES = f"""
    SELECT * FROM (
        SELECT user_id, session_id, lsn, unnest({SESSION_VALUE_FIELDS}) AS field_name,
               unnest([{", ".join(f"old.{name}" for name in SESSION_VALUE_FIELDS)}]) AS old_value,
               unnest([{", ".join(f"new.{name}" for name in SESSION_VALUE_FIELDS)}]) AS new_value
        FROM {CHANGES} WHERE op = 'u' AND old IS NOT NULL)
    WHERE old_value IS DISTINCT FROM new_value
"""

MART_DELTAS = mart_totals_sql(
    f"""WITH changes AS MATERIALIZED {CHANGES}
        SELECT msg_date AS event_date, 1 AS sign, new.* FROM changes WHERE op IN ('c', 'u')
        UNION ALL
        SELECT msg_date, -1, old.* FROM changes WHERE op IN ('u', 'd') AND old IS NOT NULL""",
    sign="sign",
)

COMPACTED_LOG = f"""
    SELECT msg_partition, msg_offset, sent AS msg_time, octet_length(msg_value)::INT AS value_bytes
    FROM (SELECT *, {utc_timestamp_sql("msg_time")} AS sent FROM change_log)
    QUALIFY msg_key IS NOT NULL
        AND msg_offset = max(msg_offset) OVER (PARTITION BY msg_partition, msg_key)
        AND (msg_value IS NOT NULL OR sent >= max(sent) OVER () - INTERVAL 24 HOUR)
"""

OFFSET_GAPS = f"""
    SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
           msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing,
           lag({utc_timestamp_sql("msg_time")}) OVER in_order AS time_before, {utc_timestamp_sql("msg_time")} AS time_after
    FROM change_log
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY missing > 0
"""

SEQUENCE_ERRORS = f"""
    WITH chained AS (
        SELECT *, lag(new) OVER in_order AS left_behind,
               coalesce(lag(op) OVER in_order != 'd', is_stored, false) AS live
        FROM {CHANGES}
        LEFT JOIN (SELECT user_id, session_id, true AS is_stored FROM action_users)
            USING (user_id, session_id)
        WINDOW in_order AS (PARTITION BY user_id, session_id ORDER BY lsn))
    SELECT user_id, session_id, lsn, op,
           CASE WHEN op = 'c' AND live THEN 'create_on_live'
                WHEN op IN ('u', 'd') AND NOT live THEN 'change_on_absent'
                WHEN op = 'u' AND old IS NULL THEN 'no_before'
                WHEN op IN ('u', 'd') AND left_behind IS NOT NULL
                     AND left_behind IS DISTINCT FROM old THEN 'before_mismatch' END AS problem
    FROM chained WHERE problem IS NOT NULL
"""

SCHEMA_DRIFT = f"""
    WITH members AS (
        SELECT msg_time, member.key AS field_name,
               CASE WHEN member.type = 'VARCHAR' THEN 'string'
                    WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                    ELSE lower(member.type) END AS json_type
        FROM (FROM {MESSAGES} WHERE new IS NOT NULL), json_each(doc, '$.payload.after') AS member)
    SELECT field_name, json_type, count(*) AS messages, min(msg_time) AS first_seen,
           max(msg_time) AS last_seen,
           CASE WHEN NOT list_contains({SESSION_FIELDS}, field_name) THEN 'new_field'
                WHEN json_type = 'null' THEN 'ok'
                WHEN json_type = 'number' AND field_name = 'user_id' THEN 'ok'
                WHEN json_type = 'string' AND field_name != 'user_id' THEN 'ok'
                ELSE 'wrong_type' END AS status
    FROM members GROUP BY field_name, json_type
"""

DELIVERY_HEALTH = f"""
    SELECT * EXCLUDE (lags), lags[(len(lags) * 50 + 99) // 100] AS lag_p50_ms,
           lags[(len(lags) * 99 + 99) // 100] AS lag_p99_ms, lags[len(lags)] AS lag_max_ms
    FROM (SELECT msg_partition, msg_date, count(*) FILTER (is_first) AS first_deliveries,
                 count(*) FILTER (NOT is_first) AS repeats,
                 list_sort(list(epoch_ms(date_trunc('millisecond', msg_time)) - committed_ms)
                           FILTER (is_first AND committed_ms IS NOT NULL)) AS lags
          FROM {DELIVERIES} GROUP BY ALL)
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE ends AS MATERIALIZED (
        SELECT DISTINCT lsn, session_id, op, user_id FROM {DELIVERIES} WHERE op IN ('c', 'd')),
    links AS MATERIALIZED (
        SELECT one.user_id, other.user_id AS partner
        FROM ends AS one JOIN ends AS other USING (lsn, session_id)
        WHERE one.op != other.op AND one.user_id != other.user_id),
    reachable AS (
        FROM links
        UNION SELECT reachable.user_id, links.partner
              FROM reachable JOIN links ON links.user_id = reachable.partner)
    SELECT user_id, min(partner) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""
