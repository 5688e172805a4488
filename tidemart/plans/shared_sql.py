"""Shared DuckDB SQL fragments for parsing strings, decoding CDC messages and aggregating marts."""

from tidemart.domain import PRICE_FACTORS
from tidemart.schemas import SESSION_FIELDS, SESSION_VALUE_FIELDS

SESSION_COLUMNS = ", ".join(SESSION_FIELDS)
SESSION_VALUE_COLUMNS = ", ".join(SESSION_VALUE_FIELDS)
HAS_SESSION_KEY = "user_id IS NOT NULL AND session_id IS NOT NULL"
IS_EMPTY_ROW = "(" + " AND ".join(f"{name} IS NULL" for name in SESSION_FIELDS) + ")"
USER_SESSION_WINDOW = "PARTITION BY user_id ORDER BY session_start, session_id"

_PRICE_FACTOR_CASES = " ".join(
    f"WHEN '{name}' THEN {factor}" for name, factor in PRICE_FACTORS.items()
)
PRICE_FACTOR_EXPR = f"CASE name_link {_PRICE_FACTOR_CASES} END"


def utc_timestamp_sql(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"{utc_timestamp_sql(timestamp_expr)}::DATE"


def parse_amount_sql(expr: str) -> str:
    """Return SQL that parses a string as a decimal amount, or NULL if it is invalid."""
    pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DECIMAL(18, 2)), NULL)"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or NULL if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return utc_timestamp_sql(
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"
    )


def date_spine_sql(table: str, date_expr: str) -> str:
    """Return a subquery with one row per day from the minimum to the maximum `date_expr` in `table`."""
    return f"""(SELECT unnest(generate_series(min({date_expr}), max({date_expr}), INTERVAL 1 DAY))::DATE AS day
                FROM {table})"""


def mart_totals_sql(source_query: str, sign: str = "1") -> str:
    """Return SQL that aggregates the four marts from a query of string session fields and `event_date`."""
    label_columns = {
        "device": "device",
        "action": "action_type",
        "traffic": "traffic_source",
    }
    count_marts_sql = "".join(
        f" UNION ALL SELECT '{mart}', event_date, {label_column}, sum({sign})::BIGINT, NULL"
        " FROM counted_rows GROUP BY 2, 3"
        for mart, label_column in label_columns.items()
    )
    return f"""
        WITH counted_rows AS MATERIALIZED ({source_query})
        SELECT 'purchases' AS mart, event_date AS load_date, name_link AS label,
               sum(if(purchase_amount IS NULL, 0, {sign}))::BIGINT AS row_count,
               coalesce(sum({parse_amount_sql("purchase_amount")} * {sign}), 0)::DOUBLE AS amount
        FROM counted_rows WHERE name_link IS NOT NULL GROUP BY 2, 3 {count_marts_sql}"""


def _json_integer_sql(path: str) -> str:
    is_integer = f"json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"if({is_integer}, try_cast(doc ->> '{path}' AS BIGINT), NULL)"


def _json_image_sql(path: str) -> str:
    string_fields = ", ".join(
        f"{name} := (doc ->> '{path}.{name}')" for name in SESSION_FIELDS[1:]
    )
    struct_expr = f"struct_pack(user_id := {_json_integer_sql(path + '.user_id')}, {string_fields})"
    return f"if(json_type(doc, '{path}') = 'OBJECT', {struct_expr}, NULL)"


_UTC_TIME_COLUMNS = f"{utc_timestamp_sql('session_start')} AS session_start, {utc_timestamp_sql('session_end')} AS session_end"

SESSIONS = f"(SELECT * REPLACE ({_UTC_TIME_COLUMNS}) FROM action_users)"
BATCHES = f"(SELECT * REPLACE ({_UTC_TIME_COLUMNS}) FROM session_batches)"

CAST_TO_TYPED = f"""REPLACE ({parse_timestamp_sql("session_start")} AS session_start,
                     {parse_timestamp_sql("session_end")} AS session_end,
                     {parse_amount_sql("purchase_amount")} AS purchase_amount)"""

CAST_TO_TEXT = """REPLACE (strftime(session_start, '%Y-%m-%dT%H:%M:%S.%fZ') AS session_start,
                      strftime(session_end, '%Y-%m-%dT%H:%M:%S.%fZ') AS session_end,
                      purchase_amount::VARCHAR AS purchase_amount)"""

MESSAGES = f"""(
    WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM change_log),
    documents AS MATERIALIZED (SELECT *, if(json_valid(text), text, NULL) AS doc FROM texts)
    SELECT msg_partition, msg_offset, {utc_timestamp_sql("msg_time")} AS msg_time, msg_key, msg_value, doc,
           {utc_date_sql("msg_time")} AS msg_date,
           doc ->> '$.payload.op' AS op,
           {_json_integer_sql("$.payload.source.lsn")} AS lsn,
           {_json_integer_sql("$.payload.source.ts_ms")} AS committed_ms,
           {_json_image_sql("$.payload.before")} AS old,
           {_json_image_sql("$.payload.after")} AS new
    FROM documents)"""

LANDED = f"(SELECT msg_partition, msg_offset, msg_time, msg_date, op, doc, new.* FROM {MESSAGES})"

DELIVERIES = f"""(
    SELECT *, row_number() OVER (PARTITION BY user_id, session_id, lsn
                                 ORDER BY msg_partition, msg_offset) = 1 AS is_first
    FROM (SELECT *, if(op = 'd', old.user_id, new.user_id) AS user_id,
                    if(op = 'd', old.session_id, new.session_id) AS session_id
          FROM {MESSAGES})
    WHERE op IN ('c', 'r', 'u', 'd') AND lsn IS NOT NULL AND {HAS_SESSION_KEY})"""

CHANGES = f"(SELECT * FROM {DELIVERIES} WHERE is_first)"

LATEST_CHANGES = f"""(
    SELECT *, count(*) OVER (PARTITION BY user_id, session_id) AS changes FROM {CHANGES}
    QUALIFY lsn = max(lsn) OVER (PARTITION BY user_id, session_id))"""

AFTER_IMAGE_VALUES = ", ".join(f"new.{name} AS {name}" for name in SESSION_VALUE_FIELDS)

_ORDER_BY_VALUES_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in SESSION_VALUE_FIELDS
)

CURRENT_VERSIONS = f"""(
    SELECT {SESSION_COLUMNS}, min(appeared) OVER same_key AS event_date
    FROM (SELECT {SESSION_COLUMNS}, min(event_date) AS appeared FROM lake_sessions WHERE {HAS_SESSION_KEY} GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY user_id, session_id)
    QUALIFY row_number() OVER (same_key ORDER BY appeared DESC, {_ORDER_BY_VALUES_DESC}) = 1)"""
