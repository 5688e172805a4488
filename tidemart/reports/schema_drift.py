"""Schema drift detection: change message fields and types that differ from the declared schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, expr, map_keys, size
from pyspark.sql.types import MapType, StringType, VariantType

from tidemart.functions.flags import first_that_holds
from tidemart.operators.envelope import decode
from tidemart.schemas import SESSION_FIELDS, build_schema
from tidemart.session import using_settings
from tidemart.sources.workspace import materialize

_JSON_TYPE_EXPR = """
    CASE substring_index(schema_of_variant(value), '<', 1)
         WHEN 'STRING' THEN 'string'
         WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array'
         WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'VOID' THEN 'null'
         ELSE if(value IS NULL, 'null', 'number') END
"""

# Keep the last occurrence of a duplicate JSON key, consistent with lake ingestion.
_IS_LAST_OCCURRENCE_EXPR = (
    "NOT repeats OR NOT array_contains(slice(names, i + 2, size(names)), field_name)"
)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the count, time range and drift status of each after-image field and JSON type."""
    type_check_expr = (
        "json_type IN ('null', if(field_name = 'user_id', 'number', 'string'))"
    )
    status = first_that_holds(
        {
            "new_field": ~col("field_name").isin(SESSION_FIELDS),
            "ok": expr(type_check_expr),
        },
        otherwise="wrong_type",
    )
    field_stats = (
        decode(messages, build_schema(after=MapType(StringType(), VariantType())))
        .selectExpr("msg_time", "envelope.payload.after")
        .withColumn("names", map_keys("after"))
        .withColumn("repeats", size(array_distinct("names")) < size("names"))
        .selectExpr("*", "posexplode(after) AS (i, field_name, value)")
        .filter(_IS_LAST_OCCURRENCE_EXPR)
        .groupBy("field_name", expr(_JSON_TYPE_EXPR).alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
    # By default, a duplicate key in a nested object makes the entire after-image fail to parse.
    with using_settings(
        messages.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return materialize(field_stats, "fields-seen").withColumn("status", status)
