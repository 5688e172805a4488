"""Data quality audits for the stored marts: consistency, decimal overflow and distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, size

from tidemart.functions.amounts import sum_amounts, parse_amount
from tidemart.functions.sessions import has_key
from tidemart.operators.days import build_date_spine, span
from tidemart.operators.marts import explode_by_mart
from tidemart.schemas import (
    ACTION_MART,
    COUNT_MARTS,
    DEVICE_MART,
    MARTS,
    PURCHASES_MART,
    SESSION_KEY,
    TRAFFIC_MART,
)
from tidemart.sources.workspace import materialize

_TOTAL_COLUMNS = {
    DEVICE_MART: "device_total",
    ACTION_MART: "action_total",
    TRAFFIC_MART: "traffic_total",
    PURCHASES_MART: "purchase_total",
}

_STATUS_EXPR = f"""
    CASE WHEN coalesce(marts, 0) = 0 THEN 'missing'
         WHEN marts < {len(MARTS)} THEN 'partial'
         WHEN is_doubled THEN 'doubled'
         WHEN least(lake_rows, device_total, action_total, traffic_total)
              < greatest(lake_rows, device_total, action_total, traffic_total) THEN 'mismatch'
         ELSE 'ok' END
"""


def audit_consistency(totals_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Classify each calendar day's marts as missing, partial, duplicated, mismatched or OK.

    `totals_df` holds the stored rows of all four marts in the totals schema.
    """
    total_columns = [
        expr(f"sum(row_count) FILTER (WHERE mart = '{mart.name}') AS {name}")
        for mart, name in _TOTAL_COLUMNS.items()
    ]
    mart_counts_df = (
        totals_df.groupBy("load_date", "mart", "label")
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("copies"))
        .groupBy("load_date")
        .agg(
            *total_columns,
            size(collect_set("mart")).alias("marts"),
            expr("max(copies) > 1 AS is_doubled"),
        )
    )
    lake_counts_df = lake_df.groupBy(col("event_date").alias("load_date")).agg(
        count("*").alias("lake_rows")
    )
    daily_counts_df = materialize(
        mart_counts_df.join(lake_counts_df, "load_date", "full"), "mart-days"
    )
    return (
        build_date_spine(span(daily_counts_df, "load_date"), "load_date")
        .join(daily_counts_df, "load_date", "left")
        .selectExpr(
            "load_date",
            "lake_rows",
            *_TOTAL_COLUMNS.values(),
            f"{_STATUS_EXPR} AS status",
        )
    )


def audit_overflows(lake_df: DataFrame) -> DataFrame:
    """Compare daily product totals with the legacy mart's decimal(10, 2) values, which are 0 on overflow."""
    return (
        lake_df.filter("name_link IS NOT NULL")
        .groupBy(
            col("event_date").alias("load_date"), col("name_link").alias("name_product")
        )
        .agg(sum_amounts(parse_amount(col("purchase_amount"))).alias("true_amount"))
        .withColumn("narrow", col("true_amount").try_cast("decimal(10, 2)"))
        .selectExpr(
            "load_date",
            "name_product",
            "true_amount",
            "coalesce(narrow, 0.00) AS legacy_amount",
            "narrow IS NULL AS overflowed",
        )
    )


def compute_distinct_counts(lake_df: DataFrame) -> DataFrame:
    """Compute the count marts with exact distinct session and user counts alongside the row counts."""
    label_columns = [mart.session_field for mart in COUNT_MARTS]
    group_keys = ["mart", "load_date", "label"]
    dated_df = lake_df.selectExpr(
        "event_date AS load_date", *SESSION_KEY, *label_columns
    )
    return (
        explode_by_mart(dated_df, COUNT_MARTS, ["load_date", *SESSION_KEY])
        .groupBy(*group_keys, *SESSION_KEY)
        .agg(count("*").alias("users_amount"))
        .groupBy(*group_keys, "user_id")
        .agg(
            F.sum("users_amount").alias("users_amount"),
            count_if(has_key()).alias("sessions"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("users_amount").alias("users_amount"),
            F.sum("sessions").alias("sessions"),
            count("user_id").alias("users"),
        )
    )
