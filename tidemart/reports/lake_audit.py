"""Data quality audits for the lake: completeness, duplication and source reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    char_length,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    posexplode,
    sort_array,
    when,
)

from tidemart.functions.sessions import has_key, is_empty, parse_typed_fields
from tidemart.functions.times import parse_instant, utc_date
from tidemart.operators.days import build_date_spine, span
from tidemart.schemas import SESSION_FIELDS, SESSION_KEY


def compute_daily_counts(lake_df: DataFrame) -> DataFrame:
    """Count total rows, rows with a complete session key and distinct sessions per day."""
    return (
        lake_df.groupBy("event_date", *SESSION_KEY)
        .count()
        .groupBy("event_date")
        .agg(
            F.sum("count").alias("total_rows"),
            _count_rows_where(has_key()).alias("keyed_rows"),
            count_if(has_key()).alias("sessions"),
        )
    )


def get_landed_ranges(lake_df: DataFrame) -> DataFrame:
    """Return the ingested offset range per day and log partition. Requires the position columns."""
    return lake_df.groupBy("event_date", "msg_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("landed_rows"),
        count_if(has_key()).alias("keyed_rows"),
    )


def audit_daily_loads(lake_df: DataFrame) -> DataFrame:
    """Count empty rows, new rows, replays from earlier days and same-day duplicates per calendar day."""
    daily_counts_df = lake_df.groupBy("event_date").agg(
        count("*").alias("total_rows"), count_if(is_empty()).alias("empty_rows")
    )
    # The collected set is bounded by the number of days, however many duplicates a row has.
    arrivals_df = (
        lake_df.filter(~is_empty())
        .groupBy(*SESSION_FIELDS)
        .agg(sort_array(collect_set("event_date")).alias("dates"))
        .select(posexplode("dates").alias("earlier_dates", "event_date"))
        .groupBy("event_date")
        .agg(
            expr("count_if(earlier_dates = 0) AS new_rows"),
            expr("count_if(earlier_dates > 0) AS replayed_rows"),
        )
    )
    return (
        build_date_spine(span(lake_df, "event_date"), "event_date")
        .join(daily_counts_df, "event_date", "left")
        .join(arrivals_df, "event_date", "left")
        .fillna(0)
        .withColumn(
            "doubled_rows", expr("total_rows - empty_rows - new_rows - replayed_rows")
        )
    )


def compute_late_arrivals(lake_df: DataFrame) -> DataFrame:
    """Count sessions by session date and arrival delay in days, with the cumulative share ingested."""
    date_window = Window.partitionBy("session_date")
    cumulative_sessions = F.sum("sessions").over(date_window.orderBy("days_late"))
    return (
        lake_df.filter(has_key())
        .withColumn("day", utc_date(parse_instant(col("session_start"))))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("day").alias("session_date"),
            expr("min(event_date) FILTER (WHERE day IS NOT NULL) AS first_landed"),
        )
        .filter("session_date IS NOT NULL")
        .groupBy(
            "session_date", datediff("first_landed", "session_date").alias("days_late")
        )
        .agg(count("*").alias("sessions"))
        .withColumn(
            "share_landed", cumulative_sessions / F.sum("sessions").over(date_window)
        )
    )


def profile_columns(lake_df: DataFrame) -> DataFrame:
    """Profile each session column per day: null, empty and distinct counts, maximum length and mode."""
    string_columns = [col(name).cast("string").alias(name) for name in SESSION_FIELDS]
    mode_expr = (
        "min(struct(-`count` AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        lake_df.unpivot("event_date", string_columns, "column_name", "value")
        .groupBy("event_date", "column_name", "value")
        .count()
        .groupBy("event_date", "column_name")
        .agg(
            F.sum("count").alias("total_rows"),
            _count_rows_where(isnull("value")).alias("null_values"),
            _count_rows_where(expr("value = ''")).alias("empty_values"),
            count("value").alias("distinct_values"),
            F.max(char_length("value")).alias("max_length"),
            expr(mode_expr).alias("top"),
        )
        .selectExpr(
            "*", "top.value AS top_value", "coalesce(-top.rarity, 0) AS top_count"
        )
        .drop("top")
    )


def reconcile(sessions_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Find sessions missing from either the lake or the source, or with no matching lake version.

    The tables are unioned and aggregated instead of joined, so a key's duplicates and versions
    are partially aggregated before being shuffled to a single task.
    """
    typed_lake_df = lake_df.filter(has_key()).withColumns(parse_typed_fields())
    versions_df = (
        typed_lake_df.unionByName(sessions_df, allowMissingColumns=True)
        .groupBy(*SESSION_FIELDS)
        .agg(
            bool_or(isnull("event_date")).alias("is_source"),
            count("event_date").alias("copies"),
            F.max("event_date").alias("last_landed"),
        )
    )
    finding_expr = """CASE WHEN sum(copies) = 0 THEN 'missing_in_lake'
                      WHEN NOT bool_or(is_source) THEN 'not_in_source'
                      WHEN NOT bool_or(is_source AND copies > 0) THEN 'differs' END"""
    return (
        versions_df.groupBy(*SESSION_KEY)
        .agg(
            expr(finding_expr).alias("finding"),
            F.sum("copies").alias("lake_rows"),
            F.max("last_landed").alias("last_landed"),
        )
        .filter("finding IS NOT NULL")
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated `count` column over the groups that match `condition`."""
    return F.sum(when(condition, col("count")).otherwise(0))
