"""Monthly rollup of the stored marts for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    col,
    expr,
    lag,
    struct,
    trunc,
    try_divide,
    when,
)


def build_monthly_report(totals_df: DataFrame) -> DataFrame:
    """Compute totals, share of the mart and month-over-month growth per mart, month and label.

    Duplicate rows from reruns are deduplicated by keeping the largest per day and label. Daily
    means cover only the days present in the mart, so a missed run does not look like a decline.
    """
    month_window = Window.partitionBy("mart", "month_start")
    label_window = Window.partitionBy("mart", "label").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(label_window) == add_months(
        "month_start", -1
    )
    previous_mean = when(is_consecutive_month, lag("daily_mean").over(label_window))
    return (
        totals_df.groupBy("mart", "load_date", "label")
        .agg(F.max(struct("row_count", "amount")).alias("day"))
        .groupBy("mart", trunc("load_date", "month").alias("month_start"), "label")
        .agg(
            F.sum("day.row_count").alias("row_count"),
            F.sum("day.amount").alias("amount"),
            expr("bit_or(shiftleft(1L, dayofmonth(load_date))) AS day_bits"),
        )
        .withColumn("mart_days", bit_count(bit_or("day_bits").over(month_window)))
        .withColumn("daily_mean", col("row_count") / col("mart_days"))
        .withColumn(
            "share", try_divide("row_count", F.sum("row_count").over(month_window))
        )
        .withColumn("month_ratio", try_divide("daily_mean", previous_mean))
        .drop("day_bits")
    )
