"""Two-week forecast of daily sessions per channel and product.

Individual series are sparse and noisy, so the forecast is top-down: average site volume for the
weekday times the series' share of daily traffic. Both exclude outliers such as campaign days and
outages.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    weekday,
)

from tidemart.functions.times import utc_date
from tidemart.models.holdout import HOLDOUT_DAYS
from tidemart.sources.workspace import materialize

_SERIES_KEYS = ["traffic_source", "name_link"]
_HALF_LIFE_DAYS = 35

# A day is an outlier if its volume deviates from the weekday median by more than this fraction.
_OUTLIER_THRESHOLD = 0.35


def forecast_traffic(
    sessions: DataFrame, cutoff: date, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Forecast each series for `days` days from `cutoff` using earlier data, alongside actuals."""
    daily = materialize(
        sessions.dropna(subset=_SERIES_KEYS)
        .groupBy(*_SERIES_KEYS, utc_date("session_start").alias("session_date"))
        .agg(count("*").alias("sessions")),
        "daily-series",
    )
    history = daily.filter(col("session_date") < cutoff)
    baseline_days = _get_non_outlier_days(history, cutoff)
    volumes = baseline_days.groupBy("weekday").agg(
        expr("sum(weight * total) / sum(weight) AS volume")
    )
    weighted_total = baseline_days.agg(expr("sum(weight * total)")).scalar()
    shares = (
        history.join(baseline_days, "session_date", "left")
        .groupBy(*_SERIES_KEYS)
        .agg(expr("sum(weight * sessions) AS weighted"))
        .withColumn("share", try_divide("weighted", weighted_total))
    )
    horizon = sequence(lit(cutoff), lit(cutoff + timedelta(days=days - 1)))
    return (
        shares.withColumn("session_date", explode(horizon))
        .withColumn("weekday", weekday("session_date"))
        .join(volumes, "weekday", "left")
        .join(daily, [*_SERIES_KEYS, "session_date"], "left")
        .selectExpr(
            *_SERIES_KEYS, "session_date", "sessions", "share * volume AS forecast"
        )
        .fillna(0)
    )


def _get_non_outlier_days(history: DataFrame, cutoff: date) -> DataFrame:
    """Return the site-wide `total` for each non-outlier day, with a time-decay `weight`."""
    weekday_median = percentile_approx("total", 0.5).over(Window.partitionBy("weekday"))
    age_days = datediff(lit(cutoff), "session_date")
    return (
        history.groupBy("session_date", weekday("session_date").alias("weekday"))
        .agg(F.sum("sessions").alias("total"))
        .withColumns(
            {"usual": weekday_median, "weight": F.pow(0.5, age_days / _HALF_LIFE_DAYS)}
        )
        .filter(f"abs(total - usual) <= {_OUTLIER_THRESHOLD} * usual")
    )
