"""Time-based train/holdout split of sessions, so models are evaluated on unseen dates."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tidemart.functions.times import utc_date, utc_midnight
from tidemart.operators.days import get_latest_date, utc_today

HOLDOUT_DAYS = 14


def get_holdout_start(sessions: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the start of the `days`-day window ending on the latest session's UTC date.

    The window ends today if there is no such date.
    """
    end_date = get_latest_date(sessions, utc_date("session_start")) or utc_today()
    return end_date - timedelta(days=days - 1)


def starts_before(cutoff: date) -> Column:
    """Return a predicate for sessions that start before the UTC date `cutoff`."""
    return col("session_start") < utc_midnight(lit(cutoff))
