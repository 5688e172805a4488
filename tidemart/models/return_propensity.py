"""Predict the probability that a known user returns within two weeks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, datediff, expr, isnull, lit, when

from tidemart.functions.times import utc_date
from tidemart.models.holdout import HOLDOUT_DAYS, starts_before
from tidemart.models.logistic import train_logistic, with_probability
from tidemart.sources.files import Location

HORIZON = timedelta(days=HOLDOUT_DAYS)

# Aggregates over a user's active days; `age` is the number of days before the prediction date.
_FEATURES = {
    "log_sessions": "ln(sum(sessions))",
    "log_active_days": "ln(count(age))",
    "log_days_away": "ln(min(age))",
    "log_days_known": "ln(max(age))",
    "log_recent_days": "ln(1 + sum(pow(0.5, age / 14)))",
}


def train(sessions: DataFrame, cutoff: date, model: Location) -> None:
    """Train with labels from the two weeks before `cutoff` and features from earlier sessions."""
    train_logistic(
        _build_features(sessions, cutoff - HORIZON), list(_FEATURES), "returned", model
    )


def score(sessions: DataFrame, cutoff: date, model: Location) -> DataFrame:
    """Return the `returned` label and predicted probability for each user seen before `cutoff`."""
    scored = with_probability(_build_features(sessions, cutoff), model)
    return scored.select("user_id", "past_sessions", "returned", "probability")


def _build_features(sessions: DataFrame, day: date) -> DataFrame:
    """Build features and a two-week return label as of `day` for each user seen before it."""
    age = when(starts_before(day), datediff(lit(day), utc_date("session_start")))
    return (
        sessions.filter(starts_before(day + HORIZON))
        .withColumn("age", age)
        .groupBy("user_id", "age")
        .agg(count("age").alias("sessions"))
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("past_sessions"),
            bool_or(isnull("age")).alias("returned"),
            *[
                F.round(expr(feature), 1).alias(name)
                for name, feature in _FEATURES.items()
            ],
        )
        .filter("past_sessions > 0")
    )
