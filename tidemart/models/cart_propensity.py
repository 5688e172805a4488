"""Add-to-cart propensity model for product sessions.

Features cover the session's channel, device, product and duration, plus the user's session
history. No feature uses any session's action or amount.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit, rint, struct

from tidemart.functions.sessions import is_cart, duration_micros
from tidemart.functions.times import micros_between
from tidemart.models.holdout import starts_before
from tidemart.models.logistic import train_logistic, with_probability
from tidemart.operators.ordered import OrderedGroups, nearest_non_null, total
from tidemart.schemas import SESSION_KEY, SESSION_ORDER
from tidemart.sources.files import Location

_FEATURES = {
    "channel": "traffic_source",
    "device": "device",
    "product": "name_link",
    "log_minutes": "ln(1 + minutes)",
    "minutes": "minutes",
    "follows_closely": "double(pause_minutes <= 45)",
    "same_product": "double(name_link = previous.name_link)",
    "log_earlier_sessions": "rint(ln(1 + least(earlier_sessions, 100)))",
    "is_heavy_user": "double(earlier_sessions >= 100)",
}


def train(sessions: DataFrame, cutoff: date, model: Location) -> None:
    """Train on the product sessions that start before `cutoff` and save the model."""
    examples = _build_features(sessions.filter(starts_before(cutoff)))
    train_logistic(examples, list(_FEATURES), "carted", model)


def score(sessions: DataFrame, cutoff: date, model: Location) -> DataFrame:
    """Return the label and predicted probability of product sessions from `cutoff` onward."""
    holdout_df = _build_features(sessions).filter(~starts_before(cutoff))
    return with_probability(holdout_df, model).select(
        *SESSION_KEY, "carted", "probability"
    )


def _build_features(sessions: DataFrame) -> DataFrame:
    micros_per_minute = 60e6
    minutes = rint(duration_micros() / micros_per_minute)
    return (
        OrderedGroups.of(sessions, ["user_id"], SESSION_ORDER)
        .looking_back(
            previous=nearest_non_null(struct("session_start", "name_link")),
            earlier_sessions=total(lit(1)),
        )
        .rows.filter("name_link IS NOT NULL")
        .withColumns(
            {
                # Clamp to 0-20 minutes: other durations reflect clock errors, not engagement.
                "minutes": least(greatest(minutes, lit(0)), lit(20)),
                "pause_minutes": micros_between(
                    "previous.session_start", "session_start"
                )
                / micros_per_minute,
                "carted": is_cart(),
            }
        )
        .selectExpr(
            *SESSION_KEY,
            "session_start",
            "carted",
            *[f"{expr} AS {name}" for name, expr in _FEATURES.items()],
        )
    )
