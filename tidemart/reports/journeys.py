"""User journey reports: visits, session transitions and channel attribution."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tidemart.domain import CHANNELS, VISIT_INACTIVITY_GAP
from tidemart.functions.sessions import is_cart
from tidemart.functions.times import to_micros, micros_between
from tidemart.operators.ordered import OrderedGroups, highest, nearest_non_null, total
from tidemart.schemas import SESSION_ORDER
from tidemart.sources.workspace import materialize

_OTHER_CHANNEL = "other"
_START_STATE = "start"


def _group_sessions_by_user(sessions_df: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(sessions_df, ["user_id"], SESSION_ORDER)


def stitch_visits(
    sessions_df: DataFrame, pause: timedelta = VISIT_INACTIVITY_GAP
) -> DataFrame:
    """Merge each user's sessions into visits when they overlap or are at most `pause` apart."""
    user_sessions = _group_sessions_by_user(
        sessions_df.withColumn("session_end", greatest("session_start", "session_end"))
    )
    exceeds_gap = micros_between("busy_until", "session_start") > to_micros(pause)
    sort_key = struct(*SESSION_ORDER)
    return (
        user_sessions.looking_back(busy_until=highest(col("session_end")))
        .looking_back(pauses=total(exceeds_gap.cast("int")))
        .rows.withColumn(
            "visit_no", 1 + col("pauses") + zeroifnull(exceeds_gap.cast("int"))
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("session_start").alias("visit_start"),
            F.max("session_end").alias("visit_end"),
            count("*").alias("sessions"),
            count_distinct("name_link").alias("products"),
            min_by("traffic_source", sort_key).alias("entry_source"),
            max_by("action_type", sort_key).alias("exit_action"),
        )
    )


def count_transitions(sessions_df: DataFrame) -> DataFrame:
    """Count transitions between (product, action) pairs across users' consecutive sessions."""
    origin_columns = ["from_product", "from_action"]
    origin_window = Window.partitionBy(*origin_columns)
    return (
        _group_sessions_by_user(sessions_df)
        .looking_back(
            previous=nearest_non_null(struct("name_link", "action_type", "device"))
        )
        .rows.filter("previous IS NOT NULL")
        .selectExpr(
            "previous.name_link AS from_product",
            "previous.action_type AS from_action",
            "name_link AS to_product",
            "action_type AS to_action",
            "user_id",
            "device != previous.device AS switched",
        )
        .groupBy(*origin_columns, "to_product", "to_action")
        .agg(
            count("*").alias("transitions"),
            count_distinct("user_id").alias("users"),
            count_if("switched").alias("device_switches"),
        )
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(origin_window)
        )
    )


def compute_touch_attribution(
    sessions_df: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute add-to-cart events to channels using first-touch, last-touch and linear models.

    A cart's touchpoints are its own session and the user's sessions since their previous cart,
    limited to the `lookback` window.
    """
    sort_key = struct(*SESSION_ORDER)
    current_cart = when(is_cart(), sort_key)
    channel_touches_df = (
        _group_sessions_by_user(sessions_df)
        .looking_ahead(next_cart=nearest_non_null(current_cart))
        .rows.withColumn("cart", coalesce(current_cart, "next_cart"))
        .filter(
            micros_between("session_start", "cart.session_start") <= to_micros(lookback)
        )
        .groupBy("user_id", col("cart.session_id").alias("cart_id"), "traffic_source")
        .agg(
            count("*").alias("touches"),
            F.min(sort_key).alias("earliest"),
            bool_or(is_cart()).alias("is_last"),
        )
    )
    # Each window partition has one row per channel, regardless of the number of touchpoints.
    cart_window = Window.partitionBy("user_id", "cart_id")
    credits_df = channel_touches_df.select(
        "traffic_source",
        "is_last",
        (col("earliest") == F.min("earliest").over(cart_window)).alias("is_first"),
        (col("touches") / F.sum("touches").over(cart_window)).alias("credit"),
    )
    return credits_df.groupBy("traffic_source").agg(
        count_if("is_first").alias("first_touch"),
        count_if("is_last").alias("last_touch"),
        F.sum("credit").alias("linear_credit"),
    )


def compute_markov_attribution(sessions_df: DataFrame) -> DataFrame:
    """Compute each channel's removal effect in a Markov chain of user journeys.

    A journey converts at an add-to-cart event or drops off after the user's last session. Spark
    counts the transitions among the start state and seven channel states. There are at most 56
    distinct transitions, so the linear system is solved directly on the driver.
    """
    source = col("traffic_source")
    states_df = sessions_df.select(
        "user_id",
        *SESSION_ORDER,
        when(source.isin(*CHANNELS), source).otherwise(_OTHER_CHANNEL).alias("channel"),
        is_cart().alias("converts"),
    )
    transitions_df = materialize(
        _group_sessions_by_user(states_df)
        .looking_back(
            origin=nearest_non_null(expr(f"if(converts, '{_START_STATE}', channel)"))
        )
        .rows.fillna({"origin": _START_STATE})
        .groupBy("origin", "channel")
        .agg(count("*").alias("moves"), count_if("converts").alias("conversions")),
        "channel-moves",
    )
    transitions = transitions_df.collect()
    probability_map_args = [
        lit(item)
        for channel in (*CHANNELS, _OTHER_CHANNEL)
        for item in (channel, _conversion_probability(transitions, without=channel))
    ]
    retained_ratio = try_divide("p_without", lit(_conversion_probability(transitions)))
    return (
        transitions_df.groupBy("channel")
        .agg(F.sum("moves").alias("touches"))
        .withColumn(
            "p_without",
            try_element_at(create_map(*probability_map_args), col("channel")),
        )
        .withColumn("removal_effect", 1 - retained_ratio)
    )


def _conversion_probability(
    transitions: Sequence[Row], without: str | None = None
) -> float:
    """Return the start state's conversion probability, treating channel `without` as a drop-off."""
    states = [_START_STATE, *CHANNELS, _OTHER_CHANNEL]
    transition_counts = np.zeros((len(states), len(states)))
    conversions = np.zeros(len(states))
    outgoing_counts = np.zeros(len(states))
    for row in transitions:
        from_idx = states.index(row.origin)
        to_idx = states.index(row.channel)
        transition_counts[from_idx, to_idx] = 0 if row.channel == without else row.moves
        conversions[to_idx] += row.conversions
        outgoing_counts[to_idx] += row.moves
        if row.origin == _START_STATE:
            outgoing_counts[from_idx] += row.moves
    return float(
        np.linalg.solve(
            np.diag(np.maximum(outgoing_counts, 1)) - transition_counts, conversions
        )[0]
    )
