"""User reports: active users, cohort retention, RFM scores and bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    first,
    lag,
    lit,
    min_by,
    struct,
    unix_date,
    unix_micros,
)

from tidemart.functions.amounts import sum_amounts
from tidemart.functions.times import HOUR, to_micros, period_index, utc_date, utc_week
from tidemart.operators.days import build_date_spine, span
from tidemart.operators.joins import SideTable
from tidemart.operators.ordered import OrderedGroups, highest, total
from tidemart.operators.percentiles import exact_percentiles
from tidemart.schemas import SESSION_ORDER
from tidemart.sources.workspace import materialize

_ACTIVITY_WINDOWS = (1, 7, 30)
_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def count_active_users(sessions: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU, plus new and reactivated users, for each calendar day.

    Each rolling window counts a user on their first active day within it. That day can be
    identified from the gap since their previous activity, so users are pre-aggregated by day and
    gap before rows are exploded across the 30 windows containing that day.
    """
    session_date = utc_date("session_start")
    max_window_days = max(_ACTIVITY_WINDOWS)
    gap_days = datediff(
        "day", lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    users_by_gap = (
        sessions.select("user_id", session_date.alias("day"))
        .distinct()
        .withColumn("pause", gap_days)
        .groupBy(
            "day",
            expr(
                f"if(pause > {max_window_days}, {max_window_days + 1}, pause) AS pause"
            ),
        )
        .agg(count("*").alias("users"))
    )
    metric_rules = {
        **{
            f"users_{days}d": f"age < {days} AND (pause IS NULL OR age + pause >= {days})"
            for days in _ACTIVITY_WINDOWS
        },
        "new_users": "age = 0 AND pause IS NULL",
        "revived_users": f"age = 0 AND pause > {max_window_days}",
    }
    metrics = (
        users_by_gap.selectExpr(
            "*", f"explode(sequence(0, {max_window_days - 1})) AS age"
        )
        .groupBy(date_add("day", "age").alias("session_date"))
        .agg(
            *[
                expr(f"sum(if({rule}, users, 0)) AS {name}")
                for name, rule in metric_rules.items()
            ]
        )
    )
    date_spine = build_date_spine(span(sessions, session_date), "session_date")
    return date_spine.join(metrics, "session_date", "left").fillna(0)


def calculate_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention and amounts for cohorts defined by first week and traffic source."""
    # Both windows run on aggregated rows: one per user and week, then one per cohort and week.
    user_window = Window.partitionBy("user_id").orderBy("week")
    cohort_window = Window.partitionBy("cohort_week", "first_source").orderBy("week_no")
    return (
        sessions.groupBy("user_id", utc_week("session_start").alias("week"))
        .agg(
            min_by("traffic_source", struct(*SESSION_ORDER)).alias("opening_source"),
            F.sum("purchase_amount").alias("amount"),
        )
        .withColumns(
            {
                "cohort_week": first("week").over(user_window),
                "first_source": first("opening_source").over(user_window),
            }
        )
        .withColumn("week_no", expr("int(datediff(week, cohort_week) DIV 7)"))
        .groupBy("cohort_week", "first_source", "week_no")
        .agg(count("*").alias("active_users"), sum_amounts("amount").alias("amount"))
        .withColumn("cohort_users", first("active_users").over(cohort_window))
        .selectExpr(
            "cohort_week",
            "first_source",
            "week_no",
            "cohort_users",
            "active_users",
            "active_users / cohort_users AS retention",
            "amount",
        )
    )


def calculate_rfm_scores(sessions: DataFrame) -> DataFrame:
    """Score each user's recency, frequency and monetary value from 1 to 5 relative to all users.

    A value is strictly above at least k/5 of users if and only if it exceeds the k-th quintile,
    so four exact percentiles per measure replace a global ranking.
    """
    user_totals = materialize(
        sessions.groupBy("user_id").agg(
            unix_date(utc_date(F.max("session_start"))).alias("last_day"),
            count("*").alias("sessions"),
            sum_amounts("purchase_amount").alias("amount"),
        ),
        "user-totals",
    )
    measures = {"r_score": "last_day", "f_score": "sessions", "m_score": "amount"}
    unpivoted = user_totals.unpivot([], list(measures.values()), "measure", "value")
    quintiles = exact_percentiles(
        unpivoted, ["measure"], "value", {**_QUINTILES, "highest": 100}
    )
    thresholds = {row["measure"]: row.asDict() for row in quintiles.take(len(measures))}

    def get_threshold(measure: str, name: str) -> Column:
        return lit(thresholds.get(measure, {}).get(name))

    def compute_score(measure: str) -> Column:
        return 1 + sum(
            (col(measure) > get_threshold(measure, name)).cast("int")
            for name in _QUINTILES
        )

    return user_totals.select(
        "user_id",
        (get_threshold("last_day", "highest").cast("int") - col("last_day")).alias(
            "recency_days"
        ),
        "sessions",
        "amount",
        *[compute_score(measure).alias(name) for name, measure in measures.items()],
    )


def detect_bot_users(
    sessions: DataFrame, peak_limit: int = 20, active_hours_limit: int = 500
) -> DataFrame:
    """Return each user's peak 60-minute session count, distinct active hours and bot flag.

    A 60-minute window starting at t contains a session if t is in the hour ending at its start.
    A sweep line therefore adds 1 when that hour begins and subtracts 1 after the session start.
    The running total just before a start is the session count for the window beginning there.
    """
    steps = sessions.select(
        "user_id",
        unix_micros("session_start").alias("start"),
        period_index("session_start", HOUR).alias("start_hour"),
    ).selectExpr(
        "user_id",
        f"""stack(2, start - {to_micros(HOUR) - 1}, false, NULL, start, true, start_hour)
            AS (at, is_start, hour)""",
    )
    session_starts = (
        OrderedGroups.of(steps, ["user_id"], ["at", "is_start"])
        .looking_back(
            within=total(expr("if(is_start, -1, 1)")), last_hour=highest(col("hour"))
        )
        .rows.filter("is_start")
    )
    is_bot_expr = (
        f"peak_sessions >= {peak_limit:d} OR active_hours >= {active_hours_limit:d}"
    )
    return (
        session_starts.groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            expr("count_if(NOT hour <=> last_hour) AS active_hours"),
            F.max("within").alias("peak_sessions"),
            expr("timestamp_micros(min_by(at, struct(-`within`, at))) AS peak_start"),
        )
        .withColumn("is_robot", expr(is_bot_expr))
    )


def exclude_bot_users(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Filter out rows belonging to users identified as bots from `sessions`."""
    bot_users = SideTable.of(
        detect_bot_users(sessions).filter("is_robot").select("user_id"), "robots"
    )
    return bot_users.join_to(df, ["user_id"], "anti")
