"""Traffic reports: segment metrics, session duration, concurrency and volume anomalies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    timestamp_micros,
    unix_micros,
)

from tidemart.domain import CALCULATION
from tidemart.functions.amounts import sum_amounts
from tidemart.functions.flags import first_that_holds
from tidemart.functions.sessions import has_action, is_bounce, is_cart, duration_micros
from tidemart.functions.times import (
    HOUR,
    to_micros,
    period_index,
    period_start,
    utc_date,
    utc_month,
)
from tidemart.operators.days import fill_missing_dates, span
from tidemart.operators.percentiles import exact_percentiles

# Maps each cube dimension to the bit it sets in the `rolled_up` grouping ID when rolled up.
_CUBE_DIMENSIONS = {"traffic_source": 4, "device": 2, "name_link": 1}

# Each hour is pre-aggregated in buckets, which hold at most ten million distinct timestamps each.
_SWEEP_BUCKET_DURATION = timedelta(seconds=10)


def build_segment_cube(sessions: DataFrame) -> DataFrame:
    """Build a cube of monthly metrics by traffic source, device and product, with subtotals.

    Sessions are aggregated to one row per user and segment, and one row per user is flagged in
    each group. This makes distinct user counts additive, so only segment totals are expanded to
    the eight grouping levels and no task has to track distinct users for every level.
    """
    per_user = sessions.groupBy(
        utc_month("session_start").alias("session_month"), *_CUBE_DIMENSIONS, "user_id"
    ).agg(
        count("*").alias("sessions"),
        count_if(has_action(CALCULATION)).alias("calculations"),
        count_if(is_cart()).alias("carts"),
        F.sum("purchase_amount").alias("amount"),
    )
    first_row_flags = {
        f"first_{level}": is_first
        for level, is_first in sorted(_build_first_user_row_flags().items())
    }
    user_counts = [
        count_if(col(name) & isnotnull("user_id")) for name in first_row_flags
    ]
    per_segment = (
        per_user.withColumns(first_row_flags)
        .groupBy("session_month", *_CUBE_DIMENSIONS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("sessions", "calculations", "carts", "amount")
            ],
            array(*user_counts).alias("users_by_level"),
        )
    )
    dimension_exprs = {
        name: expr(f"if(rolled_up & {bit} = 0, {name}, NULL)")
        for name, bit in _CUBE_DIMENSIONS.items()
    }
    return (
        per_segment.select(
            "*", posexplode("users_by_level").alias("rolled_up", "users")
        )
        .withColumns(dimension_exprs)
        .groupBy("session_month", "rolled_up", *_CUBE_DIMENSIONS)
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("users").alias("users"),
            F.sum("calculations").alias("calculations"),
            F.sum("carts").alias("carts"),
            (F.sum("carts") / F.sum("sessions")).alias("cart_rate"),
            sum_amounts("amount").alias("amount"),
        )
    )


def _build_first_user_row_flags() -> dict[int, Column]:
    """Map each `rolled_up` level to a flag marking a user's first row in each of its groups.

    Every subset of three dimensions is a prefix of some rotation, so three sorts cover all levels.
    """
    dimensions = list(_CUBE_DIMENSIONS)
    flags = {0: lit(True)}
    for start in range(len(dimensions)):
        rotation = dimensions[start:] + dimensions[:start]
        user_window = Window.partitionBy("session_month", "user_id").orderBy(*rotation)
        level = sum(_CUBE_DIMENSIONS.values())
        is_first = row_number().over(user_window) == 1
        for name in rotation:
            flags[level] = is_first
            level -= _CUBE_DIMENSIONS[name]
            is_first = is_first | ~equal_null(name, lag(name).over(user_window))
    return flags


def calculate_duration_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute exact session duration percentiles and bounce rate per device and traffic source."""
    group_cols = ["device", "traffic_source"]
    percentiles = {"p50_us": 50, "p90_us": 90, "p99_us": 99}
    durations = sessions.select(
        *group_cols,
        duration_micros().alias("length_us"),
        lit(1).alias("sessions"),
        is_bounce().cast("int").alias("bounces"),
    ).filter("length_us >= 0")
    metrics = exact_percentiles(
        durations, group_cols, "length_us", percentiles, ["sessions", "bounces"]
    )
    return metrics.selectExpr(
        *group_cols, "sessions", *percentiles, "bounces / sessions AS bounce_rate"
    )


def count_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return the open session count, peak concurrency and peak time for each UTC hour.

    Uses a sweep line with +1 at each session start and -1 at each end. A session that crosses an
    hour boundary is reopened at that boundary, so each hour can be processed independently.
    """
    intervals = sessions.filter("session_end > session_start")
    inclusive_end = timestamp_micros(unix_micros("session_end") - 1)
    carried_over = (
        intervals.select(
            period_index("session_start", HOUR).alias("first_hour"),
            period_index(inclusive_end, HOUR).alias("last_hour"),
        )
        .filter("last_hour > first_hour")
        .groupBy("first_hour", "last_hour")
        .count()
        .selectExpr("explode(sequence(first_hour + 1, last_hour)) AS hour", "`count`")
        .select(period_start(col("hour"), HOUR), "count", lit(0))
    )
    steps = (
        intervals.selectExpr(
            "stack(2, session_start, 1, 0, session_end, 0, 1) AS (at, opens, closes)"
        )
        .union(carried_over)
        .filter(f"opens > 0 OR unix_micros(at) % {to_micros(HOUR)} != 0")
        .groupBy("at")
        .agg(F.sum("opens").alias("opens"), expr("sum(opens - closes) AS change"))
        .withColumn("peak", col("change"))
    )
    return _aggregate_sweep_steps(
        _aggregate_sweep_steps(steps, _SWEEP_BUCKET_DURATION), HOUR
    ).selectExpr(
        "period AS hour_start", "opens AS open_sessions", "peak", "at AS peak_at"
    )


def _aggregate_sweep_steps(steps: DataFrame, duration: timedelta) -> DataFrame:
    """Aggregate consecutive sweep-line steps into one step per period.

    Each step has a net `change`, a `peak` relative to the preceding count, and a peak time `at`.
    """
    running_total = F.sum("change").over(Window.partitionBy("period").orderBy("at"))
    return (
        steps.withColumn("period", period_start(period_index("at", duration), duration))
        .withColumn("height", running_total - col("change") + col("peak"))
        .groupBy("period")
        .agg(
            F.sum("opens").alias("opens"),
            F.sum("change").alias("change"),
            F.max("height").alias("peak"),
            expr("min_by(at, struct(-height, at)) AS at"),
        )
    )


def detect_volume_anomalies(
    sessions: DataFrame, ratio_threshold: float = 2, min_delta: int = 10
) -> DataFrame:
    """Compare each source's daily sessions with the same-weekday median of the prior four weeks.

    A spike or drop must differ by a factor above `ratio_threshold` and by at least `min_delta`.
    """
    session_date = utc_date("session_start")
    daily_counts = sessions.groupBy(
        "traffic_source", session_date.alias("session_date")
    ).agg(count("*").alias("sessions"))
    series = fill_missing_dates(
        daily_counts, ["traffic_source"], "session_date", span(sessions, session_date)
    ).fillna(0)
    source_window = Window.partitionBy("traffic_source").orderBy("session_date")
    lags = [lag("sessions", 7 * weeks).over(source_window) for weeks in (1, 2, 3, 4)]
    actual = col("sessions")
    expected = col("expected")
    anomaly_rules = {
        "spike": (actual > expected * ratio_threshold)
        & (actual >= expected + min_delta),
        "drop": (actual * ratio_threshold < expected)
        & (actual <= expected - min_delta),
    }
    return (
        series.withColumn("expected", (sum(lags) - greatest(*lags) - least(*lags)) / 2)
        .filter("expected IS NOT NULL")
        .withColumn("verdict", first_that_holds(anomaly_rules, otherwise="normal"))
    )
