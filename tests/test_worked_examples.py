"""Hand-computed test cases covering boundary conditions and non-default parameters."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.rows import DAY, at, day, make_row_image, make_log_df, session, table, values
from tidemart.domain import ADD_TO_CART
from tidemart.operators.lake_views import get_current_versions
from tidemart.operators.log_upkeep import compact_messages
from tidemart.operators.marts import compute_mart_totals
from tidemart.reports import journeys, lake_audit, mart_audit, products, traffic, users
from tidemart.schemas import LAKE_SCHEMA, SESSION_SCHEMA


@pytest.fixture
def sessions_of(spark):
    return lambda *rows: table(spark, list(rows), SESSION_SCHEMA)


@pytest.fixture
def lake_of(spark):
    return lambda *rows: table(
        spark, [{"event_date": DAY, **row} for row in rows], LAKE_SCHEMA
    )


def make_cart_session(*args, **fields) -> dict:
    return session(*args, action_type=ADD_TO_CART, **fields)


def test_marts_count_empty_rows_and_unparseable_amounts(lake_of):
    purchase_rows = [make_row_image(purchase_amount=text) for text in ("1.50", "abc")]
    totals_df = compute_mart_totals(
        lake_of(*purchase_rows, make_row_image(name_link="", device="Desktop"), {})
    )
    result_df = totals_df.filter("mart IN ('device', 'purchases')").drop("load_date")
    assert values(result_df) == [
        ("device", None, 1, None),
        ("device", "Desktop", 1, None),
        ("device", "desktop", 2, None),
        ("purchases", "", 0, 0.0),
        ("purchases", "ДОМ", 2, 1.5),
    ]


def test_eleven_digit_total_is_preserved_and_flagged_as_legacy_overflow(lake_of):
    lake_df = lake_of(
        make_row_image(purchase_amount="99999999.99"),
        make_row_image(purchase_amount="1.00"),
    )
    assert values(mart_audit.audit_overflows(lake_df)) == [
        (DAY, "ДОМ", Decimal("100000000.99"), 0, True)
    ]
    assert values(compute_mart_totals(lake_df), "amount")[-1] == 100000000.99


def test_replayed_old_version_does_not_become_current(lake_of):
    loads = [("old", 0), ("new", 1), ("old", 3), ("old", 3)]
    lake_df = lake_of(
        *[make_row_image(device=device, event_date=day(n)) for device, n in loads], {}
    )
    assert values(get_current_versions(lake_df), "device", "event_date") == [
        ("new", DAY)
    ]
    assert values(lake_audit.audit_daily_loads(lake_df)) == [
        (day(0), 2, 1, 1, 0, 0),
        (day(1), 1, 0, 1, 0, 0),
        (day(2), 0, 0, 0, 0, 0),
        (day(3), 2, 0, 0, 1, 1),
    ]


def test_compaction_keeps_tombstone_until_retention_is_exceeded(spark):
    log_df = make_log_df(spark, [{"msg_key": b"gone"}, {"msg_time": at(hours=24)}])
    assert values(compact_messages(log_df), "msg_offset") == [0]
    assert compact_messages(log_df, timedelta(hours=23)).isEmpty()


def test_visit_inactivity_gap_is_measured_from_latest_session_end(sessions_of):
    sessions_df = sessions_of(
        session(1, "long", session_end=at(hours=2), traffic_source=None),
        session(1, "inside", at(minutes=10)),
        make_cart_session(1, "just in time", at(hours=2.5), session_end=at()),
        session(1, "too late", at(hours=3, microseconds=1)),
    )
    actual = values(
        journeys.stitch_visits(sessions_df),
        "visit_no",
        "sessions",
        "entry_source",
        "exit_action",
    )
    assert actual == [(1, 3, None, ADD_TO_CART), (2, 1, "direct", "view")]
    assert journeys.stitch_visits(sessions_df, pause=timedelta(hours=1)).count() == 1


def test_adjacent_sessions_are_not_concurrent(sessions_of):
    intervals = [(0.5, 3), (2.25, 2.5), (2.5, 2.75), (5, 5)]
    rows = [
        session(user_id, start=at(hours=start), session_end=at(hours=end))
        for user_id, (start, end) in enumerate(intervals)
    ]
    assert values(traffic.count_concurrent_sessions(sessions_of(*rows))) == [
        (at(), 1, 1, at(hours=0.5)),
        (at(hours=1), 1, 1, at(hours=1)),
        (at(hours=2), 3, 2, at(hours=2.25)),
    ]


def test_peak_hour_uses_sliding_window_with_exclusive_end(sessions_of):
    minutes = [0, 50, 60, 60, 109, 110]
    sessions_df = sessions_of(
        *[session(1, str(n), at(minutes=start)) for n, start in enumerate(minutes)]
    )
    assert values(users.detect_bot_users(sessions_df)) == [
        (1, 6, 2, 4, at(minutes=50), False)
    ]
    assert values(users.detect_bot_users(sessions_df, peak_limit=4), "is_robot") == [
        True
    ]
    assert values(
        users.detect_bot_users(sessions_df, active_hours_limit=2), "is_robot"
    ) == [True]


def test_tied_amounts_get_lower_rfm_score(sessions_of):
    amounts = ["-1", "5", "5", "5", "9"]
    sessions_df = sessions_of(
        *[session(user_id, amount=amount) for user_id, amount in enumerate(amounts)]
    )
    scores = values(users.calculate_rfm_scores(sessions_df), "m_score", "f_score")
    assert scores == [(1, 1), (2, 1), (2, 1), (2, 1), (5, 1)]


def test_reactivation_requires_thirty_full_inactive_days(sessions_of):
    sessions_df = sessions_of(
        *[session(1, str(days), at(days=days)) for days in (0, 30, 61)]
    )
    active_users_df = users.count_active_users(sessions_df)
    assert values(active_users_df.filter("revived_users = 1"), "session_date") == [
        day(61)
    ]
    assert values(active_users_df.filter("users_30d = 0"), "session_date") == [day(60)]


def test_funnel_requires_strictly_ordered_steps_within_week_of_first_view(sessions_of):
    sessions_df = sessions_of(
        *[session(user_id, "view") for user_id in (1, 2, 3)],
        session(1, "quote", at(days=1), "2000"),
        make_cart_session(1, "cart", at(days=7)),
        session(2, "simultaneous quote", amount="2000"),
        session(3, "second view", at(days=7)),
        session(3, "quote", at(days=8), "2000"),
    )
    assert values(products.compute_funnel(sessions_df)) == [("ДОМ", 3, 1, 1, 1 / 3)]
    assert values(
        products.compute_funnel(sessions_df, timedelta(days=8)), "calculated"
    ) == [2]


def test_cart_value_uses_latest_priced_quote_within_thirty_days(sessions_of):
    sessions_df = sessions_of(
        session(1, "x", amount="100"),
        session(1, "y", amount="200"),
        session(1, "unpriced", at(days=1), action_type="calculation"),
        *[make_cart_session(1, str(days), at(days=days)) for days in (0, 30, 31)],
    )
    actual = values(
        products.calculate_cart_values(sessions_df), "session_date", "cart_value"
    )
    assert actual == [(day(0), 200), (day(30), 200), (day(31), 0)]


def test_attribution_lookback_stops_at_previous_cart_or_thirty_days(sessions_of):
    sessions_df = sessions_of(
        session(1, "forgotten", traffic_source="social"),
        session(1, "first", at(days=1), traffic_source="paid"),
        make_cart_session(1, "cart", at(days=31), traffic_source=None),
        make_cart_session(1, "next cart", at(days=32), traffic_source=None),
        session(1, "afterwards", at(days=33), traffic_source="email"),
    )
    assert values(journeys.compute_touch_attribution(sessions_df)) == [
        (None, 1, 2, 1.5),
        ("paid", 1, 0, 0.5),
    ]


def test_volume_anomalies_require_both_relative_and_absolute_thresholds(sessions_of):
    weekly_counts = {
        "spike": [9, 10, 10, 40, 21],
        "double": [10, 10, 10, 10, 20],
        "small": [1, 1, 1, 1, 10],
        "drop": [10, 10, 10, 10, 0],
    }
    rows = [
        session(user_id, f"{channel}-{week}", at(weeks=week), traffic_source=channel)
        for channel, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for user_id in range(count)
    ]
    verdicts = values(
        traffic.detect_volume_anomalies(sessions_of(*rows)), "traffic_source", "verdict"
    )
    assert verdicts == [
        ("double", "normal"),
        ("drop", "drop"),
        ("small", "normal"),
        ("spike", "spike"),
    ]


def test_product_affinity_includes_pair_at_minimum_support(sessions_of):
    baskets = [session(user_id, amount="2000") for user_id in range(101)]
    paired_session = make_cart_session(0, "other", name_link="ДМС")
    assert values(
        products.calculate_product_affinity(sessions_of(paired_session, *baskets[:100]))
    ) == [
        ("ДМС", "ДОМ", 1, 0.01, 1.0, 1.0),
        ("ДОМ", "ДМС", 1, 0.01, 0.01, 1.0),
    ]
    assert products.calculate_product_affinity(
        sessions_of(paired_session, *baskets)
    ).isEmpty()
