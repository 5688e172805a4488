"""Tests for reports and audits on small inputs with hand-computed expected values."""

from datetime import date
from decimal import Decimal
from itertools import product

from tests.rows import (
    DAY,
    at,
    make_change_event,
    day,
    make_row_image,
    make_log_df,
    session,
    table,
    values,
)
from tidemart.domain import ADD_TO_CART
from tidemart.operators import history, log_upkeep
from tidemart.operators.marts import TOTALS_SCHEMA, compute_mart_totals
from tidemart.reports import journeys, lake_audit, mart_audit, products, traffic, users
from tidemart.reports.monthly import build_monthly_report
from tidemart.schemas import LAKE_SCHEMA, SESSION_SCHEMA

MARCH = date(2025, 3, 1)


def make_sessions_df(spark, *rows):
    return table(spark, list(rows), SESSION_SCHEMA)


def make_lake_df(spark, *rows):
    return table(spark, [{"event_date": DAY, **row} for row in rows], LAKE_SCHEMA)


def test_daily_balances_use_highest_lsn_as_of_each_day(spark):
    messages = [
        make_change_event("u", 9, make_row_image(1, purchase_amount="7.005")),
        make_change_event(
            "u", 5, make_row_image(1, purchase_amount="100"), committed=at(days=2)
        ),
        make_change_event("d", 6, before=make_row_image(2), committed=at(days=2)),
        make_change_event(
            "c",
            7,
            make_row_image(3, name_link=None, purchase_amount="n/a"),
            committed=at(days=2),
        ),
        make_change_event("c", 8, make_row_image(4), committed=None),
    ]
    snapshot_df = make_sessions_df(
        spark, session(1, amount="1"), session(2, amount="2")
    )
    assert values(
        history.compute_daily_balances(make_log_df(spark, messages), snapshot_df)
    ) == [
        (DAY, "ДОМ", 2, Decimal("9.01")),
        (day(2), None, 1, 0),
        (day(2), "ДОМ", 1, Decimal("7.01")),
    ]


def test_detects_each_sequence_error_type(spark):
    messages = [
        make_change_event(
            "u",
            1,
            make_row_image(1),
            make_row_image(1, device="not compared with the table"),
        ),
        make_change_event("u", 2, make_row_image(1), make_row_image(1, device=None)),
        make_change_event("u", 3, make_row_image(1)),
        make_change_event("c", 4, make_row_image(1)),
        make_change_event("d", 5, before=make_row_image(1)),
        make_change_event("d", 5, before=make_row_image(1)),
        make_change_event("u", 6, make_row_image(1)),
        make_change_event("d", 7, before=make_row_image(2)),
    ]
    errors_df = history.find_sequence_errors(
        make_log_df(spark, messages), make_sessions_df(spark, session(1))
    )
    assert values(errors_df, "lsn", "problem") == [
        (2, "before_mismatch"),
        (3, "no_before"),
        (4, "create_on_live"),
        (6, "change_on_absent"),
        (7, "change_on_absent"),
    ]


def test_history_closes_version_on_delete_and_ignores_duplicates(spark):
    messages = [
        make_change_event("c", 3, make_row_image(device="back"), committed=None),
        make_change_event("c", 1, make_row_image(device="first")),
        make_change_event("c", 1, make_row_image(device="repeat")),
        make_change_event("d", 2, before=make_row_image(), committed=at(hours=1)),
    ]
    versions_df = history.build_version_history(make_log_df(spark, messages))
    columns = [
        "version_no",
        "device",
        "valid_from",
        "valid_to",
        "next_op",
        "is_current",
    ]
    assert values(versions_df, *columns) == [
        (1, "first", at(), at(hours=1), "d", False),
        (2, "back", None, None, None, True),
    ]


def test_lag_metrics_use_first_deliveries_with_commit_time(spark):
    commit_times = [at(milliseconds=-lag) for lag in (30, -5, 10, 20)] + [None]
    messages = [
        make_change_event("c", lsn, make_row_image(), committed=time)
        for lsn, time in enumerate(commit_times)
    ]
    duplicate = {"msg_partition": 1, "msg_time": at(days=1), "msg_value": messages[0]}
    assert values(
        log_upkeep.compute_delivery_health(
            make_log_df(spark, [*messages, None, duplicate])
        )
    ) == [
        (0, DAY, 5, 0, 10, 30, 30),
        (1, day(1), 0, 1, None, None, None),
    ]


def test_finds_offset_gaps_only_between_messages_in_same_partition(spark):
    partition_offsets = [(0, 5), (0, 6), (0, 8), (0, 200), (1, 7)]
    rows = [
        {"msg_partition": p, "msg_offset": o, "msg_time": at(seconds=-o)}
        for p, o in partition_offsets
    ]
    assert values(log_upkeep.find_offset_gaps(make_log_df(spark, rows))) == [
        (0, 7, 7, 1, at(seconds=-6), at(seconds=-8)),
        (0, 9, 199, 191, at(seconds=-8), at(seconds=-200)),
    ]


def test_late_arrivals_use_first_load_date_per_key(spark):
    rows = [
        make_row_image(1, event_date=day(-1)),
        make_row_image(2),
        make_row_image(2, event_date=day(5)),
        make_row_image(None),
    ]
    rows += [make_row_image(user_id, event_date=day(2)) for user_id in (3, 4)] + [
        make_row_image(5, session_start="?")
    ]
    rows += [make_row_image(6, session_start="2025-03-09T02:00:00+03:00")]
    assert values(lake_audit.compute_late_arrivals(make_lake_df(spark, *rows))) == [
        (day(-1), 1, 1, 1.0),
        (DAY, -1, 1, 0.25),
        (DAY, 0, 1, 0.5),
        (DAY, 2, 2, 1.0),
    ]


def test_column_profile_casts_to_string_and_breaks_ties_by_lowest_value(spark):
    lake_df = make_lake_df(
        spark, make_row_image(9, device="🙂🙂"), make_row_image(10, device=""), {}
    )
    profile = {row[1]: row[2:] for row in values(lake_audit.profile_columns(lake_df))}
    assert profile["user_id"] == (3, 1, 0, 2, 2, "10", 1)
    assert profile["device"] == (3, 1, 1, 2, 2, "", 1)
    assert profile["purchase_amount"] == (3, 3, 0, 0, None, None, 0)


def test_key_reconciles_when_any_lake_row_matches(spark):
    source_df = make_sessions_df(
        spark, session(1, amount="2.01"), session(2), session(3)
    )
    matching_fields = {
        "session_start": "2025-03-09T03:00:00+03:00",
        "action_type": "calculation",
    }
    rows = [
        make_row_image(1),
        make_row_image(1, purchase_amount=" 2.005", **matching_fields),
        make_row_image(4),
        make_row_image(None),
    ]
    rows += [make_row_image(2, device="Desktop", event_date=day(n)) for n in (0, 3)]
    assert values(lake_audit.reconcile(source_df, make_lake_df(spark, *rows))) == [
        (2, "a", "differs", 2, day(3)),
        (3, "a", "missing_in_lake", 0, None),
        (4, "a", "not_in_source", 1, DAY),
    ]


def test_counts_rows_distinct_sessions_and_distinct_users(spark):
    lake_df = make_lake_df(
        spark,
        make_row_image(1),
        make_row_image(1),
        make_row_image(1, "b"),
        make_row_image(2, None),
        make_row_image(3, None),
        {},
    )
    counts_df = (
        mart_audit.compute_distinct_counts(lake_df)
        .filter("mart = 'device'")
        .drop("mart", "load_date")
    )
    assert values(counts_df) == [(None, 1, 0, 0), ("desktop", 5, 2, 3)]


def test_bot_filter_excludes_only_user_with_twenty_sessions_within_hour(spark):
    bot_sessions = [session(1, str(n), at(minutes=3 * n)) for n in range(20)]
    human_sessions = [session(2, str(n), at(minutes=60 * (n == 0))) for n in range(20)]
    lake_df = make_lake_df(
        spark, make_row_image(1, device="robot"), make_row_image(2), {}
    )
    totals_df = compute_mart_totals(
        users.exclude_bot_users(
            lake_df, make_sessions_df(spark, *bot_sessions, *human_sessions)
        )
    )
    assert values(totals_df.filter("mart = 'device'"), "label") == [None, "desktop"]


def test_cube_distinguishes_null_dimension_from_subtotal(spark):
    rows = [
        session(1, amount="5"),
        session(1, "b", device=None, action_type=ADD_TO_CART),
    ]
    cube_df = traffic.build_segment_cube(make_sessions_df(spark, *rows))
    assert cube_df.count() == 12
    assert values(
        cube_df.filter("rolled_up IN (5, 7)").drop("traffic_source", "name_link")
    ) == [
        (MARCH, 5, None, 1, 1, 0, 1, 1.0, 0),
        (MARCH, 5, "desktop", 1, 1, 1, 0, 0.0, 5),
        (MARCH, 7, None, 2, 1, 1, 1, 0.5, 5),
    ]


def test_cube_counts_distinct_users_per_group_and_month(spark):
    def make_sessions_for_all_segments(user_id, start):
        return [
            session(
                user_id,
                "a",
                start,
                traffic_source=source,
                device=device,
                name_link=link,
            )
            for source, device, link in product([None, "", "a", "A", "a "], repeat=3)
        ]

    march_rows = [
        row
        for user_id in (1, 1, 2, None)
        for row in make_sessions_for_all_segments(user_id, at())
    ]
    rows = [
        *march_rows,
        *make_sessions_for_all_segments(1, at(days=31)),
        *make_sessions_for_all_segments(None, at(days=62)),
    ]
    cube_df = traffic.build_segment_cube(make_sessions_df(spark, *rows))
    assert values(cube_df.groupBy("session_month", "users").count()) == [
        (MARCH, 2, 6**3),
        (date(2025, 4, 1), 1, 6**3),
        (date(2025, 5, 1), 0, 6**3),
    ]


def test_cohort_week_ends_on_sunday(spark):
    sunday_rows = [
        session(1, "a"),
        session(1, "b", traffic_source="paid"),
        session(2, "a", at(hours=23)),
    ]
    monday_rows = [session(2, session_id, at(hours=24), "1.50") for session_id in "bc"]
    assert values(
        users.calculate_cohort_retention(
            make_sessions_df(spark, *sunday_rows, *monday_rows)
        )
    ) == [
        (day(-6), "direct", 0, 2, 2, 1.0, 0),
        (day(-6), "direct", 1, 2, 1, 0.5, 3),
    ]


def test_amount_trend_fills_missing_dates_and_resets_month_to_date(spark):
    amounts = {-9: "4", -8: "-1", -2: "7"}
    rows = [session(1, str(n), at(days=n), amount) for n, amount in amounts.items()]
    trend = values(
        products.compute_amount_trend(
            make_sessions_df(spark, *rows, session(name_link=None))
        )
    )
    assert [row[1] for row in trend] == [day(n) for n in range(-9, 1)]
    assert [row[3] for row in trend] == [4, 3, 3, 3, 3, 3, 3, 6, 7, 7]
    assert [row[4] for row in trend] == [4, -1, -1, -1, -1, -1, -1, 6, 6, 6]
    assert [row[5] for row in trend] == [None] * 7 + [6 / 4, 7 / 3, 7 / 3]


def test_transitions_break_start_time_ties_by_session_id(spark):
    rows = [
        session(1, "c", device=None),
        session(1, "a"),
        session(1, "b", device="mobil"),
    ]
    rows += [session(2), session(2, "b", at(days=40), name_link=None), session(3)]
    assert values(journeys.count_transitions(make_sessions_df(spark, *rows))) == [
        ("ДОМ", "view", None, "view", 1, 1, 0, 1 / 3),
        ("ДОМ", "view", "ДОМ", "view", 2, 1, 1, 2 / 3),
    ]


def test_top_users_break_ties_by_lowest_user_id(spark):
    rows = [session(user_id, amount="1") for user_id in range(11)] + [
        session(10, "b", amount="9")
    ]
    rows += [session(1, "c", amount="0", name_link="ДМС"), session(99)]
    top_users_df = products.get_top_users(make_sessions_df(spark, *rows))
    assert values(top_users_df.drop("session_month")) == [
        ("ДМС", 1, 1, 1, 0, None),
        ("ДОМ", 1, 10, 2, 10, 0.5),
        *[("ДОМ", user_id + 2, user_id, 1, 1, 0.05) for user_id in range(9)],
    ]


def test_monthly_report_deduplicates_reruns_and_counts_only_loaded_days(spark):
    daily_totals = [(-9, "a", 2), (0, "a", 3), (0, "a", 6), (22, "", 2), (60, "a", 0)]
    rows = [
        dict(zip(TOTALS_SCHEMA.fieldNames(), ("device", day(n), *rest)))
        for n, *rest in daily_totals
    ]
    assert values(
        build_monthly_report(table(spark, rows, TOTALS_SCHEMA)).drop("mart", "amount")
    ) == [
        (date(2025, 2, 1), "a", 2, 1, 2.0, 1.0, None),
        (MARCH, "", 2, 2, 1.0, 0.25, None),
        (MARCH, "a", 6, 2, 3.0, 0.75, 1.5),
        (date(2025, 5, 1), "a", 0, 1, 0.0, None, None),
    ]
