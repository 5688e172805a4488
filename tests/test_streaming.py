"""Tests for streaming jobs with out-of-order rows and replayed micro-batches."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, timestamp_seconds, xxhash64
from pyspark.sql.types import StructType
from tests.rows import (
    DAY,
    at,
    make_change_event,
    get_data_file_mtimes,
    day,
    make_row_image,
    make_log_df,
    session,
    table,
    values,
)
from tidemart.jobs.lake_upkeep import compact_files, purge_deleted
from tidemart.operators.ordered import OrderedGroups
from tidemart.plans import marts_sql, streams, streams_sql
from tidemart.schemas import SESSION_SCHEMA
from tidemart.sources.change_log import ParquetChangeLog
from tidemart.sources.lake import Lake
from tidemart.streaming.behaviour import VisitSessionizer, QuoteConversionTracker
from tidemart.streaming.changes import pass_once, build_price_alerts
from tidemart.streaming.landing import land_messages
from tidemart.streaming.monitor import BacklogMonitor
from tidemart.streaming.replay import deliver_batches
from tidemart.streaming.runner import StreamRunner
from tidemart.streaming.upserts import UpsertTable

REFERENCE_SQL = {
    streams.stream_log_to_lake: streams_sql.STREAMED_LAKE,
    streams.stream_lake_to_marts: marts_sql.ALL_DAYS_TOTALS,
    streams.stream_replica_upsert: streams_sql.SOFT_DELETE_REPLICA,
    streams.stream_price_alerts: streams_sql.PRICE_ALERTS,
    streams.stream_traffic_windows: streams_sql.TRAFFIC_WINDOWS,
    streams.stream_day_close: streams_sql.CLOSED_DAYS,
    streams.stream_visits: streams_sql.BURSTS,
    streams.stream_quote_to_cart: streams_sql.QUOTE_OUTCOMES,
}


def replay_with_crash(df, _time_col, folder, start_query) -> None:
    """Replay rows in random order, simulating a crash between the second batch's writes and commit."""
    random_time = timestamp_seconds(pmod(xxhash64(*df.columns), lit(999)))
    for batch_id, stream_df in enumerate(deliver_batches(df, random_time, folder)):
        start_query(stream_df).awaitTermination()
        if batch_id == 1:
            for filename in ("1", ".1.crc"):
                Path(folder.uri, "checkpoint", "commits", filename).unlink()


def test_late_session_merges_two_visits(spark, folder):
    sessionizer = VisitSessionizer(folder / "visits")
    input_dir = folder / "inbox"

    def run_batch(*minutes: int) -> list[tuple]:
        rows = [session(1, str(minute), at(minutes=minute)) for minute in minutes]
        table(spark, rows, SESSION_SCHEMA).write.mode("append").parquet(input_dir.uri)
        sessionizer.start(
            input_dir.read_stream(SESSION_SCHEMA), StreamRunner(folder / "checkpoint")
        ).awaitTermination()
        return values(sessionizer.read(), "first_start", "sessions")

    assert run_batch(0, 60) == [(at(), 1), (at(minutes=60), 1)]
    assert run_batch() == [(at(), 1), (at(minutes=60), 1)]
    assert run_batch(30) == [(at(), 3)]
    assert run_batch(45) == [(at(), 4)]


def make_quote_session(user_id, session_id: str, minute: int, **fields) -> dict:
    return session(user_id, session_id, at(minutes=minute), amount="5", **fields)


def make_cart_session(user_id, session_id: str, minute: int, **fields) -> dict:
    return session(
        user_id, session_id, at(minutes=minute), action_type="add to cart", **fields
    )


def run_quote_cart_join(folder, *batches: list[dict]) -> list[tuple]:
    """Run the stream once per batch and return each quote's `(session_id, cart_start)`."""
    tracker = QuoteConversionTracker(folder / "quotes")
    input_dir = folder / "inbox"
    for rows in batches:
        table(folder.spark, rows, SESSION_SCHEMA).write.mode("append").parquet(
            input_dir.uri
        )
        tracker.start(
            input_dir.read_stream(SESSION_SCHEMA), StreamRunner(folder / "checkpoint")
        ).awaitTermination()
    return values(tracker.read(), "session_id", "cart_start")


def test_quote_cart_join_handles_null_keys_duplicates_and_empty_batch(folder):
    quotes = [
        make_quote_session(1, "a", 0),
        make_quote_session(1, "a", 0),
        make_quote_session(None, "b", 0),
        make_quote_session(2, "c", 0),
    ]
    carts = [
        make_cart_session(1, "x", 60),
        make_cart_session(None, "y", 5),
        make_cart_session(2, "z", 5, name_link=None),
    ]
    late_quotes = [
        make_quote_session(1, "d", 59),
        make_quote_session(1, "e", 60),
        make_quote_session(1, "f", 1, name_link=None),
    ]
    expected = [
        ("a", at(hours=1)),
        ("b", None),
        ("c", None),
        ("d", at(hours=1)),
        ("e", None),
    ]
    assert (
        run_quote_cart_join(folder, quotes, [session()], carts, late_quotes) == expected
    )


def test_stored_quotes_have_timestamp_statistics_regardless_of_session_conf(
    folder, setting
):
    setting("spark.sql.parquet.outputTimestampType", "INT96")
    run_quote_cart_join(folder, [make_quote_session(1, "a", 0)])
    [file_metadata] = map(pq.read_metadata, get_data_file_mtimes(folder / "quotes"))
    column_metadata = file_metadata.row_group(0).column(
        file_metadata.schema.names.index("session_start")
    )
    assert (
        column_metadata.physical_type == "INT64"
        and column_metadata.statistics.max == at()
    )


@pytest.mark.usefixtures("small_keys_are_hot")
def test_state_lookup_is_cached_per_batch(folder, monkeypatch):
    leaf_names, original_of = [], OrderedGroups.of

    def record_plan_leaves(events_df, *args):
        leaves = events_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_names.append({leaves.apply(i).nodeName() for i in range(leaves.size())})
        return original_of(events_df, *args)

    monkeypatch.setattr(OrderedGroups, "of", record_plan_leaves)
    quotes = [make_quote_session(1, f"{minute:02}", minute) for minute in range(20)]
    carts = [make_cart_session(1, str(minute), minute) for minute in range(30, 50)]
    assert run_quote_cart_join(folder, quotes, carts) == [
        (row["session_id"], at(minutes=30)) for row in quotes
    ]
    assert leaf_names == [{"InMemoryRelation"}] * 2


def test_uncommitted_stream_files_are_not_read(spark, folder):
    log = ParquetChangeLog(folder / "log")
    lake = Lake(folder / "lake", keep_positions=True)
    log.publish(
        make_log_df(spark, [make_change_event("c", 1, make_row_image())]), "delivery"
    )
    land_messages(
        log.read_stream(), lake, StreamRunner(folder / "checkpoint")
    ).awaitTermination()
    [committed_file] = get_data_file_mtimes(lake.root)
    for date in (DAY, day(1)):
        Path(lake.root.uri, f"event_date={date}").mkdir(exist_ok=True)
        shutil.copy(
            committed_file,
            Path(lake.root.uri, f"event_date={date}", "part-killed.parquet"),
        )
    assert lake.days() == [DAY]
    result_dfs = [
        lake.read(),
        lake.read_days([DAY, day(1)]),
        lake.read_since(DAY),
        lake.files(),
    ]
    assert [df.count() for df in result_dfs] == [1] * 4


def test_stream_with_trigger_interval_keeps_ingesting_new_messages(spark, folder):
    log = ParquetChangeLog(folder / "log", files_per_batch=1)
    lake = Lake(folder / "lake", keep_positions=True)
    log.publish(
        make_log_df(spark, [make_change_event("c", 1, make_row_image(1))]), "early"
    )
    query = land_messages(
        log.read_stream(), lake, StreamRunner(folder / "checkpoint", "1 second")
    )
    try:
        query.processAllAvailable()
        log.publish(
            make_log_df(spark, [make_change_event("c", 2, make_row_image(2))]), "late"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.read(), "user_id") == [1, 2]


def test_repeated_messages_are_deduplicated_into_readable_log(spark, folder):
    log = ParquetChangeLog(folder / "log")
    clean_log = ParquetChangeLog(folder / "clean")
    duplicate_event = make_change_event("r", 1, make_row_image(1))
    unique_event = make_change_event("r", 1, make_row_image(2))
    for batch_name, messages in {
        "flood": [duplicate_event] * 500,
        "echo": [duplicate_event, unique_event],
    }.items():
        log.publish(make_log_df(spark, messages), batch_name)
        query = pass_once(
            log.read_stream(), clean_log.root, StreamRunner(folder / "checkpoint")
        )
        query.awaitTermination()
        [state_operator] = query.lastProgress.stateOperators
        assert state_operator.customMetrics["numDroppedDuplicateRows"] < 50
    assert values(clean_log.read(), "msg_value") == [duplicate_event, unique_event]


def test_upserts_match_reference_dict_across_compactions(spark, folder):
    schema = StructType.fromDDL("key int, value int")
    upsert_table, expected = UpsertTable(folder, schema, ["key"], most_parts=3), {}
    upsert_batches = [[1, 2], [None], [3], [1], [], [None], [4]]
    delete_batches = [[], [1], [2, 3], [], [3], [], []]

    def make_df(keys: list, value: int):
        return table(spark, [{"key": key, "value": value} for key in keys], schema)

    for batch_id, (upsert_keys, delete_keys) in enumerate(
        zip(upsert_batches, delete_batches)
    ):
        previous = dict(expected)
        upsert_table.upsert(
            make_df(upsert_keys, batch_id), batch_id, make_df(delete_keys, batch_id)
        )
        expected = {
            key: value for key, value in expected.items() if key not in delete_keys
        }
        expected |= dict.fromkeys(upsert_keys, batch_id)
        assert dict(values(upsert_table.read())) == expected
        assert dict(values(upsert_table.read(before=batch_id))) == previous
    assert len({Path(file).parent for file in upsert_table.read().inputFiles()}) <= 3
    with pytest.raises(ValueError, match="checkpoint"):
        upsert_table.upsert(make_df([], 0), 0)


def test_small_batches_do_not_rewrite_large_table(spark, folder):
    large_df = spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    upsert_table = UpsertTable(folder, large_df.schema, ["key"], most_parts=3)
    upsert_table.upsert(large_df, 0)
    initial_size = folder.size()
    for batch_id in range(1, 9):
        upsert_table.upsert(
            large_df.filter("false"),
            batch_id,
            removed=large_df.filter(f"key = {batch_id}"),
        )
    assert upsert_table.read().count() == 100_000 - 8
    assert folder.size() < 1.1 * initial_size
    assert len({Path(file).parent for file in upsert_table.read().inputFiles()}) <= 4


def test_price_alert_factors_are_configurable(spark):
    quotes = [
        make_row_image(action_type="calculation", purchase_amount=amount)
        for amount in ("499.995", "499")
    ]
    messages_df = make_log_df(
        spark, [make_change_event("c", 1, quote) for quote in quotes]
    )
    assert values(build_price_alerts(messages_df), "alert") == ["too_low", "too_low"]
    assert values(build_price_alerts(messages_df, {"ДОМ": 1}), "msg_offset") == [1]


def test_backlog_monitor_alerts_until_stream_catches_up(spark, folder, caplog):
    log = ParquetChangeLog(folder / "log")
    lake = Lake(folder / "lake", keep_positions=True)
    clock = iter([at(), at(days=1), at(days=1, minutes=11)]).__next__
    monitor = BacklogMonitor(
        log, lake, folder / "readings", 2, timedelta(minutes=10), clock
    )

    def read_metrics(reading_id: int) -> list[tuple]:
        metrics_df = monitor.readings.read_partitions([reading_id])
        return values(metrics_df, "landed_rows", "backlog", "lag_seconds", "alarm")

    log.publish(make_log_df(spark, [None] * 3), "crowded")
    assert monitor.take_reading() and "behind" in caplog.text
    assert read_metrics(1) == [(0, 3, 0, True)]
    monitor.watch(
        land_messages(log.read_stream(), lake, StreamRunner(folder / "checkpoint"))
    )
    assert read_metrics(2) == [(3, 0, 0, False)]
    log.publish(make_log_df(spark, [{"msg_time": at(days=1)}] * 2), "one-small-burst")
    for old_file in get_data_file_mtimes(lake.root):
        # Corrupted on purpose: the monitor must not read previously ingested date partitions.
        Path(old_file).write_bytes(b"unreadable")
    assert monitor.take_reading()
    assert read_metrics(3) == [(0, 2, 660, True)]
