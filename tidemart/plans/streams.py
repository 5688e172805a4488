"""Streaming plans. Each replays a stored table in three batches, restarting the query in between."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.times import utc_midnight
from tidemart.jobs.marts import stored_totals
from tidemart.schemas import POSITION_FIELDS, SESSION_KEY
from tidemart.sources.lake import Lake
from tidemart.sources.marts import MartFolder
from tidemart.sources.tables import open_log, read_lake, read_messages, read_sessions
from tidemart.sources.workspace import allocate_scratch_folder
from tidemart.streaming import changes
from tidemart.streaming.behaviour import VisitSessionizer, QuoteConversionTracker
from tidemart.streaming.landing import land_messages, maintain_marts
from tidemart.streaming.monitor import BacklogMonitor
from tidemart.streaming.replay import deliver_batches, get_input_location, replay
from tidemart.streaming.runner import StreamRunner
from tidemart.streaming.traffic import (
    DailyCountFinalizer,
    publish_windows,
    get_window_counts_table,
)


def _run_replay(
    df: DataFrame, time: Column | str, start: Callable[..., StreamingQuery]
) -> None:
    folder = allocate_scratch_folder(df.sparkSession, "replay")
    replay(df, time, folder, partial(start, runner=StreamRunner(folder / "checkpoint")))


def stream_log_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log into the lake and return the ingested rows."""
    lake = Lake(allocate_scratch_folder(spark, "lake"), keep_positions=True)
    _run_replay(
        read_messages(spark, data_dir), "msg_time", partial(land_messages, lake=lake)
    )
    return lake.read_or_empty()


def stream_lake_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake files into the four marts and return their totals."""
    folder = allocate_scratch_folder(spark, "streamed-marts")
    lake = Lake(get_input_location(folder))
    marts = MartFolder(folder / "marts")
    lake_df = read_lake(spark, data_dir)
    runner = StreamRunner(folder / "checkpoint")
    event_time = utc_midnight("event_date")
    replay(lake_df, event_time, folder, lambda _: maintain_marts(lake, marts, runner))
    return stored_totals(marts)


def stream_replica_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the replica and return it, including soft-deleted sessions."""
    root = allocate_scratch_folder(spark, "replica")
    _run_replay(
        read_messages(spark, data_dir),
        "msg_time",
        partial(changes.maintain_replica, root=root),
    )
    return changes.get_replica_table(root).read().drop(*POSITION_FIELDS)


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change log and return one row per change."""
    target = allocate_scratch_folder(spark, "clean-log")
    _run_replay(
        read_messages(spark, data_dir),
        "msg_time",
        partial(changes.pass_once, clean_log=target),
    )
    return target.read(changes.CLEAN_MESSAGE_SCHEMA).select(
        *SESSION_KEY, "lsn", "op", *POSITION_FIELDS
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for quotes with a missing, unparseable or out-of-range price."""
    alerts_folder = allocate_scratch_folder(spark, "alerts")
    start = partial(changes.raise_price_alerts, alerts=alerts_folder)
    _run_replay(read_messages(spark, data_dir), "msg_time", start)
    return alerts_folder.read(changes.PRICE_ALERT_SCHEMA)


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic per channel in one-hour windows that slide every 15 minutes."""
    root = allocate_scratch_folder(spark, "windows")
    _run_replay(
        read_messages(spark, data_dir), "msg_time", partial(publish_windows, root=root)
    )
    return get_window_counts_table(root).read()


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages arriving before and after the daily cutoff, per session date and device."""
    finalizer = DailyCountFinalizer(allocate_scratch_folder(spark, "day-close"))
    _run_replay(read_messages(spark, data_dir), "msg_time", finalizer.start)
    return finalizer.summary()


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's activity into visits."""
    sessionizer = VisitSessionizer(allocate_scratch_folder(spark, "visits"))
    _run_replay(read_sessions(spark, data_dir), "session_start", sessionizer.start)
    return sessionizer.read()


def stream_quote_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each quote to the add-to-cart event that followed within an hour, if any."""
    tracker = QuoteConversionTracker(allocate_scratch_folder(spark, "quotes"))
    _run_replay(read_sessions(spark, data_dir), "session_start", tracker.start)
    return tracker.read()


def stream_backlog_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect backlog, throughput and freshness metrics while the landing stream catches up."""
    folder = allocate_scratch_folder(spark, "monitor")
    log = open_log(spark, data_dir)
    lake = Lake(folder / "lake", keep_positions=True)
    monitor = BacklogMonitor(log, lake, folder / "readings")
    monitor.take_reading()
    for messages_df in deliver_batches(log.read(), "msg_time", folder):
        monitor.watch(
            land_messages(messages_df, lake, StreamRunner(folder / "checkpoint"))
        )
    return monitor.readings.read()
