"""Tests for batch job side outputs, failure recovery and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from tests.faults import stopping_at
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
from tidemart.jobs import lake_upkeep, log_outputs
from tidemart.schemas import LAKE_SCHEMA, MESSAGE_SCHEMA, SESSION_SCHEMA
from tidemart.sources.change_log import ParquetChangeLog
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.partitioned import PartitionedTable
from tidemart.sources.versioned import VersionedTable


def make_batch_row(row_no: int, batch_day: int, *key, **fields) -> dict:
    return {"row_no": row_no, "batch_date": day(batch_day), **session(*key, **fields)}


def create(user_id: int, days: float, **fields) -> dict:
    return {
        "msg_time": at(days=days),
        "msg_value": make_change_event("c", 1, make_row_image(user_id, **fields)),
    }


def make_lake(spark, root: Location, *user_day_pairs: tuple[int, int]) -> Lake:
    lake = Lake(root)
    lake.append(
        table(
            spark,
            [
                make_row_image(user_id, event_date=day(offset))
                for user_id, offset in user_day_pairs
            ],
            LAKE_SCHEMA,
        )
    )
    return lake


def list_staging_dirs(root: Location) -> list[Path]:
    return list(Path(root.uri).rglob("rewrite-*"))


def test_compaction_respects_date_range_and_target_size_and_recovers_from_crash(
    spark, folder
):
    lake = Lake(folder)
    for user_id in range(4):
        make_lake(spark, folder, (user_id, 0), (user_id, 1), (user_id, 2))
    expected_rows = values(lake.read())
    with stopping_at(PartitionedTable, "_replace"):
        lake_upkeep.compact_files(lake, last=DAY)
    for file in get_data_file_mtimes(folder / f"event_date={DAY}"):
        Path(file).unlink()
    assert lake_upkeep.compact_files(lake, last=DAY) == []

    target_bytes = (folder / f"event_date={day(2)}").size() * 2 // 3
    assert lake_upkeep.compact_files(lake, target_bytes, first=day(2)) == [day(2)]
    assert lake_upkeep.compact_files(lake, target_bytes=1) == []
    file_counts = dict(
        values(lake_upkeep.get_partition_file_stats(lake), "event_date", "files")
    )
    assert (file_counts[DAY], file_counts[day(1)]) == (1, 4) and file_counts[
        day(2)
    ] <= 2
    assert values(lake.read()) == expected_rows and list_staging_dirs(folder) == []


def test_backfill_writes_missing_and_changed_rows_idempotently(spark, folder):
    lake = make_lake(spark, folder, (1, 0), (2, 0), (4, 0))
    sessions_df = table(
        spark, [session(1), session(2, amount="5"), session(3)], SESSION_SCHEMA
    )
    for _ in range(2):
        lake_upkeep.backfill_from_source(sessions_df, lake, day(1))
        backfilled_df = lake.read_days([day(1)])
        assert values(backfilled_df, "user_id", "purchase_amount") == [
            (2, "5.00"),
            (3, None),
        ]
    assert values(lake.read_days([DAY]), "user_id") == [1, 2, 4]


def test_rows_with_partial_key_are_quarantined(spark, folder):
    rows = [
        {**row, "event_date": DAY}
        for row in (make_row_image(session_start="?"), make_row_image(None), {})
    ]
    target = folder / "sessions"
    quarantine = folder / "quarantine"
    current_table = lake_upkeep.build_current_sessions(
        table(spark, rows, LAKE_SCHEMA), target, quarantine
    )
    assert values(current_table.read(), "user_id", "session_date") == [(1, None)]
    assert values(VersionedTable(quarantine, LAKE_SCHEMA).read(), "session_id") == ["a"]


def test_triage_routes_raw_bytes_to_exactly_one_output(spark, folder):
    # The second value is corrupted on purpose.
    valid = make_change_event("c", 1, make_row_image())
    corrupted = b"\xff{"
    log_outputs.triage_log(make_log_df(spark, [valid, None, corrupted]), folder / "out")
    assert values(
        ParquetChangeLog(folder / "out/output=clean").read(), "msg_value"
    ) == [None, valid]
    assert values(
        ParquetChangeLog(folder / "out/output=quarantine").read(), "msg_value"
    ) == [corrupted]


def test_log_compaction_preserves_bytes_and_offset_order(spark, folder):
    rows = [
        {"msg_key": bytes([n % 50]), "msg_value": bytes([255, n])} for n in range(200)
    ]
    messages_df = make_log_df(spark, rows)
    log_outputs.compact_log(messages_df, folder / "log")
    assert_same_rows(
        (folder / "log").read(MESSAGE_SCHEMA), messages_df.filter("msg_offset >= 150")
    )
    for file in get_data_file_mtimes(folder):
        offsets = pq.read_table(file)["msg_offset"].to_pylist()
        assert offsets == sorted(offsets)


def test_replica_merge_and_corrections_are_idempotent(spark, folder):
    seed_df = table(spark, [session(1), session(2), session(3)], SESSION_SCHEMA)
    update = make_change_event(
        "u", 1, make_row_image(1, device=None), make_row_image(1)
    )
    messages_df = make_log_df(
        spark, [update, make_change_event("d", 2, before=make_row_image(2)), update]
    )
    for _ in range(2):
        log_outputs.merge_into_replica(messages_df, folder / "replica", seed_df)
        replica_df = log_outputs.read_replica(folder / "replica")
        assert values(replica_df, "user_id", "device") == [(1, None), (3, "desktop")]
        corrections_df = log_outputs.write_corrections(
            messages_df, folder / "corrections"
        ).read()
        by_device = values(
            corrections_df.filter("mart = 'device'"), "label", "row_count"
        )
        assert by_device == [(None, 1), ("desktop", -2)]


def test_replica_merge_ignores_redelivered_stale_events(spark, folder):
    stale_events = [
        make_change_event("c", 1, make_row_image(user_id, device="old"))
        for user_id in (1, 2)
    ]
    newer_events = [
        make_change_event("u", 2, make_row_image(1, device="new")),
        make_change_event("d", 2, before=make_row_image(2)),
    ]

    def merge_and_read(messages: list) -> list[tuple]:
        log_outputs.merge_into_replica(
            make_log_df(spark, messages), folder, table(spark, [], SESSION_SCHEMA)
        )
        return values(log_outputs.read_replica(folder), "user_id", "device")

    assert (
        merge_and_read(stale_events + newer_events)
        == merge_and_read(stale_events)
        == [(1, "new")]
    )
    assert merge_and_read(
        [make_change_event("c", 3, make_row_image(2, device="back"))]
    ) == [(1, "new"), (2, "back")]


def test_small_merge_into_large_replica_is_incremental_and_atomic(spark, folder):
    user_ids = expr("explode(sequence(1L, 200000L))")
    seed_df = table(spark, [session()], SESSION_SCHEMA).withColumn("user_id", user_ids)
    log_outputs.merge_into_replica(make_log_df(spark, []), folder, seed_df)
    initial_size = folder.size()
    deletes_df = make_log_df(
        spark,
        [
            make_change_event("d", 1, before=make_row_image(user_id))
            for user_id in range(1, 11)
        ],
    )
    with stopping_at(Location, "mark_complete"):
        log_outputs.merge_into_replica(deletes_df, folder, seed_df)
    assert log_outputs.read_replica(folder).count() == 200_000
    log_outputs.merge_into_replica(deletes_df, folder, seed_df)
    assert log_outputs.read_replica(folder).count() == 199_990
    assert folder.size() < 1.05 * initial_size
