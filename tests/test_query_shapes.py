"""Tests for physical plan properties that determine job performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from tests.rows import DAY, day, make_row_image, session, table, values
from tidemart.operators import ordered
from tidemart.operators.changes import parse_changes
from tidemart.operators.envelope import extract_after_images
from tidemart.operators.log_ranges import filter_message_range
from tidemart.plans import analytics, changes, lake, marts
from tidemart.reports.traffic import build_segment_cube
from tidemart.schemas import LAKE_SCHEMA, MESSAGE_SCHEMA, SESSION_SCHEMA
from tidemart.sources.lake import Lake
from tidemart.sources.tables import open_log


@pytest.fixture
def physical_plan(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def messages(spark, tiny_data):
    return open_log(spark, tiny_data).root.read(MESSAGE_SCHEMA)


def test_single_pass_marts_scan_six_columns_once(spark, tiny_data, physical_plan):
    plan = physical_plan(marts.marts_single_pass(spark, tiny_data))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert read_schema.count(":") == 6 and "session" not in read_schema


def test_single_mart_prunes_unused_columns(spark, tiny_data, physical_plan):
    plan = physical_plan(marts.mart_device(spark, tiny_data))
    assert "ReadSchema: struct<device:string,event_date:date>" in plan


def test_day_scan_reads_partitioned_input_in_place(spark, folder):
    df = table(
        spark,
        [make_row_image(event_date=day(offset)) for offset in (0, 1)],
        LAKE_SCHEMA,
    )
    Lake(folder / "lake_sessions.parquet").append(df)
    [file] = lake.lake_day_scan(spark, folder.uri).inputFiles()
    assert f"{folder.uri}/lake_sessions.parquet/event_date={day(1)}/" in file


def test_day_scan_pushes_down_date_filter_on_unpartitioned_table(
    spark, tiny_data, physical_plan
):
    assert "EqualTo(event_date," in physical_plan(lake.lake_day_scan(spark, tiny_data))


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_compaction_lists_files_once_before_and_once_after(spark, folder, copies):
    df = table(spark, [make_row_image(None, event_date=DAY)] * copies, LAKE_SCHEMA)
    df.write.parquet((folder / "lake_sessions.parquet").uri)
    with patch.object(
        Lake, "files", autospec=True, side_effect=Lake.files
    ) as files_spy:
        stats_df = lake.lake_compact_files(spark, folder.uri)
    assert values(stats_df, "files_before", "files_after") == [(copies, 1)] * copies
    assert files_spy.call_count == 2


@pytest.mark.parametrize(
    "plan",
    [
        changes.cdc_chain_breaks,
        changes.cdc_daily_balances,
        changes.cdc_merge_into_source,
    ],
)
def test_small_key_set_avoids_full_source_shuffle(
    spark, tiny_data, physical_plan, setting, plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_text = physical_plan(plan(spark, tiny_data))
    *fragments_above_scans, _ = re.split("FileScan.*(?:action_users|/seed/)", plan_text)
    assert fragments_above_scans
    for plan_text in fragments_above_scans:
        pre_shuffle_plan = plan_text.rpartition("Exchange hashpartitioning")[2]
        assert re.search(
            "BroadcastHashJoin .*Left(Semi|Anti)|partial_sum", pre_shuffle_plan
        )


def test_filtering_changes_does_not_reparse_json(messages, physical_plan):
    def count_json_parses(df) -> int:
        return len(re.findall("from_json|JsonToStructsEvaluator", physical_plan(df)))

    filtered_df = parse_changes(messages).filter("op = 'u' AND lsn > 0")
    assert (
        0
        < count_json_parses(filtered_df)
        == count_json_parses(extract_after_images(messages))
    )


def test_offset_bounds_are_pushed_down(messages, physical_plan):
    plan = physical_plan(filter_message_range(messages, {0: 300, 1: 400}))
    assert "GreaterThanOrEqual(msg_offset,300)" in plan


def test_top_users_limit_is_applied_before_shuffle(spark, tiny_data, physical_plan):
    plan = physical_plan(analytics.top_users_per_product(spark, tiny_data))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)


def test_cube_aggregates_users_before_expanding_grouping_sets(spark, physical_plan):
    plan = physical_plan(
        build_segment_cube(table(spark, [session(1), session(2)], SESSION_SCHEMA))
    )
    post_explode_plan, pre_explode_plan = plan.split("Generate")
    assert "user_id" not in post_explode_plan
    assert pre_explode_plan.count("Sort [") == 3


@pytest.mark.usefixtures("small_keys_are_hot")
def test_sessions_are_shuffled_by_user_once_for_two_windows(
    spark, tiny_data, physical_plan
):
    plan = physical_plan(analytics.visit_stitching(spark, tiny_data))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\w+, _slice", plan)) == 1
    assert plan.count("Window [") == 2 and plan.count("action_users") == 1


@pytest.mark.usefixtures("small_keys_are_hot")
def test_slice_count_grows_once_slice_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ordered, "USUAL_CUTS", 4)
    monkeypatch.setattr(ordered, "SHARES_PER_SLICE", 50)
    df = spark.range(10_000).withColumn("user_id", lit(1))
    groups = ordered.OrderedGroups.of(df, ["user_id"], ["id"])
    numbered_df = groups.looking_back(earlier=ordered.total(lit(1))).rows
    summaries_df = spark.read.parquet(*numbered_df.inputFiles())
    assert 150 < summaries_df.count() < 250
    assert numbered_df.filter("earlier != id").isEmpty()
