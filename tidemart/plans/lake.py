"""Plans that read, audit and maintain the data lake."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from tidemart.jobs import lake_upkeep
from tidemart.jobs.runs import Run
from tidemart.operators.lake_views import cast_lake_rows
from tidemart.plans.scratch import copy_lake, run_date, copy_lake_as_small_files
from tidemart.reports import lake_audit
from tidemart.schemas import LAKE_SCHEMA
from tidemart.sources.lake import Lake
from tidemart.sources.tables import (
    get_lake_location,
    read_erasure_requests,
    read_lake,
    read_messages,
    read_sessions,
)
from tidemart.sources.workspace import materialize, allocate_scratch_folder


def lake_day_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake's latest date partition, or use predicate pushdown if it is unpartitioned."""
    lake = Lake(get_lake_location(spark, data_dir))
    if partition_dates := lake.days():
        return lake.read_days(partition_dates[-1:])
    return lake.read().filter(col("event_date") == run_date(lake.read(), "event_date"))


def lake_typed_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake with timestamps and amounts cast from strings to their proper types."""
    return cast_lake_rows(read_lake(spark, data_dir))


def lake_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, replayed, duplicate and empty rows in each daily load."""
    return lake_audit.audit_daily_loads(read_lake(spark, data_dir))


def lake_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of session ingestion lag in days."""
    return lake_audit.compute_late_arrivals(read_lake(spark, data_dir))


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column by day."""
    return lake_audit.profile_columns(read_lake(spark, data_dir))


def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the source table and return the mismatched sessions."""
    return lake_audit.reconcile(
        read_sessions(spark, data_dir), read_lake(spark, data_dir)
    )


def lake_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the lake without duplicate or empty rows."""
    lake_df = read_lake(spark, data_dir)
    return lake_upkeep.deduplicate(
        lake_df, allocate_scratch_folder(spark, "clean-lake")
    ).read()


def lake_current_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed table of each session's current version, partitioned by session date."""
    scratch_dir = allocate_scratch_folder(spark, "current-sessions")
    lake_df = read_lake(spark, data_dir)
    sessions = lake_upkeep.build_current_sessions(
        lake_df, scratch_dir / "sessions", scratch_dir / "quarantine"
    )
    return sessions.read()


def lake_purge_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge sessions deleted from the source and return daily row counts before and after."""
    lake = copy_lake(data_dir, allocate_scratch_folder(spark, "lake"))
    report_df = lake_upkeep.purge_deleted(lake, read_messages(spark, data_dir))
    remaining_counts_df = (
        lake.read().groupBy("event_date").agg(count("*").alias("rows_after"))
    )
    return report_df.join(remaining_counts_df, "event_date", "left").fillna(0)


def lake_erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake after deleting all rows for users who requested erasure."""
    scratch_dir = allocate_scratch_folder(spark, "erasure")
    lake = copy_lake(data_dir, scratch_dir / "lake")
    requests_df = read_erasure_requests(spark, data_dir)
    lake_upkeep.erase_users(lake, requests_df, Run(scratch_dir / "runs", "erasure"))
    return lake.read()


def lake_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files and return lake rows with per-partition file counts before and after."""
    lake = copy_lake_as_small_files(data_dir, allocate_scratch_folder(spark, "lake"))

    def broadcast_file_counts(stats_df: DataFrame, alias: str) -> DataFrame:
        return broadcast(stats_df.select("event_date", col("files").alias(alias)))

    stats_before_df = materialize(
        lake_upkeep.get_partition_file_stats(lake), "files-per-day"
    )
    lake_upkeep.compact_files(lake, counts=stats_before_df)
    compacted_df = (
        lake.read()
        .join(broadcast_file_counts(stats_before_df, "files_before"), "event_date")
        .join(
            broadcast_file_counts(
                lake_upkeep.get_partition_file_stats(lake), "files_after"
            ),
            "event_date",
        )
    )
    return compacted_df.select(*LAKE_SCHEMA.fieldNames(), "files_before", "files_after")


def lake_repair_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return missing sessions and updates, dated the day after the latest load."""
    lake = copy_lake(data_dir, allocate_scratch_folder(spark, "lake"))
    backfill_date = run_date(lake.read(), "event_date") + timedelta(days=1)
    lake_upkeep.backfill_from_source(
        read_sessions(spark, data_dir), lake, backfill_date
    )
    return lake.read_days([backfill_date])
