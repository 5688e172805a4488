"""Maintenance jobs for the append-only data lake."""

import logging
import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tidemart.jobs.landing import land
from tidemart.jobs.publishing import snapshot_messages
from tidemart.jobs.runs import Run
from tidemart.operators.changes import get_deleted_keys
from tidemart.operators.days import collect_distinct_dates
from tidemart.operators.joins import SideTable
from tidemart.operators.lake_views import (
    CURRENT_SESSION_SCHEMA,
    DISTINCT_ROW_SCHEMA,
    get_current_sessions,
    deduplicate_rows,
    find_keyless_rows,
    find_unmatched_sessions,
)
from tidemart.schemas import LAKE_SCHEMA, SESSION_KEY
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.partitioned import resumable_as
from tidemart.sources.versioned import VersionedTable
from tidemart.sources.workspace import materialize

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def deduplicate(lake_df: DataFrame, root: Location) -> VersionedTable:
    """Atomically write a copy of the lake with duplicate and empty rows removed."""
    table = VersionedTable(root, DISTINCT_ROW_SCHEMA, partition_by="event_date")
    table.commit(deduplicate_rows(lake_df))
    return table


def build_current_sessions(
    lake_df: DataFrame, root: Location, quarantine: Location
) -> VersionedTable:
    """Write one typed row per session, partitioned by session date, and quarantine keyless rows."""
    VersionedTable(quarantine, LAKE_SCHEMA).commit(find_keyless_rows(lake_df))
    table = VersionedTable(root, CURRENT_SESSION_SCHEMA, partition_by="session_date")
    table.commit(get_current_sessions(lake_df))
    return table


@resumable_as("purge-deleted")
def purge_deleted(lake: Lake, messages: DataFrame) -> DataFrame:
    """Purge sessions whose latest change is a delete, rewriting only the affected partitions.

    Returns `rows_before` and `rows_removed` for each date partition present before the purge.
    """
    lake.prepare_write()
    deleted_keys = SideTable.of(
        get_deleted_keys(messages).withColumn("is_deleted", lit(True)), "deletes"
    )
    counts = (
        deleted_keys.join_to(lake.read(), SESSION_KEY, "left")
        .groupBy("event_date")
        .agg(count("*").alias("rows_before"), count("is_deleted").alias("rows_removed"))
    )
    report = materialize(counts, "purge-report")
    days = collect_distinct_dates(report.filter("rows_removed > 0"), "event_date")
    _remove_rows(lake, deleted_keys, SESSION_KEY, days)
    return report


def erase_users(lake: Lake, requests: DataFrame, run: Run) -> DataFrame:
    """Delete all rows for the users in `requests`, rewriting only the affected partitions.

    Returns `rows_removed` per user. The counts are saved with the run before deletion, so a resumed
    run returns the same report. Logs a warning for each work directory left by other interrupted
    runs, since it may still contain erased rows.
    """
    users = SideTable.of(requests.select("user_id").dropna().distinct(), "listed-users")
    report_dir = run.folder("erased")

    def read_user_rows() -> DataFrame:
        lake.prepare_write()
        return users.join_to(lake.read(), ["user_id"], "semi")

    def write_row_counts() -> None:
        matched_counts = (
            read_user_rows().groupBy("user_id").agg(count("*").alias("rows_removed"))
        )
        counts = users.rows.join(matched_counts, "user_id", "left").fillna(0)
        counts.write.mode("overwrite").parquet(report_dir.uri)

    def erase_rows() -> None:
        _remove_rows(
            lake,
            users,
            ["user_id"],
            collect_distinct_dates(read_user_rows(), "event_date"),
        )

    run.perform({"count": write_row_counts, "erase": erase_rows})
    for work_dir in lake.leftovers():
        logger.warning(
            "%s was left by a stopped job and may still hold erased rows", work_dir.uri
        )
    return report_dir.read("user_id long, rows_removed long")


def get_partition_file_stats(lake: Lake) -> DataFrame:
    """Return the data file count (`files`) and total size (`bytes`) of each date partition."""
    files_by_date = lake.files().groupBy("event_date")
    return files_by_date.agg(count("*").alias("files"), F.sum("bytes").alias("bytes"))


@resumable_as("compact-files")
def compact_files(
    lake: Lake,
    target_bytes: int = TARGET_FILE_BYTES,
    first: date | None = None,
    last: date | None = None,
    counts: DataFrame | None = None,
) -> list[date]:
    """Compact small files in partitions `first` through `last` and return the rewritten dates.

    A partition is compacted if it has more than `ceil(size / target_bytes)` files. Row contents are
    unchanged. Pass a freshly materialized `get_partition_file_stats` result as `counts` to avoid
    listing the files again.
    """
    if target_bytes < 1:
        raise ValueError("the target size must be positive")
    lake.prepare_write()
    if counts is None:
        counts = get_partition_file_stats(lake)
    file_limits = {
        day: max_files
        for day, num_files, total_bytes in counts.collect()
        if (first or day) <= day <= (last or day)
        and num_files > (max_files := math.ceil(total_bytes / target_bytes))
    }
    if file_limits:
        lake = lake.as_stored(file_limits)
        df = lake.read_days(file_limits)
        limit_map = create_map(
            *[lit(item) for entry in file_limits.items() for item in entry]
        )
        # Salt the hash with the input partition ID so even duplicate rows spread across files.
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        bucketed_df = df.withColumn(
            "_file", pmod(row_hash, limit_map[col("event_date")])
        )
        lake.rewrite(bucketed_df.repartition("event_date", "_file"), file_limits)
    return sorted(file_limits)


def backfill_from_source(sessions: DataFrame, lake: Lake, run_date: date) -> None:
    """Idempotently append source rows with no exact lake match to the `run_date` partition."""
    lake.prepare_write()
    land(
        snapshot_messages(find_unmatched_sessions(sessions, lake.read_or_empty())),
        lake,
        run_date,
    )


def _remove_rows(
    lake: Lake, deletes: SideTable, join_keys: list[str], days: list[date]
) -> None:
    if days:
        lake = lake.as_stored()
        retained_df = deletes.join_to(lake.read_days(days), join_keys, "anti")
        # A broadcast join preserves the input's clustering by date, so no repartition is needed.
        lake.rewrite(
            retained_df if deletes.is_small else lake.clustered(retained_df), days
        )
