"""Tables derived from the change log: triaged and compacted logs, replica and history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from tidemart.functions.times import DAY
from tidemart.operators.changes import (
    VALID_STATUSES,
    classify_messages,
    get_latest_changes,
    repair_missing_envelopes,
)
from tidemart.operators.history import HISTORY_SCHEMA, build_version_history
from tidemart.operators.log_upkeep import compact_messages
from tidemart.operators.marts import TOTALS_SCHEMA, compute_mart_deltas
from tidemart.operators.replica import apply_changes
from tidemart.schemas import MESSAGE_SCHEMA, SESSION_SCHEMA, build_schema
from tidemart.sources.files import Location
from tidemart.sources.partitioned import PartitionedTable
from tidemart.sources.versioned import VersionedTable
from tidemart.streaming.changes import get_replica_table


def triage_log(messages: DataFrame, target: Location) -> PartitionedTable:
    """Route each message, with its status and raw bytes, to exactly one of two partitions.

    Changes and tombstones go to `output=clean` and invalid messages to `output=quarantine`, under
    `target`, which must not exist. Both are written in one pass and can be read as standalone logs.
    """
    if target.exists():
        raise FileExistsError(f"{target.uri} exists already")
    table = _get_triage_table(target)
    output_col = when(col("status").isin(*VALID_STATUSES), "clean").otherwise(
        "quarantine"
    )
    table.append(classify_messages(messages).withColumn("output", output_col))
    return table


def repair_quarantined(triage_root: Location, target: Location) -> None:
    """Repair the recoverable changes in a triaged log's quarantine and write to a new directory.

    Log positions are preserved, so the result can be read together with the clean output.
    """
    quarantined_df = (
        _get_triage_table(triage_root).read().filter("output = 'quarantine'")
    )
    repair_missing_envelopes(quarantined_df).write.parquet(target.uri)


def _get_triage_table(root: Location) -> PartitionedTable:
    schema = build_schema(MESSAGE_SCHEMA, status=StringType(), output=StringType())
    return PartitionedTable(root, schema, "output")


def compact_log(
    messages: DataFrame, target: Location, tombstone_retention: timedelta = DAY
) -> None:
    """Write the latest message per key to a new directory, with each file sorted by offset."""
    compacted_df = compact_messages(messages, tombstone_retention)
    compacted_df.sortWithinPartitions("msg_offset", "msg_partition").write.parquet(
        target.uri
    )


def merge_into_replica(messages: DataFrame, root: Location, seed_df: DataFrame) -> None:
    """Atomically apply the inserts, updates and deletes from any part of the log to the replica.

    The first merge stores `seed_df`, a snapshot of the source table just before the log begins.
    Later merges write only changes. Each change retains its `lsn` and deleted keys remain as
    tombstones, so replaying a stale change has no effect even after the newer one leaves the log.
    """
    seed_table = VersionedTable(root / "seed", SESSION_SCHEMA)
    changes_table = get_replica_table(root / "changes")
    if not seed_table.current():
        seed_table.commit(seed_df)
    changes_table.upsert(get_latest_changes(messages), changes_table.next_batch_id())


def read_replica(root: Location) -> DataFrame:
    """Return the replica's current sessions by applying stored changes to the seed snapshot."""
    seed_df = VersionedTable(root / "seed", SESSION_SCHEMA).read()
    return apply_changes(seed_df, get_replica_table(root / "changes").read())


def write_history(messages: DataFrame, root: Location) -> VersionedTable:
    """Write the full version history of every session, replacing the existing history."""
    history = VersionedTable(root, HISTORY_SCHEMA)
    history.commit(build_version_history(messages))
    return history


def write_corrections(messages: DataFrame, root: Location) -> PartitionedTable:
    """Write signed mart deltas for complete days; a rerun overwrites those partitions."""
    corrections = PartitionedTable(root, TOTALS_SCHEMA, "load_date")
    corrections.replace(corrections.clustered(compute_mart_deltas(messages)))
    return corrections
