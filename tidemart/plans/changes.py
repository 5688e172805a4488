"""Plans that process and audit the change data capture (CDC) log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from tidemart.jobs import log_outputs
from tidemart.operators import history, log_upkeep
from tidemart.operators.changes import parse_changes, get_latest_state
from tidemart.operators.identity import build_identity_clusters
from tidemart.operators.replica import table_as_of
from tidemart.plans.scratch import get_last_midnight
from tidemart.reports.schema_drift import detect_schema_drift
from tidemart.schemas import MESSAGE_SCHEMA, POSITION_FIELDS, SESSION_KEY
from tidemart.sources.tables import read_messages, read_sessions
from tidemart.sources.workspace import allocate_scratch_folder


def cdc_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into clean and quarantine outputs and read back each message's status."""
    outputs = log_outputs.triage_log(
        read_messages(spark, data_dir), allocate_scratch_folder(spark, "triage")
    )
    return outputs.read().select(*POSITION_FIELDS, "status")


def cdc_quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover change events from quarantined messages that are only missing their envelope."""
    scratch_dir = allocate_scratch_folder(spark, "repair")
    log_outputs.triage_log(read_messages(spark, data_dir), scratch_dir / "triaged")
    log_outputs.repair_quarantined(scratch_dir / "triaged", scratch_dir / "repaired")
    recovered_df = parse_changes((scratch_dir / "repaired").read(MESSAGE_SCHEMA))
    return recovered_df.select(*POSITION_FIELDS, *SESSION_KEY, "lsn", "op")


def cdc_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each session using only the change log."""
    return get_latest_state(read_messages(spark, data_dir))


def cdc_merge_into_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a replica of the source table and return the replica."""
    replica_dir = allocate_scratch_folder(spark, "replica")
    seed_df = read_sessions(spark, data_dir)
    log_outputs.merge_into_replica(read_messages(spark, data_dir), replica_dir, seed_df)
    return log_outputs.read_replica(replica_dir)


def cdc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each session with its validity interval (SCD Type 2)."""
    messages_df = read_messages(spark, data_dir)
    return log_outputs.write_history(
        messages_df, allocate_scratch_folder(spark, "history")
    ).read()


def cdc_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the source table as of 00:00 UTC on the log's latest date."""
    messages_df = read_messages(spark, data_dir)
    return table_as_of(
        messages_df, read_sessions(spark, data_dir), get_last_midnight(messages_df)
    )


def cdc_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the source table's end-of-day session count and total amount per product."""
    return history.compute_daily_balances(
        read_messages(spark, data_dir), read_sessions(spark, data_dir)
    )


def cdc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update."""
    return history.get_field_changes(read_messages(spark, data_dir))


def cdc_mart_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each day's change events into signed deltas for the four marts."""
    messages_df = read_messages(spark, data_dir)
    return log_outputs.write_corrections(
        messages_df, allocate_scratch_folder(spark, "corrections")
    ).read()


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log and return each retained message's partition, offset, timestamp and size."""
    output_dir = allocate_scratch_folder(spark, "compacted-log")
    log_outputs.compact_log(read_messages(spark, data_dir), output_dir)
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return output_dir.read(MESSAGE_SCHEMA).select(
        *POSITION_FIELDS, "msg_time", value_bytes
    )


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the log."""
    return log_upkeep.find_offset_gaps(read_messages(spark, data_dir))


def cdc_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change events that are inconsistent with the session's previous state."""
    return history.find_sequence_errors(
        read_messages(spark, data_dir), read_sessions(spark, data_dir)
    )


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types in the messages with the declared schema."""
    return detect_schema_drift(read_messages(spark, data_dir))


def cdc_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery lag and redelivery counts per log partition and day."""
    return log_upkeep.compute_delivery_health(read_messages(spark, data_dir))


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs that belong to the same visitor, based on reassigned sessions."""
    return build_identity_clusters(read_messages(spark, data_dir))
