"""Change log implementations backed by a Kafka topic or a folder of Parquet files.

Both return rows matching `schemas.MESSAGE_SCHEMA`, so every job works with either backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tidemart.operators.joins import SideTable
from tidemart.operators.log_ranges import (
    EARLIEST,
    LATEST,
    Bound,
    validate_bounds,
    filter_message_range,
    offset_of_partition,
    get_next_offsets,
)
from tidemart.schemas import MESSAGE_SCHEMA
from tidemart.sources.files import SMALL_ROW_GROUP_OPTIONS, Location
from tidemart.sources.workspace import materialize, temporary_folders

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Kafka's sentinel values for "earliest" and "latest" in per-partition offsets.
_KAFKA_OFFSET_SENTINELS = {"starting": -2, "ending": -1}


class ChangeLog(Protocol):
    """A partitioned log of keyed messages."""

    def read(self, start: Bound = EARLIEST, end: Bound = LATEST) -> DataFrame:
        """Read messages from `start` (inclusive) to `end` (exclusive)."""

    def read_stream(self) -> DataFrame:
        """Read all existing and new messages as a stream."""

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish messages (`msg_key`, `msg_value`, `msg_time`) under `delivery_id`."""

    def end_offsets(self) -> dict[int, int]:
        """Return the end offset (last offset + 1) of each non-empty partition."""


@dataclass(frozen=True)
class ParquetChangeLog:
    """A Parquet-backed change log for archived topics or environments without a broker.

    `partitions` applies to published messages and must stay the same for the life of the log.
    """

    root: Location
    partitions: int = 64
    files_per_batch: int = 1000

    def read(self, start: Bound = EARLIEST, end: Bound = LATEST) -> DataFrame:
        reader = self.root.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return filter_message_range(reader.parquet(self.root.uri), start, end)

    def read_stream(self) -> DataFrame:
        reader = self.root.spark.readStream.schema(MESSAGE_SCHEMA)
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.root.uri, recursiveFileLookup=True)

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Write messages to the segment `delivery_id`, overwriting any incomplete attempt.

        Offsets are contiguous and continue from each partition's current end offset.
        """
        segment = self.root / delivery_id
        if segment.is_complete():
            return
        partition = pmod(xxhash64("msg_key"), self.partitions)
        with_partition = messages.withColumn("msg_partition", partition)
        with temporary_folders():
            with_offsets = _assign_offsets(with_partition, self.end_offsets()).select(
                *MESSAGE_SCHEMA.fieldNames()
            )
            with_offsets.write.options(**SMALL_ROW_GROUP_OPTIONS).mode(
                "overwrite"
            ).parquet(segment.uri)
        segment.mark_complete()

    def end_offsets(self) -> dict[int, int]:
        return get_next_offsets(self.read(), "msg_offset") if self.root.exists() else {}


@dataclass(frozen=True)
class KafkaChangeLog:
    """A Kafka-backed change log. Requires the `spark-sql-kafka` package on the classpath.

    `options` are passed through to Spark's connector, e.g. credentials, `minPartitions` or
    `maxOffsetsPerTrigger`. Explicit offsets must cover every partition, so set `partitions` to
    the topic's partition count if bounds may omit some.
    """

    spark: SparkSession = field(repr=False)
    servers: str
    topic: str
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, start: Bound = EARLIEST, end: Bound = LATEST) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.read_options(start, end)
        )
        return convert_kafka_records(reader.load())

    def read_stream(self) -> DataFrame:
        options = self._options(subscribe=self.topic, startingOffsets=EARLIEST)
        return convert_kafka_records(
            self.spark.readStream.load(format="kafka", **options)
        )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish with at-least-once delivery. Kafka assigns partitions, offsets and timestamps."""
        header = struct(
            lit("delivery").alias("key"), lit(delivery_id.encode()).alias("value")
        )
        records = messages.select(
            col("msg_key").alias("key"),
            col("msg_value").alias("value"),
            array(header).alias("headers"),
        )
        records.write.save(format="kafka", **self._options(topic=self.topic))

    def end_offsets(self) -> dict[int, int]:
        """Scan the retained messages for end offsets, which Spark's connector does not expose."""
        return get_next_offsets(self.read(), "msg_offset")

    def read_options(self, start: Bound, end: Bound) -> dict[str, str]:
        """Build the connector options for a bounded read."""
        validate_bounds(start, end)
        return self._options(
            subscribe=self.topic,
            startingOffsetsByTimestampStrategy=LATEST,
            **self._bound_option("starting", start or EARLIEST),
            **self._bound_option("ending", end or LATEST),
        )

    def _bound_option(self, prefix: str, bound: Bound) -> dict[str, str]:
        if isinstance(bound, datetime):
            return {
                f"{prefix}Timestamp": str((bound - _EPOCH) // timedelta(milliseconds=1))
            }
        if isinstance(bound, Mapping):
            offsets = {
                **dict.fromkeys(
                    range(self.partitions), _KAFKA_OFFSET_SENTINELS[prefix]
                ),
                **bound,
            }
            return {f"{prefix}Offsets": json.dumps({self.topic: offsets})}
        return {f"{prefix}Offsets": bound}

    def _options(self, **options: str) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers, **options}


def _assign_offsets(messages: DataFrame, end_offsets: Mapping[int, int]) -> DataFrame:
    """Assign contiguous offsets within each log partition without shuffling the messages.

    Each task assigns local IDs in log partition order; the ID ranges are then shifted to adjoin.
    """
    id_cols = {"_task": spark_partition_id(), "_number": monotonically_increasing_id()}
    sorted_messages = messages.sortWithinPartitions("msg_partition")
    with_ids = materialize(sorted_messages.withColumns(id_cols), "messages")
    id_ranges = with_ids.groupBy("msg_partition", "_task").agg(
        F.min("_number").alias("first"), count("*").alias("size")
    )
    range_end = F.sum("size").over(Window.partitionBy("msg_partition").orderBy("_task"))
    shift = (
        zeroifnull(offset_of_partition(end_offsets))
        + range_end
        - col("size")
        - col("first")
    )
    shifts = SideTable.of(
        id_ranges.select("msg_partition", "_task", shift.alias("_shift")), "shifts"
    )
    with_shifts = shifts.join_to(with_ids, ["msg_partition", "_task"])
    return with_shifts.withColumn("msg_offset", col("_number") + col("_shift"))


def convert_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to the change log message schema."""
    return records.selectExpr(
        "CAST(`partition` AS BIGINT) AS msg_partition",
        "`offset` AS msg_offset",
        "`timestamp` AS msg_time",
        "`key` AS msg_key",
        "`value` AS msg_value",
    )
