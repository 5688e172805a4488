"""Start streaming queries and resume them from their checkpoints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemart.session import using_settings
from tidemart.sources.files import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# For state that grows with the data: store it off-heap and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query with a checkpoint location and a trigger.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    all available input and terminates. `totals_partitions` is fixed when the query first starts.
    """

    checkpoint: Location
    interval: str | None = None
    totals_partitions: int = 4

    @property
    def small_state(self) -> dict[str, str]:
        """Spark settings for low-cardinality aggregations by dimension and time period.

        Every state partition writes files in every batch, so the thousands of partitions used for
        large shuffles on a cluster would only add overhead here.
        """
        return {"spark.sql.shuffle.partitions": str(self.totals_partitions)}

    def start(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start or resume the query. `settings` apply only to this query."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.checkpoint.uri
        )
        checkpoint_settings = (
            _LOCAL_CHECKPOINT_SETTINGS if self.checkpoint.is_local() else {}
        )
        with using_settings(
            self.checkpoint.spark, {**checkpoint_settings, **(settings or {})}
        ):
            return writer.start()


def build_append_writer(df: DataFrame, target: Location) -> DataStreamWriter:
    """Build a writer for Spark's Parquet sink, whose commit log guarantees exactly-once output.

    Readers see only files in the commit log, so the stream must be the only writer to `target`.
    Raises ValueError if `target` already contains data but no commit log.
    """
    has_data = any(not entry.name.startswith(("_", ".")) for entry in target.children())
    if has_data and not target.has_commit_log():
        raise ValueError(
            f"{target.uri} holds data that a stream's commit log would hide"
        )
    return df.writeStream.format("parquet").option("path", target.uri)
