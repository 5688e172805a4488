"""CLI option definitions and helpers that build logs, lakes and stores from parsed arguments."""

import argparse
import json
import os
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemart.domain import PRICE_FACTORS
from tidemart.jobs.lake_upkeep import TARGET_FILE_BYTES
from tidemart.jobs.runs import Run
from tidemart.operators.days import utc_today
from tidemart.operators.log_ranges import EARLIEST, LATEST, Bound
from tidemart.plans.catalog import get_all_plans
from tidemart.schemas import (
    MARTS,
    SESSION_SCHEMA,
    SESSION_KEY,
    SESSION_TABLE,
    RAW_SESSION_SCHEMA,
)
from tidemart.sources.change_log import ChangeLog, ParquetChangeLog, KafkaChangeLog
from tidemart.sources.database import Database
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.marts import InsertOnlyMarts, MartDatabase, MartFolder, MartStore
from tidemart.sources.source_table import SourceDatabase, SourceFolder, SourceTable
from tidemart.streaming.runner import StreamRunner

MARTS_BY_NAME = {mart.name: mart for mart in MARTS}

_KAFKA_SCHEME = "kafka://"


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text.replace("Z", "+00:00"))


def bound(text: str) -> Bound:
    """Parse a log range bound: a keyword, partition offsets as JSON, or an ISO 8601 timestamp."""
    if text in (EARLIEST, LATEST):
        return text
    if text.startswith("{"):
        return {
            int(partition): int(offset)
            for partition, offset in json.loads(text).items()
        }
    return instant(text)


def _required(help_text: str, **kwargs) -> dict:
    return {"help": help_text, "required": True, **kwargs}


def _optional(help_text: str, **kwargs) -> dict:
    return {"help": help_text, **kwargs}


_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_BOUND_FORMATS_HELP = 'earliest, latest, a time with a zone, or offsets like {"0": 120}'

_OPTIONS = {
    "batches": _required("folder of the waiting session batches"),
    "source": _required(
        "folder of the source table; with --table, also a JDBC address"
    ),
    "quarantine": _required("folder for rejected rows"),
    "log": _required(f"folder of the change log, or {_KAFKA_SCHEME}SERVERS/TOPIC"),
    "requests": _required("folder of the erasure requests, which name a user_id"),
    "triaged": _required("folder that triage-log wrote"),
    "lake": _required("folder of the lake"),
    "marts": _required(
        "folder of the mart tables, or the JDBC address of their database"
    ),
    "summaries": _required("folder of the daily user summaries"),
    "database": _required("JDBC address of the database"),
    "target": _required("folder to write to"),
    "state": _required("folder in which progress is recorded"),
    "checkpoint": _required("folder of the stream's checkpoint"),
    "model-dir": _required("folder of the saved model"),
    "data-dir": _required("folder with one TABLE.parquet per table"),
    "run": _required("name of the run; starting it again resumes it"),
    "first": _required("first date", **_DATE),
    "last": _required("last date", **_DATE),
    "instant": _required("a time with a zone", type=instant),
    "mart": _required("which mart", choices=MARTS_BY_NAME),
    "name": _required("one of: %(choices)s", choices=get_all_plans(), metavar="NAME"),
    "model": _required(
        "which model", choices=["cart", "price", "return", "product", "segments"]
    ),
    "cutoff": _optional(
        "first date that a model must not learn from (default: today)", **_DATE
    ),
    "run-date": _optional("date of the run (default: today in UTC)", **_DATE),
    "since": _optional("first date (default: the earliest)", **_DATE),
    "through": _optional("last date (default: the latest)", **_DATE),
    "start": _optional(
        f"first message: {_BOUND_FORMATS_HELP}", type=bound, default=EARLIEST
    ),
    "end": _optional(
        f"first message left out: {_BOUND_FORMATS_HELP}", type=bound, default=LATEST
    ),
    "replace": _optional(
        "replace the run date instead of appending", action="store_true"
    ),
    "force": _optional(
        "replace even a day that the log may have cut", action="store_true"
    ),
    "lsn": _optional(
        "position of the messages in the source's commit order", type=int, default=0
    ),
    "target-bytes": _optional(
        "size of a merged file", type=int, default=TARGET_FILE_BYTES
    ),
    "insert-only": _optional(
        "use existing mart tables, and only insert", action="store_true"
    ),
    "mart-tables": _optional(
        'their names as JSON, like {"device": "d"}', type=json.loads
    ),
    "totals-partitions": _optional(
        "partitions of the stream's state", type=int, default=4
    ),
    "definition": _optional("file with the mart's SQL over purchase_view"),
    "stop-after": _optional("last stage to run"),
    "retention-days": _optional(
        "days of messages that each run reads", type=int, default=7
    ),
    "tombstone-hours": _optional(
        "hours for which tombstones stay", type=float, default=24
    ),
    "table": _optional("name of the source table", default=SESSION_TABLE),
    "key": _optional("key columns of the source table", nargs="+", default=SESSION_KEY),
    "row-schema": _optional("columns as DDL, for a table other than the sessions"),
    "added-fields": _optional(
        "further fields to land, as DDL like 'promo_code string'"
    ),
    "factors": _optional(
        "price factors as JSON", type=json.loads, default=PRICE_FACTORS
    ),
    "interval": _optional("keep running, with a batch every so often, like '1 minute'"),
    "max-backlog": _optional(
        "waiting messages that raise the alarm", type=int, default=100_000
    ),
    "max-lag-minutes": _optional("lag that raises the alarm", type=float, default=60),
    "output": _optional("new folder for the result (default: show its first rows)"),
    "kafka-options": _optional(
        "options of the Kafka connector as JSON", type=json.loads
    ),
    "kafka-partitions": _optional(
        "number of the topic's partitions", type=int, default=0
    ),
    "db-user": _optional("database user"),
    "db-password": _optional("database password (default: $TIDEMART_DB_PASSWORD)"),
    "connections": _optional("parallel database connections", type=int, default=4),
    "s3-endpoint": _optional("address of an S3-compatible object store"),
    "access-key": _optional("object store access key (default: $AWS_ACCESS_KEY_ID)"),
    "secret-key": _optional(
        "object store secret key (default: $AWS_SECRET_ACCESS_KEY)"
    ),
}

# Options added automatically to any command that accepts the option named by the key.
_RELATED_OPTIONS = {
    "log": ["kafka-options", "kafka-partitions"],
    "marts": ["insert-only", "mart-tables", "db-user", "db-password"],
    "connections": ["db-user", "db-password"],
}
_COMMON_OPTIONS = ["s3-endpoint", "access-key", "secret-key"]


def add_options(parser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    """Add the named options, their related options and the common options to a parser."""
    related_options = [
        option for name in names for option in _RELATED_OPTIONS.get(name, [])
    ]
    for name in dict.fromkeys([*names, *related_options, *_COMMON_OPTIONS]):
        parser.add_argument(f"--{name}", **_OPTIONS[name])


class Arguments(argparse.Namespace):
    """Parsed CLI arguments and the SparkSession used to run the command."""

    spark: SparkSession
    row_schema: str | None = None
    added_fields: str | None = None
    totals_partitions: int = StreamRunner.totals_partitions

    def at(self, uri: str) -> Location:
        return Location(self.spark, uri)

    def day(self) -> date:
        return self.run_date or utc_today()

    def schema_or(self, default: StructType) -> StructType:
        return StructType.fromDDL(self.row_schema) if self.row_schema else default

    def read_sessions(self) -> DataFrame:
        return self.at(self.source).read(SESSION_SCHEMA)

    def open_log(self) -> ChangeLog:
        if not self.log.startswith(_KAFKA_SCHEME):
            return ParquetChangeLog(self.at(self.log))
        servers, _, topic = self.log.removeprefix(_KAFKA_SCHEME).partition("/")
        return KafkaChangeLog(
            self.spark, servers, topic, self.kafka_partitions, self.kafka_options or {}
        )

    def open_lake(self, keep_positions: bool = False) -> Lake:
        lake = Lake(
            self.at(self.lake), self.schema_or(RAW_SESSION_SCHEMA), keep_positions
        )
        return (
            lake.widened(StructType.fromDDL(self.added_fields))
            if self.added_fields
            else lake
        )

    def open_database(self, url: str) -> Database:
        password = self.db_password or os.environ.get("TIDEMART_DB_PASSWORD")
        return Database(self.spark, url, self.db_user, password)

    def open_source(self, uri: str) -> SourceTable:
        if uri.startswith("jdbc:"):
            return SourceDatabase(self.open_database(uri), self.table, self.connections)
        return SourceFolder(self.at(uri))

    def open_marts(self) -> MartStore:
        if self.insert_only:
            return InsertOnlyMarts(
                self.open_database(self.marts), self.mart_tables or {}
            )
        if self.marts.startswith("jdbc:"):
            return MartDatabase(self.open_database(self.marts))
        return MartFolder(self.at(self.marts))

    def open_run(self) -> Run:
        return Run(self.at(self.state), self.run)

    def runner(self) -> StreamRunner:
        return StreamRunner(
            self.at(self.checkpoint), self.interval, self.totals_partitions
        )

    def deliver(self, df: DataFrame) -> None:
        """Write the DataFrame to `--output` as Parquet if set; otherwise show its first rows."""
        if self.output:
            df.write.parquet(self.output)
        else:
            df.show(50, truncate=40)
