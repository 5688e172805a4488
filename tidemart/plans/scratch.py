"""Scratch datasets and databases for plans that write data."""

import tempfile
import uuid
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, unix_date

from tidemart.functions.times import utc_date
from tidemart.operators.constraints import valid_rows
from tidemart.operators.days import get_latest_date, utc_today
from tidemart.schemas import MARTS, SESSION_TABLE
from tidemart.sources.database import Database
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.marts import InsertOnlyMarts
from tidemart.sources.source_table import SourceDatabase, SourceFolder
from tidemart.sources.tables import get_lake_location, read_lake, read_sessions
from tidemart.sources.workspace import materialize, is_local_mode

DATABASE_SETTING = "spark.tidemart.database"


def run_date(df: DataFrame, date_col: Column | str) -> date:
    """Return the run date: the latest date in `date_col`, or today (UTC) if there is none."""
    return get_latest_date(df, date_col) or utc_today()


def get_last_midnight(messages_df: DataFrame) -> datetime:
    """Return 00:00 UTC on the date of the latest message."""
    return datetime.combine(
        run_date(messages_df, utc_date("msg_time")), time(), timezone.utc
    )


def copy_source_to_folder(data_dir: str, target: Location) -> SourceFolder:
    """Copy the source table to a folder that jobs can append to."""
    read_sessions(target.spark, data_dir).write.parquet(target.uri)
    return SourceFolder(target)


def copy_source_to_database(spark: SparkSession, data_dir: str) -> SourceDatabase:
    """Copy the source table's valid rows to a new database table."""
    database, prefix = get_scratch_database(spark)
    source = SourceDatabase(database, prefix + SESSION_TABLE)
    source.append(valid_rows(read_sessions(spark, data_dir)))
    return source


def create_insert_only_marts(spark: SparkSession) -> InsertOnlyMarts:
    """Create four empty mart tables with NOT NULL columns, mimicking externally managed tables."""
    database, prefix = get_scratch_database(spark)
    marts = InsertOnlyMarts(
        database, {mart.name: prefix + mart.table for mart in MARTS}
    )
    for mart in MARTS:
        database.create_if_missing(marts.table(mart))
    return marts


def copy_lake(data_dir: str, target: Location) -> Lake:
    """Create a partitioned copy of the lake that jobs can modify."""
    lake = Lake(target)
    lake.append(lake.clustered(read_lake(target.spark, data_dir)))
    return lake


def copy_lake_as_small_files(
    data_dir: str, target: Location, files_per_day: int = 8
) -> Lake:
    """Copy the lake, splitting each date partition into small files to simulate many appends."""
    lake = Lake(target)
    sorted_df = lake.clustered(read_lake(target.spark, data_dir)).sortWithinPartitions(
        "event_date"
    )
    file_index = (monotonically_increasing_id() % files_per_day).cast("int")
    indexed_df = materialize(sorted_df.withColumn("turn", file_index), "dealt-rows")
    num_partitions = max(
        int(target.spark.conf.get("spark.sql.shuffle.partitions")), files_per_day
    )
    partition_id = unix_date("event_date") * files_per_day + col("turn")
    lake.append(indexed_df.repartitionById(num_partitions, partition_id))
    return lake


def ensure_partitioned_lake(data_dir: str, target: Location) -> Lake:
    """Return the lake in `data_dir` if it is partitioned, otherwise a partitioned copy."""
    existing_lake = Lake(get_lake_location(target.spark, data_dir))
    return existing_lake if existing_lake.days() else copy_lake(data_dir, target)


def get_scratch_database(spark: SparkSession) -> tuple[Database, str]:
    """Return a database for scratch tables and a unique table name prefix.

    The connection is configured by `spark.tidemart.database.url`, `.user` and `.password`. If no
    URL is set, local mode falls back to an embedded Derby database visible only to its own process.
    """
    url, user, password = (
        spark.conf.get(f"{DATABASE_SETTING}.{key}", None)
        for key in ("url", "user", "password")
    )
    if url is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {DATABASE_SETTING}.url to a database that all executors reach"
            )
        derby_dir = tempfile.mkdtemp(prefix="tidemart-derby-")
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        url = f"jdbc:derby:{derby_dir}/database;create=true"
    return Database(spark, url, user, password), f"trial_{uuid.uuid4().hex[:12]}_"
