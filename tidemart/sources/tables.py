"""Table readers for a data folder with one Parquet file or folder per table, `TABLE.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidemart.schemas import (
    BATCH_SCHEMA,
    ERASURE_REQUEST_SCHEMA,
    LAKE_SCHEMA,
    SESSION_SCHEMA,
    SESSION_TABLE,
    Mart,
)
from tidemart.sources.change_log import ParquetChangeLog
from tidemart.sources.files import Location


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema.fields
    ]
    return spark.range(1).select(*null_columns).limit(0)


def get_table_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    return Location(spark, data_dir) / f"{table_name}.parquet"


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source session table."""
    return get_table_location(spark, data_dir, SESSION_TABLE).read(SESSION_SCHEMA)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily batches staged for loading into the source table."""
    return get_table_location(spark, data_dir, "session_batches").read(BATCH_SCHEMA)


def open_log(spark: SparkSession, data_dir: str) -> ParquetChangeLog:
    """Open the source table's change log."""
    return ParquetChangeLog(get_table_location(spark, data_dir, "change_log"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained CDC messages for the source table."""
    return open_log(spark, data_dir).read()


def get_lake_location(spark: SparkSession, data_dir: str) -> Location:
    return get_table_location(spark, data_dir, "lake_sessions")


def read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows ingested into the lake by previous runs."""
    return get_lake_location(spark, data_dir).read(LAKE_SCHEMA)


def read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    """Read the stored history of a mart."""
    return get_table_location(spark, data_dir, mart.table).read(mart.schema)


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read visitors' data erasure requests."""
    return get_table_location(spark, data_dir, "erasure_requests").read(
        ERASURE_REQUEST_SCHEMA
    )
