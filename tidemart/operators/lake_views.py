"""Cleaned views of the lake, which contains replays, retries and every version of a session."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct
from pyspark.sql.types import DateType, LongType

from tidemart.functions.sessions import has_key, is_empty, parse_typed_fields
from tidemart.functions.times import utc_date
from tidemart.operators.hot_keys import reduce_per_key
from tidemart.schemas import (
    LAKE_SCHEMA,
    SESSION_SCHEMA,
    SESSION_FIELDS,
    SESSION_KEY,
    SESSION_VALUE_FIELDS,
    build_schema,
)

DISTINCT_ROW_SCHEMA = build_schema(LAKE_SCHEMA, copies=LongType())
CURRENT_SESSION_SCHEMA = build_schema(
    SESSION_SCHEMA, session_date=DateType(), first_landed=DateType()
)


def cast_lake_rows(lake_rows: DataFrame) -> DataFrame:
    """Cast timestamps and amounts, counting the values that fail to parse in `unreadable`."""
    typed_cols = parse_typed_fields()
    non_null_count = reduce(add, [isnotnull(name).cast("int") for name in typed_cols])
    return (
        lake_rows.withColumn("unreadable", non_null_count)
        .withColumns(typed_cols)
        .withColumn("unreadable", col("unreadable") - non_null_count)
    )


def deduplicate_rows(lake_rows: DataFrame) -> DataFrame:
    """Deduplicate non-empty rows, keeping the earliest `event_date` and counting the `copies`."""
    return (
        lake_rows.filter(~is_empty())
        .groupBy(*SESSION_FIELDS)
        .agg(F.min("event_date").alias("event_date"), count("*").alias("copies"))
    )


def get_current_versions(lake_rows: DataFrame) -> DataFrame:
    """Return the latest version of each session, with the earliest `event_date` of its key.

    Versions are ordered by the date they first landed, so a replay cannot restore an old one.
    Ties are broken by the greatest field values.
    """
    latest_version = F.max(struct("event_date", *SESSION_VALUE_FIELDS)).alias("newest")
    first_landed = F.min("event_date").alias("event_date")

    def select_latest_version(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*SESSION_FIELDS).agg(first_landed)
        return versions.groupBy(*SESSION_KEY).agg(latest_version, first_landed)

    current_versions = reduce_per_key(
        lake_rows.filter(has_key()), SESSION_KEY, select_latest_version
    )
    return current_versions.select(
        *SESSION_KEY, *[f"newest.{name}" for name in SESSION_VALUE_FIELDS], "event_date"
    )


def get_current_sessions(lake_rows: DataFrame) -> DataFrame:
    """Return the current version of each session, with typed columns and its UTC start date."""
    typed_sessions = get_current_versions(lake_rows).withColumns(parse_typed_fields())
    return typed_sessions.select(
        *SESSION_FIELDS,
        utc_date("session_start").alias("session_date"),
        col("event_date").alias("first_landed"),
    )


def find_unmatched_sessions(sessions: DataFrame, lake_rows: DataFrame) -> DataFrame:
    """Return the source rows that match no parsed lake row on all nine fields."""
    versions = (
        lake_rows.filter(has_key())
        .select(*SESSION_FIELDS)
        .withColumns(parse_typed_fields())
    )
    lake_records = versions.select(struct(*SESSION_FIELDS).alias("row")).distinct()
    source_records = sessions.select(struct(*SESSION_FIELDS).alias("row"))
    return source_records.join(lake_records, "row", "anti").select("row.*")


def find_keyless_rows(lake_rows: DataFrame) -> DataFrame:
    """Return the non-empty rows that lack a complete session key."""
    return lake_rows.filter(~has_key() & ~is_empty())
