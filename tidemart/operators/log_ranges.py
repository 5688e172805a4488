"""Offset ranges of a partitioned log. Timestamp bounds are resolved to offsets before filtering."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when
from pyspark.sql.types import DateType, LongType

from tidemart.functions.times import utc_date
from tidemart.operators.envelope import decode_utf8
from tidemart.operators.joins import SideTable
from tidemart.schemas import POSITION_FIELDS, build_schema

EARLIEST = "earliest"
LATEST = "latest"

# EARLIEST, LATEST, a timestamp, or an offset per partition. Omitted partitions are unbounded.
Bound = str | datetime | Mapping[int, int]

# High-water mark of the landed data for each log partition.
LANDED_OFFSETS_SCHEMA = build_schema(
    msg_partition=LongType(), landed_offset=LongType(), landed_date=DateType()
)


def validate_bounds(start: Bound, end: Bound) -> None:
    """Raise ValueError if a bound is malformed or `start` is known to be after `end`."""
    for bound in (start, end):
        if isinstance(bound, datetime) and bound.utcoffset() is None:
            raise ValueError(f"the time {bound} has no zone")
        if not isinstance(bound, (datetime, Mapping)) and bound not in (
            EARLIEST,
            LATEST,
        ):
            raise ValueError(f"not a bound: {bound!r}")
    if isinstance(start, Mapping) and isinstance(end, Mapping):
        is_reversed = any(
            offset > end.get(partition, offset) for partition, offset in start.items()
        )
    elif isinstance(start, datetime) and isinstance(end, datetime):
        is_reversed = start > end
    else:
        is_reversed = (start, end) == (LATEST, EARLIEST)
    if is_reversed:
        raise ValueError(f"the start {start} lies after the end {end}")


def filter_message_range(
    messages: DataFrame, start: Bound = EARLIEST, end: Bound = LATEST
) -> DataFrame:
    """Return the messages from `start` (inclusive) to `end` (exclusive).

    In each partition, a timestamp resolves to the lowest offset with a message at or after that
    time, or to the end offset if there is none. A start past a partition's end offset raises
    ValueError, since it comes from a different log or from this one before it was recreated.
    """
    validate_bounds(start, end)
    start_offsets = {} if start == EARLIEST else _resolve_offsets(messages, start)
    end_offsets = {} if end == LATEST else _resolve_offsets(messages, end)
    validate_bounds(start_offsets, end_offsets)
    if isinstance(start, Mapping) and start:
        _check_start_reached(messages, start)
    return filter_offset_range(messages, start_offsets, end_offsets)


def filter_offset_range(
    messages: DataFrame,
    start_offsets: Mapping[int, int],
    end_offsets: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return the rows from `start_offsets` (inclusive) to `end_offsets` (exclusive)."""
    # Only the min/max offset predicates are pushed down to the scan, where they prune row groups.
    offset = col("msg_offset")
    if start_offsets:
        messages = messages.filter(
            _is_unlisted_partition(start_offsets)
            | (offset >= min(start_offsets.values()))
        )
        messages = messages.filter(
            offset >= coalesce(offset_of_partition(start_offsets), offset)
        )
    if end_offsets:
        messages = messages.filter(
            _is_unlisted_partition(end_offsets) | (offset < max(end_offsets.values()))
        )
        messages = messages.filter(
            offset <= coalesce(offset_of_partition(end_offsets) - 1, offset)
        )
    return messages


def get_next_offsets(positions: DataFrame, offset_column: str) -> dict[int, int]:
    """Return the maximum `offset_column` plus one for each log partition with a non-null offset."""
    return dict(
        positions.groupBy("msg_partition")
        .agg(F.max(offset_column) + 1)
        .dropna()
        .collect()
    )


def _check_start_reached(messages: DataFrame, start: Mapping[int, int]) -> None:
    """Validate `start` against each partition's end, scanning earlier offsets only if needed."""
    previous_offsets = {partition: offset - 1 for partition, offset in start.items()}
    end_offsets = get_next_offsets(
        filter_offset_range(messages, previous_offsets), "msg_offset"
    )
    if missing_partitions := start.keys() - end_offsets.keys():
        earlier_messages = messages.filter(
            col("msg_partition").isin(missing_partitions)
        )
        validate_bounds(start, get_next_offsets(earlier_messages, "msg_offset"))


def _resolve_offsets(messages: DataFrame, bound: Bound) -> Mapping[int, int]:
    """Resolve a bound to one offset per log partition."""
    if isinstance(bound, Mapping):
        return bound
    offset = F.min("msg_offset") if bound == EARLIEST else F.max("msg_offset") + 1
    if isinstance(bound, datetime):
        candidate_offset = when(col("msg_time") >= bound, col("msg_offset"))
        offset = coalesce(F.min(candidate_offset), offset)
    return dict(messages.groupBy("msg_partition").agg(offset).collect())


def offset_of_partition(offsets: Mapping[int, int]) -> Column:
    """Look up the offset for a row's log partition, returning null if it is not in `offsets`."""
    if not offsets:
        return lit(None).cast("long")
    entries = ", ".join(
        f"{partition:d}L, {offset:d}L" for partition, offset in offsets.items()
    )
    return expr(f"try_element_at(map({entries}), msg_partition)")


def _is_unlisted_partition(offsets: Mapping[int, int]) -> Column:
    return expr(
        f"msg_partition NOT IN ({', '.join(f'{partition:d}L' for partition in offsets)})"
    )


def get_last_truncated_date(messages: DataFrame) -> date:
    """Return the last date that may have lost messages to retention. Later dates are complete.

    This is the latest start date among partitions that no longer begin at offset 0, or the log's
    first date if there are none.
    """
    partition_starts = messages.groupBy("msg_partition").agg(
        F.min(utc_date("msg_time")).alias("day"), F.min("msg_offset").alias("offset")
    )
    (last_truncated,) = partition_starts.selectExpr(
        "greatest(min(day), max(if(offset > 0, day, NULL)))"
    ).first()
    return last_truncated or date.max


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode binary message keys and values into human-readable `key_text` and `value_text`."""
    return messages.select(
        *POSITION_FIELDS,
        "msg_time",
        decode_utf8("msg_key").alias("key_text"),
        decode_utf8("msg_value").alias("value_text"),
    )


def compute_daily_ranges(
    pending: DataFrame, landed_offsets: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Compute the offset range per partition for each daily run up to and including `end_date`.

    A run consumes pending messages up to the highest offset dated on or before the run date. Its
    range is from `after_offset` (exclusive, null if unbounded) to `last_offset` (inclusive). Its
    `event_date` is never before the partition's `landed_date`, so completed days are not modified.
    """
    daily_offsets = pending.groupBy(
        "msg_partition", utc_date("msg_time").alias("day")
    ).agg(F.max("msg_offset").alias("last_offset"))
    if end_date:
        daily_offsets = daily_offsets.filter(col("day") <= end_date)
    partition_window = Window.partitionBy("msg_partition").orderBy("day")
    previous_max_offset = F.max("last_offset").over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_offsets.join(landed_offsets, "msg_partition", "left")
        .select(
            "msg_partition",
            greatest("day", "landed_date").alias("event_date"),
            previous_max_offset.alias("after_offset"),
            "last_offset",
        )
        .filter("after_offset IS NULL OR last_offset > after_offset")
    )


def filter_to_ranges(messages: DataFrame, ranges: SideTable) -> DataFrame:
    """Filter messages to the ranges from `compute_daily_ranges` and add each one's `event_date`."""
    in_range = "msg_offset <= last_offset AND (after_offset IS NULL OR msg_offset > after_offset)"
    matched = ranges.join_to(messages, ["msg_partition"]).filter(in_range)
    return matched.drop("after_offset", "last_offset")
