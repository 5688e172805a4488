"""Date utilities: date ranges, date spines and gap filling for daily series."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    equal_null,
    explode,
    lag,
    lead,
    nvl2,
    sequence,
    struct,
    when,
)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def utc_today() -> date:
    return utc_now().date()


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    if start > end:
        raise ValueError(f"the first day {start} lies after the last day {end}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted distinct non-null dates. With one row per day, the result stays small."""
    return sorted(day for day, in df.select(date_col).distinct().dropna().collect())


def get_latest_date(df: DataFrame, date_col: Column | str) -> date | None:
    """Return the latest date, or None if there are no dates."""
    return df.agg(F.max(date_col)).first()[0]


def span(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with the minimum (`first_day`) and maximum (`last_day`) dates."""
    return df.agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))


def build_date_spine(days: DataFrame, date_col: str) -> DataFrame:
    """Expand a `span` into one row per date."""
    return days.select(explode(sequence("first_day", "last_day")).alias(date_col))


def fill_missing_dates(
    series: DataFrame, keys: Sequence[str], date_col: str, days: DataFrame
) -> DataFrame:
    """Add a row with null values for each date in the span `days` that a series is missing.

    `series` must have at most one row per key and date, all within the span. Each row is exploded
    to fill the gap after it, which avoids building and joining a grid of keys and dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    value_cols = [name for name in series.columns if name not in (*keys, date_col)]
    with_bounds = series.withColumns(
        {
            "_span": days.select(struct("first_day", "last_day")).scalar(),
            "_previous": lag(date_col).over(window),
            "_next": lead(date_col).over(window),
        }
    )
    covered_dates = sequence(
        nvl2("_previous", date_col, "_span.first_day"),
        coalesce(date_sub("_next", 1), "_span.last_day"),
    )
    return with_bounds.withColumn("_day", explode(covered_dates)).select(
        *keys,
        col("_day").alias(date_col),
        *[
            when(equal_null("_day", date_col), col(name)).alias(name)
            for name in value_cols
        ],
    )
