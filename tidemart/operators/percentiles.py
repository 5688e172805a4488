"""Exact percentiles without sorting a group or holding its values in one task."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, log1p, signum, struct

from tidemart.operators.joins import SideTable

# Log-scale histogram bins have a relative width of about 1/256, regardless of magnitude.
_BINS_PER_LOG_UNIT = 256


def exact_percentiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with a column per entry in `percents` and the totals of `sums`.

    Uses the nearest-rank method: percentile p of n non-null values is the value at rank
    ceil(n * p / 100), or null if there are none. The first pass builds a log-scale histogram to
    find the bin containing each rank. The second pass ranks the distinct values in those bins.
    """
    magnitude = floor(log1p(F.abs(col(value).cast("double"))) * _BINS_PER_LOG_UNIT)
    binned = df.withColumn("_bin", magnitude * signum(value).cast("long"))
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*groups, "_bin").alias("_cell")
    bins = _find_percentile_bins(binned, groups, value, percents, sums)
    target_bins = SideTable.of(
        bins.select(join_key, "_size", "_below", *sums), "percentile-bins"
    )

    bin_window = Window.partitionBy("_cell").orderBy(value)
    ranked = (
        target_bins.join_to(binned.select(join_key, value), ["_cell"])
        .groupBy(*target_bins.rows.columns, value)
        .agg(count(value).alias("_copies"))
        .withColumn("_reached", col("_below") + F.sum("_copies").over(bin_window))
    )
    return ranked.groupBy(*[f"_cell.{name}" for name in groups], *sums).agg(
        *[
            expr(
                f"min({value}) FILTER (WHERE _reached * 100 >= _size * {percent})"
            ).alias(name)
            for name, percent in percents.items()
        ]
    )


def _find_percentile_bins(
    binned: DataFrame,
    groups: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    sums: Sequence[str],
) -> DataFrame:
    """Return the bins containing a percentile, with the group size and the count in lower bins."""
    group_window = Window.partitionBy(*groups)
    histogram = (
        binned.groupBy(*groups, "_bin")
        .agg(count(value).alias("_values"), *[F.sum(name).alias(name) for name in sums])
        .withColumns(
            {
                "_size": F.sum("_values").over(group_window),
                "_below": F.sum("_values").over(group_window.orderBy("_bin"))
                - col("_values"),
                **{name: F.sum(name).over(group_window) for name in sums},
            }
        )
    )
    rank_conditions = [
        expr(f"_size * {percent} BETWEEN _below * 100 + 1 AND (_below + _values) * 100")
        for percent in percents.values()
    ]
    is_target_bin = reduce(operator.or_, rank_conditions, expr("_size = 0"))
    return histogram.filter(is_target_bin)
