"""Skew-resistant window functions over ordered groups.

A standard window sends a whole group to one task, which fails on skewed keys, such as a user with
a third of all sessions. This module range-partitions each hot key's rows into slices. Each slice
is windowed independently and then merged with a materialized summary of the preceding slices. The
result is identical to that of a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    from_json,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tidemart.operators.hot_keys import HotKeys
from tidemart.operators.joins import SideTable, join_null_safe

# Slice size scales with the hot-key row count to keep the number of boundaries low. It is capped at
# SHARES_PER_SLICE * HotKeys.rows_per_share, after which the number of slices grows instead.
USUAL_CUTS = 4096
SHARES_PER_SLICE = 256

_SLICE = "_slice"
_EXACT_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class Fold:
    """A mergeable aggregation of `value`.

    `aggregate` reduces consecutive rows to a partial result. `merge` combines two partial results
    and takes the one closer to the current row first.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def nearest_non_null(value: Column) -> Fold:
    """Build a fold that returns the nearest non-null value, or null if there is none."""
    return Fold(value, partial(last, ignorenulls=True), coalesce, depends_on_order=True)


def highest(value: Column) -> Fold:
    """Build a fold that returns the maximum value, or null if there is none."""
    return Fold(value, F.max, greatest)


def total(value: Column) -> Fold:
    """Build a fold that returns the sum of the values, or 0 if there are none."""
    return Fold(value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, nulls first. Tie order is nondeterministic."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot keys and split their rows into slices.

        `df` is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        hot_keys = HotKeys.of(df, keys)
        return cls(
            _assign_slices(df, hot_keys, order) if hot_keys else df,
            keys,
            order,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop(_SLICE)

    def looking_back(self, **folds: Fold) -> "OrderedGroups":
        """Add one column per fold over the group's preceding rows, excluding the current row."""
        return self._fold(folds, asc, max_by)

    def looking_ahead(self, **folds: Fold) -> "OrderedGroups":
        """Add one column per fold over the group's following rows, excluding the current row."""
        return self._fold(folds, desc, min_by)

    def _fold(
        self, folds: Mapping[str, Fold], direction: Callable, closest_by: Callable
    ) -> "OrderedGroups":
        partition_keys = [*self.keys, _SLICE] if self.hot else self.keys
        window = _preceding_rows_window(
            partition_keys, [direction(name) for name in self.order]
        )
        df = self._rows.withColumns(
            {
                name: fold.aggregate(fold.value).over(window)
                for name, fold in folds.items()
            }
        )
        summary_names = {name: f"_far_{name}" for name in folds}
        if self.hot:
            summaries = self._passed_slices(
                folds, direction, closest_by
            ).withColumnsRenamed(summary_names)
            df = join_null_safe(
                df,
                SideTable.of(summaries, "slice-summaries").hinted,
                partition_keys,
                "left",
            )
        else:
            df = df.withColumns(dict.fromkeys(summary_names.values(), lit(None)))
        merged = {
            name: fold.merge(col(name), col(summary_names[name]))
            for name, fold in folds.items()
        }
        return replace(self, _rows=df.withColumns(merged).drop(*summary_names.values()))

    def _passed_slices(
        self, folds: Mapping[str, Fold], direction: Callable, closest_by: Callable
    ) -> DataFrame:
        """Return one row per hot-key slice, aggregating all slices before it in `direction`."""

        def aggregate_slice(fold: Fold) -> Column:
            if not fold.depends_on_order:
                return fold.aggregate(fold.value)
            return closest_by(
                fold.value, when(fold.value.isNotNull(), struct(*self.order))
            )

        slices = (
            self._rows.filter(self.hot.holds_row())
            .groupBy(_SLICE, *self.keys)
            .agg(*[aggregate_slice(fold).alias(name) for name, fold in folds.items()])
        )
        window = _preceding_rows_window(self.keys, [direction(_SLICE)])
        return slices.withColumns(
            {
                name: fold.aggregate(col(name)).over(window)
                for name, fold in folds.items()
            }
        )


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_slices(df: DataFrame, hot_keys: HotKeys, order: Sequence[str]) -> DataFrame:
    """Assign a slice index to each hot-key row; other rows get null.

    The index is the number of boundaries at or before the row. Boundaries are the sort keys of
    randomly sampled hot-key rows, so slices are similar in size even when timestamps are skewed.
    """
    keyed_df = df.withColumn(
        "_place", when(hot_keys.holds_row(), struct(*hot_keys.keys, *order))
    )
    rows_per_slice = max(
        sum(hot_keys.sizes.values()) / USUAL_CUTS, hot_keys.rows_per_share
    )
    fraction = min(
        1.0, 1 / min(rows_per_slice, SHARES_PER_SLICE * hot_keys.rows_per_share)
    )
    sampled_df = keyed_df.filter(hot_keys.holds_row()).sample(fraction=fraction, seed=1)
    sorted_keys = sort_array(collect_list("_place"))
    num_boundaries, boundaries_json = sampled_df.agg(
        count("_place"), to_json(sorted_keys, _EXACT_TIMES)
    ).first()
    boundaries = from_json(
        lit(boundaries_json),
        ArrayType(keyed_df.schema["_place"].dataType),
        _EXACT_TIMES,
    )

    # Binary search with one projection per step, which whole-stage codegen fuses into the scan.
    keyed_df = keyed_df.withColumns(
        {"_cuts": boundaries, _SLICE: when(hot_keys.holds_row(), 0)}
    )
    for bit in reversed(range(num_boundaries.bit_length())):
        reaches_boundary = f"get(_cuts, {_SLICE} | {2**bit - 1}) <= _place"
        keyed_df = keyed_df.withColumn(
            _SLICE, expr(f"{_SLICE} | if({reaches_boundary}, {2**bit}, 0)")
        )
    return keyed_df.drop("_place", "_cuts")
