"""Mix sources to target weights by entropy balancing, using only DataFrame functions.

Among the sampling rates that meet each source's token target, those closest in relative entropy to
taking every document once are `min(max_copies, exp(tilt * size))`, with one tilt per source
(Hainmueller, "Entropy Balancing for Causal Effects", 2012). Rates therefore change most for long
documents, and as few documents as possible are dropped or duplicated. The tilts minimise the convex
dual and are found by Newton's method; the rates are then rounded to integer copy counts.

The solver runs on cells: document counts grouped by source and size. The number of cells per source
is bounded by the token count of its longest document, regardless of how many documents it has.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    nullifzero,
    pmod,
    regexp_count,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidemart.llm.ordering import with_rank
from tidemart.operators.joins import SideTable
from tidemart.sources.workspace import materialize

MAX_COPIES = 3

_RESULT_COLUMNS = ("source_size", "target", "rate", "copies")
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_CORRECTION_PASSES = 4
_TARGET_TOLERANCE = 0.01
_ROWS_PER_SHARD = 10_000


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern` in code point order, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), asc_nulls_last("source"))
    weight = get(lit(list(pattern)), (col("rank") % len(pattern)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Add the per-source `source_size` and `target` and the per-row `rate` and `copies`.

    A total of `budget` times the corpus size is split among sources by `weights`, a table of
    `source` and `weight`. Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed. The result depends on `doc_id` and `seed`, never on the partitioning.

    Null is treated as a regular source. Sources without a positive weight and rows without a
    positive size get no copies. Duplicate rows are treated as separate documents. Existing columns
    with the same name as an output column are overwritten.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget must not be negative, and one copy at least must be allowed"
        )
    sized_docs = docs.select(
        _source_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64("doc_id", lit(seed)).alias("lot"),
        struct("*").dropFields(*_RESULT_COLUMNS).alias("row"),
    )
    cells = materialize(
        sized_docs.groupBy("key", "size").agg(count("*").alias("docs")), "cells"
    )
    tilts = _solve_tilts(
        cells, _compute_targets(cells, weights, budget, max_copies), max_copies
    )
    cell_rates = tilts.join_to(cells, ["key"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    quotas = SideTable.of(_round_to_copies(cell_rates, max_copies), "quotas")
    return _allocate_copies(quotas.join_to(sized_docs, ["key", "size"])).select(
        "row.*", *_RESULT_COLUMNS
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs`, emitting each row unchanged once per copy assigned by `plan_mix`."""
    wrapped = docs.select(
        "doc_id", "source", size.alias("size"), struct("*").alias("original")
    )
    plan = plan_mix(wrapped, weights, col("size"), budget, max_copies, seed)
    return plan.select(inline(array_repeat("original", "copies")))


def _source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct(col("source").alias("source")).alias("key")


def _compute_targets(
    cells: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target as its weight times a common scale, capped at its capacity."""
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = cells.groupBy("key").agg(
        F.sum(col("size") * col("docs")).alias("source_size"),
        coalesce(F.min(nullifzero("size")), lit(1)).alias("shortest"),
    )
    sources = sizes.join(weights, "key", "left")
    sources = materialize(
        sources.withColumn("weight", greatest("weight", lit(0.0))), "sources"
    )

    capacity = col("source_size") * max_copies
    scale = 0.0
    while True:
        is_capped = capacity <= scale * col("weight")
        remaining_budget = F.sum(
            budget * col("source_size") - when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(when(~is_capped, col("weight")))
        (next_scale,) = sources.agg(
            try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(capacity, scale * col("weight")))
        scale = next_scale


def _sampling_rate(max_copies: int) -> Column:
    tilted_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= col("source_size") * max_copies, float(max_copies))
        .otherwise(tilted_rate)
    )


def _solve_tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> SideTable:
    """Solve for all sources' tilts by Newton's method, with one aggregation over the cells per step.

    The dual's gradient is the expected token count minus the target, and its Hessian is diagonal.
    Steps use the log of the token count, which reduces the curvature caused by long documents. A
    step that would leave the bracketing interval falls back to bisection.
    """
    target_ratio = try_divide("target", "source_size")
    initial_state = targets.withColumns(
        {
            "tilt": lit(0.0),
            "low": (least(log(target_ratio), lit(0.0)) - 1) / col("shortest"),
            "high": (math.log(max_copies) + 1) / col("shortest"),
        }
    )
    state_cols = ["key", "source_size", "target", "tilt", "low", "high"]
    tilts = SideTable.of(initial_state.select(*state_cols), "tilts")

    tokens = _sampling_rate(max_copies) * col("size") * col("docs")
    is_uncapped = col("tilt") * col("size") <= math.log(max_copies)
    expected = col("expected")
    target = col("target")
    tilt = col("tilt")
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    step = try_divide(expected * log(try_divide(target, expected)), "hessian")
    # Round to single precision to mask summation order across tasks and keep reruns reproducible.
    newton_tilt = (tilt + step).cast("float").cast("double")
    next_tilt = when((low < newton_tilt) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    updates = {
        "tilt": when(converged, tilt).otherwise(next_tilt),
        "low": low,
        "high": high,
    }

    for _ in range(_MAX_NEWTON_STEPS):
        observation = Observation()
        derivatives = (
            tilts.join_to(cells, ["key"])
            .groupBy(*state_cols)
            .agg(
                F.sum(tokens).alias("expected"),
                F.sum(when(is_uncapped, tokens * col("size"))).alias("hessian"),
            )
            .observe(observation, count_if(~converged).alias("unsettled"))
        )
        tilts = SideTable.of(
            derivatives.withColumns(updates).select(*state_cols), "tilts"
        )
        if not observation.get["unsettled"]:
            return tilts
    raise ArithmeticError(f"the rates did not settle within {_MAX_NEWTON_STEPS} steps")


def _round_to_copies(cell_rates: DataFrame, max_copies: int) -> DataFrame:
    """Round each cell's expected copies to an integer `quota`, keeping each source near its target.

    Rounding error is carried from cell to cell in descending size order. Any remaining deficit or
    surplus is corrected by single copies, starting with the cells with the largest rounding error.
    A downsampled source duplicates a document, or an upsampled source drops one, only if it cannot
    otherwise get near its target.
    """
    source_window = Window.partitionBy("key")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    size, num_docs, quota, gap = map(col, ("size", "docs", "quota", "gap"))
    expected = (col("rate") * num_docs).cast("decimal(26, 9)")
    running_total = F.sum(expected).over(
        source_window.orderBy(size.desc()).rowsBetween(*running_frame)
    )
    cells = cell_rates.withColumn(
        "quota",
        (F.round(running_total) - F.round(running_total - expected)).cast("long"),
    )

    delta = signum(gap).cast("long")
    is_downsampled = col("target") <= col("source_size")
    keeps_direction = when(is_downsampled, quota + delta <= num_docs).otherwise(
        quota + delta >= num_docs
    )
    exceeds_tolerance = F.abs(gap) > _TARGET_TOLERANCE * col("target")
    can_adjust = (
        (size > 0)
        & (quota + delta).between(0, num_docs * max_copies)
        & (keeps_direction | exceeds_tolerance)
    )
    priority_window = source_window.orderBy(
        ~keeps_direction, delta * (quota - expected), size
    )
    # The last pass may overshoot the target if that reduces the absolute error.
    for overshoot in [0.0] * (_CORRECTION_PASSES - 1) + [0.5]:
        max_adjustment = F.abs(gap) + overshoot * size
        is_eligible = can_adjust & (size <= max_adjustment)
        running_adjustment = F.sum(when(is_eligible, size)).over(
            priority_window.rowsBetween(*running_frame)
        )
        cells = cells.withColumn(
            "gap", col("target") - F.sum(quota * size).over(source_window)
        )
        cells = cells.withColumn(
            "quota",
            quota
            + delta
            * (is_eligible & (running_adjustment <= max_adjustment)).cast("long"),
        )
    return cells.select("key", "size", "docs", "source_size", "target", "rate", "quota")


def _allocate_copies(docs: DataFrame) -> DataFrame:
    """Distribute each cell's quota evenly over its documents, ordered by their seeded hash (`lot`).

    Large cells are split into shards, each of which gets its share to within half a copy.
    """
    shard = pmod("lot", ceil(col("docs") / _ROWS_PER_SHARD))
    row_number = F.row_number().over(
        Window.partitionBy("key", "size", shard).orderBy("lot")
    )
    copies_per_doc = col("quota") / col("docs")
    copies = floor(col("turn") * copies_per_doc + 0.5) - floor(
        (col("turn") - 1) * copies_per_doc + 0.5
    )
    return docs.withColumn("turn", row_number).withColumn("copies", copies.cast("int"))
