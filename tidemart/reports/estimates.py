"""Approximate metrics computed from mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)
from pyspark.sql.types import BinaryType, DateType, StringType

from tidemart.functions.times import utc_month
from tidemart.operators.joins import SideTable
from tidemart.operators.marts import explode_by_mart
from tidemart.schemas import AMOUNT_TYPE, MARTS, build_schema
from tidemart.sources.workspace import materialize

USER_SKETCH_SCHEMA = build_schema(
    event_date=DateType(), name_link=StringType(), users=BinaryType()
)

# 2**14 registers or entries keep the standard error of distinct counts below 1%.
_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096

_MERGE_BUCKETS = 512
_PAIRING_BLOCKS = 8


def estimate_daily_users(lake_df: DataFrame) -> DataFrame:
    """Return the exact lake row count and approximate user count for each row of the four daily marts."""
    dated_df = lake_df.withColumnRenamed("event_date", "load_date")
    approx_users = hll_sketch_estimate(hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        explode_by_mart(dated_df, MARTS, ["load_date", "user_id"])
        .groupBy("mart", "load_date", "label")
        .agg(count("*").alias("lake_rows"), approx_users.alias("approx_users"))
    )


def build_user_sketches(lake_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user IDs per day and product, at most 16 KB each."""
    return (
        lake_df.filter("user_id IS NOT NULL AND name_link IS NOT NULL")
        .groupBy("event_date", "name_link")
        .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
    )


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and overall distinct users per product from `build_user_sketches` output.

    Sketch union is idempotent, so duplicate sketches for a day are not double-counted.
    """
    periods_expr = """stack(3, 'week', trunc(event_date, 'week'),
                          'month', trunc(event_date, 'month'),
                          'all', NULL) AS (grain, period_start)"""
    return (
        sketches_df.selectExpr("*", periods_expr)
        .groupBy("name_link", "grain", "period_start")
        .agg(
            size(collect_set("event_date")).cast("long").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_amount_quantiles(
    sessions_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate purchase amount percentiles per month and product.

    The sketch stores integer cents, so every estimate exactly matches an input amount.
    """
    cents = expr("bigint(purchase_amount * 100)")
    ranks = lit([percentile / 100 for percentile in percentiles])
    return (
        sessions_df.filter("name_link IS NOT NULL AND purchase_amount IS NOT NULL")
        .groupBy(
            utc_month("session_start").alias("session_month"),
            "name_link",
            _merge_bucket(),
        )
        .agg(
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            count("*").alias("quotes"),
        )
        .groupBy("session_month", "name_link")
        .agg(
            kll_merge_agg_bigint("sketch").alias("sketch"),
            F.sum("quotes").alias("quotes"),
        )
        .select("*", posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)))
        .select(
            "session_month",
            "name_link",
            get(lit(list(percentiles)), "pos").alias("pct"),
            "quotes",
            expr("col * 0.01").cast(AMOUNT_TYPE).alias("amount"),
        )
    )


def find_heavy_hitters(lake_df: DataFrame, min_percent: float = 0.5) -> DataFrame:
    """Find users who account for at least `min_percent` of the rows with a non-null user ID.

    A global heavy hitter also meets the threshold in at least one bucket, where a fixed-size
    frequent-items sketch detects it. A second pass counts these candidates exactly and
    aggregates all other users into a single group.
    """
    users_df = lake_df.select("user_id").dropna()
    max_hitters = math.ceil(100 / min_percent)
    top_k = expr(
        f"approx_top_k(user_id, {2 * max_hitters}, {30 * max_hitters}) AS leaders"
    )
    top_users_df = (
        users_df.groupBy(_merge_bucket())
        .agg(top_k)
        .selectExpr("explode(leaders.item) AS user_id")
    )
    candidates_df = top_users_df.distinct().selectExpr(
        "user_id", "user_id AS candidate"
    )
    counts_df = materialize(
        SideTable.of(candidates_df, "candidates")
        .join_to(users_df, ["user_id"], "left")
        .groupBy(col("candidate").alias("user_id"))
        .agg(count("*").alias("approx_rows")),
        "candidate-rows",
    )
    return (
        counts_df.filter("user_id IS NOT NULL")
        .withColumn("total_rows", counts_df.agg(F.sum("approx_rows")).scalar())
        .filter(col("approx_rows") * 100 >= col("total_rows") * min_percent)
    )


def estimate_audience_overlap(lake_df: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of channels.

    Each channel is aggregated into one theta sketch, which avoids a user-level self-join. The
    sketches are hashed into blocks and each block pair forms a join key, so the work stays
    distributed regardless of the number of channels.
    """
    audiences_df = materialize(
        lake_df.filter("user_id IS NOT NULL AND traffic_source IS NOT NULL")
        .groupBy("traffic_source", _merge_bucket())
        .agg(theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"))
        .groupBy("traffic_source")
        .agg(theta_union_agg("users", _SKETCH_BITS).alias("users")),
        "audiences",
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return audiences_df.selectExpr(
            f"traffic_source AS source_{suffix}",
            f"users AS users_{suffix}",
            f"pmod(hash(traffic_source), {_PAIRING_BLOCKS}) AS block_{suffix}",
            f"explode(sequence(0, {_PAIRING_BLOCKS - 1})) AS block_{other_suffix}",
        )

    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("source_a < source_b")
        .select(
            "source_a",
            "source_b",
            union_size.alias("approx_either"),
            intersection_size.alias("approx_both"),
        )
        .withColumn("approx_both", least("approx_both", "approx_either"))
    )


def _merge_bucket() -> Column:
    """Bucket the input partitions so that no single task has to merge every partition's sketch."""
    return pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
