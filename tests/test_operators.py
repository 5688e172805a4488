"""Tests comparing the skew-handling operators with brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.comparing import assert_same_rows
from tests.rows import day, table, values
from tidemart.operators.components import connected_components
from tidemart.operators.days import date_range, fill_missing_dates, span
from tidemart.operators.hot_keys import HOT_KEY_ROWS_SETTING, HotKeys, skew_join
from tidemart.operators.joins import BROADCAST_LIMIT_SETTING, prefilter_by_keys
from tidemart.operators.ordered import OrderedGroups, highest, nearest_non_null, total
from tidemart.operators.percentiles import exact_percentiles


def largest_task_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_key_rows", ["8", "200", "1000000"])
def test_window_aggregates_match_brute_force(spark, setting, hot_key_rows):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice(["hot", "hot", None, str(rng.randrange(100))]),
            "time": rng.choice([None, 0, 0, rng.randrange(50)]),
            "id": row_id,
            "value": rng.choice([None] * 5 + [rng.randrange(-9, 99)]),
        }
        for row_id in range(1500)
    ]
    df = table(spark, rows, "key string, time int, id int, value int").repartition(
        3, "id"
    )
    value_col = col("value")
    aggregated = (
        OrderedGroups.of(df, ["key"], ["time", "id"])
        .looking_back(
            last=nearest_non_null(value_col),
            sum=total(value_col),
            top=highest(value_col),
        )
        .looking_ahead(next=nearest_non_null(value_col), rest=total(col("sum")))
    )

    groups, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: -1 if row["time"] is None else row["time"]):
        groups[row["key"]].append(row)
    for group in groups.values():
        non_null = [
            (i, row["value"]) for i, row in enumerate(group) if row["value"] is not None
        ]
        prefix_sums = [
            sum(value for i, value in non_null if i < position)
            for position in range(len(group))
        ]
        for position, row in enumerate(group):
            preceding = [value for i, value in non_null if i < position] or [None]
            following = [value for i, value in non_null if i > position] or [None]
            suffix_sum = sum(prefix_sums[position + 1 :])
            expected.append(
                (
                    row["id"],
                    preceding[-1],
                    prefix_sums[position],
                    max(preceding),
                    following[0],
                    suffix_sum,
                )
            )
    assert values(
        aggregated.rows, "id", "last", "sum", "top", "next", "rest"
    ) == sorted(expected)


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(400_000).selectExpr("1 AS key", "0 AS time", "id")
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["time", "id"]).looking_back(n=total(lit(1))).rows
    )
    assert largest_task_share(numbered_df.filter("n = id")) < 0.33
    assert numbered_df.filter("n != id").isEmpty()


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(600).selectExpr(
        "nullif(if(id < 500, id % 4, id), 3) AS key", "id"
    )
    lookup_df = spark.range(0, 600, 2).selectExpr("id AS key", "-id AS partner")
    assert len(HotKeys.of(skewed_df, ["key"]).sizes) == 4
    assert_same_rows(
        skew_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = spark.range(200_000, numPartitions=64).selectExpr(
        "id DIV 1000000 AS key"
    )
    assert (
        largest_task_share(
            skew_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
        )
        < 0.33
    )


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        "wide": [
            int(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 18)) for _ in range(500)
        ],
        "narrow": [10**15 + rng.randrange(40) for _ in range(300)],
        "extreme": [-(2**63), 2**63 - 1],
        None: [0, None, None],
        "nothing": [None],
    }
    rows = [
        {"name": name, "value": value, "n": 1}
        for name in groups
        for value in groups[name]
    ]
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = table(spark, rows, "name string, value bigint, n int")
    actual = values(exact_percentiles(df, ["name"], "value", percents, ["n"]))
    assert len(actual) == len(groups)
    for name, row_count, *percentiles in actual:
        sorted_values = sorted(
            value for value in groups[name] if value is not None
        ) or [None]
        assert percentiles == [
            sorted_values[math.ceil(len(sorted_values) * p / 100) - 1]
            for p in percents.values()
        ]
        assert row_count == len(groups[name])


@pytest.mark.parametrize("hot_key_rows", ["60", "1000000"])
def test_connected_components_handles_chains_cycles_and_stars(
    spark, setting, hot_key_rows
):
    setting(HOT_KEY_ROWS_SETTING, hot_key_rows)
    shuffled = random.Random(0).sample(range(200), 200)
    ascending = list(range(1000, 1100))
    star = list(range(2000, 2200))
    cycle = [-3, -2, -1]
    edges = [*zip(shuffled, shuffled[1:]), *zip(ascending, ascending[1:])]
    edges += [(2100, node) for node in star] + [
        (-3, -2),
        (-2, -1),
        (-1, -3),
        (-2, -3),
        (7000, 7000),
    ]
    edges_df = table(spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint")
    expected = [
        (node, min(nodes))
        for nodes in (shuffled, ascending, star, cycle)
        for node in nodes
    ]
    assert values(connected_components(edges_df, "a", "b")) == sorted(expected)


def test_fill_missing_dates_covers_full_date_range(spark):
    observations = [(None, 1, 5), ("b", 0, 1), ("b", 3, 2)]
    rows = [{"key": key, "day": day(offset), "n": n} for key, offset, n in observations]
    series_df = table(spark, rows, "key string, day date, n int")
    filled = values(
        fill_missing_dates(series_df, ["key"], "day", span(series_df, "day"))
    )
    assert [n for _, _, n in filled] == [None, 5, None, None, 1, None, None, 2]
    assert [date for _, date, _ in filled] == date_range(day(0), day(3)) * 2


@pytest.mark.parametrize("limit, most_others", [(2**23, 0.001), (40_000, 0.06), (0, 1)])
def test_prefilter_has_no_false_negatives_at_any_broadcast_limit(
    spark, setting, limit, most_others
):
    setting(BROADCAST_LIMIT_SETTING, str(limit))
    source_df = spark.range(200_000).selectExpr("id", "md5(string(id)) AS name")
    keys_df = source_df.filter("id % 10 = 0").selectExpr("int(id) AS id", "name")
    filtered_df = prefilter_by_keys(source_df, keys_df.union(keys_df), ["id", "name"])
    assert filtered_df.columns == source_df.columns
    assert filtered_df.filter("id % 10 = 0").count() == 20_000
    assert filtered_df.filter("id % 10 != 0").count() <= most_others * 180_000
    assert prefilter_by_keys(source_df, keys_df.limit(0), ["id", "name"]).isEmpty()
