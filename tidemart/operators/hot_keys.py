"""Handle data skew from keys with too many rows for one task, such as a bot's user id.

Hot key detection only affects how work is distributed across tasks, never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.tidemart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the 4096 most frequent accounts for less than 1/4096 of the rows.
MAX_HOT_KEYS = 4096

# Expected number of sampled rows, and number of salt buckets, for a key at the hot key threshold.
_SAMPLED_ROWS = 50
_MIN_SALT_BUCKETS = 8


def hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of a set of key columns, stored as estimated row counts by key hash."""

    keys: Sequence[str]
    sizes: Mapping[int, int] = field(default_factory=dict)
    rows_per_share: float = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a single scan of the key columns, shuffling only a sample."""
        threshold = hot_key_rows(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS / threshold)
        top_key_counts = (
            df.select(*keys)
            .sample(fraction=fraction, seed=0)
            .groupBy(xxhash64(*keys))
            .count()
            .filter(col("count") >= threshold * fraction)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS)
        )
        sizes = {key_hash: int(count / fraction) for key_hash, count in top_key_counts}
        return cls(keys, sizes, threshold / _MIN_SALT_BUCKETS)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return expr(
            f"{self._hash} IN ({', '.join(f'{key_hash}L' for key_hash in self.sizes)})"
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a lookup table that has few rows per key, salting the hot keys.

        The salt is derived from the input partition id, which also spreads exact duplicates and
        is stable across task retries. Only lookup rows with a hot key are replicated for each
        salt, so a right join may return an unmatched one multiple times.
        """
        if not self:
            return df.join(lookup_df, list(self.keys), how)
        num_salts = self._salts(
            tasks=int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        salted = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
        replicated = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")

    @property
    def _hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    def _salts(self, tasks: int) -> Column:
        """Return the salt bucket count for a row's key, scaled by its size up to four per task."""
        entries = ", ".join(
            f"{key_hash}L, {min(math.ceil(size / self.rows_per_share), 4 * tasks)}"
            for key_hash, size in self.sizes.items()
        )
        return when(self.holds_row(), expr(f"map({entries})[{self._hash}]")).otherwise(
            1
        )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys to reduce skew."""
    return HotKeys.of(df, keys).join(df, lookup_df, how)


def reduce_per_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations that all group by at least `keys`, in one shuffle.

    Non-skewed keys are repartitioned once, so no step needs a further shuffle. Only rows with hot
    keys go through a partial aggregation and a shuffle at each step.
    """
    hot_keys = HotKeys.of(df, keys)
    if not hot_keys:
        return aggregate(df.repartition(*keys))
    non_skewed = df.filter(~hot_keys.holds_row()).repartition(*keys)
    return aggregate(non_skewed).union(aggregate(df.filter(hot_keys.holds_row())))
