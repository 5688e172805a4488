"""Null-safe joins, size-based broadcast joins and Bloom filter pruning."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidemart.operators.hot_keys import skew_join
from tidemart.sources.files import Location
from tidemart.sources.workspace import allocate_scratch_folder

BROADCAST_LIMIT_SETTING = "spark.tidemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20

# Each 8-byte Bloom filter word is broadcast together with its 8-byte index.
_FILTER_WORD_BYTES = 16
_BITS_PER_KEY = 3


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class SideTable:
    """The materialized smaller side of a join: broadcast if its files are small, else shuffled."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def at(cls, location: Location, schema: StructType) -> "SideTable":
        """Read a stored table and check its file size against the broadcast limit."""
        return cls(
            location.read(schema),
            location.size() <= _get_broadcast_limit(location.spark),
        )

    @classmethod
    def of(cls, df: DataFrame, purpose: str) -> "SideTable":
        """Write `df` to a shared scratch folder and load it as a side table."""
        folder = allocate_scratch_folder(df.sparkSession, purpose)
        df.write.parquet(folder.uri)
        return cls.at(folder, df.schema)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a skew-safe inner, left, semi or anti join of `df` with this table."""
        if self.is_small:
            return df.join(self.hinted, list(keys), how)
        return skew_join(df, self.rows, keys, how)


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys in `batch`, allowing a few false positives.

    The subsequent join then avoids shuffling the whole table. The keys are broadcast as a Bloom
    filter in which each key sets a few bits of one 64-bit word. The filter size is capped by the
    broadcast limit; more keys only increase the false positive rate.
    """
    num_words = max(_get_broadcast_limit(table.sparkSession) // _FILTER_WORD_BYTES, 1)
    key_hash = xxhash64(*(col(key).cast(table.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), num_words)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    may_match = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return table.join(broadcast(bloom_filter), may_match, "semi")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))
