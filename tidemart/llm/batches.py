"""Helpers for running NumPy and Arrow code on size-bounded batches in Spark tasks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tidemart.llm.arrays import find_run_offsets

BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, pa.Array | np.ndarray]


def whole_text(column: str) -> Column:
    """Sanitize a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return docs.select(col("doc_id").cast("long"), whole_text("text").alias("text"))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch; it returns any number of rows as columns keyed by name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(func(batch), arrow_schema)

    limit_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_batches`, but with one batch per group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(_to_record_batch(group)), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_groups_streaming(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[dict[str, int], Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    order: Sequence[str] = (),
    is_dealt: bool = False,
) -> DataFrame:
    """Like `map_groups`, but for groups of any size. Keys must be non-null integers.

    `func` receives the group key as a dict and an iterator of batches with rows sorted by `order`.
    Set `is_dealt` to skip the shuffle when each group is already in a single partition.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, group in split_groups(batches, keys):
            for columns in func(key, group):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    limit_batch_bytes(df.sparkSession)
    partitioned_df = df if is_dealt else df.repartition(*keys)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def split_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[dict[str, int], Iterator[pa.RecordBatch]]]:
    """Yield the key and batches for each run of equal keys. Groups must be consumed in order."""

    def get_group_key(chunk: pa.RecordBatch) -> dict[str, int]:
        return {key: chunk[key][0].as_py() for key in keys}

    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            find_run_offsets(*(batch[key].to_numpy() for key in keys))
        )
    )
    return groupby(chunks, get_group_key)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by key. Either side may be empty."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(
            func(_to_record_batch(left_group), _to_record_batch(right_group)),
            arrow_schema,
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def with_arrow_column(
    df: DataFrame, name: str, data_type: str, func: Callable, *inputs: Column
) -> DataFrame:
    """Add or replace a column by applying `func` to the input columns as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    limit_batch_bytes(df.sparkSession)
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each column reference.
    udf = arrow_udf(process_batch, data_type).asNondeterministic()
    return df.withColumn(name, udf(*inputs))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Vectorized code needs tens of bytes of memory per byte of text. A text that exceeds the limit
    gets its own batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
