"""Replay a stored table as a stream, to backfill or test a streaming job."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_seconds, width_bucket
from pyspark.sql.streaming import StreamingQuery

from tidemart.sources.files import SMALL_ROW_GROUP_OPTIONS, Location


def get_input_location(folder: Location) -> Location:
    """Return the stream's input location for batches staged under `folder`."""
    return folder / "inbox"


def deliver_batches(
    df: DataFrame, time_col: Column | str, folder: Location, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split `df` into `num_batches` equal ranges of `time_col` and deliver their files in order.

    After each batch, yield a streaming DataFrame over all files delivered so far.
    """
    epoch_seconds = unix_seconds(time_col)
    lower_bound, upper_bound = df.agg(
        F.min(epoch_seconds), F.max(epoch_seconds) + 1
    ).first()
    if lower_bound is None:
        lower_bound, upper_bound = 0, 1
    time_bucket = width_bucket(
        epoch_seconds, lit(lower_bound), lit(upper_bound), num_batches
    )
    staging_folder = folder / "waiting"
    input_folder = get_input_location(folder)
    writer = df.withColumn("period", time_bucket).write.partitionBy("period")
    writer.options(**SMALL_ROW_GROUP_OPTIONS).parquet(staging_folder.uri)
    (input_folder / "_OPEN").touch()
    for batch_number in range(1, num_batches + 1):
        for file in (staging_folder / f"period={batch_number}").children("part-"):
            file.move_to(input_folder / f"period-{batch_number}-{file.name}")
        yield input_folder.read_stream(df.schema)


def replay(
    df: DataFrame,
    time_col: Column | str,
    folder: Location,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay `df` in `num_batches` batches, resuming the query from its checkpoint for each."""
    for stream_df in deliver_batches(df, time_col, folder, num_batches):
        start_query(stream_df).awaitTermination()
