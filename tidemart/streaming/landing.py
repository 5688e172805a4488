"""Streaming version of the daily pipeline: change log to lake, and lake to marts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, input_file_name, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, StringType

from tidemart.functions.times import utc_date
from tidemart.jobs.landing import lake_rows
from tidemart.jobs.marts import write_marts
from tidemart.operators.days import collect_distinct_dates
from tidemart.operators.marts import (
    SUBTOTAL_SCHEMA,
    compute_subtotals,
    roll_up_subtotals,
)
from tidemart.schemas import build_schema
from tidemart.sources.lake import Lake
from tidemart.sources.marts import MartStore
from tidemart.sources.workspace import materialize, temporary_folders
from tidemart.streaming.runner import StreamRunner, build_append_writer
from tidemart.streaming.upserts import UpsertTable

_FILE_SUBTOTALS_SCHEMA = build_schema(
    load_date=DateType(), file=StringType(), subtotals=ArrayType(SUBTOTAL_SCHEMA)
)

# A file may be replaced before its batch runs; a later batch picks up the replacement files.
_IGNORE_MISSING_FILES_SETTINGS = {"spark.sql.files.ignoreMissingFiles": "true"}


def land_messages(
    messages: DataFrame, lake: Lake, runner: StreamRunner
) -> StreamingQuery:
    """Append each message exactly once, partitioned by UTC date, to a lake with no other writer."""
    lake_df = lake_rows(messages, lake, utc_date("msg_time"))
    return runner.start(
        build_append_writer(lake_df, lake.root).partitionBy(lake.column)
    )


def maintain_marts(
    lake: Lake, marts: MartStore, runner: StreamRunner
) -> StreamingQuery:
    """Keep the four marts in sync with the lake as files are added and partitions are rewritten.

    Each file is read once, and its subtotals are stored with the checkpoint. Each batch drops the
    subtotals of deleted files and re-aggregates the affected dates. It writes totals rather than
    increments, so retries are idempotent.
    """
    subtotals_table = UpsertTable(
        runner.checkpoint / "counted-files",
        _FILE_SUBTOTALS_SCHEMA,
        ["load_date", "file"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_file = compute_subtotals(batch_df, "file").groupBy("load_date", "file")
        subtotals_agg = collect_list(struct(*SUBTOTAL_SCHEMA.fieldNames())).alias(
            "subtotals"
        )
        with temporary_folders():
            new_df = materialize(by_file.agg(subtotals_agg), "arrived-files")
            deleted_df = subtotals_table.read(
                batch_id, lambda df: df.join(lake.files(), "file", "anti")
            )
            deleted_df = materialize(deleted_df, "replaced-files")
            subtotals_table.upsert(new_df, batch_id, removed=deleted_df)
            affected_dates = collect_distinct_dates(
                new_df.union(deleted_df), "load_date"
            )
            subtotals_df = subtotals_table.read(
                narrowing=lambda df: df.filter(df.load_date.isin(affected_dates))
            )
            totals_df = roll_up_subtotals(
                subtotals_df.select("load_date", inline("subtotals"))
            )
            write_marts(
                materialize(totals_df, "mart-totals"),
                partial(marts.replace_days, days=affected_dates),
            )

    lake_df = lake.root.read_stream(lake.schema).withColumn("file", input_file_name())
    return runner.start(
        lake_df.writeStream.foreachBatch(process_batch), _IGNORE_MISSING_FILES_SETTINGS
    )
