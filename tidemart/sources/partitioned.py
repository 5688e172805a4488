"""Parquet tables with a single partition column. Concurrent writers are not supported."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, input_file_name, regexp_extract
from pyspark.sql.types import StructType

from tidemart.sources.files import Location, ScratchFolder
from tidemart.sources.tables import create_empty_df

# Markers in a rewrite's staging folder: which partitions to truncate, and whether it was applied.
_EMPTIED_MARKER = "_EMPTIED"
_APPLIED_MARKER = "_APPLIED"

_run_name: ContextVar[str | None] = ContextVar("run_name", default=None)


@contextmanager
def resumable_as(run_name: str) -> Iterator[None]:
    """Name rewrite staging folders after `run_name`, so that a resumed run can clean them up."""
    token = _run_name.set(run_name)
    try:
        yield
    finally:
        _run_name.reset(token)


class PartitionedTable:
    """A table that supports partition-level appends, overwrites and rewrites."""

    def __init__(
        self,
        root: Location,
        schema: StructType,
        column: str,
        sort_by: Sequence[str] = (),
    ):
        self.root = root
        self.schema = schema
        self.column = column
        self.sort_by = sort_by
        self._rewrites = root / "_rewrites"

    def read(self) -> DataFrame:
        """Read the table. Columns missing from older files are read as null."""
        return self._declared(self.root.read(self.schema))

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if self.root.exists()
            else create_empty_df(self.root.spark, self.schema)
        )

    def partitions(self) -> list[str]:
        """Return the partition values that have files, as strings."""
        if self.root.has_commit_log():
            committed_df = (
                self.files().select(col(self.column).cast("string")).distinct()
            )
            return sorted(value for (value,) in committed_df.collect())
        prefix = self._partition_name("")
        return [
            folder.name.removeprefix(prefix) for folder in self.root.children(prefix)
        ]

    def files(self) -> DataFrame:
        """List each data `file` with its size in `bytes` and partition value, without opening it."""
        partition_type = self.schema[self.column].dataType.simpleString()
        files_df = self.root.spark.read.load(
            self.root.uri, "binaryFile", ignoreMissingFiles=True
        )
        partition_value = regexp_extract(
            "path", f"/{self._partition_name('([^/]*)')}/[^/]*$", 1
        )
        return files_df.select(
            input_file_name().alias("file"),
            col("length").alias("bytes"),
            partition_value.try_cast(partition_type).alias(self.column),
        )

    def leftovers(self) -> list[Location]:
        """List the hidden staging folders left by interrupted runs. Readers ignore them."""
        spark_folders = self.root.children(".spark-staging") + self.root.children(
            "_temporary"
        )
        return self._rewrites.children() + spark_folders

    def read_partitions(self, values: Collection[date | int]) -> DataFrame:
        """Read the given partitions without listing the others. Missing partitions are skipped."""
        if self.root.has_commit_log():
            return self.read().filter(col(self.column).isin(list(values)))
        existing_values = sorted(
            {str(value) for value in values}.intersection(self.partitions())
        )
        if not existing_values:
            return create_empty_df(self.root.spark, self.schema)
        reader = self.root.spark.read.schema(self.schema).option(
            "basePath", self.root.uri
        )
        paths = [
            (self.root / self._partition_name(value)).uri for value in existing_values
        ]
        return self._declared(reader.parquet(*paths))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; large partitions are split."""
        return df.hint("rebalance", self.column)

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing files."""
        self.prepare_write()
        self.root.append(self._writer(self._declared(df)))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. Retry to recover from an interrupted write."""
        self.prepare_write()
        self._replace(self._declared(df))

    def clear(self, value: date | int) -> None:
        """Truncate one partition."""
        self.prepare_write()
        self._clear(value)

    def rewrite(self, df: DataFrame, values: Collection[date | int]) -> None:
        """Overwrite the partitions in `values` with `df`, which may be derived from this table.

        A partition overwrite is not atomic, and rows read from that partition cannot be recomputed
        after an interruption. They are therefore written to a staging folder first, from which
        `prepare_write` can recover them. Call `prepare_write` before reading the rows to rewrite.
        """
        partition_names = [self._partition_name(value) for value in values]
        if not any((self.root / name).exists() for name in partition_names):
            self.replace(df)
            return
        staging_folder = self._own_rewrite()
        self._writer(self._declared(df)).parquet(staging_folder.uri)
        staged_names = {
            partition.name for partition in staging_folder.children(self.column)
        }
        for value, name in zip(values, partition_names):
            if name not in staged_names:
                (staging_folder / _EMPTIED_MARKER / str(value)).touch()
        staging_folder.mark_complete()
        self._apply(staging_folder)
        staging_folder.remove()

    def prepare_write(self) -> None:
        """Check that the table is writable and recover any interrupted rewrite."""
        if self.root.has_commit_log():
            raise ValueError(
                f"{self.root.uri} belongs to a stream, which alone may write to it"
            )
        for staging_folder in self._rewrites.children():
            if (
                staging_folder.is_complete()
                and not (staging_folder / _APPLIED_MARKER).exists()
            ):
                self._apply(staging_folder)
        self._own_rewrite().remove()

    def _own_rewrite(self) -> ScratchFolder:
        return ScratchFolder(self._rewrites, "rewrite", _run_name.get())

    def _apply(self, staging_folder: Location) -> None:
        if staging_folder.children(self.column):
            # Infer the schema: the run that staged the data may have had additional columns.
            self._replace(self.root.spark.read.parquet(staging_folder.uri))
        for marker in (staging_folder / _EMPTIED_MARKER).children():
            self._clear(marker.name)
        (staging_folder / _APPLIED_MARKER).touch()

    def _replace(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.root.uri)

    def _clear(self, value: date | int | str) -> None:
        partition = self.root / self._partition_name(value)
        if partition.exists():
            empty_df = create_empty_df(self.root.spark, self.schema).drop(self.column)
            empty_df.write.mode("overwrite").parquet(partition.uri)

    def _partition_name(self, value: date | int | str) -> str:
        return f"{self.column}={value}"

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.fieldNames())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.sort_by:
            df = df.sortWithinPartitions(self.column, *self.sort_by)
        return df.write.partitionBy(self.column)
