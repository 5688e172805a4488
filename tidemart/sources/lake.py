"""Data lake storage for the after-images of change messages, partitioned by ingestion date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from tidemart.schemas import POSITION_SCHEMA, RAW_SESSION_SCHEMA, build_schema
from tidemart.sources.files import Location
from tidemart.sources.partitioned import PartitionedTable


class Lake(PartitionedTable):
    """The ingested rows of one source table, partitioned by `event_date`.

    `row_schema` defines the fields extracted from each message. With `keep_positions`, each row
    also stores the partition and offset of its message.
    """

    def __init__(
        self,
        root: Location,
        row_schema: StructType = RAW_SESSION_SCHEMA,
        keep_positions: bool = False,
    ):
        parts = (POSITION_SCHEMA, row_schema) if keep_positions else (row_schema,)
        schema = build_schema(*parts, event_date=DateType())
        if len({name.lower() for name in schema.fieldNames()}) < len(schema):
            raise ValueError(f"a lake column is declared twice: {schema.fieldNames()}")
        super().__init__(root, schema, "event_date")
        self.row_schema = row_schema
        self.keep_positions = keep_positions

    def widened(self, new_fields: StructType) -> "Lake":
        """Return this lake with extra fields, null in existing rows. No files are rewritten."""
        return Lake(
            self.root, build_schema(self.row_schema, new_fields), self.keep_positions
        )

    def as_stored(self, days: Collection[date] = ()) -> "Lake":
        """Return this lake with the merged schema of its files, so a rewrite drops no columns.

        If the `days` to be rewritten are given, only those partitions are scanned.
        """
        paths = [(self.root / self._partition_name(day)).uri for day in days] or [
            self.root.uri
        ]
        merged_schema = self.root.spark.read.parquet(*paths, mergeSchema=True).schema
        declared_cols = self.schema.fieldNames()
        return self.widened(
            StructType(
                [field for field in merged_schema if field.name not in declared_cols]
            )
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read only the partitions for `days`, treating missing partitions as empty."""
        if not self.root.exists():
            raise FileNotFoundError(f"there is no lake at {self.root.uri}")
        return self.read_partitions(days)

    def read_since(self, start_date: date) -> DataFrame:
        """Read rows on or after `start_date`. The result is empty before the first write."""
        if self.root.has_commit_log():
            return self.read().filter(col(self.column) >= start_date)
        return self.read_partitions([day for day in self.days() if day >= start_date])

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return [date.fromisoformat(day) for day in self.partitions()]
