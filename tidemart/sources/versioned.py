"""Versioned tables with atomic full overwrites, so readers never see a partial write."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemart.sources.files import Location

_VERSION_PREFIX = "version-"


class VersionedTable:
    """A table that writes each version to a numbered folder and reads the latest complete one.

    An interrupted write leaves the previous version current. Older versions are retained for
    in-flight queries; the table's owner is responsible for expiring them.
    """

    def __init__(
        self, root: Location, schema: StructType, partition_by: str | None = None
    ):
        self.root = root
        self.schema = schema
        self.partition_by = partition_by

    def current(self) -> Location | None:
        """Return the location of the latest complete version, or None if there is none."""
        newest_first = reversed(self.root.children(_VERSION_PREFIX))
        return next(
            (version for version in newest_first if version.is_complete()), None
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no complete version in {self.root.uri}")
        return version.read(self.schema).select(*self.schema.fieldNames())

    def commit(self, df: DataFrame) -> None:
        """Commit `df` as the next version. It may be derived from the current version."""
        versions = self.root.children(_VERSION_PREFIX)
        next_number = (
            int(versions[-1].name.removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
        )
        next_version = self.root / f"{_VERSION_PREFIX}{next_number:010d}"
        df = df.select(*self.schema.fieldNames())
        if self.partition_by:
            writer = df.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        else:
            writer = df.write
        writer.parquet(next_version.uri)
        next_version.mark_complete()
