"""File utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Small row groups let many tasks split one file when rows are expensive to process (e.g. JSON).
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 2 * 2**20}

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class Location:
    """A file or folder URI and the SparkSession configured to access it."""

    spark: SparkSession = field(repr=False)
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_local(self) -> bool:
        fs, _ = self._hadoop()
        return fs.getUri().getScheme() == "file"

    def children(self, prefix: str = "") -> list["Location"]:
        """List entries starting with `prefix`, sorted by name; empty if the folder is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        # Fetch the listing from the JVM as one string; a Py4J call per entry would be much slower.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        names = sorted(uri.rpartition("/")[2] for uri in listing.split("\0") if uri)
        return [self / name for name in names if name.startswith(prefix)]

    def count_files(self) -> int:
        """Count the Parquet files directly in this folder."""
        fs, pattern = (self / "*.parquet")._hadoop()
        return len(fs.globStatus(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def touch(self) -> None:
        """Create an empty file at this path."""
        fs, path = self._hadoop()
        fs.create(path, True).close()

    def write_text(self, text: str) -> None:
        fs, path = self._hadoop()
        with closing(fs.create(path, True)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._hadoop()
        with closing(fs.open(path)) as file:
            return bytes(file.readAllBytes()).decode()

    def move_to(self, target: "Location") -> None:
        fs, path = self._hadoop()
        _, target_path = target._hadoop()
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def mark_complete(self) -> None:
        """Write a completion marker to this folder. Spark's readers ignore the marker."""
        (self / _COMPLETE).touch()

    def is_complete(self) -> bool:
        return (self / _COMPLETE).exists()

    def has_commit_log(self) -> bool:
        """Return whether this is a streaming file sink, where only committed files are valid."""
        return (self / "_spark_metadata").exists()

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files at this path with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.uri)

    def read_stream(self, schema: StructType, files_per_batch: int = 1000) -> DataFrame:
        """Read existing and new Parquet files at this path as a stream."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(self.uri).select(*schema.fieldNames())

    def append(self, writer: DataFrameWriter) -> None:
        """Append the writer's rows to the Parquet dataset at this path.

        By default, all writers to a path share one staging directory, so a commit also publishes
        output left by a killed writer. A unique attempt ID isolates this write.
        """
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        writer.options(**attempt_options).mode("append").parquet(self.uri)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ScratchFolder(Location):
    """A temporary folder for the current run, and the only location type that can be deleted.

    The name has a random suffix unless `run` is given, which lets a resumed run reuse its folder.
    """

    def __init__(self, parent: Location, prefix: str, run: str | None = None):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{run or uuid.uuid4().hex}").uri
        )

    def remove(self) -> None:
        """Delete the marker, then the folder, so that a partial delete never looks complete."""
        for location in (self / _COMPLETE, self):
            fs, path = location._hadoop()
            fs.delete(path, True)
