"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemart.sources.files import Location, ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_folders_to_remove: ContextVar[list[ScratchFolder]] = ContextVar("folders_to_remove")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local filesystem."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only local mode may go without the setting."""
    sc = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if uri is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemart-"))
        uri = sc.getCheckpointDir()
    return Location(spark, uri)


def allocate_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Allocate a unique scratch folder under the shared folder."""
    folder = ScratchFolder(get_shared_folder(spark), label)
    _folders_to_remove.get([]).append(folder)
    return folder


@contextmanager
def temporary_folders() -> Iterator[None]:
    """On exit, delete the folders returned by `allocate_scratch_folder` within this block.

    DataFrames are lazy and may read from those folders, so write or collect them inside the block.
    """
    folders: list[ScratchFolder] = []
    token = _folders_to_remove.set(folders)
    try:
        yield
    finally:
        _folders_to_remove.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch folder and read it back, truncating its lineage."""
    folder = allocate_scratch_folder(df.sparkSession, label)
    df.write.parquet(folder.uri)
    return folder.read(df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
