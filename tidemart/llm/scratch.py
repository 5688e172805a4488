"""Shuffle file cleanup that limits a job's scratch disk usage to that of its largest shuffle."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from tidemart.session import using_settings


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a step's shuffle files once it is materialized."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return using_settings(spark, {config_key: "true"})
