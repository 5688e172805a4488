"""SparkSession creation and configuration. The library also works with any existing session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, microsecond timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketch aggregation falls back to sorting above this many groups per task (default: 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # A job pipeline or a single micro-batch compiles more than the 100 classes cached by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs milliseconds per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_object_store_settings(
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
) -> dict[str, str]:
    """Build settings for `s3a://` paths. Without keys, Hadoop uses its default credential chain."""
    if bool(access_key) != bool(secret_key):
        raise ValueError("an access key and a secret key must be given together")
    settings = {}
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
        settings["spark.hadoop.fs.s3a.path.style.access"] = "true"
    if access_key:
        settings["spark.hadoop.fs.s3a.access.key"] = access_key
        settings["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return settings


def get_spark_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from `spark-submit`."""
    merged = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
