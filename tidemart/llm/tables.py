"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.sources.tables import get_table_location


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(get_table_location(spark, data_dir, "documents").uri)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table: `doc_id` and `toxic` (0 or 1) for a subset of the documents."""
    return spark.read.parquet(get_table_location(spark, data_dir, "labels").uri)


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(get_table_location(spark, data_dir, "embeddings").uri)
