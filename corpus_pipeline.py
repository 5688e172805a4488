"""Convert raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tidemart.llm.mixing import mix, assign_cyclic_weights, word_count
from tidemart.llm.near_duplicates import drop_near_duplicates
from tidemart.llm.personal_data import mask_personal_data
from tidemart.llm.queries import SOURCE_WEIGHTS, default_tokenizer, fit_toxicity
from tidemart.llm.scratch import shuffle_cleanup
from tidemart.llm.tables import read_documents
from tidemart.sources.workspace import allocate_scratch_folder, temporary_folders


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model for `sf_dir`, keeping null and empty texts."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (lowest ID) and all documents with no words."""
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute `n_chars`, preserving all rows and null texts."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its ID. Drop documents with no words."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode to its text. Null text has no tokens."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return (
        default_tokenizer()
        .round_trip(docs)
        .select(
            "doc_id",
            "lang",
            "source",
            size("token_ids").cast("long").alias("n_tokens"),
            "token_ids",
            (col("decoded") == text_bytes).alias("round_trip"),
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = allocate_scratch_folder(spark, name)
        with temporary_folders(), shuffle_cleanup(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder.uri)
        docs = folder.read(result.schema)
    return docs
