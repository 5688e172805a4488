"""Predefined queries that each apply one corpus operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    sort_array,
    transform,
)

from tidemart.llm.bpe import ByteTokenizer
from tidemart.llm.language_model import BackoffModel
from tidemart.llm.licenses import scan_licenses
from tidemart.llm.mixing import plan_mix, assign_cyclic_weights, word_count
from tidemart.llm.near_duplicates import near_duplicate_groups
from tidemart.llm.personal_data import find_personal_data
from tidemart.llm.recognizers import BASE_RECOGNIZERS
from tidemart.llm.repeated_passages import remove_repeated_passages
from tidemart.llm.tables import read_documents, read_embeddings, read_labels
from tidemart.llm.toxicity import THRESHOLD, ToxicityModel
from tidemart.llm.vector_duplicates import vector_duplicate_groups
from tidemart.llm.word_blocks import WordBlocks
from tidemart.sources.workspace import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)


def default_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the 50k byte-level BPE tokenizer from `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return ByteTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the data in `data_dir`, excluding held-out labels."""
    train_labels = read_labels(spark, data_dir).filter(~is_held_out())
    return ToxicityModel.fit(read_documents(spark, data_dir), train_labels)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = default_tokenizer().round_trip(
        read_documents(spark, data_dir), packed=True
    )
    return encoded.select(
        "doc_id",
        expr("octet_length(token_ids) div 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Stupid Backoff language model trained on the full corpus."""
    blocks = WordBlocks.of(read_documents(spark, data_dir))
    return BackoffModel.fit(blocks, join_corpus=True).score(blocks)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize license mention positions, mention labels and notice labels for each document."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the four base PII kinds, and all spans as text."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scored = fit_toxicity(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a source mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    mix_plan = plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), col("size")
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and component within its label, at cosine similarity >= 0.93."""
    return vector_duplicate_groups(read_embeddings(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_documents(spark, data_dir), shingle_words=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's repeated passages of at least 50 words and remove later occurrences."""
    return remove_repeated_passages(read_documents(spark, data_dir))
