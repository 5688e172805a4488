"""Tests for word tokenization and hashing against a regex reference."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, unhex

from tests.llm.corpus import make_documents_df
from tidemart.llm.batches import BATCH_BYTES, select_id_and_text, map_batches
from tidemart.llm.words import ALPHANUMERIC, NON_SPACE, Words

TEXTS = st.lists(st.text("aAbÄ1_ \n\x00🙂", max_size=40), max_size=6)


@given(TEXTS)
@settings(database=None, deadline=None)
def test_tokenization_matches_regex_and_respects_document_boundaries(texts):
    patterns = {
        NON_SPACE: r"[^\x20\x09-\x0D]+",
        ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for alphabet, pattern in patterns.items():
        words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
        expected = [re.findall(pattern, text.replace("A", "a")) for text in texts]
        assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
        strings = words.strings().to_pylist()
        assert strings == sum(expected, [])
        hashes = words.hashes().tolist()
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(variants)).hashes())) == 100


def test_batches_respect_byte_limit(spark):
    texts_df = spark.range(400, numPartitions=1).select(
        repeat(lit("x"), 50_000).alias("text")
    )
    sizes_df = map_batches(
        texts_df, lambda batch: {"bytes": [batch.nbytes]}, "bytes long"
    )
    assert sizes_df.agg(F.max("bytes")).first()[0] < 1.1 * BATCH_BYTES


def test_invalid_utf8_is_replaced(spark):
    # Deliberately inject an invalid UTF-8 byte.
    malformed_df = make_documents_df(spark, [""]).withColumn(
        "text", unhex(lit("61FF62")).cast("string")
    )
    assert select_id_and_text(malformed_df).first().text == "a�b"
