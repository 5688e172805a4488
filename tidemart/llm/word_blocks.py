"""A pre-tokenized corpus stored in blocks, for jobs that scan its n-grams repeatedly."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, monotonically_increasing_id

from tidemart.llm.arrays import (
    to_list_array,
    factorize_hashes,
    from_planes,
    concat_ranges,
    to_byte_planes,
)
from tidemart.llm.batches import Columns, select_id_and_text, map_batches
from tidemart.llm.words import ALPHANUMERIC, Words, rolling_hashes
from tidemart.sources.workspace import materialize


@dataclass(frozen=True)
class WordBlocks:
    """Materialized blocks of whole documents (`rows`) and their total word count (`words`).

    Each row holds a `block` id, its documents' `doc_ids` and `lengths`, a `vocabulary` of word
    hashes, and the words as dictionary-encoded `codes`.
    """

    rows: DataFrame
    words: int

    @classmethod
    def of(cls, docs: DataFrame) -> "WordBlocks":
        """Tokenize the documents and materialize them as blocks.

        Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        Only `doc_id` and `text` are read. Each row is a document, and null text is treated as empty.
        """
        schema = (
            "doc_ids array<long>, lengths array<long>, vocabulary binary, codes binary"
        )
        blocks = map_batches(select_id_and_text(docs), _encode_batch, schema)
        materialized_df = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        (word_count,) = (
            materialized_df.select(explode("lengths").alias("length"))
            .agg(F.sum("length"))
            .first()
        )
        return cls(materialized_df, word_count or 0)


def word_positions(block: dict) -> np.ndarray:
    """Return each word's zero-based position within its document."""
    return concat_ranges(0, np.array(block["lengths"]))


def hash_block_ngrams(block: dict, max_order: int) -> np.ndarray:
    """Hash a block's n-grams up to `max_order`, ordered by length and then by end position."""
    hashes = np.frombuffer(block["vocabulary"], np.uint64)[from_planes(block["codes"])]
    positions = word_positions(block)
    hashes_by_order = [
        rolling_hashes(hashes, offset + 1)[positions[offset:] >= offset]
        for offset in range(max_order)
    ]
    return np.concatenate(hashes_by_order).view(np.int64)


def _encode_batch(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"], ALPHANUMERIC)
    vocabulary, codes = factorize_hashes(words.hashes().view(np.int64))
    return {
        "doc_ids": to_list_array(batch["doc_id"], [0, batch.num_rows]),
        "lengths": [words.counts()],
        "vocabulary": [vocabulary.tobytes()],
        "codes": [to_byte_planes(codes)],
    }
